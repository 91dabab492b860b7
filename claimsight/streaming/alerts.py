"""Live spike alerts: every micro-batch of the claim topic is merged into the stored Silver table, the daily fact is
brought up to date for the providers concerned, and so are the alerts that follow from it.

Each of the steps can be repeated without changing its result, so a micro-batch that failed anywhere is
simply run again, and messages that are delivered again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimsight.functions.joins import broadcast_if_small
from claimsight.operators.incremental import ClaimStore, DailyFactStore, ProviderStore, changed_providers, spike_alerts
from claimsight.schemas import BASELINE, MEAN
from claimsight.sources.messages import decode_messages
from claimsight.streaming.ingest import TRIGGER_INTERVAL

ALERT_SCHEMA = (T.StructType().add("provider_id", "string").add("claim_date", "date").add("status", "string")
                .add("avg_billed_amount", MEAN).add("rolling_7day_avg_billed", BASELINE))


class LiveAlerts:
    """The stored claims, daily fact and alerts under ``root``, and the fact that alerts are measured against."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.first_path = spark, f"{root}/first_fact"
        self.claims, self.facts = ClaimStore(spark, f"{root}/claims"), DailyFactStore(spark, f"{root}/daily")
        self.table = ProviderStore(spark, f"{root}/alerts", ALERT_SCHEMA)

    def build(self, raw: DataFrame) -> None:
        """Start from the raw claims known so far; all their spikes are standing alerts."""
        self.claims.build(raw)
        self.facts.build(self.claims.silver())
        self.facts.fact().write.parquet(self.first_path)
        self.table.build(spike_alerts(self.first(), self.first()))

    def first(self) -> DataFrame:
        return self.spark.read.parquet(self.first_path)

    def alerts(self) -> DataFrame:
        return self.table.read()

    def take(self, messages: DataFrame, label: str) -> None:
        """Merge a batch of topic messages and update the fact and the alerts of the providers it changes."""
        changes = self.claims.merge(decode_messages(messages), label)
        providers = changed_providers(changes)
        if providers.isEmpty():
            return
        self.facts.refresh(self.claims.silver(), providers)
        only = lambda fact: fact.join(broadcast_if_small(providers), "provider_id", "left_semi")
        self.table.replace(spike_alerts(only(self.first()), only(self.facts.fact())), providers)

    def follow(self, stream: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        """Take every micro-batch of a message stream. Progress is kept in ``checkpoint``, which belongs to this stream."""
        name = checkpoint.rstrip("/").rpartition("/")[2]
        writer = (stream.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda batch, number: self.take(batch, f"{name}-{number}")))
        trigger = {"availableNow": True} if available_now else {"processingTime": TRIGGER_INTERVAL}
        return writer.trigger(**trigger).start()
