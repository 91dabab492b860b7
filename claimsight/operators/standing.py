"""The daily run over standing tables: each has one name in the catalog and is brought up to date in place.

A table is replaced by writing its new state to a new folder and then pointing its name there. Until
that moment readers see the earlier state in full, and after a failed check they go on seeing it. Earlier
folders stay until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import gold, quality, serving, silver
from claimsight.operators.quality import WriteCounts, dimension_rules, fact_rules, key_checks, mart_rules
from claimsight.schemas import CLAIM_FIELDS
from claimsight.session import ensure_utc
from claimsight.sources.tables import append_bronze, read_bronze

BRONZE, LATEST, CLAIMS, QUARANTINE = "claims_submitted", "latest_deliveries", "stg_claims__submitted", "quarantined_claims"
PROVIDERS, FACT, SERVED, MART = "dim_providers", "fct_provider_daily_billing", "serving_provider_daily_billing", "mart_fraud_signals"
# How many Bronze rows the latest deliveries were taken from.
COVERED = "claimsight.bronze_rows"
# Ids are hexadecimal text, which Spark's default compression hardly shrinks and this one halves.
STORED = {"compression": "zstd"}


class StandingTables:
    """The tables of one claims platform: all in the catalog's ``namespace``, with their files under ``location``."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark, self.namespace, self.location = ensure_utc(spark), namespace, location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def stage(self, table: str, rows: DataFrame) -> str:
        """Write a table's next state beside the present one, which stays in force."""
        folder = f"{self.location}/{table}-{uuid.uuid4().hex}"
        rows.write.options(**STORED).parquet(folder)
        return folder

    def switch(self, table: str, folder: str) -> None:
        """Make a staged state the table's present one."""
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self.spark.catalog.createTable(self.name(table), path=folder, source="parquet")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        self.switch(table, self.stage(table, rows))
        return self.read(table)

    def _latest(self, raw: DataFrame, before: int, added: int) -> DataFrame:
        """The latest delivery of each claim in Bronze.

        Normally the stored ones are merged with the day's rows, which spares reading Bronze again. If they don't cover
        the Bronze of before this run, because an earlier run broke off, they are taken from all of Bronze."""
        covered = None
        if self.exists(LATEST):
            found = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(LATEST)}").where(F.col("key") == COVERED).first()
            covered = found and int(found["value"])
        rows = self.read(LATEST).unionByName(raw.select(*CLAIM_FIELDS)) if covered == before else read_bronze(self.spark, self.name(BRONZE))
        latest = self.replace(LATEST, silver.dedup_latest(rows))
        self.spark.sql(f"ALTER TABLE {self.name(LATEST)} SET TBLPROPERTIES ('{COVERED}' = '{before + added}')")
        return latest

    def refresh(self, raw: DataFrame) -> DataFrame:
        """Add a day's raw claims and bring every table up to date; return the report of the checks that ran.

        Valid claims without a submission time are set apart in the quarantine table and don't reach Gold.
        Checks that look at single rows are counted while a table is written; only the others read it again.
        The serving table and the mart are replaced only once all checks on Gold and then on
        the new mart have passed. Each mart row says whether the same provider-day was a spike in the mart it
        replaces (``was_billing_spike``, NULL if it had no such row). A run that broke off can be repeated:
        its claims are then in Bronze twice, which changes no other table.
        """
        before = self.read(BRONZE).count() if self.exists(BRONZE) else 0
        added = append_bronze(raw, self.name(BRONZE), options=STORED)
        clean = self._latest(raw, before, added).transform(silver.valid_claims).transform(silver.normalize_claims)
        self.replace(QUARANTINE, clean.where("submitted_at is null"))
        claims = self.replace(CLAIMS, clean.where("submitted_at is not null"))
        rules = WriteCounts(dimension_rules()), WriteCounts(fact_rules())
        providers = self.replace(PROVIDERS, rules[0].watch(gold.dim_providers(claims)))
        fact = self.replace(FACT, rules[1].watch(gold.provider_daily_billing(claims)))
        report = quality.run_checks(self.spark, key_checks(providers, fact), rules)
        if not quality.all_passed(report):
            return report
        served = self.stage(SERVED, serving.serving_billing(fact))
        signals = serving.fraud_signals(self.spark.read.parquet(served))
        if self.exists(MART):
            known = self.read(MART).select("provider_id", "claim_date", F.col("is_billing_spike").alias("was_billing_spike"))
            signals = signals.join(known, ["provider_id", "claim_date"], "left").select(*signals.columns, "was_billing_spike")
        else:
            signals = signals.withColumn("was_billing_spike", F.lit(None).cast("boolean"))
        rules = WriteCounts(mart_rules())
        mart = self.stage(MART, rules.watch(signals))
        report = report.unionByName(quality.run_checks(self.spark, [], [rules]))
        if quality.all_passed(report):
            self.switch(SERVED, served)
            self.switch(MART, mart)
        return report
