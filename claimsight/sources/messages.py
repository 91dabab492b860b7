"""The keyed claim topic: encoding claims as messages, publishing them by key, decoding them, and
audits of the topic's delivery guarantees.

A message is ``key`` (UTF-8 claim id) and ``value`` (UTF-8 JSON of the seven claim fields), plus
the broker's ``topic``, ``partition``, ``offset`` and ``timestamp``. Any source with those columns
works: a message broker through Spark's connector, or files with the same layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.functions.parsing import JSON_OPTIONS, is_enclosed_object, parse_submitted_at
from claimsight.schemas import CLAIM_FIELDS, MESSAGE_SCHEMA, RAW_CLAIM_SCHEMA
from claimsight.sources.tables import with_submitted_date

DEFAULT_PARTITIONS = 12


TEXT_FIELDS = [c for c in CLAIM_FIELDS if c != "billed_amount"]


def _decode_claims(messages: DataFrame, keep: list[str]) -> DataFrame:
    """The seven claim columns read from each message's JSON value with the fixed claim schema.

    The JSON reader ignores what follows an object; read as the only element of a list, a value with
    anything after its object fails or gives more elements, and then all columns are NULL. The reader
    also keeps objects, arrays and booleans found in text fields as text, and takes a quoted NaN for
    a number; here these are NULL like any other value of the wrong JSON type. The field's JSON type
    is read from a parsed variant, only for the rare messages in which a text field looks like one.
    """
    text = F.col("value").cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(RAW_CLAIM_SCHEMA), JSON_OPTIONS)
    # A text can only end the list itself if a list ends behind an object in it.
    ends_list = text.rlike(r"\}\s*\]")
    one_object = (text.rlike(r"^\s*\{") & (F.size(listed) == 1)
                  & F.when(ends_list, is_enclosed_object(text)).otherwise(True))
    data = F.when(one_object, F.element_at(listed, 1))
    parsed = messages.select(data.alias("_claim"), text.alias("_text"), *keep)
    bracketed = {c: F.col(f"_claim.{c}").rlike(r"^([{\[]|true\z|false\z)")
                 for c in TEXT_FIELDS}
    suspect = F.lit(False)
    for flag in bracketed.values():
        suspect = suspect | F.coalesce(flag, F.lit(False))
    # Variants know no bare NaN; the amount's type doesn't matter for the text fields.
    numbered = F.regexp_replace("_text", r":\s*(NaN|-?Infinity|[+-]?INF)\s*([,}])", ":0$2")
    variant = F.when(suspect, F.try_parse_json(numbered))
    out = []
    for c in CLAIM_FIELDS:
        value = F.col(f"_claim.{c}")
        if c in TEXT_FIELDS:
            kind = F.schema_of_variant(F.variant_get(variant, f"$.{c}", "variant"))
            nested = F.coalesce(kind.rlike("^(OBJECT|ARRAY|BOOLEAN)"), F.lit(False))
            value = F.when(bracketed[c] & nested, F.lit(None).cast("string")).otherwise(value)
        else:
            finite = ~F.isnan(value) & (F.abs(value) != float("inf"))
            quoted = F.col("_text").rlike(rf'"{c}"\s*:\s*"')
            value = F.when(finite | ~quoted, value)
        out.append(value.alias(c))
    return parsed.select(*out, *keep)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message values to the seven flat claim columns; undecodable values give all-NULL rows.

    The value is read as UTF-8 JSON against the fixed claim schema: fields match by name, unknown
    ones (nested included) are ignored, a field of the wrong JSON type is NULL on its own, and a
    NULL, empty, malformed or non-object value yields NULL in every column.
    """
    return _decode_claims(messages, [])


def decode_to_bronze(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded claims with the Bronze partition date, optionally keeping message columns."""
    return with_submitted_date(_decode_claims(messages, list(keep or [])))


def encode_messages(claims: DataFrame) -> DataFrame:
    """Raw claims to (key, value) messages: key is the claim id's bytes, value the whole claim.

    An empty or NULL claim id gives a NULL key. NULL fields are written as JSON null, not left out,
    and NaN amounts as NaN, so decoding a value gives back exactly the source row.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in CLAIM_FIELDS]), {"ignoreNullFields": "false"})
    # The writer quotes numbers that aren't finite. Quotes inside texts are escaped, so this can only
    # match the amount itself.
    value = F.regexp_replace(value, r'"billed_amount":"(NaN|-?Infinity)"', '"billed_amount":$1')
    key = F.nullif(F.col("claim_id"), F.lit("")).cast("binary")
    return claims.select(key.alias("key"), value.cast("binary").alias("value"))


def key_partition(key: Column, value: Column, partitions: int = DEFAULT_PARTITIONS) -> Column:
    """Topic partition of a message: a hash of the key, so one key always lands in one partition.

    Messages without a key are spread by a hash of their value instead of all landing in one
    partition.
    """
    by_key = F.pmod(F.xxhash64(key), F.lit(partitions))
    by_value = F.pmod(F.xxhash64(value), F.lit(partitions))
    return F.when(key.isNull(), by_value).otherwise(by_key).cast("int")


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                     options: dict | None = None, partitions: int = DEFAULT_PARTITIONS) -> None:
    """Publish keyed messages so that every message of one key lands in one partition.

    With ``fmt="kafka"`` the rows go to the broker named in ``options`` (the connector honours the
    ``partition`` column); otherwise each partition is a folder ``partition=<n>`` under ``target``,
    and a rebalance before the write gives it few files, more only where it is large.
    """
    rows = messages.select("key", "value",
                           key_partition(F.col("key"), F.col("value"), partitions).alias("partition"))
    if fmt == "kafka":
        rows.write.format("kafka").options(**(options or {})).save()
        return
    (rows.hint("rebalance", "partition").write.mode("append").format(fmt).options(**(options or {}))
     .partitionBy("partition").save(target))


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Messages published to a folder by ``publish_messages``, with their partition."""
    return spark.read.format(fmt).load(target).select("key", "value", F.col("partition").cast("int"))


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A topic stored as files with the broker's message columns."""
    return spark.read.format(fmt).schema(MESSAGE_SCHEMA).load(path)


def redeliveries(messages: DataFrame) -> DataFrame:
    """Per key delivered more than once: deliveries, distinct payloads, partitions, first and last.

    Payloads are told apart by their SHA-256, so only digests are shuffled. A key's set of partitions is
    bounded by the topic's partition count.
    """
    return (messages.where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct(F.unhex(F.sha2("value", 256))).alias("distinct_values"),
                 F.size(F.collect_set("partition")).cast("bigint").alias("partitions"),
                 F.min("timestamp").alias("first_at"),
                 F.max("timestamp").alias("last_at"))
            .where(F.col("deliveries") > 1)
            .select(F.col("key").cast("string").alias("claim_id"), "deliveries", "distinct_values",
                    "partitions", "first_at", "last_at"))


def key_partition_violations(messages: DataFrame) -> DataFrame:
    """Keys seen in two or more partitions, with the partitions (ascending) and message count.

    The per-key partition set is bounded by the topic's partition count.
    """
    return (messages.where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.array_sort(F.collect_set("partition")).alias("partitions"),
                 F.count(F.lit(1)).alias("messages"))
            .where(F.size("partitions") >= 2)
            .select(F.col("key").cast("string").alias("claim_id"), "partitions", "messages"))


def late_message_dates(messages: DataFrame) -> DataFrame:
    """Per submission date: messages, those that arrived on a later UTC day, and the largest lag.

    A date with late messages has Bronze rows that arrived after its aggregates were first built.
    """
    rows = decode_to_bronze(messages, keep=["timestamp"]).where(F.col("submitted_date").isNotNull())
    lag = F.datediff(F.to_date("timestamp"), F.col("submitted_date"))
    return (rows.groupBy("submitted_date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(lag > 0).alias("late_messages"),
                 F.max(lag).alias("max_lag_days")))


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, undecodable ones, offset range, and delivery lag.

    Lag is broker time minus the claim's parsed submission time, in seconds, over the messages
    whose value decodes to a valid submission time; late_messages counts lags above one day.
    """
    rows = decode_to_bronze(messages, keep=["partition", "offset", "timestamp"])
    lag_us = F.unix_micros("timestamp") - F.unix_micros(parse_submitted_at("submitted_at"))
    undecodable = F.lit(True)
    for c in CLAIM_FIELDS:
        undecodable = undecodable & F.col(c).isNull()
    return (rows.withColumn("_lag_us", lag_us).groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(undecodable).alias("undecodable"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 (F.avg("_lag_us") / 1e6).alias("avg_lag_seconds"),
                 (F.max("_lag_us") / 1e6).alias("max_lag_seconds"),
                 F.count_if(F.col("_lag_us") > 86_400_000_000).alias("late_messages")))
