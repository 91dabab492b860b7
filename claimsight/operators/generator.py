"""Synthetic claims and seeded fraud, generated by Spark from a seed.

Every value is a hash of (seed, purpose, row number), so the same parameters give the same rows
whatever the cluster's partitioning, and generation scales to any row count with no driver loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small
from claimsight.schemas import CLAIM_FIELDS

_UNIT = float(1 << 53)


def uniform(seed: int, purpose: str, *cols: Column) -> Column:
    """A repeatable draw in [0, 1) from the seed, a purpose tag and the given columns."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def pick(seed: int, purpose: str, n: int, *cols: Column) -> Column:
    """A repeatable integer draw in [0, n)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), *cols), F.lit(n))


def uuid_text(seed: int, purpose: str, *cols: Column) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex digits) from a hash of the seed, a tag and columns."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[c.cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def synthetic_claims(spark: SparkSession, catalog: DataFrame, n: int = 50_000, providers: int = 40,
                     patients: int = 2_000, start: datetime = datetime(2026, 7, 1), days: int = 90,
                     seed: int = 42) -> DataFrame:
    """``n`` raw claims: uniform provider, patient, procedure and time; price uniform in range.

    Providers and patients are drawn from pools of that many UUIDs; the amount is a whole number of
    cents in the procedure's [low, high] range; submitted_at is zone-less ISO-8601 text with
    microseconds in [start, start + days).
    """
    procs = catalog.select("procedure_code", "procedure_desc", "low_amount", "high_amount") \
        .withColumn("_proc", F.row_number().over(Window.orderBy("procedure_code")) - 1)
    n_procs = procs.count()
    rows = spark.range(n).withColumnRenamed("id", "_row")
    span_us = days * 86_400 * 1_000_000
    start_us = F.unix_micros(F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp"))
    claims = (rows
              .withColumn("claim_id", uuid_text(seed, "claim", F.col("_row")))
              .withColumn("provider_id", uuid_text(seed, "provider",
                                                   pick(seed, "provider", providers, F.col("_row"))))
              .withColumn("patient_id", uuid_text(seed, "patient",
                                                  pick(seed, "patient", patients, F.col("_row"))))
              .withColumn("_proc", pick(seed, "procedure", n_procs, F.col("_row")).cast("int"))
              .withColumn("_us", start_us + pick(seed, "time", span_us, F.col("_row")))
              .join(broadcast_if_small(procs), "_proc"))
    in_cents = lambda c: F.round(F.col(c) * 100).cast("bigint")
    width = in_cents("high_amount") - in_cents("low_amount") + 1
    cents = in_cents("low_amount") + F.pmod(
        F.xxhash64(F.lit(seed), F.lit("amount"), F.col("_row")), width)
    return claims.select(
        "claim_id", "patient_id", "provider_id", "procedure_code", "procedure_desc",
        (cents / F.lit(100.0)).alias("billed_amount"),
        F.date_format(F.timestamp_micros("_us"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("submitted_at"))


def inject_anomalies(claims: DataFrame, n_providers: int = 2, rate: float = 0.15, low: float = 4.0,
                     high: float = 6.0, seed: int = 42) -> DataFrame:
    """Inflate about ``rate`` of the rows of ``n_providers`` chosen providers by low..high times.

    Providers are chosen repeatably as those with the smallest hash of (seed, provider id); the
    chosen set has ``n_providers`` rows, so it is broadcast. Returns the claims with is_inflated.
    """
    chosen = (claims.select("provider_id").where(F.col("provider_id").isNotNull()).distinct()
              .orderBy(F.xxhash64(F.lit(seed), F.lit("fraud"), F.col("provider_id")), "provider_id")
              .limit(n_providers)
              .withColumn("_chosen", F.lit(True)))
    marked = claims.join(F.broadcast(chosen), "provider_id", "left")
    hit = (F.coalesce(F.col("_chosen"), F.lit(False))
           & (uniform(seed, "inflate", F.col("claim_id")) < F.lit(rate)))
    factor = F.lit(low) + (F.lit(high) - F.lit(low)) * uniform(seed, "factor", F.col("claim_id"))
    amount = F.when(hit, F.round(F.col("billed_amount") * factor, 2)).otherwise(F.col("billed_amount"))
    return marked.select(*[amount.alias(c) if c == "billed_amount" else F.col(c) for c in CLAIM_FIELDS],
                         (hit & (amount != F.col("billed_amount"))).alias("is_inflated"))
