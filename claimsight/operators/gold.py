"""Gold layer: the provider dimension and the daily billing fact with its spike rule.

The spike rule compares a provider-day's mean claim with the unweighted mean of that provider's
previous seven *active* days (rows, not calendar days, the current day excluded). A day is a spike
when its mean is more than three times that baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.parsing import utc_day
from claimsight.schemas import BASELINE, MEAN, TOTAL


def dim_providers(silver: DataFrame) -> DataFrame:
    """One row per provider: lifetime claims, total, mean, first and latest claim time.

    Silver holds exactly one row per claim id, so counting rows per provider equals counting
    distinct claim ids; the plain count avoids the extra shuffle a distinct aggregate plans.
    """
    return (silver.groupBy("provider_id")
            .agg(F.count("claim_id").alias("total_claims"),
                 F.sum("billed_amount").cast(TOTAL).alias("total_billed"),
                 F.avg("billed_amount").cast(MEAN).alias("avg_billed_amount"),
                 F.min("submitted_at").alias("first_claim_at"),
                 F.max("submitted_at").alias("most_recent_claim_at")))


def daily_billing(silver: DataFrame) -> DataFrame:
    """Per provider and UTC day: claim count, total billed and mean billed amount.

    Claims without a submission time form one group per provider with a NULL claim_date.
    """
    return (silver.groupBy("provider_id", utc_day("submitted_at").alias("claim_date"))
            .agg(F.count("*").alias("claims_count"),
                 F.sum("billed_amount").cast(TOTAL).alias("total_billed"),
                 F.avg("billed_amount").cast(MEAN).alias("avg_billed_amount")))


def trailing_baseline(daily: DataFrame, rows: int = 7, value: str = "avg_billed_amount",
                      partition: str = "provider_id", order: str = "claim_date",
                      name: str = "rolling_7day_avg_billed") -> DataFrame:
    """Add the mean of ``value`` over the ``rows`` rows before each row of a partition.

    Also adds ``_baseline_sum`` and ``_baseline_n`` (the frame's sum and count of non-NULL values)
    so that a threshold can be tested exactly against the unrounded mean. The window holds one row
    per provider-day, so even the busiest provider's frame stays small.
    """
    frame = (Window.partitionBy(partition).orderBy(F.col(order).asc_nulls_first())
             .rowsBetween(-rows, -1))
    return (daily
            .withColumn(name, F.avg(value).over(frame).cast(BASELINE))
            .withColumn("_baseline_sum", F.sum(value).over(frame))
            .withColumn("_baseline_n", F.count(value).over(frame)))


def exceeds_baseline(value: Column, total: Column, n: Column, factor: int) -> Column:
    """The spike test of a value against the mean, total / n, of earlier ones; never NULL."""
    spike = (n > 0) & (total > 0) & (value * n > total * F.lit(factor))
    return F.coalesce(spike, F.lit(False))


def flag_spikes(df: DataFrame, factor: int = 3, value: str = "avg_billed_amount",
                flag: str = "is_billing_spike") -> DataFrame:
    """True exactly when the baseline is above 0 and ``value`` exceeds ``factor`` times it.

    The test uses the unrounded baseline, sum / n, as ``value * n > factor * sum`` in exact decimal
    arithmetic; the flag is never NULL.
    """
    spike = exceeds_baseline(F.col(value), F.col("_baseline_sum"), F.col("_baseline_n"), factor)
    return df.withColumn(flag, spike).drop("_baseline_sum", "_baseline_n")


def provider_daily_billing(silver: DataFrame, rows: int = 7, factor: int = 3) -> DataFrame:
    """Gold fact: the daily rollup with its trailing baseline and spike flag."""
    return (silver.transform(daily_billing)
            .transform(lambda d: trailing_baseline(d, rows=rows))
            .transform(lambda d: flag_spikes(d, factor=factor))
            .select("provider_id", "claim_date", "claims_count", "total_billed",
                    "avg_billed_amount", "rolling_7day_avg_billed", "is_billing_spike"))
