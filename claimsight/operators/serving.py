"""Serving layer: the daily fact as the reporting warehouse sees it, and the fraud-signal mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.schemas import RATIO

FACT_COLUMNS = ["provider_id", "claim_date", "claims_count", "total_billed",
                "avg_billed_amount", "rolling_7day_avg_billed", "is_billing_spike"]


def serving_billing(fact: DataFrame) -> DataFrame:
    """The daily fact with claim_date as a calendar date, without rows lacking provider or date."""
    return (fact.where(F.col("provider_id").isNotNull() & F.col("claim_date").isNotNull())
            .select(*[F.col(c).cast("date").alias(c) if c == "claim_date" else F.col(c)
                      for c in FACT_COLUMNS]))


def fraud_signals(billing: DataFrame) -> DataFrame:
    """Every serving row plus spike_ratio = mean / baseline, rounded half up to 2 places.

    The ratio is NULL unless the baseline is above zero. The flag is copied, never derived from the
    rounded ratio: a ratio of 3.00 may or may not be a spike.
    """
    base = F.col("rolling_7day_avg_billed")
    ratio = F.when(base > 0, F.round(F.col("avg_billed_amount") / base, 2)).cast(RATIO)
    return billing.withColumn("spike_ratio", ratio)


def dashboard_feed(mart: DataFrame) -> DataFrame:
    """The mart in claim_date order, as the dashboard reads it."""
    return mart.orderBy("claim_date", "provider_id")
