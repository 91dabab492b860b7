"""Reports over the fraud-signal mart: flagged providers, top spikes, runs of spike days, the
procedure mix behind a spike, and the two dashboard datasets.

The mart holds one row per provider-day, so every per-provider collection here is bounded by the
number of active days, never by the number of claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small
from claimsight.schemas import TOTAL


def spike_rows(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("is_billing_spike"))


def flagged_providers(mart: DataFrame) -> DataFrame:
    """Per provider with any spike day: spike days, first and last spike date, largest ratio."""
    return (spike_rows(mart).groupBy("provider_id")
            .agg(F.count("*").alias("spike_days"),
                 F.min("claim_date").alias("first_spike_date"),
                 F.max("claim_date").alias("last_spike_date"),
                 F.max("spike_ratio").alias("max_spike_ratio")))


def top_spikes(mart: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flagged provider-days with the largest ratio (ties by provider, then date)."""
    return (spike_rows(mart)
            .orderBy(F.col("spike_ratio").desc_nulls_last(), F.col("provider_id").asc_nulls_first(),
                     F.col("claim_date").asc_nulls_first())
            .limit(k)
            .select("provider_id", "claim_date", "avg_billed_amount", "rolling_7day_avg_billed",
                    "spike_ratio"))


def spike_points(mart: DataFrame) -> DataFrame:
    """Dashboard dataset: flagged provider-days as (date, ratio) points."""
    return spike_rows(mart).select("provider_id", "claim_date", "spike_ratio")


def provider_series(mart: DataFrame, label_chars: int = 8) -> DataFrame:
    """Dashboard dataset: per provider, its daily means in date order, labelled by the id's prefix."""
    point = F.struct(F.col("claim_date"), F.col("avg_billed_amount"))
    return (mart.groupBy("provider_id")
            .agg(F.sort_array(F.collect_list(point)).alias("points"))
            .select("provider_id", F.substring("provider_id", 1, label_chars).alias("label"),
                    "points"))


def persistent_spikes(mart: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive calendar days on which a provider is flagged, at least ``min_days`` long.

    Gaps and islands: within a provider, date minus its rank among flagged dates is constant along a
    run of consecutive dates, so grouping on it yields the runs.
    """
    days = spike_rows(mart).select("provider_id", "claim_date").distinct()
    rank = F.row_number().over(Window.partitionBy("provider_id").orderBy("claim_date"))
    return (days.withColumn("_run", F.date_sub(F.col("claim_date"), rank.cast("int")))
            .groupBy("provider_id", "_run")
            .agg(F.min("claim_date").alias("start_date"), F.max("claim_date").alias("end_date"),
                 F.count("*").alias("spike_days"))
            .where(F.col("spike_days") >= min_days)
            .select("provider_id", "start_date", "end_date", "spike_days"))


def spike_procedure_mix(silver: DataFrame, mart: DataFrame) -> DataFrame:
    """Flagged provider-days broken down by procedure code (NULL is a code of its own).

    Claims are first rolled up per provider, day and code, so the join to the flagged days moves
    one row per group instead of one row per claim.
    """
    per_code = (silver.groupBy("provider_id", F.to_date("submitted_at").alias("claim_date"),
                               "procedure_code")
                .agg(F.count("*").alias("claims_count"),
                     F.sum("billed_amount").cast(TOTAL).alias("total_billed")))
    flagged = spike_rows(mart).select("provider_id", "claim_date")
    return (per_code.join(flagged, ["provider_id", "claim_date"], "left_semi")
            .select("provider_id", "claim_date", "procedure_code", "claims_count", "total_billed"))


def enrich_with_provider(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach the provider dimension's lifetime attributes to every daily fact row.

    The dimension grows with the number of providers, so it is not forced into a broadcast;
    adaptive execution broadcasts it at run time when its measured size is small enough.
    """
    attrs = dim.select("provider_id", "total_claims",
                       F.col("total_billed").alias("provider_total_billed"),
                       "first_claim_at", "most_recent_claim_at")
    return fact.join(attrs, "provider_id", "left")


def procedure_aware_spikes(silver: DataFrame, catalog: DataFrame, rows: int = 7,
                           factor: float = 3.0) -> DataFrame:
    """The spike rule on a procedure-mix index: billed over catalogue-expected price per day.

    A day full of costly procedures has a high total but an ordinary index, so only prices above
    what the procedures normally cost raise the flag. The catalogue is small and checked before it
    is broadcast.
    """
    prices = broadcast_if_small(catalog.select(
        "procedure_code", ((F.col("low_amount") + F.col("high_amount")) / 2).alias("_expected")))
    claims = silver.where(F.col("billed_amount").isNotNull() & F.col("submitted_at").isNotNull())
    daily = (claims.join(prices, "procedure_code")
             .groupBy("provider_id", F.to_date("submitted_at").alias("claim_date"))
             .agg(F.count("*").alias("claims_count"),
                  F.sum("billed_amount").cast(TOTAL).alias("total_billed"),
                  F.sum("_expected").alias("expected_billed"))
             .withColumn("mix_index", F.col("total_billed").cast("double") / F.col("expected_billed")))
    frame = Window.partitionBy("provider_id").orderBy("claim_date").rowsBetween(-rows, -1)
    base = F.col("mix_baseline")
    return (daily.withColumn("mix_baseline", F.avg("mix_index").over(frame))
            .withColumn("is_mix_spike", F.coalesce((base > 0) & (F.col("mix_index") > base * factor),
                                                   F.lit(False)))
            .select("provider_id", "claim_date", "claims_count", "total_billed", "expected_billed",
                    "mix_index", "mix_baseline", "is_mix_spike"))


def provider_weekly_rollup(mart: DataFrame) -> DataFrame:
    """Per provider and ISO week (weeks start on Monday): active days, claims, total billed, spike
    days and their share of the active days."""
    week = F.date_trunc("week", F.col("claim_date")).cast("date")
    return (mart.groupBy("provider_id", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("active_days"),
                 F.sum("claims_count").alias("claims_count"),
                 F.sum("total_billed").cast(TOTAL).alias("total_billed"),
                 F.count_if(F.col("is_billing_spike")).alias("spike_days"))
            .withColumn("spike_share", F.col("spike_days") / F.col("active_days")))


def provider_spike_recurrence(mart: DataFrame) -> DataFrame:
    """Per provider with spike days: weeks with spikes, the longest run of consecutive such weeks,
    and the first and last of them, to tell one-off spikes from a recurring billing pattern.

    Gaps and islands over ISO weeks: a week's start minus 7 times its rank among the provider's
    spike weeks is constant along a run of consecutive weeks. The window holds one row per
    provider and week.
    """
    weeks = (spike_rows(mart)
             .select("provider_id", F.date_trunc("week", F.col("claim_date")).cast("date").alias("week"))
             .distinct())
    rank = F.row_number().over(Window.partitionBy("provider_id").orderBy("week"))
    runs = (weeks.withColumn("_run", F.date_sub(F.col("week"), (rank * 7).cast("int")))
            .groupBy("provider_id", "_run").agg(F.count(F.lit(1)).alias("_weeks")))
    longest = runs.groupBy("provider_id").agg(F.max("_weeks").alias("longest_run_weeks"))
    totals = weeks.groupBy("provider_id").agg(F.count(F.lit(1)).alias("spike_weeks"),
                                              F.min("week").alias("first_spike_week"),
                                              F.max("week").alias("last_spike_week"))
    return (totals.join(longest, "provider_id")
            .select("provider_id", "spike_weeks", "longest_run_weeks", "first_spike_week",
                    "last_spike_week"))
