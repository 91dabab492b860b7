"""An unsupervised alternative to the spike rule, and a benchmark of both against fraud labels.

The detector learns what each procedure normally costs from the claims themselves: the median
billed amount per procedure code, from a bounded-memory quantile sketch. The learned prices, one row
per code, are stored first, so that joining them back moves no claims while the table is small. A claim is *high-priced*
when it bills more than ``factor`` times its code's learned median. Across all claims this happens
at a small base rate; a provider-day's anomaly score is how far its count of high-priced claims
lies above what the base rate predicts for its claim count (a Poisson z-score), and the provider
score does the same over all of the provider's claims. Inflating a share of claims several times
raises the count of high-priced claims on every day, whatever the procedure mix, while a day of
costly procedures billed at normal prices raises nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small
from claimsight.session import new_workdir


# A claim billed above this multiple of its procedure's learned median price is high-priced.
PRICE_FACTOR = 3.0
# Provider flag: Poisson z-score above this.
Z_THRESHOLD = 3.0


def learned_prices(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per procedure code: the learned median billed amount and claim count, stored."""
    target = f"{new_workdir(silver.sparkSession, 'learned-prices')}/prices"
    (silver.where(F.col("billed_amount").isNotNull() & F.col("procedure_code").isNotNull())
            .groupBy("procedure_code")
            .agg(F.percentile_approx(F.col("billed_amount").cast("double"), 0.5, accuracy)
                 .alias("median_price"),
                 F.count(F.lit(1)).alias("code_claims"))
            .write.parquet(target))
    return broadcast_if_small(silver.sparkSession.read.parquet(target))


def procedure_drift(silver: DataFrame, catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per catalogued procedure and ISO week: claims, the median billed amount learned from them,
    the catalogue's range, and whether the median left that range.

    A median outside [low_amount, high_amount] in some week points at a catalogue price that no
    longer matches billing (or at inflated billing concentrated on one code). The catalogue is
    small and checked before it is broadcast; medians come from bounded-memory sketches.
    """
    ranges = broadcast_if_small(catalog.select("procedure_code", "low_amount", "high_amount"))
    weekly = (silver.where(F.col("billed_amount").isNotNull() & F.col("submitted_at").isNotNull())
              .join(ranges, "procedure_code")
              .groupBy("procedure_code",
                       F.date_trunc("week", "submitted_at").cast("date").alias("week_start"),
                       "low_amount", "high_amount")
              .agg(F.count(F.lit(1)).alias("claims"),
                   F.percentile_approx(F.col("billed_amount").cast("double"), 0.5, accuracy)
                   .alias("median_price")))
    outside = (F.col("median_price") < F.col("low_amount")) | (F.col("median_price") > F.col("high_amount"))
    return weekly.select("procedure_code", "week_start", "claims", "median_price", "low_amount",
                         "high_amount", outside.alias("is_drifting"))


def claim_price_outliers(silver: DataFrame, factor: float = PRICE_FACTOR) -> DataFrame:
    """Claims billed above ``factor`` times their procedure's learned median price.

    The claim-level view of the detector: each row carries the learned median, the code's claim
    count and the claim's price ratio, so an analyst can see which single claims drive a score.
    The median is 0 where most of a code's amounts round to 0.00; every claim that bills more is then
    an outlier, and its ratio is NULL.
    """
    prices = learned_prices(silver)
    ratio = F.try_divide(F.col("billed_amount").cast("double"), F.col("median_price"))
    above_zero = (F.col("median_price") == 0) & (F.col("billed_amount") > 0)
    return (silver.where(F.col("billed_amount").isNotNull())
            .join(prices, "procedure_code")
            .withColumn("price_ratio", ratio)
            .where((F.col("price_ratio") > factor) | above_zero)
            .select("claim_id", "provider_id", "procedure_code", "billed_amount", "submitted_at",
                    "median_price", "code_claims", "price_ratio"))


def _poisson_z(observed, expected):
    return F.when(expected > 0, (observed - expected) / F.sqrt(expected))


def provider_anomaly_scores(silver: DataFrame, factor: float = PRICE_FACTOR,
                            z_threshold: float = Z_THRESHOLD, accuracy: int = 10_000) -> DataFrame:
    """Per provider and UTC day: claims, mean, high-priced claims, day and provider scores, flag."""
    claims = silver.where(F.col("billed_amount").isNotNull()).select(
        "provider_id", F.to_date("submitted_at").alias("claim_date"), "procedure_code",
        F.col("billed_amount").cast("double").alias("_amount"))
    prices = learned_prices(silver, accuracy)
    scored = (claims.join(prices, "procedure_code", "left")
              .withColumn("_high", F.coalesce(F.col("_amount") > F.col("median_price") * factor,
                                              F.lit(False)).cast("int")))
    # The base rate is a scalar subquery of the same plan: computed once, shuffles shared with the
    # main query, and nothing but the one number leaves the executors.
    rate = F.coalesce(scored.agg(F.avg("_high")).scalar(), F.lit(0.0))
    days = (scored.groupBy("provider_id", "claim_date")
            .agg(F.count(F.lit(1)).alias("claims_count"),
                 F.avg("_amount").alias("avg_billed_amount"),
                 F.sum("_high").alias("high_price_claims")))
    providers = (days.groupBy("provider_id")
                 .agg(F.sum("claims_count").alias("_n"), F.sum("high_price_claims").alias("_h"))
                 .withColumn("provider_score", _poisson_z(F.col("_h"), F.col("_n") * rate)))
    flagged = ((F.col("provider_score") > z_threshold) & (F.col("high_price_claims") > 0))
    return (days.join(providers, "provider_id")
            .withColumn("anomaly_score",
                        _poisson_z(F.col("high_price_claims"), F.col("claims_count") * rate))
            .withColumn("is_anomaly", F.coalesce(flagged, F.lit(False)))
            .select("provider_id", "claim_date", "claims_count", "avg_billed_amount",
                    "high_price_claims", "anomaly_score", "provider_score", "is_anomaly"))


def detector_benchmark(scores: DataFrame, mart: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per detector (learned scores, spike rule): flagged providers and label metrics.

    Only labelled providers count towards the confusion counts (repeated label rows once); every
    labelled provider is paired with each detector by exploding the detector names, so no cross
    join is needed.
    """
    flags = (scores.where(F.col("is_anomaly")).select(F.lit("anomaly_score").alias("detector"),
                                                      "provider_id")
             .unionByName(mart.where(F.col("is_billing_spike"))
                          .select(F.lit("spike_rule").alias("detector"), "provider_id"))
             .distinct().withColumn("_flagged", F.lit(True)))
    detectors = F.array(F.lit("anomaly_score"), F.lit("spike_rule"))
    lab = (labels.select("provider_id", "is_fraud").distinct()
           .withColumn("detector", F.explode(detectors)))
    scored = (lab.join(flags, ["detector", "provider_id"], "left")
              .withColumn("_flagged", F.coalesce(F.col("_flagged"), F.lit(False))))
    flag, fraud = F.col("_flagged"), F.col("is_fraud")
    counts = scored.groupBy("detector").agg(
        F.count_if(flag & fraud).alias("true_positives"),
        F.count_if(flag & ~fraud).alias("false_positives"),
        F.count_if(~flag & fraud).alias("false_negatives"),
        F.count_if(~flag & ~fraud).alias("true_negatives"))
    flagged = flags.groupBy("detector").agg(F.count(F.lit(1)).alias("flagged_providers"))
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    ratio = lambda a, b: F.when(b > 0, a.cast("double") / b.cast("double"))
    return (counts.join(flagged, "detector", "left")
            .select("detector", F.coalesce("flagged_providers", F.lit(0)).alias("flagged_providers"),
                    "true_positives", "false_positives", "false_negatives", "true_negatives",
                    ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall")))
