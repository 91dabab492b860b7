"""Scoring the spike rule: ground truth from prices, provider outcomes and detection metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small
from claimsight.operators.reporting import spike_rows
from claimsight.schemas import SILVER_COLUMNS


def price_ceiling(catalog: DataFrame):
    """The highest legitimate price of any procedure, as a scalar subquery over the catalogue."""
    return catalog.agg(F.max("high_amount")).scalar()


def over_ceiling_claims(silver: DataFrame, ceiling) -> DataFrame:
    """Claims billed above ``ceiling`` (a number or a scalar column); NULL is never above it."""
    limit = ceiling if hasattr(ceiling, "alias") else F.lit(ceiling)
    return silver.where(F.col("billed_amount") > limit).select(*SILVER_COLUMNS)


def procedure_ceiling_breaches(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Claims billed above their own procedure's highest legitimate price, with that price.

    Cheap procedures inflated four to six times stay under the global ceiling but break their own.
    The catalogue is checked for size before it is broadcast to the claim scan.
    """
    ceilings = broadcast_if_small(catalog.select("procedure_code", "high_amount"))
    return (silver.where(F.col("billed_amount").isNotNull())
            .join(ceilings, "procedure_code")
            .where(F.col("billed_amount") > F.col("high_amount"))
            .select("claim_id", "provider_id", "procedure_code", "billed_amount", "high_amount"))


def flagged_provider_ids(mart: DataFrame) -> DataFrame:
    """Distinct providers with at least one spike day."""
    return spike_rows(mart).select("provider_id").distinct()


def provider_outcomes(flagged: DataFrame, truth: DataFrame) -> DataFrame:
    """Full outer comparison of flagged and truly fraudulent providers.

    Each side is reduced to distinct provider ids before the join, so the join moves one row per
    provider.
    """
    f = flagged.select("provider_id").distinct().withColumn("flagged", F.lit(True))
    t = truth.select("provider_id").distinct().withColumn("truth", F.lit(True))
    both = f.join(t, "provider_id", "full")
    flag = F.coalesce(F.col("flagged"), F.lit(False))
    true = F.coalesce(F.col("truth"), F.lit(False))
    outcome = (F.when(flag & true, "true_positive").when(flag, "false_positive")
               .otherwise("false_negative"))
    return both.select("provider_id", flag.alias("flagged"), true.alias("truth"),
                       outcome.alias("outcome"))


def ratio(num, den):
    """num / den as a double, NULL when nothing was counted below the line."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def detection_metrics(outcomes: DataFrame) -> DataFrame:
    """True and false positives, false negatives, precision and recall as one row."""
    tp = F.count_if(F.col("outcome") == "true_positive")
    fp = F.count_if(F.col("outcome") == "false_positive")
    fn = F.count_if(F.col("outcome") == "false_negative")
    counts = outcomes.agg(tp.alias("true_positives"), fp.alias("false_positives"),
                          fn.alias("false_negatives"))
    tp_, fp_, fn_ = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return counts.select("true_positives", "false_positives", "false_negatives",
                        ratio(tp_, tp_ + fp_).alias("precision"),
                        ratio(tp_, tp_ + fn_).alias("recall"))


def label_metrics(flagged: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of flagged providers against investigation labels.

    Only labelled providers count; repeated label rows count once and flagged providers without a
    label are ignored.
    """
    lab = labels.select("provider_id", "is_fraud").distinct()
    f = flagged.select("provider_id").distinct().withColumn("_flagged", F.lit(True))
    scored = lab.join(f, "provider_id", "left").withColumn(
        "_flagged", F.coalesce(F.col("_flagged"), F.lit(False)))
    flag, fraud = F.col("_flagged"), F.col("is_fraud")
    counts = scored.agg(F.count_if(flag & fraud).alias("true_positives"),
                        F.count_if(flag & ~fraud).alias("false_positives"),
                        F.count_if(~flag & fraud).alias("false_negatives"),
                        F.count_if(~flag & ~fraud).alias("true_negatives"))
    tp_, fp_, fn_ = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return counts.select("true_positives", "false_positives", "false_negatives", "true_negatives",
                         ratio(tp_, tp_ + fp_).alias("precision"),
                         ratio(tp_, tp_ + fn_).alias("recall"))
