"""What investigations teach: which providers to investigate next, and which settings of the spike rule
would have found the fraudulent ones.

The risk model is a naive Bayes classifier of price levels. A claim's level is its amount against the
median of its procedure, in steps of a constant factor. Confirmed and cleared providers bill the levels with different
frequencies, and a provider's risk follows from the levels of its own claims. The model
consists of nothing but counts, so a provider's own claims and label can be taken out of it
exactly: every provider is judged by what all others teach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small
from claimsight.operators.evaluation import ratio
from claimsight.operators.gold import daily_billing, exceeds_baseline
from claimsight.operators.pricing import exact_median

# Price levels: the first and last hold everything beyond them; each other spans half a doubling.
LEVELS, LOWEST = 14, -2.5
# Claims of one provider resemble each other. With this correlation between them, any number of claims
# is worth at most 50 independent ones.
CORRELATION = 0.02


def price_levels(silver: DataFrame) -> DataFrame:
    """Per provider: how many of its claims are at each price level (``levels``), for every provider of Silver."""
    prices = exact_median(silver.where(F.col("procedure_code").isNotNull()), ["procedure_code"], "billed_amount", "_usual")
    doublings = F.log2(F.col("billed_amount").cast("double") / F.col("_usual").cast("double"))
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.floor((doublings - LOWEST) * 2).cast("int")))
    # A claim without a price, a known procedure or an amount above 0 has no level.
    level = F.when((F.col("_usual") > 0) & (F.col("billed_amount") > 0), level)
    counts = (silver.select("provider_id", "procedure_code", "billed_amount")
              .join(broadcast_if_small(prices.select("procedure_code", "_usual")), "procedure_code", "left")
              .groupBy("provider_id").agg(*[F.count_if(level == i).alias(f"_{i}") for i in range(LEVELS)]))
    return counts.select("provider_id", F.array(*[f"_{i}" for i in range(LEVELS)]).alias("levels"))


def investigation_priority(levels: DataFrame, labels: DataFrame) -> DataFrame:
    """Per provider of ``levels`` (see ``price_levels``): its label, and the risk that it inflates its bills.

    ``risk`` is learned from the labels and claims of all other investigated providers. It is NULL if
    these are none or were all judged alike. ``levels`` is read twice, so it should be a stored table.
    """
    outcome = labels.select("provider_id", "is_fraud").distinct()
    known = levels.join(outcome, "provider_id", "left")
    judged = (~F.col("is_fraud"), F.col("is_fraud"))
    totals = known.agg(*[F.count_if(is_so).alias(f"n{j}") for j, is_so in enumerate(judged)],
                       *[F.coalesce(F.sum(F.when(is_so, F.col("levels")[i])), F.lit(0)).alias(f"c{j}_{i}")
                         for j, is_so in enumerate(judged) for i in range(LEVELS)]).first()
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    rows = known
    for j, is_so in enumerate(judged):
        # Providers with this outcome and their claims by level, without the row's own provider.
        own = F.coalesce(is_so, F.lit(False)).cast("long")
        claims = F.lit([totals[f"c{j}_{i}"] for i in range(LEVELS)]).cast("array<long>")
        rows = (rows.withColumn(f"_n{j}", F.lit(totals[f"n{j}"]) - own)
                .withColumn(f"_c{j}", F.zip_with(claims, "levels", lambda a, b: a - b * own)))
    # One claim is added to each level, so that a level never seen proves nothing.
    share = lambda j, i: F.log((F.get(f"_c{j}", i) + 1) / (total(F.col(f"_c{j}")) + LEVELS))
    evidence = F.aggregate(F.transform("levels", lambda n, i: n * (share(1, i) - share(0, i))), F.lit(0.0), lambda a, b: a + b)
    alike = 1 + F.greatest(total(F.col("levels")) - 1, F.lit(0)) * CORRELATION
    odds = F.log(F.col("_n1") / F.col("_n0")) + evidence / alike
    learned = (F.col("_n0") > 0) & (F.col("_n1") > 0)
    return rows.select("provider_id", "is_fraud", F.when(learned, 1 / (1 + F.exp(-odds))).alias("risk"))


def spike_rule_tuning(silver: DataFrame, labels: DataFrame, windows=(7, 14, 28), factors=(2, 3, 4, 5),
                      min_days=(1, 2, 3)) -> DataFrame:
    """The spike rule under every combination of settings, scored against investigated providers.

    ``windows`` are numbers of earlier active days in the baseline, ``factors`` how far a day must exceed
    it, and ``min_days`` how many such days flag a provider. Claims are brought to provider-days
    once, and all settings are counted in one pass over these.
    """
    ordered = Window.partitionBy("provider_id").orderBy(F.col("claim_date").asc_nulls_first())
    value, spikes = F.col("avg_billed_amount"), []
    days = daily_billing(silver).select("provider_id", "claim_date", "avg_billed_amount")
    for w in windows:
        frame = ordered.rowsBetween(-w, -1)
        days = days.withColumn(f"_sum{w}", F.sum(value).over(frame)).withColumn(f"_n{w}", F.count(value).over(frame))
        spikes += [(w, f, exceeds_baseline(value, F.col(f"_sum{w}"), F.col(f"_n{w}"), f)) for f in factors]
    dated = F.col("claim_date").isNotNull()
    counts = lambda days: F.array(*[F.struct(F.lit(w).alias("window_rows"), F.lit(f).alias("factor"), days(hit).cast("long").alias("days"))
                                    for w, f, hit in spikes])
    flagged = days.groupBy("provider_id").agg(counts(lambda hit: F.count_if(dated & hit)).alias("_settings"))
    flag, fraud = F.col("_s.days") >= F.col("min_spike_days"), F.col("is_fraud")
    scored = (labels.select("provider_id", "is_fraud").distinct().join(flagged, "provider_id", "left")
              .select("is_fraud", F.explode(F.coalesce("_settings", counts(lambda hit: F.lit(0)))).alias("_s"))
              .withColumn("min_spike_days", F.explode(F.lit(list(min_days))))
              .groupBy("_s.window_rows", "_s.factor", "min_spike_days")
              .agg(F.count_if(flag & fraud).alias("true_positives"), F.count_if(flag & ~fraud).alias("false_positives"),
                   F.count_if(~flag & fraud).alias("false_negatives"), F.count_if(~flag & ~fraud).alias("true_negatives")))
    keys = ["window_rows", "factor", "min_spike_days"]
    grid = silver.sparkSession.createDataFrame([(w, f, m) for w in windows for f in factors for m in min_days],
                                               "window_rows int, factor int, min_spike_days int")
    measures = ["true_positives", "false_positives", "false_negatives", "true_negatives"]
    tp, fp, fn = (F.col(c) for c in measures[:3])
    return (grid.join(scored, keys, "left").select(*keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in measures])
            .select("*", ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall")))
