"""Prices compared between providers, and services billed more than once.

Medians are exact and are read from counts per price: claims are first counted for each distinct price,
so a procedure billed in a third of all claims reaches the ranking as one row per price, not per
claim, and the window that adds the counts up can spill to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsight.schemas import TOTAL


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Per group of ``keys``: the exact median of the non-NULL decimal ``value`` and the number of rows (``n``).

    With an even number of rows it is the mean of the two middle values, with one more decimal place.
    """
    group = Window.partitionBy(*keys)
    kind = df.schema[value].dataType
    counted = (df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_last", F.sum("_rows").over(group.orderBy(value)))
               .withColumn("_n", F.sum("_rows").over(group)))
    holds = lambda place: (F.col("_last") >= place) & (F.col("_last") - F.col("_rows") < place)
    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = F.when(holds(lower), F.col(value)).otherwise(0) + F.when(holds(upper), F.col(value)).otherwise(0)
    return (counted.where(holds(lower) | holds(upper)).groupBy(*keys)
            .agg((F.sum(middle) / 2).cast(f"decimal({kind.precision + 2},{kind.scale + 1})").alias(name), F.max("_n").alias("n")))


def peer_comparison(silver: DataFrame) -> DataFrame:
    """Per provider and procedure: its median price, and how that compares with all providers billing it.

    Every provider counts once towards ``peer_median``, however many claims it has. ``price_rank`` is 1
    for the dearest; equal medians share a rank.
    """
    claims = silver.where(F.col("procedure_code").isNotNull()).select("provider_id", "procedure_code", "billed_amount")
    own = exact_median(claims, ["provider_id", "procedure_code"], "billed_amount", "median_billed")
    code, price = ["procedure_code"], ["procedure_code", "median_billed"]
    peers = exact_median(own, code, "median_billed", "peer_median").withColumnRenamed("n", "providers")
    dearer = Window.partitionBy(*code).orderBy(F.desc("median_billed")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (own.groupBy(*price).agg(F.count(F.lit(1)).alias("_same"))
             .withColumn("price_rank", F.coalesce(F.sum("_same").over(dearer), F.lit(0)) + 1).drop("_same"))
    peer = F.col("peer_median")
    return (own.join(ranks.join(peers, code), price)
            .select("provider_id", "procedure_code", F.col("n").alias("claims"), F.col("median_billed").cast("decimal(12,3)").alias("median_billed"),
                    "providers", peer.cast("decimal(13,4)").alias("peer_median"),
                    F.when(peer != 0, F.col("median_billed").cast("double") / peer.cast("double")).alias("price_ratio"), "price_rank"))


def double_billed_services(silver: DataFrame) -> DataFrame:
    """Services billed by more than one claim: the same patient, procedure and UTC day.

    Silver has one row per claim id, so redeliveries never count. Claims without a patient, a procedure or a time are left
    out. ``providers`` tells double billing by one provider from billing by several.
    """
    known = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    return (silver.where(known("patient_id") & known("procedure_code") & F.col("submitted_at").isNotNull())
            .groupBy("patient_id", "procedure_code", F.to_date("submitted_at").alias("claim_date"))
            .agg(F.count(F.lit(1)).alias("claims"), F.size(F.collect_set("provider_id")).cast("bigint").alias("providers"),
                 F.sum("billed_amount").cast(TOTAL).alias("total_billed"), F.array_sort(F.collect_list("claim_id")).alias("claim_ids"))
            .where("claims > 1"))
