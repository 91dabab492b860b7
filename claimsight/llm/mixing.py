"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source, documents are taken in key order until
the source's budget is spent, after as many whole passes over the source as the budget covers. The
running sums that find the cut are built in two steps, over ranges of the key and then inside the
one range where the budget ends, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small

# Key ranges per source. The range in which a budget ends holds 1/KEY_RANGES of the source.
KEY_RANGES = 1024


def word_count(text: Column) -> Column:
    """Words between white space (space, tab to carriage return); NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: list[int], total_share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    ``weights`` repeat over the sources in order of their names, NULL last. The targets share
    ``total_share`` of all words by weight; none exceeds ``most_epochs`` times its source, and what
    that leaves over is shared again by weight. With sources ordered by size per weight, the words
    each unit of weight gets is the largest share found by closing the smaller sources first.
    """
    everything = Window.orderBy(F.lit(0))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_epochs))
    before = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    closed = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    return (sizes.withColumn("_weight", weight.cast("double")).withColumn("_limit", limit)
            .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
            .withColumn("_total", F.sum("source_size").over(everything.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)) * F.lit(float(total_share)))
            .withColumn("_weights", F.sum("_weight").over(everything.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("_share", (F.col("_total") - closed("_limit")) / (F.col("_weights") - closed("_weight")))
            .withColumn("_share", F.max("_share").over(everything.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size",
                    F.least("_limit", F.col("_share") * F.col("_weight")).alias("target")))


def mix(docs: DataFrame, weights: list[int], total_share: float = 1.5, most_epochs: float = 2.0,
        key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0,
        output: str = "mix") -> DataFrame:
    """Add ``output``: size, source_size, target and taken, all in words.

    ``taken`` counts repeats: a document taken in two passes counts twice. The document at which a
    budget ends is taken in part, so each source's taken words equal its target but for rounding.
    Rows with equal keys at that point share what is left by size. The choice depends only on the
    keys, texts and ``seed``. NULL is a source of its own; NULL texts have size 0.
    """
    order = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    sized = docs.withColumn(output, F.struct(word_count(F.col(text)).alias("size"), order.alias("order")))
    rows = sized.select(F.col(source).alias("source"), F.col(output)["size"].alias("size"),
                        F.col(output)["order"].alias("order"),
                        F.pmod(F.col(output)["order"], F.lit(KEY_RANGES)).alias("range"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("size")).checkpoint()
    sources = targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")),
                      weights, total_share, most_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (sources.withColumn("passes", whole.cast("long"))
               .withColumn("rest", F.floor(F.col("target")).cast("long") - F.col("passes") * F.col("source_size"))
               .checkpoint())

    def last(parts: DataFrame, by: str, rest: str) -> DataFrame:
        """Per source, the part in which the budget ends, what is left for it, and its size."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(by)) - F.col("size")
        return (parts.withColumn("left", F.col(rest) - before)
                .where((F.col("left") > 0) & (F.col("left") <= F.col("size"))))

    limits = broadcast_if_small(sources.select(F.col("source").alias("_source"), "rest"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    end_range = (last(ranges.join(limits, same).drop("_source"), "range", "rest")
                 .select(F.col("source").alias("_source"), F.col("range").alias("end_range"), "left").checkpoint())
    inside = (rows.join(broadcast_if_small(end_range), same & (F.col("range") == F.col("end_range")))
              .groupBy("source", "order", F.col("left").alias("rest")).agg(F.sum("size").alias("size")))
    end_key = last(inside, "order", "rest").select(
        F.col("source").alias("_key_source"), F.col("order").alias("end_order"),
        F.col("left").alias("end_left"), F.col("size").alias("end_size"))
    plan = (sources.withColumnRenamed("source", "_source")
            .join(end_range.select(F.col("_source").alias("_range_source"), "end_range"),
                  F.col("_source").eqNullSafe(F.col("_range_source")), "left")
            .join(end_key, F.col("_source").eqNullSafe(F.col("_key_source")), "left")
            .select(F.struct(F.col("_source").alias("source"), "source_size", "target", "passes", "end_range",
                             "end_order", "end_left", "end_size").alias("_plan")).checkpoint())
    p, size, at = F.col("_plan"), F.col(output)["size"], F.col(output)["order"]
    place = F.pmod(at, F.lit(KEY_RANGES))
    first = (place < p["end_range"]) | ((place == p["end_range"]) & (at < p["end_order"]))
    part = (F.when(first, size)
            .when(at == p["end_order"], F.floor(p["end_left"] * size / p["end_size"]))
            .otherwise(F.lit(0)))
    taken = (p["passes"] * size + F.coalesce(part, F.lit(0))).cast("long")
    return (sized.join(broadcast_if_small(plan), F.col(source).eqNullSafe(p["source"]))
            .withColumn(output, F.struct(size.alias("size"), p["source_size"].alias("source_size"),
                                         p["target"].alias("target"), taken.alias("taken")))
            .drop("_plan"))
