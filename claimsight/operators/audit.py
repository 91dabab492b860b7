"""Duplicate and reconciliation audits over raw (Bronze) claim rows.

Keys are compared exactly, and all NULL keys form one group. Every count is an aggregation with a
map-side partial step, so a key that holds a large share of the rows (the NULL group, say) is
combined before the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.operators.silver import LATEST_ORDER


def duplicate_keys(df: DataFrame, key: str = "claim_id",
                   count_name: str = "occurrence_count") -> DataFrame:
    """Keys seen in more than one row, with how many rows hold each; NULL keys form one group."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_key_count(df: DataFrame, key: str = "claim_id") -> DataFrame:
    """The number of duplicated keys (not of surplus rows), as one row."""
    return duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("duplicated_keys"))


def top_duplicates(df: DataFrame, key: str = "claim_id", k: int = 10) -> DataFrame:
    """The ``k`` most repeated keys, ties broken by key ascending with NULL first."""
    return (duplicate_keys(df, key)
            .orderBy(F.col("occurrence_count").desc(), F.col(key).asc_nulls_first())
            .limit(k))


def partition_row_counts(bronze: DataFrame, partition: str = "submitted_date",
                         key: str = "claim_id") -> DataFrame:
    """Rows and distinct non-NULL keys per Bronze partition value (NULL is a partition too)."""
    return (bronze.groupBy(partition)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_claim_ids")))


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """One row: Bronze rows, distinct claim ids, duplicated ids and the Silver row count.

    All four come from a single grouping by claim id: each group's row count gives the first three,
    and whether the group's latest row passes Silver's validity test gives the fourth. One shuffle,
    no joins between the counts.
    """
    latest = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER])).alias("_latest")
    groups = bronze.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_n"), latest)
    survives = (F.col("claim_id").isNotNull() & F.col("_latest.provider_id").isNotNull()
                & (F.col("_latest.billed_amount") > 0))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("bronze_rows"),
        F.count("claim_id").alias("distinct_claim_ids"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
        F.count_if(survives).alias("silver_rows"))
