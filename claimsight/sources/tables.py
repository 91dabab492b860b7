"""Reading and writing tables: by path (any file format) or by catalog name.

A target containing a '/' or a URI scheme is a storage path; anything else is a catalog table name
such as ``gold.fct_provider_daily_billing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.parsing import submitted_date
from claimsight.session import ensure_utc
from claimsight.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, CLAIM_FIELDS


def is_path(target: str) -> bool:
    return "/" in target or ":" in target


def source_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the source tables stored as ``<root>/<name>.parquet``.

    Claim times are UTC, so the session's time zone is pinned to UTC before any plan uses them.
    """
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table by storage path or catalog name."""
    if is_path(target):
        return spark.read.format(fmt).load(target)
    return spark.table(target)


def _writer(df: DataFrame, mode: str, fmt: str, partition_by: list[str] | None, options: dict | None):
    w = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_table(df: DataFrame, target: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict | None = None) -> None:
    """Write ``df`` to a path or a catalog table (by default only where nothing exists yet)."""
    w = _writer(df, mode, fmt, partition_by, options)
    if is_path(target):
        w.save(target)
    else:
        w.saveAsTable(target)


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace the target's whole contents with ``df``, unpartitioned.

    The write goes through Spark's overwrite commit, so the target must not be one of ``df``'s own
    inputs; write corrections and rewrites to a new location instead.
    """
    write_table(df, target, mode="overwrite", fmt=fmt)


def with_submitted_date(raw: DataFrame) -> DataFrame:
    """Add the Bronze partition column: the date written at the start of valid submitted_at text."""
    return raw.withColumn("submitted_date", submitted_date("submitted_at"))


def append_bronze(raw: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> int:
    """Append raw claim rows to Bronze, partitioned by submitted_date; return rows appended.

    Nothing is deduplicated, trimmed or validated, so a second run appends every row again. The row
    count is observed during the write itself instead of by a second pass over the input. A
    rebalance on the date before the write gives each date few files, while adaptive execution
    still splits a date that holds a large share of the rows over several tasks.
    """
    obs = Observation("bronze_append")
    rows = (raw.select(*CLAIM_FIELDS).transform(with_submitted_date)
            .hint("rebalance", "submitted_date")
            .observe(obs, F.count(F.lit(1)).alias("rows")))
    write_table(rows, target, mode="append", fmt=fmt, partition_by=["submitted_date"], options=options)
    return int(obs.get["rows"])


def read_bronze(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The Bronze table with its columns in the canonical order.

    Paths are read with the declared schema, so the partition column is a date even when the only
    partition present is the NULL one.
    """
    if is_path(target):
        return spark.read.format(fmt).schema(BRONZE_SCHEMA).load(target).select(*BRONZE_COLUMNS)
    return spark.table(target).select(*BRONZE_COLUMNS)
