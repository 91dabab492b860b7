"""Versioning and table-layout jobs over a folder of source tables.

Claims are versioned as a base load plus numbered correction rows (see
``claimsight.operators.corrections``); layout jobs rewrite the Bronze table into new locations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight.operators import audit, corrections, gold, layout, silver
from claimsight.operators.corrections import VersionedClaims
from claimsight.plans.ingest import bronze_from_events
from claimsight.plans.lakehouse import claim_events
from claimsight.session import new_workdir
from claimsight.sources.tables import read_bronze, read_table, source_table

AS_OF_VERSION = 12
LATEST_VERSION = 24
LOAD_TIME = datetime(2026, 9, 30)
CORRECTED_AMOUNT = 275.0
SCAN_START, SCAN_END = "2026-08-01", "2026-08-07"
ROWS_PER_FILE = 1_000_000


def claim_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "claim_corrections")


# --- versions -----------------------------------------------------------------------------------

def claims_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims table as of version 12 of the corrections."""
    return corrections.as_of(claim_events(spark, tables_dir), claim_corrections(spark, tables_dir),
                             AS_OF_VERSION)


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history: the load, then one UPDATE per correction version."""
    return corrections.change_history(claim_corrections(spark, tables_dir), LOAD_TIME, spark)


def version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old (version 0) and new (version 24) amount of every claim whose amount changed."""
    return corrections.changed_amounts(claim_events(spark, tables_dir), claim_corrections(spark, tables_dir),
                                       0, LATEST_VERSION)


def daily_billing_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact and spike flags as they stood at version 12."""
    return gold.provider_daily_billing(silver.silver_claims(claims_as_of(spark, tables_dir)))


def spike_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Provider-days whose spike flag differs between two facts (a missing side is NULL)."""
    b = before.select("provider_id", "claim_date", F.col("is_billing_spike").alias("spike_before"))
    a = after.select(F.col("provider_id").alias("_p"), F.col("claim_date").alias("_d"),
                     F.col("is_billing_spike").alias("spike_after"))
    cond = (b["provider_id"].eqNullSafe(a["_p"])) & (b["claim_date"].eqNullSafe(a["_d"]))
    both = b.join(a, cond, "full")
    return (both.where(~F.col("spike_before").eqNullSafe(F.col("spike_after")))
            .select(F.coalesce("provider_id", "_p").alias("provider_id"),
                    F.coalesce("claim_date", "_d").alias("claim_date"),
                    "spike_before", "spike_after"))


def spike_changes_after_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-days whose spike flag changes once all corrections are applied."""
    base = claim_events(spark, tables_dir)
    fixes = claim_corrections(spark, tables_dir)
    fact = lambda v: gold.provider_daily_billing(silver.silver_claims(corrections.as_of(base, fixes, v)))
    return spike_changes(fact(0), fact(LATEST_VERSION))


def claim_correction_on(spark: SparkSession, claims: DataFrame) -> tuple[VersionedClaims, str]:
    """Load ``claims`` as version 0 and set the least claim id's amount to 275.00 as version 1."""
    table = VersionedClaims(spark, f"{new_workdir(spark, 'versioned')}/claims")
    table.load(claims, load_time=LOAD_TIME)
    target = layout.least_key(table.base(), "claim_id")
    table.update(F.col("claim_id") == F.lit(target), CORRECTED_AMOUNT)
    return table, target


def claim_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims table at version 1, after correcting one claim to 275.00."""
    table, _ = claim_correction_on(spark, claim_events(spark, tables_dir))
    return table.as_of(1)


WALKTHROUGH_SCHEMA = T.StructType([
    T.StructField("row_count", T.LongType()),
    T.StructField("updated_claim_id", T.StringType()),
    T.StructField("old_billed_amount", T.DoubleType()),
    T.StructField("new_billed_amount", T.DoubleType()),
    T.StructField("operations", T.ArrayType(T.StringType())),
])


def correction_walkthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load as version 0, correct one claim as version 1, read version 0 back and summarize."""
    table, target = claim_correction_on(spark, claim_events(spark, tables_dir))
    v0 = table.as_of(0)
    rows = v0.count()
    pick = lambda df: silver.dedup_latest(layout.lookup(df, "claim_id", target)).first()
    old = pick(v0)["billed_amount"]
    new = pick(table.as_of(1))["billed_amount"]
    ops = [r["operation"] for r in table.history().collect()]
    return spark.createDataFrame([(rows, target, old, new, ops)], WALKTHROUGH_SCHEMA)


# --- layout -------------------------------------------------------------------------------------

def table_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and bytes per date partition of the Bronze table."""
    return layout.table_detail(read_bronze(spark, bronze_from_events(spark, tables_dir)))


def compact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Bronze table compacted into a new location (at most 1,000,000 rows per file)."""
    source = read_bronze(spark, bronze_from_events(spark, tables_dir))
    target = f"{new_workdir(spark, 'compacted')}/claims_submitted"
    layout.compact(source, target, rows_per_file=ROWS_PER_FILE, lookup="claim_id")
    return read_bronze(spark, target)


def cluster_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Bronze table rewritten with each file holding a contiguous provider range."""
    source = read_bronze(spark, bronze_from_events(spark, tables_dir))
    work = new_workdir(spark, "clustered")
    target = f"{work}/claims_submitted"
    layout.cluster_by(source, target, column="provider_id")
    clustered = read_bronze(spark, target)
    layout.record_file_ranges(clustered, f"{work}/file_ranges")
    return clustered


def pruning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date partitions read by the 2026-08-01..07 filter against the total."""
    bronze = read_bronze(spark, bronze_from_events(spark, tables_dir))
    return layout.pruning_report(bronze, "submitted_date", SCAN_START, SCAN_END)


def date_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows dated 2026-08-01 to 2026-08-07, reading only those partitions."""
    bronze = read_bronze(spark, bronze_from_events(spark, tables_dir))
    return layout.scan_date_range(bronze, SCAN_START, SCAN_END)


def claim_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Bronze row of the smallest claim id, fetched with a filter pushed to the scan."""
    bronze = read_bronze(spark, bronze_from_events(spark, tables_dir))
    return layout.lookup(bronze, "claim_id", layout.least_key(bronze, "claim_id"))


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The recorded per-file provider ranges of a clustered table."""
    return read_table(spark, path)


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct claim ids per Bronze date partition (NULL included)."""
    return audit.partition_row_counts(read_bronze(spark, bronze_from_events(spark, tables_dir)))
