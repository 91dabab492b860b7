"""Versioned claims, table layout and Bronze jobs against reference SQL and layout properties."""

import math

import pytest
from pyspark.sql import functions as F
from claimsight.plans import history as H
from claimsight.plans import ingest as I
from claimsight.plans import reference_sql as R
from oracle import assert_same_rows, duckdb_rows

JOBS = [
    ("bronze_append", I.bronze_append, R.BRONZE_APPEND_SQL),
    ("partition_row_counts", H.partition_row_counts, R.PARTITION_ROW_COUNTS_SQL),
    ("pruning_report", H.pruning_report, R.PRUNING_REPORT_SQL),
    ("date_range_scan", H.date_range_scan, R.DATE_RANGE_SCAN_SQL),
    ("claim_lookup", H.claim_lookup, R.CLAIM_LOOKUP_SQL),
    ("claims_as_of", H.claims_as_of, R.CLAIMS_AS_OF_SQL),
    ("change_history", H.change_history, R.CHANGE_HISTORY_SQL),
    ("version_diff", H.version_diff, R.VERSION_DIFF_SQL),
    ("daily_billing_as_of", H.daily_billing_as_of, R.DAILY_BILLING_AS_OF_SQL),
    ("spike_changes_after_corrections", H.spike_changes_after_corrections,
     R.SPIKE_CHANGES_AFTER_CORRECTIONS_SQL),
    ("claim_correction", H.claim_correction, R.CLAIM_CORRECTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_history_is_in_version_order(spark, odd_dir):
    versions = [r.version for r in H.change_history(spark, odd_dir).collect()]
    assert versions == sorted(versions) and versions[0] == 0


def test_as_of_zero_and_latest(spark, odd_dir):
    from claimsight.operators import corrections
    base = spark.read.parquet(f"{odd_dir}/claim_events.parquet")
    fixes = spark.read.parquet(f"{odd_dir}/claim_corrections.parquet")
    assert corrections.as_of(base, fixes, 0).exceptAll(base).count() == 0
    latest = corrections.as_of(base, fixes, 24)
    assert corrections.as_of(base, fixes, 1000).exceptAll(latest).count() == 0
    assert latest.count() == base.count()


def test_correction_walkthrough(spark, odd_dir):
    row = H.correction_walkthrough(spark, odd_dir).collect()[0]
    _, want = duckdb_rows("SELECT count(*), min(claim_id) FROM claim_events", odd_dir)
    assert row.row_count == want[0][0] and row.updated_claim_id == want[0][1]
    assert row.new_billed_amount == 275.0
    assert row.operations == ["WRITE", "UPDATE"]
    _, old = duckdb_rows(R._LATEST.join(["WITH ", "\nSELECT billed_amount FROM latest WHERE claim_id = "
                                         "(SELECT min(claim_id) FROM claim_events)"]), odd_dir)
    assert row.old_billed_amount == old[0][0]


def test_version_zero_is_unchanged_after_update(spark, odd_dir):
    table, target = H.claim_correction_on(spark, spark.read.parquet(f"{odd_dir}/claim_events.parquet"))
    base = spark.read.parquet(f"{odd_dir}/claim_events.parquet")
    assert table.as_of(0).exceptAll(base).count() == 0 and base.exceptAll(table.as_of(0)).count() == 0
    assert [r.operation for r in table.history().collect()] == ["WRITE", "UPDATE"]


def test_table_detail_rows_match_partitions(spark, odd_dir):
    got = {r.submitted_date: (r.files, r.rows, r.bytes) for r in H.table_detail(spark, odd_dir).collect()}
    _, want = duckdb_rows(R.TABLE_DETAIL_ROWS_SQL, odd_dir)
    assert {d: n for d, n in want} == {d: v[1] for d, v in got.items()}
    assert all(files >= 1 and size > 0 for files, _, size in got.values())


def _rows_scanned(df):
    """Rows that the scan hands on: those of the row groups that it can't skip."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_reopened_table_remembers_its_load(spark, odd_dir):
    table, _ = H.claim_correction_on(spark, spark.read.parquet(f"{odd_dir}/claim_events.parquet"))
    again = H.VersionedClaims(spark, table.root).history()
    assert again.select(F.date_format("timestamp", "yyyy-MM-dd")).first()[0] == f"{H.LOAD_TIME:%Y-%m-%d}"


def test_scans_prune_and_push_down(spark, odd_dir):
    plan = H.date_range_scan(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(submitted_date" in plan
    plan = H.claim_lookup(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(claim_id), EqualTo(claim_id," in plan
