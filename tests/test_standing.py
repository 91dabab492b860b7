"""The daily run over standing tables: two days, repeats, failed checks and runs that broke off."""

import pytest
from pyspark.sql import functions as F

from claimsight.operators import gold, serving, silver
from claimsight.operators import standing as S
from claimsight.schemas import RAW_CLAIM_SCHEMA
from claimsight.session import new_workdir
from claimsight.sources import messages
from test_pipeline import as_counter


def tables_for(spark, label):
    location = new_workdir(spark, label)
    return S.StandingTables(spark, f"{label}_{location[-12:]}", location)


@pytest.fixture(scope="module")
def days(spark, odd_dir):
    events = spark.read.parquet(f"{odd_dir}/claim_events.parquet")
    return events, messages.decode_messages(spark.read.parquet(f"{odd_dir}/claim_messages.parquet"))


def built_at_once(raw):
    claims = silver.silver_claims(raw).where("submitted_at is not null")
    return serving.fraud_signals(serving.serving_billing(gold.provider_daily_billing(claims)))


def test_two_days_equal_a_build_of_both(spark, days):
    tables = tables_for(spark, "two_days")
    assert {r.status for r in tables.refresh(days[0]).collect()} == {"pass"}
    first = tables.read(S.MART)
    known = {(r.provider_id, r.claim_date): r.is_billing_spike for r in first.collect()}
    assert all(r.was_billing_spike is None for r in first.collect())
    assert tables.refresh(days[1]).count() == 11
    both = days[0].unionByName(days[1])
    mart = tables.read(S.MART).collect()
    assert as_counter(tables.read(S.MART).drop("was_billing_spike").collect()) == as_counter(built_at_once(both).collect())
    assert all(r.was_billing_spike == known.get((r.provider_id, r.claim_date)) for r in mart)
    assert tables.read(S.BRONZE).count() == both.count()
    assert all(".zstd." in f for t in (S.BRONZE, S.LATEST, S.CLAIMS) for f in tables.read(t).inputFiles())
    untimed = silver.silver_claims(both).where("submitted_at is null")
    assert as_counter(tables.read(S.QUARANTINE).collect()) == as_counter(untimed.collect()) and untimed.count() > 0
    # Whoever began to read before the second run still has the first day's mart.
    assert len(first.collect()) == len(known)
    tables.refresh(days[1])
    assert as_counter(tables.read(S.MART).drop("was_billing_spike").collect()) == as_counter(built_at_once(both).collect())


# Made-up claims of one provider.
CLAIMS = [("c1", "m1", "p1", "99213", "Visit", 10.0, "2026-07-01T08:00:00"), ("c2", "m1", "p1", "99213", "Visit", 12.0, "2026-07-02T08:00:00")]


def test_failed_check_keeps_yesterdays_mart(spark, monkeypatch):
    tables = tables_for(spark, "failed")
    tables.refresh(spark.createDataFrame(CLAIMS[:1], RAW_CLAIM_SCHEMA))
    before = tables.read(S.MART).collect(), tables.read(S.SERVED).collect()
    with monkeypatch.context() as patched:
        patched.setattr(S.gold, "provider_daily_billing", lambda claims, build=gold.provider_daily_billing: build(claims)
                        .withColumn("claim_date", F.lit(None).cast("timestamp")))
        report = tables.refresh(spark.createDataFrame(CLAIMS[1:], RAW_CLAIM_SCHEMA)).collect()
    assert [r.check_name for r in report if r.status == "fail"] == ["not_null"] and len(report) == 7
    assert (tables.read(S.MART).collect(), tables.read(S.SERVED).collect()) == before
    tables.refresh(spark.createDataFrame([], RAW_CLAIM_SCHEMA))
    assert tables.read(S.MART).count() == 2


def test_first_day_without_claims(spark):
    tables = tables_for(spark, "nothing")
    report = tables.refresh(spark.createDataFrame([], RAW_CLAIM_SCHEMA)).collect()
    assert len(report) == 11 and {r.status for r in report} == {"pass"} and tables.read(S.MART).count() == 0


def test_counts_during_a_write_equal_the_checks(spark):
    # Made-up rows: two without a provider, one below zero.
    rows = spark.createDataFrame([(None, 1.0), (None, None), ("p1", -1.0), ("p2", 0.0)], "provider_id string, total_billed double")
    rules = S.WriteCounts(S.dimension_rules())
    folder = f"{new_workdir(spark, 'counted')}/rows"
    rules.watch(rows).write.parquet(folder)
    counted = S.quality.run_checks(spark, [], [rules]).collect()
    assert counted == S.quality.run_checks(spark, [r.check(spark.read.parquet(folder)) for r in S.dimension_rules()]).collect()
    assert [r.failures for r in counted] == [2, 1]


def test_run_that_broke_off_is_made_up_for(spark, monkeypatch):
    tables = tables_for(spark, "broken")
    tables.refresh(spark.createDataFrame(CLAIMS[:1], RAW_CLAIM_SCHEMA))
    with monkeypatch.context() as patched:
        patched.setattr(tables, "_latest", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.refresh(spark.createDataFrame(CLAIMS[1:], RAW_CLAIM_SCHEMA))
    tables.refresh(spark.createDataFrame([], RAW_CLAIM_SCHEMA))
    assert {r.claims_count for r in tables.read(S.MART).collect()} == {1} and tables.read(S.MART).count() == 2
