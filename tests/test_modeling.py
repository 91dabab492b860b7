"""Synthetic claims, seeded fraud and the learned detector."""

from pyspark.sql import functions as F

from claimsight.operators import anomaly, generator
from claimsight.operators.silver import silver_claims
from claimsight.plans import modeling as M


def test_synthetic_claims_follow_the_rules(spark, small_dir):
    catalog = spark.read.parquet(f"{small_dir}/procedure_catalog.parquet")
    claims = generator.synthetic_claims(spark, catalog, n=5_000, providers=7, patients=50, seed=3)
    rows = claims.collect()
    assert len(rows) == 5_000 and len({r.claim_id for r in rows}) == 5_000
    assert len({r.provider_id for r in rows}) <= 7 and len({r.patient_id for r in rows}) <= 50
    assert all(v is not None for r in rows for v in r)
    prices = {r.procedure_code: (r.low_amount, r.high_amount) for r in catalog.collect()}
    for r in rows:
        low, high = prices[r.procedure_code]
        assert low <= r.billed_amount <= high
        assert abs(round(r.billed_amount * 100) - r.billed_amount * 100) < 1e-6
        assert "2026-07-01T" <= r.submitted_at < "2026-09-29T"


def test_synthetic_claims_repeat_whatever_the_partitioning(spark, small_dir):
    catalog = spark.read.parquet(f"{small_dir}/procedure_catalog.parquet")
    a = generator.synthetic_claims(spark, catalog, n=2_000, seed=9).repartition(3)
    b = generator.synthetic_claims(spark, catalog, n=2_000, seed=9).repartition(17)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_inject_anomalies_marks_changed_rows(spark, small_dir):
    got = M.inject_anomalies(spark, small_dir)
    base = M.synthetic_claims(spark, small_dir).select("claim_id", F.col("billed_amount").alias("orig"))
    joined = got.join(base, "claim_id")
    assert joined.where(F.col("is_inflated") != (F.col("billed_amount") != F.col("orig"))).count() == 0
    inflated = joined.where("is_inflated")
    assert inflated.select("provider_id").distinct().count() == 2
    ratio = inflated.select((F.col("billed_amount") / F.col("orig")).alias("r"))
    assert ratio.where((F.col("r") < 3.99) | (F.col("r") > 6.01)).count() == 0
    chosen = [r.provider_id for r in inflated.select("provider_id").distinct().collect()]
    share = inflated.count() / got.where(F.col("provider_id").isin(chosen)).count()
    assert 0.08 < share < 0.25


def test_detector_finds_injected_fraud(spark, small_dir):
    from claimsight.operators import silver
    catalog = spark.read.parquet(f"{small_dir}/procedure_catalog.parquet")
    claims = generator.inject_anomalies(
        generator.synthetic_claims(spark, catalog, n=20_000, providers=30, seed=5), seed=5)
    truth = {r.provider_id for r in claims.where("is_inflated").select("provider_id").distinct().collect()}
    scores = anomaly.provider_anomaly_scores(silver.silver_claims(claims.drop("is_inflated")))
    found = {r.provider_id for r in scores.where("is_anomaly").select("provider_id").distinct().collect()}
    assert len(truth) == 2 and found == truth


def test_detector_scores_and_benchmark(spark, odd_dir):
    scores = M.provider_anomaly_scores(spark, odd_dir)
    assert scores.where(F.col("high_price_claims") > F.col("claims_count")).count() == 0
    bench = {r.detector: r for r in M.detector_benchmark(spark, odd_dir).collect()}
    assert set(bench) == {"anomaly_score", "spike_rule"}
    labels = spark.read.parquet(f"{odd_dir}/fraud_labels.parquet").select("provider_id").distinct().count()
    for r in bench.values():
        assert r.true_positives + r.false_positives + r.false_negatives + r.true_negatives == labels


def test_claim_price_outliers_against_exact_medians(spark, odd_dir):
    from claimsight.operators import silver
    claims = silver.silver_claims(spark.read.parquet(f"{odd_dir}/claim_events.parquet"))
    got = {r.claim_id: r for r in anomaly.claim_price_outliers(claims).collect()}
    rows = claims.where(F.col("billed_amount").isNotNull() & F.col("procedure_code").isNotNull()) \
        .select("claim_id", "procedure_code", F.col("billed_amount").cast("double").alias("a")).collect()
    by_code = {}
    for r in rows:
        by_code.setdefault(r.procedure_code, []).append(r.a)
    for r in rows:
        values = sorted(by_code[r.procedure_code])
        # The learned median is an element whose rank lies near n/2 (within the sketch's error).
        slack = len(values) // 100 + 2
        lows = values[max(0, len(values) // 2 - slack)]
        highs = values[min(len(values) - 1, len(values) // 2 + slack)]
        if r.a > anomaly.PRICE_FACTOR * highs:
            assert r.claim_id in got
        elif r.a <= anomaly.PRICE_FACTOR * lows:
            assert r.claim_id not in got
    assert all(row.price_ratio > anomaly.PRICE_FACTOR for row in got.values())


def test_procedure_drift_medians_have_allowed_ranks(spark, odd_dir):
    from claimsight.operators import silver
    claims = silver.silver_claims(spark.read.parquet(f"{odd_dir}/claim_events.parquet"))
    catalog = spark.read.parquet(f"{odd_dir}/procedure_catalog.parquet")
    got = anomaly.procedure_drift(claims, catalog).collect()
    prices = {r.procedure_code: (r.low_amount, r.high_amount) for r in catalog.collect()}
    rows = (claims.where(F.col("billed_amount").isNotNull() & F.col("submitted_at").isNotNull())
            .select("procedure_code", F.date_trunc("week", "submitted_at").cast("date").alias("w"),
                    F.col("billed_amount").cast("double").alias("a")).collect())
    groups = {}
    for r in rows:
        if r.procedure_code in prices:
            groups.setdefault((r.procedure_code, r.w), []).append(r.a)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.procedure_code, r.week_start)])
        n = len(values)
        assert r.claims == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_price]
        assert any(abs(k - 0.5 * n) <= 0.01 * n + 1 for k in ranks)
        low, high = prices[r.procedure_code]
        assert r.is_drifting == (r.median_price < low or r.median_price > high)


def test_rare_procedures_are_judged_too(spark):
    # Made-up claims: one of a procedure's few claims bills a hundred times the others.
    rows = [(f"c{i}", "p", "m", "00001", "d", 100.0 if i else 10_000.0, "2026-07-02") for i in range(19)]
    claims = spark.createDataFrame(rows, "claim_id string, provider_id string, patient_id string, procedure_code string, "
                                         "procedure_desc string, billed_amount double, submitted_at string")
    assert [r.claim_id for r in anomaly.claim_price_outliers(claims).collect()] == ["c0"]


def test_procedures_whose_median_price_rounds_to_zero(spark):
    # Made-up claims: amounts of 0.004 are valid, but are stored as 0.00.
    rows = [(f"{code}-{i}", "p", "m", code, "d", amount, "2026-07-02")
            for code, amounts in (("00001", [0.004]), ("00002", [0.004, 0.004, 5.0])) for i, amount in enumerate(amounts)]
    claims = spark.createDataFrame(rows, "claim_id string, provider_id string, patient_id string, procedure_code string, "
                                         "procedure_desc string, billed_amount double, submitted_at string")
    claims = claims.transform(silver_claims)
    assert [(r.claim_id, r.median_price, r.price_ratio) for r in anomaly.claim_price_outliers(claims).collect()] == [("00002-2", 0.0, None)]
