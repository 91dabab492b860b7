"""Silver, Gold and serving models against their reference SQL on the real tables."""

import pytest

from claimsight.plans import lakehouse
from claimsight.plans import reference_sql as R
from oracle import assert_same_rows

MODELS = [
    ("dedup_latest", lakehouse.dedup_latest, R.DEDUP_LATEST_SQL),
    ("silver_claims", lakehouse.silver_claims, R.SILVER_CLAIMS_SQL),
    ("daily_billing", lakehouse.daily_billing, R.DAILY_BILLING_SQL),
    ("provider_daily_billing", lakehouse.provider_daily_billing, R.PROVIDER_DAILY_BILLING_SQL),
    ("dim_providers", lakehouse.dim_providers, R.DIM_PROVIDERS_SQL),
    ("serving_billing", lakehouse.serving_billing, R.SERVING_BILLING_SQL),
    ("fraud_signals", lakehouse.fraud_signals, R.FRAUD_SIGNALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MODELS, ids=[m[0] for m in MODELS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_model_matches_reference(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, tables), sql, tables) > 0


def test_gold_totals_equal_silver(spark, odd_dir):
    from pyspark.sql import functions as F

    from claimsight.operators import gold, silver
    claims = silver.silver_claims(spark.read.parquet(f"{odd_dir}/claim_events.parquet"))
    want = claims.agg(F.count(F.lit(1)).alias("n"), F.sum("billed_amount").alias("total")).first()
    fact = gold.provider_daily_billing(claims).agg(F.sum("claims_count").alias("n"),
                                                   F.sum("total_billed").alias("total")).first()
    dim = gold.dim_providers(claims).agg(F.sum("total_claims").alias("n"),
                                         F.sum("total_billed").alias("total")).first()
    assert (fact.n, fact.total) == (want.n, want.total) == (dim.n, dim.total)


def test_silver_unchanged_by_redelivery_and_order(spark, odd_dir):
    from collections import Counter

    from claimsight.operators import silver
    raw = spark.read.parquet(f"{odd_dir}/claim_events.parquet")
    once = Counter(map(tuple, silver.silver_claims(raw).collect()))
    again = silver.silver_claims(raw.unionByName(raw.orderBy("submitted_at")).repartition(7))
    assert Counter(map(tuple, again.collect())) == once
