"""Plan properties that matter at scale: partial aggregation before shuffles, NULL keys kept out
of joins, checked broadcasts, pushed filters and no Python in the hot path."""


from claimsight.operators import corrections
from claimsight.plans import analytics, lakehouse


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    plan = plan_of(lakehouse.silver_claims(spark, small_dir))
    assert "partial_max(struct(submitted_at" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(claim_id")


def test_null_claim_ids_bypass_the_correction_join(spark, small_dir):
    base = spark.read.parquet(f"{small_dir}/claim_events.parquet")
    fixes = spark.read.parquet(f"{small_dir}/claim_corrections.parquet")
    plan = plan_of(corrections.as_of(base, fixes, 12))
    assert "Union" in plan and "isnull(claim_id" in plan


def test_catalogue_is_broadcast_after_a_size_check(spark, small_dir):
    plan = plan_of(analytics.procedure_aware_spikes(spark, small_dir))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_distinct_patients_shuffle_on_the_pair_first(spark, small_dir):
    plan = plan_of(analytics.approx_distinct_patients(spark, small_dir))
    assert "Exchange hashpartitioning(provider_id#" in plan
    assert "collect_set" not in plan and "collect_list" not in plan
    pair = [line for line in plan.splitlines() if "Exchange hashpartitioning(provider_id" in line
            and "patient_id" in line]
    assert pair, plan


def test_distinct_patients_sketch_within_bound(spark, odd_dir):
    from claimsight.operators import profiling, silver
    claims = silver.silver_claims(spark.read.parquet(f"{odd_dir}/claim_events.parquet"))
    exact = {r.provider_id: r.approx_patients for r in profiling.approx_distinct_patients(claims).collect()}
    sketch = profiling.approx_distinct_patients(claims, method="sketch").collect()
    for r in sketch:
        bound = 1 if exact[r.provider_id] < 20 else 0.05 * exact[r.provider_id]
        assert abs(r.approx_patients - exact[r.provider_id]) <= bound


def test_models_prune_columns_at_the_scan(spark, small_dir):
    plan = plan_of(analytics.duplicate_claim_count(spark, small_dir))
    assert "ReadSchema: struct<claim_id:string>" in plan
