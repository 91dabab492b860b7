"""Edge cases of the Silver model and the spike rule on small rows built here (made up for the
test, including odd rows: NULLs, padded ids, invalid amounts and times)."""

from datetime import datetime
from decimal import Decimal


from claimsight.operators import gold, serving, silver
from claimsight.schemas import RAW_CLAIM_SCHEMA

T0 = "2024-01-01T00:00:00"


def raw(spark, rows):
    full = [(r + (None,) * 7)[:7] for r in rows]
    return spark.createDataFrame(full, RAW_CLAIM_SCHEMA)


def claim(cid, provider="p1", amount=10.0, at=T0, patient="m1", code="99213", desc="Visit"):
    return (cid, patient, provider, code, desc, amount, at)


def silver_of(spark, rows):
    return {r.claim_id: r for r in silver.silver_claims(raw(spark, rows)).collect()}


def test_silver_edge_cases(spark):
    rows = [
        claim("c1"), claim("c1"),
        claim("c2", amount=100.0, at="2024-01-01T00:00:00"), claim("c2", amount=120.0, at="2024-01-02T00:00:00"),
        claim("c3", amount=50.0, at="2024-01-01T00:00:00"), claim("c3", amount=-5.0, at="2024-01-02T00:00:00"),
        claim("c4", provider=None), claim(None), claim("c5", amount=0.0),
        claim("c6", provider=" p1 "), claim("c7", provider="  "), claim("c8", amount=0.004),
        claim("c9"), claim(" c9"),
        claim("c10", amount=1.0, at="2024-01-02 23:00:00"), claim("c10", amount=2.0, at="2024-01-02T01:00:00"),
        claim("c11", amount=float("nan")), claim("c12", amount=1e8),
        claim("c13", at=None), claim("c14", at="junk"),
        claim("c15", provider="\tp1"), claim("c16", at="2024-01-02T23:30:00-05:00"),
    ]
    got = silver_of(spark, rows)
    assert set(got) == {"c1", "c2", "c6", "c7", "c8", "c9", " c9", "c10", "c11", "c12", "c13", "c14",
                        "c15", "c16"}
    assert got["c2"].billed_amount == Decimal("120.00")
    assert got["c6"].provider_id == "p1" and got["c7"].provider_id == ""
    assert got["c15"].provider_id == "\tp1"
    assert got["c8"].billed_amount == Decimal("0.00")
    assert got["c10"].billed_amount == Decimal("2.00")
    assert got["c11"].billed_amount is None and got["c12"].billed_amount is None
    assert got["c13"].submitted_at is None and got["c14"].submitted_at is None
    assert got["c16"].submitted_at == datetime(2024, 1, 3, 4, 30)


def test_dedup_ignores_copies_and_order(spark):
    rows = [claim("a", amount=1.0), claim("a", amount=3.0), claim("b"), claim(None, amount=5.0),
            claim(None, amount=7.0)]
    once = silver.dedup_latest(raw(spark, rows)).collect()
    twice = silver.dedup_latest(raw(spark, list(reversed(rows)) + rows)).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)
    by_id = {r.claim_id: r.billed_amount for r in once}
    assert by_id == {"a": 3.0, "b": 10.0, None: 7.0}


def fact_of(spark, days):
    """days: list of (provider, day number, [amounts])."""
    rows = []
    n = 0
    for provider, day, amounts in days:
        for a in amounts:
            n += 1
            rows.append(claim(f"x{n}", provider=provider, amount=float(a),
                              at=f"2024-{1 + (day - 1) // 28:02d}-{1 + (day - 1) % 28:02d}T10:00:00"))
    fact = gold.provider_daily_billing(silver.silver_claims(raw(spark, rows)))
    mart = serving.fraud_signals(serving.serving_billing(fact))
    return {(r.provider_id, r.claim_date.day + 28 * (r.claim_date.month - 1)): r for r in mart.collect()}


def test_spike_rule_examples(spark):
    got = fact_of(spark, [
        ("A", 1, [100]), ("A", 2, [300]), ("A", 3, [600.01]),
        ("B", 1, [10]), ("B", 25, [40]),
        ("C", 1, [1000]), *[("C", d, [10]) for d in range(2, 9)], ("C", 9, [31]),
        ("D", 1, [0.001]), ("D", 2, [50]),
        ("E", 1, [10, 10, 10]), ("E", 2, [50]), ("E", 3, [75]),
    ])
    a1, a2, a3 = got[("A", 1)], got[("A", 2)], got[("A", 3)]
    assert a1.rolling_7day_avg_billed is None and a1.is_billing_spike is False and a1.spike_ratio is None
    assert a2.is_billing_spike is False and a2.spike_ratio == Decimal("3.00")
    assert a3.rolling_7day_avg_billed == Decimal("200") and a3.is_billing_spike is True
    assert a3.spike_ratio == Decimal("3.00")
    assert got[("B", 25)].is_billing_spike is True and got[("B", 25)].spike_ratio == Decimal("4.00")
    c8 = got[("C", 8)]
    assert c8.rolling_7day_avg_billed == Decimal("151.4285714286") and c8.is_billing_spike is False
    assert c8.spike_ratio == Decimal("0.07")
    c9 = got[("C", 9)]
    assert c9.rolling_7day_avg_billed == Decimal("10") and c9.is_billing_spike is True
    d2 = got[("D", 2)]
    assert d2.rolling_7day_avg_billed == Decimal("0") and d2.is_billing_spike is False
    assert d2.spike_ratio is None
    e3 = got[("E", 3)]
    assert e3.rolling_7day_avg_billed == Decimal("30") and e3.is_billing_spike is False
    assert e3.spike_ratio == Decimal("2.50")


def test_flagship_plan_has_three_shuffles_and_no_python(spark, small_dir):
    from claimsight.plans import lakehouse
    plan = lakehouse.fact_from(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<claim_id:string" in plan
