"""Price comparisons, double billing, the risk model and rule tuning against plain Python."""

from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from claimsight.operators import gold, investigation, pricing, silver
from claimsight.plans import analytics


@pytest.fixture(scope="module")
def claims(spark, odd_dir):
    return silver.silver_claims(spark.read.parquet(f"{odd_dir}/claim_events.parquet")).collect()


def test_medians_of_repeated_and_single_values(spark):
    rows = [("a", Decimal(v)) for v in ("1.00", "1.00", "2.01", "9.00")] + [("b", Decimal("5.55")), ("c", None), (None, Decimal("3"))]
    table = spark.createDataFrame(rows, "k string, v decimal(10,2)").repartition(3)
    got = {r.k: (r.median, r.n) for r in pricing.exact_median(table, ["k"], "v").collect()}
    assert got == {"a": (Decimal("1.505"), 4), "b": (Decimal("5.550"), 1), None: (Decimal("3.000"), 1)}


def test_peer_comparison(spark, odd_dir, claims):
    prices, peers = defaultdict(list), defaultdict(dict)
    for c in claims:
        if c.billed_amount is not None and c.procedure_code is not None:
            prices[c.provider_id, c.procedure_code].append(c.billed_amount)
    for (provider, code), amounts in prices.items():
        peers[code][provider] = median(amounts)
    got = {(r.provider_id, r.procedure_code): tuple(r)[2:] for r in analytics.provider_peer_comparison(spark, odd_dir).collect()}
    assert set(got) == set(prices)
    for (provider, code), row in got.items():
        own, others = peers[code][provider], peers[code].values()
        assert row[:4] == (len(prices[provider, code]), own, len(others), median(others))
        assert row[4] == pytest.approx(float(own) / float(median(others)))
        assert row[5] == 1 + sum(other > own for other in others)


def test_double_billed_services(spark, odd_dir, claims):
    services = defaultdict(list)
    for c in claims:
        if c.submitted_at and c.patient_id and c.procedure_code:
            services[c.patient_id, c.procedure_code, c.submitted_at.date()].append(c)
    want = {k: (len(v), len({c.provider_id for c in v}), sum(c.billed_amount or 0 for c in v), sorted(c.claim_id for c in v))
            for k, v in services.items() if len(v) > 1}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.double_billed_services(spark, odd_dir).collect()}
    assert got == want and want


def test_rule_settings(spark, odd_dir, small_dir):
    """Each setting flags what the daily fact under it flags; the usual setting scores as the report of it."""
    claims = silver.silver_claims(spark.read.parquet(f"{odd_dir}/claim_events.parquet")).cache()
    labels = spark.read.parquet(f"{odd_dir}/fraud_labels.parquet")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.spike_rule_tuning(spark, odd_dir).collect()}
    outcome = {r.provider_id: r.is_fraud for r in labels.collect()}
    assert len(rows) == 36
    for window, factor, days in ((14, 2, 2), (28, 5, 1), (7, 3, 3)):
        fact = gold.provider_daily_billing(claims, rows=window, factor=factor)
        flagged = {r.provider_id for r in fact.where("is_billing_spike and claim_date is not null").groupBy("provider_id")
                   .count().where(F.col("count") >= days).collect()}
        counts = tuple(sum((p in flagged) == flag and fraud == truth for p, fraud in outcome.items())
                       for flag, truth in ((True, True), (True, False), (False, True), (False, False)))
        assert rows[window, factor, days][:4] == counts
    assert rows[7, 3, 1] == tuple(analytics.label_precision_recall(spark, odd_dir).first())
    none = investigation.spike_rule_tuning(claims, labels.limit(0)).collect()
    assert len(none) == 36 and all(tuple(r)[3:] == (0, 0, 0, 0, None, None) for r in none)


def test_risk_orders_investigated_providers(spark, medium_dir):
    rows = analytics.investigation_priority(spark, medium_dir).collect()
    fraud, cleared = ([r.risk for r in rows if r.is_fraud is truth] for truth in (True, False))
    right = sum((f > c) + (f == c) / 2 for f in fraud for c in cleared)
    assert right >= 0.9 * len(fraud) * len(cleared) > 0
    assert all(0 <= r.risk <= 1 for r in rows)


def test_risk_is_blind_to_the_own_label(spark, small_dir):
    claims = silver.silver_claims(spark.read.parquet(f"{small_dir}/claim_events.parquet"))
    levels = investigation.price_levels(claims).cache()
    assert levels.count() == claims.select("provider_id").distinct().count()
    # Invented outcomes for some of the providers.
    names = sorted(r.provider_id for r in levels.select("provider_id").collect())
    outcome = {p: i % 3 == 0 for i, p in enumerate(names[:12])}
    table = lambda labels: spark.createDataFrame(list(labels.items()) * 2, "provider_id string, is_fraud boolean")
    risk = lambda labels: {r.provider_id: r.risk for r in investigation.investigation_priority(levels, table(labels)).collect()}
    before = risk(outcome)
    for provider in names[:3]:
        after = risk(outcome | {provider: not outcome[provider]})
        assert after[provider] == before[provider]
        assert after[names[-1]] != before[names[-1]]
    one = {names[0]: True, names[1]: False, names[2]: False}
    assert [p for p, r in risk(one).items() if r is None] == [names[0]]
    assert set(risk({names[0]: True}).values()) == {None}
