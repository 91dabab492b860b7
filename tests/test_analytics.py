"""Reports, audits, checks and scoring jobs against their reference SQL on the real tables."""

import math

import pytest

from claimsight.plans import analytics as A
from claimsight.plans import reference_sql as R
from oracle import assert_same_rows, duckdb_rows

JOBS = [
    ("flagged_providers", A.flagged_providers, R.FLAGGED_PROVIDERS_SQL),
    ("top_spikes", A.top_spikes, R.TOP_SPIKES_SQL),
    ("spike_points", A.spike_points, R.SPIKE_POINTS_SQL),
    ("provider_series", A.provider_series, R.PROVIDER_SERIES_SQL),
    ("persistent_spikes", A.persistent_spikes, R.PERSISTENT_SPIKES_SQL),
    ("provider_weekly_rollup", A.provider_weekly_rollup, R.PROVIDER_WEEKLY_ROLLUP_SQL),
    ("provider_spike_recurrence", A.provider_spike_recurrence, R.PROVIDER_SPIKE_RECURRENCE_SQL),
    ("spike_procedure_mix", A.spike_procedure_mix, R.SPIKE_PROCEDURE_MIX_SQL),
    ("provider_enrich", A.provider_enrich, R.PROVIDER_ENRICH_SQL),
    ("procedure_aware_spikes", A.procedure_aware_spikes, R.PROCEDURE_AWARE_SPIKES_SQL),
    ("duplicate_claims", A.duplicate_claims, R.DUPLICATE_CLAIMS_SQL),
    ("duplicate_claim_count", A.duplicate_claim_count, R.DUPLICATE_CLAIM_COUNT_SQL),
    ("top_duplicate_claims", A.top_duplicate_claims, R.TOP_DUPLICATE_CLAIMS_SQL),
    ("layer_reconciliation", A.layer_reconciliation, R.LAYER_RECONCILIATION_SQL),
    ("check_not_null", A.check_not_null, R.CHECK_NOT_NULL_SQL),
    ("check_unique", A.check_unique, R.CHECK_UNIQUE_SQL),
    ("check_accepted_values", A.check_accepted_values, R.CHECK_ACCEPTED_VALUES_SQL),
    ("check_accepted_range", A.check_accepted_range, R.CHECK_ACCEPTED_RANGE_SQL),
    ("check_relationships", A.check_relationships, R.CHECK_RELATIONSHIPS_SQL),
    ("quality_report", A.quality_report, R.QUALITY_REPORT_SQL),
    ("source_freshness", A.source_freshness, R.SOURCE_FRESHNESS_SQL),
    ("fraud_ground_truth", A.fraud_ground_truth, R.FRAUD_GROUND_TRUTH_SQL),
    ("procedure_ceiling_breaches", A.procedure_ceiling_breaches, R.PROCEDURE_CEILING_BREACHES_SQL),
    ("fraud_outcomes", A.fraud_outcomes, R.FRAUD_OUTCOMES_SQL),
    ("fraud_precision_recall", A.fraud_precision_recall, R.FRAUD_PRECISION_RECALL_SQL),
    ("label_precision_recall", A.label_precision_recall, R.LABEL_PRECISION_RECALL_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_approx_distinct_patients_within_bound(spark, odd_dir):
    got = {r.provider_id: (r.claims, r.approx_patients)
           for r in A.approx_distinct_patients(spark, odd_dir).collect()}
    _, exact = duckdb_rows(R.WITH_SILVER + """
        SELECT provider_id, count(*), count(DISTINCT patient_id) FROM silver GROUP BY 1""", odd_dir)
    assert len(got) == len(exact)
    for provider, claims, patients in exact:
        n, est = got[provider]
        assert n == claims
        bound = 1 if patients < 20 else 0.05 * patients
        assert abs(est - patients) <= bound, (provider, est, patients)


def test_price_quantiles_have_allowed_ranks(spark, odd_dir):
    got = {r.procedure_code: r for r in A.procedure_price_quantiles(spark, odd_dir).collect()}
    _, amounts = duckdb_rows(R.WITH_SILVER + """
        SELECT procedure_code, list(CAST(billed_amount AS DOUBLE) ORDER BY billed_amount)
        FROM silver WHERE billed_amount IS NOT NULL AND procedure_code IS NOT NULL
        GROUP BY 1""", odd_dir)
    assert len(got) == len(amounts)
    for code, values in amounts:
        n = len(values)
        row = got[code]
        assert row.claims == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (code, q, v)
            assert not math.isnan(v)
