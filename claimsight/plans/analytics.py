"""Reporting, audit, quality, evaluation and profiling jobs over a folder of source tables.

Each job takes a session and the folder holding the source tables and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.functions.parsing import parse_submitted_at
from claimsight.operators import (audit, evaluation, gold, investigation, pricing, profiling, quality,
                                  reporting, serving)
from claimsight.plans.lakehouse import (claim_events, fact_from, mart_from, publish,
                                        silver_from)
from claimsight.sources.tables import source_table

# Freshness limits per source: (warn after, error after).
BRONZE_FRESHNESS = (timedelta(hours=24), timedelta(hours=48))
SERVING_FRESHNESS = (timedelta(hours=48), timedelta(hours=96))
FRESHNESS_NOW = datetime(2026, 10, 8)


# --- reports over the mart ----------------------------------------------------------------------

def flagged_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider with any spike day: how many, first and last, and the largest ratio."""
    return reporting.flagged_providers(mart_from(spark, tables_dir))


def top_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty flagged provider-days with the largest spike ratio."""
    return reporting.top_spikes(mart_from(spark, tables_dir), k=20)


def spike_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset of flagged (date, ratio) points."""
    return reporting.spike_points(mart_from(spark, tables_dir))


def provider_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard dataset of per-provider daily means in date order."""
    return reporting.provider_series(mart_from(spark, tables_dir))


def provider_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and ISO week: active days, claims, total billed and share of spike days."""
    return reporting.provider_weekly_rollup(mart_from(spark, tables_dir))


def provider_spike_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: weeks with spike days and the longest run of consecutive such weeks."""
    return reporting.provider_spike_recurrence(mart_from(spark, tables_dir))


def persistent_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more consecutive flagged days per provider."""
    return reporting.persistent_spikes(mart_from(spark, tables_dir), min_days=2)


def spike_procedure_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged provider-days broken down by procedure code."""
    silver = silver_from(spark, tables_dir)
    return reporting.spike_procedure_mix(silver, mart_from(spark, tables_dir))


def provider_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact rows with the provider dimension's lifetime attributes."""
    silver = silver_from(spark, tables_dir)
    return reporting.enrich_with_provider(gold.provider_daily_billing(silver),
                                          gold.dim_providers(silver))


def procedure_aware_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spike rule on billed-over-expected price per provider-day."""
    catalog = source_table(spark, tables_dir, "procedure_catalog")
    return reporting.procedure_aware_spikes(silver_from(spark, tables_dir), catalog)


# --- duplicate audits ---------------------------------------------------------------------------

def duplicate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim ids delivered more than once, with their occurrence counts."""
    return audit.duplicate_keys(claim_events(spark, tables_dir))


def duplicate_claim_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many claim ids are duplicated."""
    return audit.duplicate_key_count(claim_events(spark, tables_dir))


def top_duplicate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most repeated claim ids."""
    return audit.top_duplicates(claim_events(spark, tables_dir), k=10)


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows against distinct claim ids, duplicated ids and Silver rows."""
    return audit.reconcile_layers(claim_events(spark, tables_dir))


# --- generic checks, one instance each ----------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact rows without a claim date."""
    return quality.not_null(fact_from(spark, tables_dir), "claim_date")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw claim ids held by more than one row."""
    return quality.unique(claim_events(spark, tables_dir), "claim_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver claims whose procedure code is not in the catalogue."""
    catalog = source_table(spark, tables_dir, "procedure_catalog").select("procedure_code")
    return quality.accepted_values(silver_from(spark, tables_dir), "procedure_code", catalog)


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw claims with a negative amount."""
    return quality.accepted_range(claim_events(spark, tables_dir), "billed_amount", min_value=0)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that name claim ids the claims table lacks."""
    corrections = source_table(spark, tables_dir, "claim_corrections")
    return quality.relationships(corrections, "claim_id", claim_events(spark, tables_dir),
                                 "claim_id", reduce_parent=True)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven declared tests over the stored Gold tables and mart, as one report.

    Silver is written once and read by both Gold tables, so claims are deduplicated once. A failed
    check on the Gold tables keeps the mart from being published; it is then checked unpublished.
    """
    silver = publish(spark, silver_from(spark, tables_dir), "stg_claims__submitted")
    dim = publish(spark, gold.dim_providers(silver), "dim_providers")
    fact = publish(spark, gold.provider_daily_billing(silver), "fct_provider_daily_billing")
    report = quality.run_checks(spark, quality.lakehouse_checks(dim, fact))
    mart = serving.fraud_signals(serving.serving_billing(fact))
    if report.where("failures > 0").isEmpty():
        mart = publish(spark, mart, "mart_fraud_signals")
    return report.unionAll(quality.run_checks(spark, quality.serving_checks(mart)))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness grades of raw Bronze and of the serving fact at a fixed 'now'."""
    raw = claim_events(spark, tables_dir)
    bronze = quality.freshness(raw, parse_submitted_at("submitted_at"), "bronze.claims_submitted",
                               *BRONZE_FRESHNESS, now=FRESHNESS_NOW)
    billing = serving.serving_billing(fact_from(spark, tables_dir))
    served = quality.freshness(billing, F.col("claim_date").cast("timestamp"),
                               "serving.fct_provider_daily_billing", *SERVING_FRESHNESS,
                               now=FRESHNESS_NOW)
    return bronze.unionByName(served)


# --- scoring the rule ---------------------------------------------------------------------------

def fraud_ground_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver claims billed above the highest legitimate price of any procedure."""
    ceiling = evaluation.price_ceiling(source_table(spark, tables_dir, "procedure_catalog"))
    return evaluation.over_ceiling_claims(silver_from(spark, tables_dir), ceiling)


def procedure_ceiling_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver claims billed above their own procedure's highest legitimate price."""
    catalog = source_table(spark, tables_dir, "procedure_catalog")
    return evaluation.procedure_ceiling_breaches(silver_from(spark, tables_dir), catalog)


def fraud_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged against truly over-ceiling providers: true/false positive, false negative."""
    flagged = evaluation.flagged_provider_ids(mart_from(spark, tables_dir))
    return evaluation.provider_outcomes(flagged, fraud_ground_truth(spark, tables_dir))


def fraud_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-level precision and recall of the spike rule against the ceiling truth."""
    return evaluation.detection_metrics(fraud_outcomes(spark, tables_dir))


def label_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the spike rule against investigated fraud labels."""
    flagged = evaluation.flagged_provider_ids(mart_from(spark, tables_dir))
    return evaluation.label_metrics(flagged, source_table(spark, tables_dir, "fraud_labels"))


def spike_rule_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spike rule under 36 combinations of settings, scored against investigated fraud labels."""
    return investigation.spike_rule_tuning(silver_from(spark, tables_dir), source_table(spark, tables_dir, "fraud_labels"))


def investigation_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: the risk that it inflates its bills, learned from all other investigated providers."""
    levels = publish(spark, investigation.price_levels(silver_from(spark, tables_dir)), "provider_price_levels")
    return investigation.investigation_priority(levels, source_table(spark, tables_dir, "fraud_labels"))


# --- prices -------------------------------------------------------------------------------------

def provider_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's median price per procedure against that of all providers billing it."""
    return pricing.peer_comparison(silver_from(spark, tables_dir))


def double_billed_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services billed by different claims for the same patient, procedure and day."""
    return pricing.double_billed_services(silver_from(spark, tables_dir))


# --- profiles -----------------------------------------------------------------------------------

def approx_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: claims and an approximate count of distinct patients."""
    return profiling.approx_distinct_patients(silver_from(spark, tables_dir))


def procedure_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per procedure: claims and approximate p50, p90, p99 billed amounts."""
    return profiling.procedure_price_quantiles(silver_from(spark, tables_dir))
