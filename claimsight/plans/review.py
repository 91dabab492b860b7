"""Jobs for investigators, auditors and outside analysts, over a folder of source tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from claimsight.operators import review
from claimsight.plans.ingest import stream_replay_dedup
from claimsight.plans.lakehouse import claim_events, publish, silver_from
from claimsight.sources.tables import source_table


def claim_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim that a price, double-billing, spike or procedure check puts in doubt, with its reasons."""
    silver = publish(spark, silver_from(spark, tables_dir), "stg_claims__submitted")
    return review.review_queue(silver, source_table(spark, tables_dir, "procedure_catalog"))


def claim_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every claim through resubmissions and corrections, with the period it was in force."""
    return review.audit_trail(claim_events(spark, tables_dir), source_table(spark, tables_dir, "claim_corrections"))


def ingest_path_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims that the batch ingest and the streaming ingest don't agree on."""
    return review.reconcile_paths(silver_from(spark, tables_dir), stream_replay_dedup(spark, tables_dir))


def deidentified_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver claims without identities. The secret behind the tokens is CLAIMS_RELEASE_SECRET; without one,
    each run takes a new one, and its tokens can't be matched with those of another release."""
    return review.deidentify(silver_from(spark, tables_dir), os.environ.get("CLAIMS_RELEASE_SECRET") or secrets.token_hex(32))
