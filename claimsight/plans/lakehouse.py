"""Lakehouse jobs over a folder of source tables: Silver, Gold and the serving mart.

Each job takes a session and the folder holding the source tables (``claim_events.parquet`` and
friends), builds its model with the operators and returns a DataFrame. Jobs whose model is a
published table write it under the shared folder first and return it read back from storage, so
the caller sees what was stored and the plan's lineage ends at the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.operators import gold, serving, silver
from claimsight.session import ensure_utc, new_workdir
from claimsight.sources.tables import read_table, source_table, write_table


def claim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw claim deliveries, read as Bronze rows (the session is pinned to UTC first)."""
    ensure_utc(spark)
    return source_table(spark, tables_dir, "claim_events")


def silver_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_claims(claim_events(spark, tables_dir))


def fact_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.provider_daily_billing(silver_from(spark, tables_dir))


def mart_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.fraud_signals(serving.serving_billing(fact_from(spark, tables_dir)))


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh folder and return it read back."""
    path = f"{new_workdir(spark, name)}/{name}"
    write_table(df, path, mode="errorifexists")
    return read_table(spark, path).select(*df.columns)


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of every claim id, by raw submission text."""
    return silver.dedup_latest(claim_events(spark, tables_dir))


def silver_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver claims model."""
    return silver_from(spark, tables_dir)


def dim_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold provider dimension, written as a table and read back."""
    return publish(spark, gold.dim_providers(silver_from(spark, tables_dir)), "dim_providers")


def daily_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and UTC day: claims, total and mean billed."""
    return gold.daily_billing(silver_from(spark, tables_dir))


def provider_daily_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship Gold fact with its spike flags, written as a table and read back."""
    return publish(spark, fact_from(spark, tables_dir), "fct_provider_daily_billing")


def serving_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving staging model over the daily fact."""
    return serving.serving_billing(fact_from(spark, tables_dir))


def fraud_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud-signal mart, written as a table and read back as the dashboard's feed, ordered by
    claim_date (then provider)."""
    return serving.dashboard_feed(publish(spark, mart_from(spark, tables_dir), "mart_fraud_signals"))
