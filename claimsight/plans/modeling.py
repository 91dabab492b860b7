"""Generation and detection jobs: synthetic claims, seeded fraud, and the learned detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight.operators import anomaly, generator
from claimsight.plans.lakehouse import mart_from, silver_from
from claimsight.session import ensure_utc
from claimsight.sources.tables import source_table

SEED = 42


def synthetic_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50,000 synthetic raw claims over 40 providers and 2,000 patients from the catalogue."""
    ensure_utc(spark)
    catalog = source_table(spark, tables_dir, "procedure_catalog")
    return generator.synthetic_claims(spark, catalog, n=50_000, providers=40, patients=2_000,
                                      seed=SEED)


def inject_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic claims with about 15% of two chosen providers' claims inflated 4 to 6 times."""
    return generator.inject_anomalies(synthetic_claims(spark, tables_dir), n_providers=2, rate=0.15,
                                      low=4.0, high=6.0, seed=SEED)


def provider_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider-day: high-priced claims against learned procedure prices, and their scores."""
    return anomaly.provider_anomaly_scores(silver_from(spark, tables_dir))


def detector_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned detector and the spike rule, each scored against the fraud labels."""
    labels = source_table(spark, tables_dir, "fraud_labels")
    return anomaly.detector_benchmark(provider_anomaly_scores(spark, tables_dir),
                                      mart_from(spark, tables_dir), labels)


def claim_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver claims billed above three times their procedure's learned median price."""
    return anomaly.claim_price_outliers(silver_from(spark, tables_dir))


def procedure_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogued procedure and week: learned median price against the catalogue range."""
    catalog = source_table(spark, tables_dir, "procedure_catalog")
    return anomaly.procedure_drift(silver_from(spark, tables_dir), catalog)
