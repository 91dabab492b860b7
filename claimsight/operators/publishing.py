"""Publishing: CSV export of the daily fact, its load into the serving table, and the catalog
models (staging views and mart tables in their namespaces).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators import gold, serving
from claimsight.schemas import DAILY_FACT_SCHEMA
from claimsight.session import new_workdir
from claimsight.sources.tables import write_table

# CSV settings shared by export and load: timestamps keep microseconds, white space inside values
# is data, an unquoted empty field is NULL and a quoted empty field ("") is the empty string.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# The reader turns an unquoted empty field into its null marker and compares every field with it;
# a marker that cannot occur in the data keeps a quoted empty string from being read as NULL.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export ``df`` as gzipped CSV files with a header row, written by the executors in parallel.

    By default the export goes to a new folder; pass ``mode="overwrite"`` to replace an export.
    """
    (df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("compression", "gzip").csv(path))


def export_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Export ``df`` for another system: gzipped CSV with a header (default) or Parquet."""
    if fmt == "csv":
        export_csv(df, path, mode=mode)
    else:
        df.write.mode(mode).format(fmt).save(path)


def load_serving(spark: SparkSession, path: str, target: str, mode: str = "overwrite",
                 schema=DAILY_FACT_SCHEMA) -> None:
    """Load exported CSV into the serving table with an explicit schema, failing on bad records.

    ``target`` is a path or a catalog table. The default replaces the table, so a rerun leaves one
    copy; ``mode="append"`` adds to it.
    """
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("mode", "FAILFAST").csv(path)
    write_table(rows, target, mode=mode)


# Staging models published as views, so they always reflect their inputs. The Silver view is the
# Silver model in SQL: latest row per claim id, then validity, trimming and casts.
SILVER_VIEW_SQL = r"""
SELECT claim_id,
       trim(l.provider_id) AS provider_id,
       trim(l.patient_id) AS patient_id,
       trim(l.procedure_code) AS procedure_code,
       l.procedure_desc AS procedure_desc,
       try_cast(l.billed_amount AS DECIMAL(10,2)) AS billed_amount,
       CASE WHEN l.submitted_at RLIKE '^\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})?)?\\z'
            THEN try_cast(l.submitted_at AS TIMESTAMP) END AS submitted_at
FROM (
    SELECT claim_id,
           max(struct(submitted_at, billed_amount, provider_id, patient_id, procedure_code,
                      procedure_desc)) AS l
    FROM {bronze}
    GROUP BY claim_id)
WHERE claim_id IS NOT NULL AND l.provider_id IS NOT NULL AND l.billed_amount > 0
"""

SERVING_VIEW_SQL = """
SELECT provider_id, CAST(claim_date AS DATE) AS claim_date, claims_count, total_billed,
       avg_billed_amount, rolling_7day_avg_billed, is_billing_spike
FROM {fact}
WHERE provider_id IS NOT NULL AND claim_date IS NOT NULL
"""


def materialize_models(spark: SparkSession, bronze: str, location: str | None = None) -> DataFrame:
    """Publish the two staging views and the three mart tables in their namespaces.

    ``bronze`` names the raw claims as SQL does: a table, or files as in parquet.`/path`. They are
    only read. Silver is computed once for both Gold tables; its view serves readers.

    Namespaces are created when missing (under ``location`` when given, else the warehouse), views
    are replaced, tables are rebuilt in full. Returns one row per model: namespace, name, kind and
    its current row count.
    """
    for ns in ("silver", "gold", "serving"):
        where = f" LOCATION '{location.rstrip('/')}/{ns}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}{where}")
    spark.sql("CREATE OR REPLACE VIEW silver.stg_claims__submitted AS "
              + SILVER_VIEW_SQL.replace("{bronze}", bronze))
    stored = f"{new_workdir(spark, 'silver')}/stg_claims__submitted"
    write_table(spark.table("silver.stg_claims__submitted"), stored)
    silver = spark.read.parquet(stored)
    write_table(gold.dim_providers(silver), "gold.dim_providers", mode="overwrite")
    write_table(gold.provider_daily_billing(silver), "gold.fct_provider_daily_billing",
                mode="overwrite")
    spark.sql("CREATE OR REPLACE VIEW serving.stg_provider_daily_billing AS "
              + SERVING_VIEW_SQL.replace("{fact}", "gold.fct_provider_daily_billing"))
    write_table(serving.fraud_signals(spark.table("serving.stg_provider_daily_billing")),
                "serving.mart_fraud_signals", mode="overwrite")
    models = [("silver", "stg_claims__submitted", "view"), ("gold", "dim_providers", "table"),
              ("gold", "fct_provider_daily_billing", "table"),
              ("serving", "stg_provider_daily_billing", "view"),
              ("serving", "mart_fraud_signals", "table")]
    counts = [spark.table(f"{ns}.{name}").select(F.lit(i).alias("_model"))
              for i, (ns, name, _) in enumerate(models)]
    rows = dict(reduce(DataFrame.unionAll, counts).groupBy("_model").count().collect())
    return spark.createDataFrame(
        [(ns, name, kind, int(rows.get(i, 0))) for i, (ns, name, kind) in enumerate(models)],
        "namespace string, name string, kind string, rows bigint")
