"""Schemas of the claim data at each layer.

Raw claims keep every field as sent: ids and times as text, the amount as a double. Silver and Gold
use exact decimals so that sums and means of money do not drift.
"""

from pyspark.sql import types as T

CLAIM_FIELDS = ["claim_id", "patient_id", "provider_id", "procedure_code",
                "procedure_desc", "billed_amount", "submitted_at"]

RAW_CLAIM_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("procedure_code", T.StringType()),
    T.StructField("procedure_desc", T.StringType()),
    T.StructField("billed_amount", T.DoubleType()),
    T.StructField("submitted_at", T.StringType()),
])

BRONZE_COLUMNS = CLAIM_FIELDS + ["submitted_date"]

BRONZE_SCHEMA = T.StructType(RAW_CLAIM_SCHEMA.fields + [T.StructField("submitted_date", T.DateType())])

SILVER_COLUMNS = ["claim_id", "provider_id", "patient_id", "procedure_code",
                  "procedure_desc", "billed_amount", "submitted_at"]

AMOUNT = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)
MEAN = T.DecimalType(14, 6)
BASELINE = T.DecimalType(18, 10)
RATIO = T.DecimalType(21, 2)

DAILY_FACT_SCHEMA = T.StructType([
    T.StructField("provider_id", T.StringType()),
    T.StructField("claim_date", T.TimestampType()),
    T.StructField("claims_count", T.LongType()),
    T.StructField("total_billed", TOTAL),
    T.StructField("avg_billed_amount", MEAN),
    T.StructField("rolling_7day_avg_billed", BASELINE),
    T.StructField("is_billing_spike", T.BooleanType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

CORRECTION_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("billed_amount", T.DoubleType()),
    T.StructField("committed_at", T.TimestampType()),
])

CHECK_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])
