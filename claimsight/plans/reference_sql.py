"""Reference SQL for the lakehouse models, written for DuckDB over the source tables.

Each constant states, independently of the Spark code, what one model returns, so tests can compare
the Spark job with it row for row. DuckDB averages decimals as doubles, so means, baselines and
ratios are computed here in scaled integers with explicit half-up rounding (``(2*x + d) // (2*d)``
for non-negative values), which reproduces Spark's exact decimal results.
"""

# Latest delivery per claim id: greatest raw submitted_at text, then the other columns, NULL lowest.
_LATEST_OF = """
latest AS (
    SELECT claim_id, patient_id, provider_id, procedure_code, procedure_desc, billed_amount, submitted_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY claim_id
            ORDER BY submitted_at DESC NULLS LAST, billed_amount DESC NULLS LAST,
                     provider_id DESC NULLS LAST, patient_id DESC NULLS LAST,
                     procedure_code DESC NULLS LAST, procedure_desc DESC NULLS LAST) AS rn
        FROM {source})
    WHERE rn = 1
)"""
_LATEST = _LATEST_OF.replace("{source}", "claim_events")

# ISO-8601 text to a UTC timestamp: offsets applied, bare dates at midnight, anything else NULL.
_ISO = r"'^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?$'"


def _utc(col: str) -> str:
    offset = (f"CASE WHEN regexp_matches({col}, '[+-]\\d{{2}}:\\d{{2}}$') THEN "
              f"(CASE WHEN substr({col}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(CAST(substr({col}, -5, 2) AS INTEGER) * 60 + CAST(substr({col}, -2, 2) AS INTEGER)) "
              f"ELSE 0 END")
    local = f"try_cast(regexp_replace({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', '') AS TIMESTAMP)"
    return (f"CASE WHEN regexp_matches({col}, {_ISO}) THEN "
            f"{local} - to_minutes(CAST({offset} AS BIGINT)) END")


def _amount(col: str) -> str:
    return (f"CASE WHEN NOT isnan({col}) THEN try_cast(round(try_cast(CAST({col} AS VARCHAR) "
            f"AS DECIMAL(38,20)), 2) AS DECIMAL(10,2)) END")


_SILVER = f"""
silver AS (
    SELECT claim_id,
           trim(provider_id, ' ') AS provider_id,
           trim(patient_id, ' ') AS patient_id,
           trim(procedure_code, ' ') AS procedure_code,
           procedure_desc,
           {_amount('billed_amount')} AS billed_amount,
           {_utc('submitted_at')} AS submitted_at
    FROM latest
    WHERE claim_id IS NOT NULL AND provider_id IS NOT NULL AND billed_amount > 0
)"""

# Daily rollup with the mean kept as an integer count of millionths (a6).
_DAILY = """
daily AS (
    SELECT provider_id,
           CAST(date_trunc('day', submitted_at) AS TIMESTAMP) AS claim_date,
           count(*) AS claims_count,
           CAST(sum(billed_amount) AS DECIMAL(20,2)) AS total_billed,
           CASE WHEN count(billed_amount) > 0 THEN
               (2 * sum(CAST(billed_amount * 100 AS BIGINT)) * 10000 + count(billed_amount))
               // (2 * count(billed_amount)) END AS a6
    FROM silver
    GROUP BY 1, 2
)"""

# Trailing 7-row baseline: s = sum and k = count of the earlier means, m10 = mean in 1e-10 units.
_FACT = """
framed AS (
    SELECT *,
           sum(a6) OVER w AS s,
           count(a6) OVER w AS k
    FROM daily
    WINDOW w AS (PARTITION BY provider_id ORDER BY claim_date ASC NULLS FIRST
                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
fact AS (
    SELECT provider_id, claim_date, claims_count, total_billed, a6,
           CASE WHEN k > 0 THEN (2 * s * 10000 + k) // (2 * k) END AS m10,
           coalesce(k > 0 AND s > 0 AND a6 * k > 3 * s, false) AS is_billing_spike
    FROM framed
)"""

_MART = """
mart AS (
    SELECT provider_id, CAST(claim_date AS DATE) AS claim_date, claims_count, total_billed, a6, m10,
           is_billing_spike,
           CASE WHEN m10 > 0 THEN (2 * a6 * 1000000 + m10) // (2 * m10) END AS r2
    FROM fact
    WHERE provider_id IS NOT NULL AND claim_date IS NOT NULL
)"""


def _dec(expr: str, unit: str, typ: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) * {unit} AS {typ})"


A6 = _dec("a6", "0.000001", "DECIMAL(14,6)")
M10 = _dec("m10", "0.0000000001", "DECIMAL(18,10)")
R2 = _dec("r2", "0.01", "DECIMAL(21,2)")

FACT_SELECT = (f"provider_id, claim_date, claims_count, total_billed, {A6} AS avg_billed_amount, "
               f"{M10} AS rolling_7day_avg_billed, is_billing_spike")

WITH_SILVER = f"WITH {_LATEST},\n{_SILVER}"
WITH_FACT = f"{WITH_SILVER},\n{_DAILY},\n{_FACT}"
WITH_MART = f"{WITH_FACT},\n{_MART}"

DEDUP_LATEST_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"

SILVER_CLAIMS_SQL = f"{WITH_SILVER}\nSELECT * FROM silver"

DAILY_BILLING_SQL = (f"{WITH_SILVER},\n{_DAILY}\nSELECT provider_id, claim_date, claims_count, "
                     f"total_billed, {A6} AS avg_billed_amount FROM daily")

PROVIDER_DAILY_BILLING_SQL = f"{WITH_FACT}\nSELECT {FACT_SELECT} FROM fact"

DIM_PROVIDERS_SQL = f"""{WITH_SILVER}
SELECT provider_id,
       count(claim_id) AS total_claims,
       CAST(sum(billed_amount) AS DECIMAL(20,2)) AS total_billed,
       {_dec("CASE WHEN count(billed_amount) > 0 THEN (2 * sum(CAST(billed_amount * 100 AS BIGINT)) * 10000 + count(billed_amount)) // (2 * count(billed_amount)) END", "0.000001", "DECIMAL(14,6)")} AS avg_billed_amount,
       min(submitted_at) AS first_claim_at,
       max(submitted_at) AS most_recent_claim_at
FROM silver
GROUP BY provider_id"""

SERVING_BILLING_SQL = f"""{WITH_MART}
SELECT provider_id, claim_date, claims_count, total_billed, {A6} AS avg_billed_amount,
       {M10} AS rolling_7day_avg_billed, is_billing_spike
FROM mart"""

FRAUD_SIGNALS_SQL = f"""{WITH_MART}
SELECT provider_id, claim_date, claims_count, total_billed, {A6} AS avg_billed_amount,
       {M10} AS rolling_7day_avg_billed, is_billing_spike, {R2} AS spike_ratio
FROM mart"""

# --- reports over the mart ----------------------------------------------------------------------

_SIGNALS = f"""{WITH_MART},
signals AS (
    SELECT provider_id, claim_date, claims_count, total_billed, {A6} AS avg_billed_amount,
           {M10} AS rolling_7day_avg_billed, is_billing_spike, {R2} AS spike_ratio
    FROM mart
)"""

FLAGGED_PROVIDERS_SQL = f"""{_SIGNALS}
SELECT provider_id, count(*) AS spike_days, min(claim_date) AS first_spike_date,
       max(claim_date) AS last_spike_date, max(spike_ratio) AS max_spike_ratio
FROM signals WHERE is_billing_spike GROUP BY provider_id"""

TOP_SPIKES_SQL = f"""{_SIGNALS}
SELECT provider_id, claim_date, avg_billed_amount, rolling_7day_avg_billed, spike_ratio
FROM signals WHERE is_billing_spike
ORDER BY spike_ratio DESC NULLS LAST, provider_id ASC NULLS FIRST, claim_date ASC
LIMIT 20"""

SPIKE_POINTS_SQL = f"""{_SIGNALS}
SELECT provider_id, claim_date, spike_ratio FROM signals WHERE is_billing_spike"""

PROVIDER_SERIES_SQL = f"""{_SIGNALS}
SELECT provider_id, substr(provider_id, 1, 8) AS label,
       list({{'claim_date': claim_date, 'avg_billed_amount': avg_billed_amount}}
            ORDER BY claim_date) AS points
FROM signals GROUP BY provider_id"""

PERSISTENT_SPIKES_SQL = f"""{_SIGNALS},
days AS (SELECT DISTINCT provider_id, claim_date FROM signals WHERE is_billing_spike),
runs AS (
    SELECT provider_id, claim_date,
           claim_date - CAST(row_number() OVER (PARTITION BY provider_id ORDER BY claim_date) AS INTEGER) AS grp
    FROM days
)
SELECT provider_id, min(claim_date) AS start_date, max(claim_date) AS end_date, count(*) AS spike_days
FROM runs GROUP BY provider_id, grp HAVING count(*) >= 2"""

SPIKE_PROCEDURE_MIX_SQL = f"""{_SIGNALS}
SELECT s.provider_id, CAST(s.submitted_at AS DATE) AS claim_date, s.procedure_code,
       count(*) AS claims_count, CAST(sum(s.billed_amount) AS DECIMAL(20,2)) AS total_billed
FROM silver s
JOIN signals g ON g.provider_id = s.provider_id AND g.claim_date = CAST(s.submitted_at AS DATE)
WHERE g.is_billing_spike
GROUP BY 1, 2, 3"""

PROVIDER_ENRICH_SQL = f"""{WITH_FACT},
dim AS (
    SELECT provider_id, count(claim_id) AS total_claims,
           CAST(sum(billed_amount) AS DECIMAL(20,2)) AS provider_total_billed,
           min(submitted_at) AS first_claim_at, max(submitted_at) AS most_recent_claim_at
    FROM silver GROUP BY provider_id
)
SELECT f.provider_id, f.claim_date, f.claims_count, f.total_billed,
       {A6.replace('a6', 'f.a6')} AS avg_billed_amount,
       {M10.replace('m10', 'f.m10')} AS rolling_7day_avg_billed, f.is_billing_spike,
       d.total_claims, d.provider_total_billed, d.first_claim_at, d.most_recent_claim_at
FROM fact f LEFT JOIN dim d ON d.provider_id = f.provider_id"""

PROCEDURE_AWARE_SPIKES_SQL = f"""{WITH_SILVER},
daily AS (
    SELECT s.provider_id, CAST(s.submitted_at AS DATE) AS claim_date, count(*) AS claims_count,
           CAST(sum(s.billed_amount) AS DECIMAL(20,2)) AS total_billed,
           sum((c.low_amount + c.high_amount) / 2) AS expected_billed
    FROM silver s JOIN procedure_catalog c ON c.procedure_code = s.procedure_code
    WHERE s.billed_amount IS NOT NULL AND s.submitted_at IS NOT NULL
    GROUP BY 1, 2
),
idx AS (SELECT *, CAST(total_billed AS DOUBLE) / expected_billed AS mix_index FROM daily),
based AS (
    SELECT *, avg(mix_index) OVER (PARTITION BY provider_id ORDER BY claim_date
                                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mix_baseline
    FROM idx
)
SELECT provider_id, claim_date, claims_count, total_billed, expected_billed, mix_index, mix_baseline,
       coalesce(mix_baseline > 0 AND mix_index > 3 * mix_baseline, false) AS is_mix_spike
FROM based"""

# --- duplicate audits ---------------------------------------------------------------------------

DUPLICATE_CLAIMS_SQL = """
SELECT claim_id, count(*) AS occurrence_count FROM claim_events GROUP BY claim_id HAVING count(*) > 1"""

DUPLICATE_CLAIM_COUNT_SQL = f"SELECT count(*) AS duplicated_keys FROM ({DUPLICATE_CLAIMS_SQL})"

TOP_DUPLICATE_CLAIMS_SQL = f"""SELECT * FROM ({DUPLICATE_CLAIMS_SQL})
ORDER BY occurrence_count DESC, claim_id ASC NULLS FIRST LIMIT 10"""

LAYER_RECONCILIATION_SQL = f"""{WITH_SILVER}
SELECT (SELECT count(*) FROM claim_events) AS bronze_rows,
       (SELECT count(DISTINCT claim_id) FROM claim_events) AS distinct_claim_ids,
       (SELECT count(*) FROM ({DUPLICATE_CLAIMS_SQL})) AS duplicated_keys,
       (SELECT count(*) FROM silver) AS silver_rows"""

# --- generic checks -----------------------------------------------------------------------------

CHECK_NOT_NULL_SQL = f"{WITH_FACT}\nSELECT {FACT_SELECT} FROM fact WHERE claim_date IS NULL"

CHECK_UNIQUE_SQL = """
SELECT claim_id, count(*) AS occurrences FROM claim_events WHERE claim_id IS NOT NULL
GROUP BY claim_id HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = f"""{WITH_SILVER}
SELECT * FROM silver
WHERE procedure_code IS NOT NULL
  AND procedure_code NOT IN (SELECT procedure_code FROM procedure_catalog)"""

CHECK_ACCEPTED_RANGE_SQL = "SELECT * FROM claim_events WHERE billed_amount < 0"

CHECK_RELATIONSHIPS_SQL = """
SELECT claim_id, version, billed_amount, timezone('UTC', committed_at) AS committed_at
FROM claim_corrections c
WHERE claim_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM claim_events e WHERE e.claim_id = c.claim_id)"""

QUALITY_REPORT_SQL = f"""{_SIGNALS},
dim AS (SELECT provider_id, CAST(sum(billed_amount) AS DECIMAL(20,2)) AS total_billed
        FROM silver GROUP BY provider_id),
counts AS (
    SELECT 'dim_providers' AS table_name, 'unique' AS check_name, 'provider_id' AS column_name,
           (SELECT count(*) FROM (SELECT provider_id FROM dim WHERE provider_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_providers', 'not_null', 'provider_id',
           (SELECT count(*) FROM dim WHERE provider_id IS NULL)
    UNION ALL SELECT 'dim_providers', 'accepted_range', 'total_billed',
           (SELECT count(*) FROM dim WHERE total_billed < 0)
    UNION ALL SELECT 'fct_provider_daily_billing', 'not_null', 'provider_id',
           (SELECT count(*) FROM fact WHERE provider_id IS NULL)
    UNION ALL SELECT 'fct_provider_daily_billing', 'relationships', 'provider_id',
           (SELECT count(*) FROM fact f WHERE provider_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.provider_id = f.provider_id))
    UNION ALL SELECT 'fct_provider_daily_billing', 'not_null', 'claim_date',
           (SELECT count(*) FROM fact WHERE claim_date IS NULL)
    UNION ALL SELECT 'fct_provider_daily_billing', 'accepted_values', 'is_billing_spike',
           (SELECT count(*) FROM fact WHERE is_billing_spike IS NOT NULL
              AND is_billing_spike NOT IN (true, false))
    UNION ALL SELECT 'mart_fraud_signals', 'not_null', 'provider_id',
           (SELECT count(*) FROM signals WHERE provider_id IS NULL)
    UNION ALL SELECT 'mart_fraud_signals', 'not_null', 'claim_date',
           (SELECT count(*) FROM signals WHERE claim_date IS NULL)
    UNION ALL SELECT 'mart_fraud_signals', 'accepted_values', 'is_billing_spike',
           (SELECT count(*) FROM signals WHERE is_billing_spike IS NOT NULL
              AND is_billing_spike NOT IN (true, false))
    UNION ALL SELECT 'mart_fraud_signals', 'accepted_range', 'spike_ratio',
           (SELECT count(*) FROM signals WHERE spike_ratio IS NOT NULL AND spike_ratio < 0)
)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts"""

SOURCE_FRESHNESS_SQL = f"""{WITH_MART},
newest AS (
    SELECT 'bronze.claims_submitted' AS source,
           (SELECT max({_utc('submitted_at')}) FROM claim_events) AS newest_at, 24 AS warn_h, 48 AS error_h
    UNION ALL
    SELECT 'serving.fct_provider_daily_billing',
           (SELECT CAST(max(claim_date) AS TIMESTAMP) FROM mart), 48, 96
),
aged AS (
    SELECT source, newest_at,
           (epoch_us(TIMESTAMP '2026-10-08 00:00:00') - epoch_us(newest_at)) / 3600000000.0 AS age_hours,
           warn_h, error_h
    FROM newest
)
SELECT source, newest_at, CAST(age_hours AS DOUBLE) AS age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= warn_h THEN 'pass'
            WHEN age_hours <= error_h THEN 'warn' ELSE 'error' END AS status
FROM aged"""

# --- scoring the rule ---------------------------------------------------------------------------

_TRUTH = "SELECT * FROM silver WHERE billed_amount > (SELECT max(high_amount) FROM procedure_catalog)"

FRAUD_GROUND_TRUTH_SQL = f"{WITH_SILVER}\n{_TRUTH}"

PROCEDURE_CEILING_BREACHES_SQL = f"""{WITH_SILVER}
SELECT s.claim_id, s.provider_id, s.procedure_code, s.billed_amount, c.high_amount
FROM silver s JOIN procedure_catalog c ON c.procedure_code = s.procedure_code
WHERE s.billed_amount > c.high_amount"""

_OUTCOMES = f"""{_SIGNALS},
flagged AS (SELECT DISTINCT provider_id FROM signals WHERE is_billing_spike),
truth AS (SELECT DISTINCT provider_id FROM ({_TRUTH})),
outcomes AS (
    SELECT coalesce(f.provider_id, t.provider_id) AS provider_id,
           f.provider_id IS NOT NULL AS flagged, t.provider_id IS NOT NULL AS truth,
           CASE WHEN f.provider_id IS NOT NULL AND t.provider_id IS NOT NULL THEN 'true_positive'
                WHEN f.provider_id IS NOT NULL THEN 'false_positive'
                ELSE 'false_negative' END AS outcome
    FROM flagged f FULL OUTER JOIN truth t ON f.provider_id = t.provider_id
)"""

FRAUD_OUTCOMES_SQL = f"{_OUTCOMES}\nSELECT * FROM outcomes"

FRAUD_PRECISION_RECALL_SQL = f"""{_OUTCOMES},
c AS (SELECT count(*) FILTER (WHERE outcome = 'true_positive') AS tp,
             count(*) FILTER (WHERE outcome = 'false_positive') AS fp,
             count(*) FILTER (WHERE outcome = 'false_negative') AS fn FROM outcomes)
SELECT tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""

LABEL_PRECISION_RECALL_SQL = f"""{_SIGNALS},
flagged AS (SELECT DISTINCT provider_id FROM signals WHERE is_billing_spike),
lab AS (SELECT DISTINCT provider_id, is_fraud FROM fraud_labels),
scored AS (SELECT l.is_fraud, f.provider_id IS NOT NULL AS flagged
           FROM lab l LEFT JOIN flagged f ON f.provider_id = l.provider_id),
c AS (SELECT count(*) FILTER (WHERE flagged AND is_fraud) AS tp,
             count(*) FILTER (WHERE flagged AND NOT is_fraud) AS fp,
             count(*) FILTER (WHERE NOT flagged AND is_fraud) AS fn,
             count(*) FILTER (WHERE NOT flagged AND NOT is_fraud) AS tn FROM scored)
SELECT tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""


def fact_over(source_ctes: str, source: str) -> str:
    """The daily-fact query over another claims relation defined by ``source_ctes``."""
    latest = _LATEST_OF.replace("{source}", source)
    return (f"WITH {source_ctes},\n{latest},\n{_SILVER},\n{_DAILY},\n{_FACT}\n"
            f"SELECT {FACT_SELECT} FROM fact")


# --- Bronze, topic and layout -------------------------------------------------------------------

def _submitted_date(col: str) -> str:
    local = f"try_cast(regexp_replace({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', '') AS TIMESTAMP)"
    return (f"CASE WHEN regexp_matches({col}, {_ISO}) AND {local} IS NOT NULL "
            f"THEN CAST(substr({col}, 1, 10) AS DATE) END")


BRONZE_SELECT = ("claim_id, patient_id, provider_id, procedure_code, procedure_desc, billed_amount, "
                 f"submitted_at, {_submitted_date('submitted_at')} AS submitted_date")

BRONZE_APPEND_SQL = f"SELECT {BRONZE_SELECT} FROM claim_events"

_BRONZE = f"bronze AS ({BRONZE_APPEND_SQL})"

PARTITION_ROW_COUNTS_SQL = f"""WITH {_BRONZE}
SELECT submitted_date, count(*) AS rows, count(DISTINCT claim_id) AS distinct_claim_ids
FROM bronze GROUP BY submitted_date"""

PRUNING_REPORT_SQL = f"""WITH {_BRONZE},
parts AS (SELECT submitted_date, count(*) AS n FROM bronze GROUP BY submitted_date)
SELECT 'submitted_date' AS column_name, count(*) AS total_partitions,
       count(*) FILTER (WHERE submitted_date BETWEEN DATE '2026-08-01' AND DATE '2026-08-07')
           AS partitions_read,
       CAST(coalesce(sum(n) FILTER (WHERE submitted_date BETWEEN DATE '2026-08-01'
                                                      AND DATE '2026-08-07'), 0) AS BIGINT) AS rows_read
FROM parts"""

DATE_RANGE_SCAN_SQL = f"""WITH {_BRONZE}
SELECT * FROM bronze WHERE submitted_date BETWEEN DATE '2026-08-01' AND DATE '2026-08-07'"""

CLAIM_LOOKUP_SQL = f"""WITH {_BRONZE}
SELECT * FROM bronze WHERE claim_id = (SELECT min(claim_id) FROM claim_events)"""

TABLE_DETAIL_ROWS_SQL = f"""WITH {_BRONZE}
SELECT submitted_date, count(*) AS rows FROM bronze GROUP BY submitted_date"""

MESSAGE_REDELIVERIES_SQL = """
SELECT CAST(key AS VARCHAR) AS claim_id, count(*) AS deliveries, count(DISTINCT value) AS distinct_values,
       count(DISTINCT "partition") AS partitions,
       timezone('UTC', min("timestamp")) AS first_at, timezone('UTC', max("timestamp")) AS last_at
FROM claim_messages WHERE key IS NOT NULL
GROUP BY key HAVING count(*) > 1"""

KEY_PARTITION_VIOLATIONS_SQL = """
SELECT CAST(key AS VARCHAR) AS claim_id, list_sort(list(DISTINCT "partition")) AS partitions,
       count(*) AS messages
FROM claim_messages WHERE key IS NOT NULL
GROUP BY key HAVING count(DISTINCT "partition") >= 2"""

# --- versions -----------------------------------------------------------------------------------


def _as_of(version: int, name: str = "claims_v") -> str:
    return f"""fixes_{name} AS (
    SELECT claim_id, billed_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY version DESC) AS rn
        FROM (SELECT DISTINCT claim_id, version, billed_amount FROM claim_corrections
              WHERE version <= {version}))
    WHERE rn = 1
),
{name} AS (
    SELECT e.claim_id, e.patient_id, e.provider_id, e.procedure_code, e.procedure_desc,
           CASE WHEN f.claim_id IS NOT NULL THEN f.billed_amount ELSE e.billed_amount END AS billed_amount,
           e.submitted_at
    FROM claim_events e LEFT JOIN fixes_{name} f ON e.claim_id = f.claim_id
)"""


CLAIMS_AS_OF_SQL = f"WITH {_as_of(12)}\nSELECT * FROM claims_v"

CHANGE_HISTORY_SQL = """
SELECT CAST(0 AS BIGINT) AS version, TIMESTAMP '2026-09-30 00:00:00' AS "timestamp", 'WRITE' AS operation
UNION ALL
SELECT version, timezone('UTC', min(committed_at)), 'UPDATE' FROM claim_corrections GROUP BY version
ORDER BY version"""

_DIFF_SIDE = """
{name}_latest AS (
    SELECT claim_id, billed_amount FROM (
        SELECT *, row_number() OVER (
            PARTITION BY claim_id
            ORDER BY submitted_at DESC NULLS LAST, billed_amount DESC NULLS LAST,
                     provider_id DESC NULLS LAST, patient_id DESC NULLS LAST,
                     procedure_code DESC NULLS LAST, procedure_desc DESC NULLS LAST) AS rn
        FROM {name})
    WHERE rn = 1 AND claim_id IS NOT NULL
)"""

VERSION_DIFF_SQL = f"""WITH {_as_of(0, "v_old")}, {_as_of(24, "v_new")},
{_DIFF_SIDE.replace("{name}", "v_old")},
{_DIFF_SIDE.replace("{name}", "v_new")}
SELECT a.claim_id, a.billed_amount AS old_billed_amount, b.billed_amount AS new_billed_amount
FROM v_old_latest a JOIN v_new_latest b ON a.claim_id = b.claim_id
WHERE a.billed_amount IS DISTINCT FROM b.billed_amount
  AND NOT (isnan(a.billed_amount) AND isnan(b.billed_amount))"""

DAILY_BILLING_AS_OF_SQL = fact_over(_as_of(12), "claims_v")

CLAIM_CORRECTION_SQL = """
SELECT claim_id, patient_id, provider_id, procedure_code, procedure_desc,
       CASE WHEN claim_id = (SELECT min(claim_id) FROM claim_events) THEN 275.0 ELSE billed_amount END
           AS billed_amount,
       submitted_at
FROM claim_events"""


def _fact_cte(version: int, name: str) -> str:
    latest = _LATEST_OF.replace("{source}", f"claims_{name}").replace("latest AS", f"latest_{name} AS")
    silver = _SILVER.replace("silver AS", f"silver_{name} AS").replace("FROM latest", f"FROM latest_{name}")
    daily = _DAILY.replace("daily AS", f"daily_{name} AS").replace("FROM silver", f"FROM silver_{name}")
    fact = (_FACT.replace("framed AS", f"framed_{name} AS").replace("FROM daily", f"FROM daily_{name}")
            .replace("fact AS", f"fact_{name} AS").replace("FROM framed", f"FROM framed_{name}"))
    return f"{_as_of(version, f'claims_{name}')},\n{latest},\n{silver},\n{daily},\n{fact}"


SPIKE_CHANGES_AFTER_CORRECTIONS_SQL = f"""WITH {_fact_cte(0, "before")},
{_fact_cte(24, "after")}
SELECT coalesce(b.provider_id, a.provider_id) AS provider_id,
       coalesce(b.claim_date, a.claim_date) AS claim_date,
       b.is_billing_spike AS spike_before, a.is_billing_spike AS spike_after
FROM fact_before b FULL OUTER JOIN fact_after a
  ON b.provider_id IS NOT DISTINCT FROM a.provider_id AND b.claim_date IS NOT DISTINCT FROM a.claim_date
WHERE b.is_billing_spike IS DISTINCT FROM a.is_billing_spike"""

SERVING_ROUNDTRIP_SQL = PROVIDER_DAILY_BILLING_SQL

END_TO_END_SQL = QUALITY_REPORT_SQL.replace(
    "SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,",
    "SELECT * FROM (SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,"
) + """)
WHERE table_name <> 'mart_fraud_signals'
   OR (SELECT sum(failures) FROM counts WHERE table_name <> 'mart_fraud_signals') = 0"""

# Rewrites keep every Bronze row: the compacted and the clustered copy read back as Bronze.
COMPACT_TABLE_SQL = BRONZE_APPEND_SQL
CLUSTER_TABLE_SQL = BRONZE_APPEND_SQL

CORRECTION_WALKTHROUGH_SQL = f"""WITH {_LATEST}
SELECT (SELECT count(*) FROM claim_events) AS row_count,
       (SELECT min(claim_id) FROM claim_events) AS updated_claim_id,
       (SELECT billed_amount FROM latest WHERE claim_id = (SELECT min(claim_id) FROM claim_events))
           AS old_billed_amount,
       CAST(275.0 AS DOUBLE) AS new_billed_amount,
       ['WRITE', 'UPDATE'] AS operations"""

MATERIALIZE_MODELS_SQL = f"""{WITH_MART},
dim AS (SELECT DISTINCT provider_id FROM silver)
SELECT 'silver' AS namespace, 'stg_claims__submitted' AS name, 'view' AS kind,
       (SELECT count(*) FROM silver) AS rows
UNION ALL SELECT 'gold', 'dim_providers', 'table', (SELECT count(*) FROM dim)
UNION ALL SELECT 'gold', 'fct_provider_daily_billing', 'table', (SELECT count(*) FROM fact)
UNION ALL SELECT 'serving', 'stg_provider_daily_billing', 'view', (SELECT count(*) FROM mart)
UNION ALL SELECT 'serving', 'mart_fraud_signals', 'table', (SELECT count(*) FROM mart)"""

# --- JSON claims: topic messages and landing lines ----------------------------------------------

_TEXT_FIELDS = ["claim_id", "patient_id", "provider_id", "procedure_code", "procedure_desc",
                "submitted_at"]


def _json_field(name: str) -> str:
    path = f"'$.{name}'"
    if name == "billed_amount":
        return (f"CASE WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END AS {name}")
    return (f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract(j, {path}) AS VARCHAR) END AS {name}")


_CLAIM_COLUMNS = ", ".join(_json_field(c) for c in
                           ["claim_id", "patient_id", "provider_id", "procedure_code",
                            "procedure_desc", "billed_amount", "submitted_at"])

_JSON_OBJECT = "CASE WHEN json_valid(_text) AND json_type(_text) = 'OBJECT' THEN CAST(_text AS JSON) END"

# Topic messages decoded with the claim schema; undecodable values give all-NULL rows.
_TOPIC = f"""
topic_text AS (SELECT *, TRY(decode(value)) AS _text FROM claim_messages),
topic_json AS (SELECT *, {_JSON_OBJECT} AS j FROM topic_text),
decoded AS (
    SELECT {_CLAIM_COLUMNS}, "partition", "offset", timezone('UTC', "timestamp") AS broker_at
    FROM topic_json
),
streamed AS (
    SELECT claim_id, patient_id, provider_id, procedure_code, procedure_desc, billed_amount,
           submitted_at, {_submitted_date('submitted_at')} AS submitted_date
    FROM decoded
)"""

RAW_COLUMNS = "claim_id, patient_id, provider_id, procedure_code, procedure_desc, billed_amount, submitted_at"

MESSAGE_DECODE_SQL = f"WITH {_TOPIC}\nSELECT {RAW_COLUMNS} FROM decoded"

STREAM_BRONZE_INGEST_SQL = f"WITH {_TOPIC}\nSELECT * FROM streamed"

BRONZE_PROMOTE_SQL = f"""WITH {_TOPIC}
SELECT {BRONZE_SELECT} FROM claim_events
UNION ALL
SELECT * FROM streamed"""

STREAM_REPLAY_DEDUP_SQL = (f"WITH {_TOPIC},\n{_LATEST_OF.replace('{source}', 'streamed')},\n{_SILVER}\n"
                           "SELECT * FROM silver")

DUPLICATE_AUDIT_SQL = f"""WITH {_TOPIC}
SELECT claim_id, count(*) AS occurrence_count FROM streamed GROUP BY claim_id HAVING count(*) > 1
ORDER BY occurrence_count DESC, claim_id ASC NULLS FIRST LIMIT 10"""

LATE_MESSAGE_DATES_SQL = f"""WITH {_TOPIC},
lagged AS (
    SELECT {_submitted_date('submitted_at')} AS submitted_date, broker_at FROM decoded
)
SELECT submitted_date, count(*) AS messages,
       count(*) FILTER (WHERE CAST(broker_at AS DATE) > submitted_date) AS late_messages,
       CAST(max(date_diff('day', submitted_date, CAST(broker_at AS DATE))) AS INTEGER) AS max_lag_days
FROM lagged WHERE submitted_date IS NOT NULL GROUP BY submitted_date"""

STREAM_DELIVERY_LAG_SQL = f"""WITH {_TOPIC},
lagged AS (
    SELECT *, epoch_us(broker_at) - epoch_us({_utc('submitted_at')}) AS lag_us FROM decoded
)
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE claim_id IS NULL AND patient_id IS NULL AND provider_id IS NULL
                          AND procedure_code IS NULL AND procedure_desc IS NULL
                          AND billed_amount IS NULL AND submitted_at IS NULL) AS undecodable,
       min("offset") AS first_offset, max("offset") AS last_offset,
       avg(lag_us) / 1000000.0 AS avg_lag_seconds, max(lag_us) / 1000000.0 AS max_lag_seconds,
       count(*) FILTER (WHERE lag_us > 86400000000) AS late_messages
FROM lagged GROUP BY "partition" """

INCREMENTAL_DAILY_BILLING_SQL = fact_over(
    f"{_TOPIC.strip()},\nall_rows AS (SELECT {RAW_COLUMNS} FROM claim_events "
    f"UNION ALL SELECT {RAW_COLUMNS} FROM decoded)", "all_rows")


def _silver_named(name: str, source: str) -> str:
    latest = _LATEST_OF.replace("{source}", source).replace("latest AS", f"latest_{name} AS")
    return (latest + ",\n" + _SILVER.replace("silver AS", f"silver_{name} AS")
            .replace("FROM latest", f"FROM latest_{name}"))


PROVIDER_DAY_REBUILD_PLAN_SQL = f"""WITH {_TOPIC.strip()},
all_rows AS (SELECT {RAW_COLUMNS} FROM claim_events UNION ALL SELECT {RAW_COLUMNS} FROM decoded),
late_ids AS (
    SELECT DISTINCT claim_id FROM decoded
    WHERE claim_id IS NOT NULL AND CAST(broker_at AS DATE) > {_submitted_date('submitted_at')}
),
{_silver_named("before", "claim_events")},
{_silver_named("after", "all_rows")},
{_DAILY.replace("FROM silver", "FROM silver_after")},
{_FACT},
touched_claims AS (
    SELECT DISTINCT claim_id, provider_id, date_trunc('day', submitted_at) AS claim_date
    FROM (SELECT * FROM silver_before UNION ALL SELECT * FROM silver_after)
    WHERE claim_id IN (SELECT claim_id FROM late_ids)
),
touched AS (
    SELECT provider_id, CAST(claim_date AS TIMESTAMP) AS claim_date, count(*) AS late_claims
    FROM touched_claims GROUP BY 1, 2
),
marked AS (
    SELECT coalesce(f.provider_id, t.provider_id) AS provider_id,
           CASE WHEN f.provider_id IS NULL THEN t.claim_date ELSE f.claim_date END AS claim_date,
           CAST(coalesce(t.late_claims, 0) AS BIGINT) AS late_claims,
           f.provider_id IS NOT NULL AS present
    FROM (SELECT provider_id, claim_date FROM fact) f
    FULL OUTER JOIN touched t
      ON t.provider_id = f.provider_id AND t.claim_date IS NOT DISTINCT FROM f.claim_date
),
windowed AS (
    SELECT *, max(late_claims > 0) OVER (PARTITION BY provider_id ORDER BY claim_date ASC NULLS FIRST
                                         ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS touched_frame
    FROM marked
)
SELECT provider_id, CAST(claim_date AS DATE) AS claim_date, late_claims,
       CASE WHEN NOT present THEN 'removed' WHEN late_claims > 0 THEN 'late_claims'
            ELSE 'baseline' END AS reason
FROM windowed WHERE touched_frame"""


PROVIDER_WEEKLY_ROLLUP_SQL = f"""{_SIGNALS}
SELECT provider_id, CAST(date_trunc('week', claim_date) AS DATE) AS week_start,
       count(*) AS active_days, sum(claims_count) AS claims_count,
       CAST(sum(total_billed) AS DECIMAL(20,2)) AS total_billed,
       count(*) FILTER (WHERE is_billing_spike) AS spike_days,
       count(*) FILTER (WHERE is_billing_spike) / count(*) AS spike_share
FROM signals GROUP BY 1, 2"""

# Distinct patients are counted exactly (a count well inside any estimate's error bound).
APPROX_DISTINCT_PATIENTS_SQL = f"""{WITH_SILVER}
SELECT provider_id, count(*) AS claims, count(DISTINCT patient_id) AS approx_patients
FROM silver GROUP BY provider_id"""


PROVIDER_SPIKE_RECURRENCE_SQL = f"""{_SIGNALS},
weeks AS (SELECT DISTINCT provider_id, CAST(date_trunc('week', claim_date) AS DATE) AS week
          FROM signals WHERE is_billing_spike),
runs AS (
    SELECT provider_id,
           week - CAST(7 * row_number() OVER (PARTITION BY provider_id ORDER BY week) AS INTEGER) AS grp
    FROM weeks
),
longest AS (SELECT provider_id, max(n) AS longest_run_weeks
            FROM (SELECT provider_id, grp, count(*) AS n FROM runs GROUP BY 1, 2) GROUP BY 1)
SELECT w.provider_id, count(*) AS spike_weeks, max(l.longest_run_weeks) AS longest_run_weeks,
       min(w.week) AS first_spike_week, max(w.week) AS last_spike_week
FROM weeks w JOIN longest l ON l.provider_id = w.provider_id
GROUP BY w.provider_id"""
