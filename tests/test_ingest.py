"""Message topic, landing-line checks and the streaming ingest against brute-force references."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimsight.plans import ingest as I
from claimsight.plans import reference_sql as R
from claimsight.schemas import CLAIM_FIELDS
from claimsight.sources import messages
from oracle import assert_same_rows, duckdb_rows, normalize

STRING_FIELDS = [c for c in CLAIM_FIELDS if c != "billed_amount"]


def decode_value(raw):
    """Brute-force reading of one message value, following the claim schema's rules."""
    if raw is None:
        return (None,) * 7
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return (None,) * 7
    if not isinstance(obj, dict):
        return (None,) * 7
    out = []
    for c in CLAIM_FIELDS:
        v = obj.get(c)
        if c == "billed_amount":
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        elif isinstance(v, str):
            out.append(v)
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append(json.dumps(v))
        else:
            out.append(None)
    return tuple(out)


def as_counter(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def test_message_decode_matches_brute_force(spark, odd_dir):
    _, values = duckdb_rows("SELECT value FROM claim_messages", odd_dir)
    want = as_counter(decode_value(v) for (v,) in values)
    got = as_counter(I.message_decode(spark, odd_dir).collect())
    assert got == want


def test_message_encode_round_trips(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/claim_events.parquet")
    encoded = messages.encode_messages(raw)
    decoded = messages.decode_messages(encoded)
    assert as_counter(decoded.collect()) == as_counter(raw.select(*CLAIM_FIELDS).collect())
    keys = encoded.select(F.col("key").cast("string").alias("k")).collect()
    ids = raw.select(F.nullif("claim_id", F.lit("")).alias("k")).collect()
    assert Counter(r.k for r in keys) == Counter(r.k for r in ids)


def test_publish_keeps_each_key_in_one_partition(spark, odd_dir):
    published = I.message_publish(spark, odd_dir)
    assert published.count() == spark.read.parquet(f"{odd_dir}/claim_events.parquet").count()
    spread = (published.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.count_distinct("partition").alias("n")).where("n > 1").count())
    assert spread == 0
    assert published.where((F.col("partition") < 0) | (F.col("partition") > 11)).count() == 0


@pytest.mark.parametrize("name,job,sql", [
    ("message_redeliveries", I.message_redeliveries, R.MESSAGE_REDELIVERIES_SQL),
    ("key_partition_violations", I.key_partition_violations, R.KEY_PARTITION_VIOLATIONS_SQL),
])
def test_topic_audits_match_reference(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def strip_line(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def is_corrupt(line):
    text = strip_line(line)
    if text.strip() == "":
        return False
    try:
        return not isinstance(json.loads(text), dict)
    except ValueError:
        return True


def test_corrupt_lines_match_brute_force(spark, odd_dir):
    _, rows = duckdb_rows("SELECT file_name, line_no, line FROM landing_lines", odd_dir)
    want = Counter(r for r in rows if is_corrupt(r[2]))
    got = Counter(tuple(r) for r in I.corrupt_landing_lines(spark, odd_dir).collect())
    assert want and got == want


def test_late_message_dates_match_brute_force(spark, odd_dir):
    _, rows = duckdb_rows("SELECT value, timezone('UTC', \"timestamp\") FROM claim_messages", odd_dir)
    decoded = spark.createDataFrame([(decode_value(v)[6], ts) for v, ts in rows],
                                    "submitted_at string, ts timestamp")
    dates = {r.s: r.d for r in decoded.select(F.col("submitted_at").alias("s"),
                                              F.expr("CASE WHEN submitted_at RLIKE '^\\\\d{4}-\\\\d{2}-\\\\d{2}([T ]\\\\d{2}:\\\\d{2}:\\\\d{2}(\\\\.\\\\d{1,9})?(Z|[+-]\\\\d{2}:\\\\d{2})?)?$' AND try_cast(submitted_at AS timestamp) IS NOT NULL THEN to_date(substr(submitted_at, 1, 10)) END").alias("d")).collect()}
    want = {}
    for v, ts in rows:
        d = dates.get(decode_value(v)[6])
        if d is None:
            continue
        lag = (ts.date() - d).days
        n, late, mx = want.get(d, (0, 0, None))
        want[d] = (n + 1, late + (lag > 0), lag if mx is None else max(mx, lag))
    got = {r.submitted_date: (r.messages, r.late_messages, r.max_lag_days)
           for r in I.late_message_dates(spark, odd_dir).collect()}
    assert got == want


def test_stream_equals_batch(spark, odd_dir):
    streamed = I.stream_bronze_ingest(spark, odd_dir)
    batch = messages.decode_to_bronze(spark.read.parquet(f"{odd_dir}/claim_messages.parquet"))
    assert as_counter(streamed.collect()) == as_counter(batch.select(streamed.columns).collect())
    undecodable = F.col("submitted_at").isNull()
    assert streamed.where(undecodable & F.col("submitted_date").isNotNull()).count() == 0


def test_stream_resumes_from_checkpoint(spark, odd_dir):
    topic = (odd_dir, {"pathGlobFilter": "claim_messages.parquet"})
    out = I.stream_into(spark, topic)
    first = spark.read.parquet(out).count()
    work = out.rsplit("/", 1)[0]
    I.stream_into(spark, topic, output=out, checkpoint=f"{work}/checkpoint")
    assert spark.read.parquet(out).count() == first


def test_promote_appends_stream_rows_by_name(spark, odd_dir):
    promoted = I.bronze_promote(spark, odd_dir)
    streamed = I.stream_bronze_ingest(spark, odd_dir)
    bronze = I.bronze_append(spark, odd_dir)
    assert as_counter(promoted.collect()) == as_counter(bronze.unionByName(streamed).collect())


def test_stream_replay_dedup_is_silver_of_messages(spark, odd_dir):
    from claimsight.operators import silver
    got = I.stream_replay_dedup(spark, odd_dir)
    batch = messages.decode_messages(spark.read.parquet(f"{odd_dir}/claim_messages.parquet"))
    assert as_counter(got.collect()) == as_counter(silver.silver_claims(batch).collect())
    assert got.where(F.col("claim_id").isNull()).count() == 0


@pytest.mark.parametrize("name,job,sql", [
    ("message_decode", I.message_decode, R.MESSAGE_DECODE_SQL),
    ("stream_bronze_ingest", I.stream_bronze_ingest, R.STREAM_BRONZE_INGEST_SQL),
    ("stream_replay_dedup", I.stream_replay_dedup, R.STREAM_REPLAY_DEDUP_SQL),
    ("duplicate_audit", I.duplicate_audit, R.DUPLICATE_AUDIT_SQL),
    ("late_message_dates", I.late_message_dates, R.LATE_MESSAGE_DATES_SQL),
], ids=lambda v: v if isinstance(v, str) else "")
def test_topic_queries_match_reference(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_decode_field_types(spark):
    # Message values made up for the test.
    values = [b'{"claim_id": {"x": 1}, "patient_id": [1, 2], "provider_id": "{kept}", '
              b'"procedure_code": 99213, "billed_amount": "12.5", "submitted_at": null}',
              b'{"claim_id": "c1", "billed_amount": NaN, "provider_id": {"n": 1}}',
              b'[]', b'{bad', None]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = [tuple(r) for r in messages.decode_messages(df).collect()]
    assert rows[0] == (None, None, "{kept}", "99213", None, None, None)
    assert rows[1][0] == "c1" and rows[1][5] != rows[1][5]
    assert rows[2] == rows[3] == rows[4] == (None,) * 7


def test_encoded_amounts_are_bare_numbers(spark):
    import json
    import math
    from claimsight.schemas import RAW_CLAIM_SCHEMA
    from claimsight.sources import messages
    row = ("c", None, 'say "billed_amount":"NaN"', "1", "d", float("nan"), "2026-07-02")
    value = messages.encode_messages(spark.createDataFrame([row], RAW_CLAIM_SCHEMA)).first().value
    back = json.loads(bytes(value))
    assert math.isnan(back["billed_amount"]) and back["provider_id"] == row[2]


def test_topic_in_part_files_streams_whole(spark, small_dir, tmp_path):
    from claimsight.plans import ingest
    topic = spark.read.parquet(f"{small_dir}/claim_messages.parquet")
    topic.repartition(3).write.parquet(f"{tmp_path}/claim_messages.parquet")
    assert ingest.stream_bronze_ingest(spark, str(tmp_path)).count() == topic.count()


# Made-up values that close the list or object that the reader is in, and go on.
ENDS_EARLY = ['{"claim_id":"a"}]', '{"claim_id":"a"}] more', '{"claim_id":"a"}],[{"claim_id":"b"}', '{"claim_id":"a"}}',
              '{"claim_id":"a"},"b":{"x":1}', '{"claim_id":"a"},{"claim_id":"b"}', "{'claim_id':'a'}"]


def json_kind(value):
    names = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return names.get(type(value), "number")


def test_field_profile(spark, odd_dir):
    _, rows = duckdb_rows("SELECT file_name, line_no, line FROM landing_lines", odd_dir)
    found = {}
    for name, _, line in rows:
        if strip_line(line).strip() and not is_corrupt(line):
            for field, value in json.loads(strip_line(line)).items():
                found.setdefault((field, json_kind(value)), []).append(name)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in I.landing_field_profile(spark, odd_dir).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in found.items()}
