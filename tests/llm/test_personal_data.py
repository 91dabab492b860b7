"""Personal data: the four common kinds against a plain reading with Python's own patterns."""

import hashlib
import re

from pyspark.sql import functions as F

from claimsight.llm import jobs, pii

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def accepted(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(x) <= 255 for x in hit.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def spans(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(BASE.items())
             for m in re.finditer(p, text or "") if accepted(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


# Made up for the test: no address, number or account here belongs to anyone.
ODD = [
    None, "", " ", "a@b.c.d%x@y.z and a@b", "@.@", "ü a.b@ex-ample.org\U0001F600 x@y.zz", "1.2.3.4.5.6.7.8 0001.2.3.255 256.1.1.1",
    "4111 1111-1111 1111 4111111111111111 4111111111111112", "call +1 (578) 555-6437. +12 +123456789012345678",
    "12 " * 3000, "9" * 20000, "a" * 20000, "x@y" + ".z" * 20000, "1." * 20000, "+1" + "-" * 20000 + "1",
    "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32", "0000 0000 0000 00", "ssn 078-05-1120 or 078-05-1120",
]


def test_matches_plain_reading(spark):
    rows = [(i, t) for i, t in enumerate(ODD)]
    found = pii.find(spark.createDataFrame(rows, "id long, text string")).collect()
    for r in found:
        base = [f"{s.kind}:{s.start}:{s.end}" for s in r.pii if s.kind in BASE]
        assert base == spans(r.text), (r.text or "")[:80]
        assert all(r.text[s.start:s.end] == s.text for s in r.pii)


def test_checksum_and_context_decide_on_further_kinds(spark):
    docs = spark.createDataFrame([(ODD[15],), (ODD[17],), ("x " * 30 + "078-05-1120",)], "text string")
    kinds = [[s.kind for s in r.pii] for r in pii.find(docs).collect()]
    assert kinds == [["iban"], ["national_id"], []]


def test_mask_joins_overlaps_and_keeps_the_rest(spark):
    docs = spark.createDataFrame([("to a@b.cc or +4111111111111111, ok",), ("clean",), (None,)], "text string")
    masked = [r[0] for r in pii.find(docs).select(pii.mask(F.col("text"), F.col("pii"))).collect()]
    assert masked[1:] == ["clean", None]
    assert masked[0].startswith("to <email> or ") and masked[0].endswith(", ok") and "4111" not in masked[0]


def test_many_matches_in_one_text(spark):
    # 100,000 made-up addresses; every seventh text between them is longer than a block.
    parts = [f"u{i}@example.org" + (" é\U0001F600" * 900 if i % 14_000 == 7 else " ") for i in range(100_000)]
    docs = spark.createDataFrame([("".join(parts),)], "text string")
    row = pii.find(docs).withColumn("masked", pii.mask(F.col("text"), F.col("pii"))).first()
    assert [f"{s.kind}:{s.start}:{s.end}" for s in row.pii] == spans(row.text)
    assert row.masked == re.sub(r"u\d+@example.org", "<email>", row.text)


def test_tables(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(r.n_email for r in rows)
    for r in rows:
        want = spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in BASE]


def test_runs_without_python(spark, small_dir):
    plan = jobs.personal_data(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table_and_clashing_column(spark):
    docs = spark.createDataFrame([], "text string, pii long, kind string")
    assert pii.find(docs).count() == 0
    assert pii.find(spark.createDataFrame([("a@b.cc", 1)], "text string, pii long")).first().pii[0].kind == "email"


