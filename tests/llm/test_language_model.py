"""Language model: exact base scores, counts read back from the filter, and better held-out scores."""

import re
import zlib
from collections import Counter
from math import floor, log, log10

import numpy as np
import pyarrow as pa
import pytest

from claimsight.llm import jobs, language_model
from claimsight.llm.texts import mix, word_hashes


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check(rows, learned):
    """Rows of (text, n_tokens, n_known, base_score) against counting in plain Python."""
    counts = Counter(w for t in learned for w in words(t))
    unseen = sum(counts.values()) + len(counts) + 1
    for text, n_tokens, n_known, base in rows:
        found = words(text)
        assert (n_tokens, n_known) == (len(found), sum(counts[w] > 0 for w in found))
        assert base == pytest.approx(sum(log10((counts[w] + 1) / unseen) for w in found), rel=1e-9)
    return sum(counts.values())


TEXTS = [None, "", " \n", "The cat sat", "the cat ran É é", "the " * 3000, "on the mat the cat sat", "a\x85b c"]


@pytest.mark.parametrize("limit", [8_000_000, 0])
def test_odd_texts_with_and_without_broadcast_counts(spark, monkeypatch, limit):
    monkeypatch.setattr(language_model, "MOST_BROADCAST_WORDS", limit)
    docs = spark.createDataFrame([(t, 1) for t in [*TEXTS, "the dog", "The cat sat"]], "text string, fluency int")
    model = language_model.learn(docs.where("text is null or text <> 'the dog'"))
    rows = language_model.score(docs, model).collect()
    assert len(rows) == 10
    check([(r.text, r.fluency.n_tokens, r.fluency.n_known, r.fluency.base_score) for r in rows], [*TEXTS, "The cat sat"])
    assert all(r.fluency.score < 0 for r in rows)
    assert language_model.score(docs, language_model.learn(docs.limit(0))).count() == 10


def test_filter_returns_counts_to_the_level(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_PAIRS", 1000)
    monkeypatch.setattr(language_model, "BITS_PER_WORD", 30)
    times = {f"w{i}": 1 + i % 40 for i in range(800)}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in times.items()], "text string")
    model = language_model.learn(docs)
    assert model.filter.segment_bits > 3
    got = model.filter.counts(mix(word_hashes([w.encode() for w in times])[0]))
    assert np.mean(np.abs(np.log(got / np.array([*times.values()]))) <= np.log(1.5)) > 0.99
    assert np.mean(model.filter.counts(mix(np.arange(5000, dtype=np.uint64) + np.uint64(99))) > 0) < 0.02


def test_filter_grows_and_scores_alike_broadcast_or_in_segments(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_PAIRS", 1000)
    monkeypatch.setattr(language_model, "BUFFER_WORDS", 3000)
    texts = [*TEXTS, *(" ".join(f"w{i * j % 700}" for j in range(40)) for i in range(200)), *["copied text"] * 50]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    learned = docs.where("id % 7 <> 2 or id < 8")
    scores = lambda model: {r.id: r.fluency for r in language_model.score(docs, model).collect()}
    whole = scores(language_model.learn(learned))
    monkeypatch.setattr(language_model, "MOST_BROADCAST_BYTES", 100)
    model = language_model.learn(learned)
    assert model.filter.size << model.filter.segment_bits >= language_model.BITS_PER_WORD * model.total
    for limit in 8_000_000, 0:
        monkeypatch.setattr(language_model, "MOST_BROADCAST_WORDS", limit)
        apart = scores(model)
        assert len(apart) == len(texts)
        assert all(apart[i] == pytest.approx(whole[i], rel=1e-9) for i in whole)


def about(n):
    """A count as the filter gives it back: the middle of its level."""
    level = 1 + floor(log(n) / log(1.5)) if n else 0
    return 1.5 ** (level - 1) * 1.25 if level > 1 else level


def test_scores_follow_from_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_PAIRS", 1000)
    monkeypatch.setattr(language_model, "BITS_PER_WORD", 3000)  # so that no entry is found by chance
    texts = [*TEXTS, *(" ".join(f"w{i * j % 90}" for j in range(30)) for i in range(60))]
    docs = spark.createDataFrame([(t,) for t in [*texts, "the w1 w2 new w1"]], "text string")
    rows = language_model.score(docs, language_model.learn(docs.where("text is null or text not like '%new%'"))).collect()
    split = lambda t: [None, *words(t)]
    single = Counter(w for t in texts for w in words(t))
    pairs = Counter(p for t in texts for p in zip(split(t), split(t)[1:]))
    unseen = single.total() + len(single) + 1
    for r in rows:
        want = 0
        for a, b in zip(split(r.text), split(r.text)[1:]):
            both = min(about(pairs[a, b]), about(single[a]), about(single[b]))
            want += log10((both + 2 * (about(single[b]) + 1) / unseen) / (about(single[a]) + 2))
        assert r.fluency.score == pytest.approx(want, rel=1e-9)


def test_only_segments_that_occur_are_written():
    batch = pa.RecordBatch.from_pydict({"text": [b"the cat sat down"]})
    found = [x for b in language_model._count_segments(16)(iter([batch])) for x in b["segment"].to_pylist()]
    assert len(found) <= 10 and len(set(found)) == len(found)


def test_tables(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    out = {d for d in texts if zlib.crc32(str(d).encode()) % 7 == 2}
    rows = jobs.document_fluency(spark, small_dir).collect()
    total = check([(texts[r.doc_id], r.n_tokens, r.n_known, r.base_score) for r in rows], [t for d, t in texts.items() if d not in out])
    assert {r.train_tokens for r in rows} == {total} and {r.doc_id for r in rows if r.held_out} == out
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
