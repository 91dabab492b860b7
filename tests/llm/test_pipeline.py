"""The corpus pipeline's stages on made-up documents: what each drops, changes and leaves alone."""

import pytest

import corpus_pipeline as P

CLASHING = "toxicity int, copies int, leaks int, pii int, mix int, size int, taken int, kept int"


def documents(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}" if i % 5 else None, None if text is None else len(text), *range(8)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A benchmark of one passage and invented labels, by which the word 'vile' marks toxic texts."""
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([("q1", "which of these seven rivers is the longest one in all of europe")], "item_id string, text string") \
        .write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i in TOXIC)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


TOXIC = set(range(0, 200, 4))
TEXTS = [" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(20)) + (" vile" * 3 if i in TOXIC else " fine day") for i in range(200)]
ODD = [None, "", " \n", "word", "word " * 60_000, TEXTS[1], TEXTS[1], "Write to a.b@example.com or +1 (555) 010-9999 now",
       "Quiz: Which of these seven rivers is the longest one in all of Europe?"]


def kept(stage, spark, docs, folder):
    result = stage(spark, docs, folder)
    if stage is not P.mix_sources:
        assert result.columns == docs.columns
        assert all(tuple(r)[5:] == tuple(range(8)) for r in result.collect())
    return {r.doc_id: r for r in result.collect()}


def test_each_stage_on_odd_documents(spark, folder):
    docs = documents(spark, TEXTS + ODD)
    every, odd = set(range(209)), dict(enumerate(ODD, 200))
    assert set(kept(P.drop_toxic, spark, docs, folder)) == every - TOXIC
    # 'word' repeated is one shingle of five words, 'word' alone one of one.
    assert set(kept(P.drop_copies, spark, docs, folder)) == every - {205, 206}
    assert set(kept(P.drop_leaks, spark, docs, folder)) == every - {208}
    masked = kept(P.mask_personal_data, spark, docs, folder)
    assert masked[207].text == "Write to <email> or <phone> now" and masked[207].n_chars == 31
    assert {i: r.text for i, r in masked.items() if i >= 200 and i != 207} == {i: t for i, t in odd.items() if i != 207}
    mixed = kept(P.mix_sources, spark, docs, folder)
    assert not {200, 201, 202} & set(mixed) and all(0 < r.taken <= 2 * r.size for r in mixed.values())


def test_stages_on_empty_tables_and_fewer_columns(spark, folder):
    docs = documents(spark, TEXTS[:4]).select("doc_id", "text", "source")
    for _, stage in P.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        assert set(docs.columns) <= set(stage(spark, docs, folder).columns)


def test_stages_follow_each_other(spark, small_dir):
    source = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = P.run(spark, small_dir).collect()
    assert 0 < len({r.doc_id for r in rows}) == len(rows) < len(source)
    assert all(r.source == source[r.doc_id].source and r.lang == source[r.doc_id].lang for r in rows)
