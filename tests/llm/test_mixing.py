"""Source mixing: targets against plain re-sharing, and budgets met to the word."""

import re

from claimsight.llm import jobs, mixing


def plain_targets(sizes, weights, share, epochs):
    """Share by weight, close what exceeds its limit, share the excess again until none does."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > epochs * sizes[s]}
        if not over:
            return target | {s: unit * weight[s] for s in free}
        for s in over:
            target[s] = epochs * sizes[s]
            left -= target[s]
        free -= over
    return target


def check(rows, weights=(3, 1, 2), share=1.5, epochs=2.0):
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.mix.size
        taken[r.source] = taken.get(r.source, 0) + r.mix.taken
        assert 0 <= r.mix.taken <= epochs * r.mix.size
    for source, want in plain_targets(sizes, weights, share, epochs).items():
        got = {r.mix.target for r in rows if r.source == source}
        assert len(got) == 1 and abs(got.pop() - want) < 1e-6 * max(1, want)
        assert abs(taken[source] - want) <= 1 + 3 * sum(r.source == source for r in rows) ** 0.5
        assert {r.mix.source_size for r in rows if r.source == source} == {sizes[source]}


def test_budgets_of_a_hot_source_and_odd_rows(spark):
    rows = [(i, "w " * (i % 40), "hot") for i in range(3000)] + [(i, "a b c", f"s{i % 7}") for i in range(900)]
    rows += [(None, "x y", "b"), (None, "x y", "b"), (1, None, "c"), (2, "", "c"), (3, "n " * 50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, [3, 1, 2]).collect()
    assert len(got) == len(rows)
    check(got)
    again = mixing.mix(docs.repartition(5), [3, 1, 2]).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_equal_rows_share_the_end_of_a_budget(spark):
    docs = spark.createDataFrame([(1, "a b c d", "s")] * 100, "doc_id long, text string, source string")
    got = mixing.mix(docs, [1], total_share=0.5).collect()
    assert {r.mix.taken for r in got} == {2}


def test_empty_table_and_wordless_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(empty, [1]).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [r.mix.taken for r in mixing.mix(blank, [1, 2]).collect()] == [0, 0]


def test_tables(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.source_mix(spark, small_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {
        d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in texts.items()}
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r.size for r in rows)) < 25
