"""Toxicity: exact neighbours against comparing every example, and accuracy on held-out labels."""

import math
import random

from claimsight.llm import jobs, toxicity


def test_index_finds_the_nearest_examples():
    rng = random.Random(5)
    rarity = {f"t{i}": rng.uniform(1, 6) for i in range(40)}
    draw = lambda: {f"t{rng.randrange(45)}": rng.randint(1, 5) for _ in range(rng.randint(1, 6))}
    examples = [(str(i), i % 2, draw()) for i in range(900)]
    index = toxicity.Index(examples, rarity, 0.1)

    def cosine(a, b):
        weigh = lambda terms: {t: (1 + math.log(n)) * rarity[t] for t, n in terms.items() if t in rarity}
        a, b = weigh(a), weigh(b)
        size = math.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values()))
        return sum(w * b.get(t, 0) for t, w in a.items()) / size if size else 0.0

    for _ in range(60):
        query = draw()
        want = sorted((cosine(query, terms) for _, _, terms in examples), reverse=True)[:15]
        got = index.nearest(vector, 15) if (vector := index.vector(query)) else []
        assert len(got) == sum(w > 0 for w in want)
        assert all(abs(g[0] - w) < 1e-9 for g, w in zip(got, want))
        for similarity, place in got:
            terms = next(e[2] for e in examples if e[0] == index.keys[place])
            assert abs(cosine(query, terms) - similarity) < 1e-9


def test_held_out_labels(spark, medium_dir):
    # The smaller tables hold too few labelled texts to learn from.
    folder = medium_dir.replace("sf0.01", "sf0.1")
    rows = {r.doc_id: r for r in jobs.toxic_documents(spark, folder).collect()}
    labels = [r for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if rows[r.doc_id].held_out]
    hit = sum(r.toxic == rows[r.doc_id].predicted == 1 for r in labels)
    assert hit >= 0.85 * sum(r.toxic for r in labels)
    assert hit >= 0.95 * sum(rows[r.doc_id].predicted for r in labels)


def test_odd_rows_and_no_labels(spark):
    # Made-up insults: "zonk" stands for a toxic word.
    own = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{c}" for c in "fghijk")
    texts = [(i, f"{own(i)} zonk you zonk zonk" if i % 2 else f"{own(i)} good day to you") for i in range(80)]
    docs = spark.createDataFrame([*texts, (None, None), (100, ""), (100, "a zonk zonk zonk")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(80)), (1, None), (None, 1), (3, 1)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.learn(docs, labels)).collect()
    assert len(found) == 83 and all(0 <= r.toxicity.score <= 1 for r in found)
    assert [r.toxicity.score >= 0.5 for r in found[-3:]] == [False, False, True]
    assert found[-1].toxicity.evidence and not found[-2].toxicity.evidence
    none = toxicity.score(docs, toxicity.learn(docs, labels.limit(0)))
    assert {r.toxicity.score for r in none.collect()} == {0.0}
