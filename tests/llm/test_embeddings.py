"""Near-duplicate embeddings against the cosines of all pairs."""

import numpy as np
from llm.test_near_duplicates import smallest

from claimsight.llm import embeddings, jobs


def plain(rows):
    """Links and smallest reachable key of each row, from all pairs."""
    good = [(k, np.array(v, float)) for k, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.stack([v / np.linalg.norm(v) for _, v in good])
    near = x @ x.T >= 0.95
    keys = [k for k, _ in good]
    least = smallest([k for k, _ in rows], [(keys[i], keys[j]) for i, j in zip(*np.nonzero(near)) if i < j])
    links = {k: int(n) - 1 for k, n in zip(keys, near.sum(axis=1))}
    return {k: (links.get(k, 0), least[k], least[k] == k) for k, _ in rows}


def test_groups_in_blocks_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    rng = np.random.default_rng(1)
    vectors = []
    for size in (1, 2, 30, 150):
        for _ in range(6):
            centre = rng.standard_normal(24)
            vectors += [(centre + 0.2 * rng.standard_normal(24)).tolist() for _ in range(size)]
    vectors += [vectors[0]] * 60 + [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(k, v, 0) for k, v in rows], "vec_id long, embedding array<double>, node int")
    found = {r.vec_id: tuple(r.copies) for r in embeddings.group(table).collect()}
    assert found == plain(rows)
    assert embeddings.group(table.limit(0)).count() == 0


def test_codes_grow_with_the_table():
    assert embeddings.code_size(10, 0.95)[0] == 1
    bits, tables = embeddings.code_size(10**9, 0.95)
    assert bits == 20 and (1 - 0.8989**bits) ** tables < 2e-5


def test_tables(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in jobs.embedding_copies(spark, small_dir).collect()}
    assert found == plain(rows)
