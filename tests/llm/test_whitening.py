"""Whitening against covariances of centred vectors in whole numbers."""

import math
from fractions import Fraction

import numpy as np
import pytest

from claimsight.llm import jobs, whitening


def plain(vectors):
    """Whole vectors, the distinct ones' number and sums, and their covariance matrix, from exact products."""
    whole = [tuple(math.floor(64 * float(c)) + 1_000_000 for c in v) for v in vectors]
    fitted = sorted(set(whole))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    y = np.array([[n * c - s for c, s in zip(v, sums)] for v in fitted], object)
    products = y.T.dot(y)
    return whole, n, sums, np.array([[float(Fraction(int(p), n ** 3)) for p in row] for row in products])


def check(found, vectors, components):
    """``found`` has (deviation, values, explained, identity_error) for each vector in order."""
    whole, n, sums, covariance = plain(vectors)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    want = np.array([[n * c - s for c, s in zip(v, sums)] for v in whole]) / n @ axes[:, order] / np.sqrt(variances[order])
    got = np.array([values for _, values, _, _ in found])
    same_side = np.sign((got * want).sum(axis=0))
    assert np.allclose(got, want * same_side, atol=1e-7)
    assert [d for d, *_ in found] == [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in whole]
    assert np.allclose([e for _, _, e, _ in found], variances[order] / np.trace(covariance), rtol=1e-9)
    assert {e for *_, e in found} == {found[0][3]} and found[0][3] < 1e-9


def test_odd_vectors_and_copies(spark):
    rng = np.random.default_rng(5)
    mix = rng.standard_normal((6, 6))
    good = (rng.standard_normal((90, 6)) @ mix + [0, 5, -5, 0, 100, 0]).tolist()
    good += [good[0]] * 40 + [[c + 1e-9 for c in good[1]]]
    odd = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "kept") for i, v in enumerate(good + odd)]
    table = spark.createDataFrame(rows, "id long, embedding array<double>, x string").repartition(7)
    model = whitening.fit(table, components=4)
    found = {r.id: r for r in whitening.whiten(table, model).collect()}
    assert len(found) == len(rows) and all(found[i].whitened is None for i in range(len(good), len(rows)))
    check([(*found[i].whitened, model.shares, model.error) for i in range(len(good))], good, 4)


def test_directions_without_variance_are_left_out(spark):
    table = spark.createDataFrame([([float(i), 2.0 * i, 7.0],) for i in range(20)], "embedding array<double>")
    model = whitening.fit(table)
    assert model.shares == pytest.approx([1.0]) and model.error < 1e-9
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<double>")
    assert [tuple(r.whitened) for r in whitening.whiten(same, whitening.fit(same)).collect()] == [(0, [])] * 3


def test_empty_table(spark):
    table = spark.createDataFrame([(None,)], "embedding array<float>")
    assert whitening.fit(table) is None and whitening.fit(table.limit(0)) is None
    assert whitening.whiten(table, None).first().whitened is None


def test_tables(spark, small_dir):
    source = dict(spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect())
    rows = {}
    for r in sorted(jobs.whitened_embeddings(spark, small_dir).collect(), key=lambda r: (r.vec_id, r.component)):
        rows.setdefault(r.vec_id, []).append(r)
    assert set(rows) == set(source) and all([r.component for r in v] == list(range(1, 17)) for v in rows.values())
    check([(v[0].deviation, [r.whitened for r in v], [r.explained for r in v], v[0].identity_error) for v in rows.values()],
          [source[i] for i in rows], 16)
