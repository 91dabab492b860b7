"""Manifests against trees built one level at a time in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from claimsight.llm import jobs, manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain(leaves):
    """The root of a list of hashes, and for each leaf the siblings on its way up."""
    level, spans, paths = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for node in run:
                for leaf in spans[node]:
                    paths[leaf] += [level[other] for other in run if other != node]
        level, spans = [H(*(level[n] for n in run)) for run in runs], [sum((spans[n] for n in run), []) for run in runs]
    return level[0], paths


def plain_manifest(rows):
    """(key, group, leaf) rows to {key: (subroot, root, siblings)}; NULL comes first."""
    groups = defaultdict(list)
    for key, group, leaf in rows:
        groups[group].append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))) for g in names}
    below = {g: plain([leaf for _, leaf in trees[g]]) for g in names}
    root, tops = plain([below[g][0] for g in names])
    return sorted((str(key), leaf, below[g][0], root, "".join(path + top)) for g, top in zip(names, tops)
                  for (key, leaf), path in zip(trees[g], below[g][1]))


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_groups_of_every_size(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rng = random.Random(levels)
    sizes = {None: 5, "": 1, "Z": 2, "a": 3, "é": 70, "😀": 9, "b": 33}
    rows = [(rng.randint(0, 10**9), g) for g, n in sizes.items() for _ in range(n)]
    rows += [(7, "b"), (7, "b"), (None, "b"), (None, "b")]
    rng.shuffle(rows)
    rows = [(k, g, H(str(k), g or "")) for k, g in rows]
    table = spark.createDataFrame([(*r, "kept", 1) for r in rows], "id long, lang string, leaf string, tree string, place int")
    found = manifest.prove(table.repartition(5), "id", "lang").withColumn("again", manifest.root_of("leaf", F.col("manifest")["proof"]))
    found = found.withColumn("siblings", manifest.siblings(F.col("manifest")["proof"])).collect()
    assert sorted((str(r.id), r.leaf, r.manifest.subroot, r.manifest.root, r.siblings) for r in found) == plain_manifest(rows)
    assert all(r.again == r.manifest.root and (r.tree, r.place) == ("kept", 1) for r in found)


def test_one_row_and_none(spark):
    table = spark.createDataFrame([(1, "x", H("1"))], "id long, lang string, leaf string")
    row = manifest.prove(table, "id", "lang").first().manifest
    assert (row.subroot, row.root, row.proof) == (H("1"), H("1"), b"")
    assert manifest.prove(table.limit(0), "id", "lang").count() == 0


def test_leaves_tell_values_apart(spark):
    rows = [("a", None), ("", "a"), (None, "a"), ("a", ""), ("é1:", "1:a"), ("é", "1:1:a")]
    table = spark.createDataFrame(rows, "a string, b string")
    written = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    got = [r[0] for r in table.select(manifest.leaf("a", "b")).collect()]
    assert got == [H(written(a), written(b)) for a, b in rows] and len(set(got)) == len(rows)


def test_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d, more=0: H(*map(written, (d.doc_id, d.source, d.lang, None if d.n_chars is None else d.n_chars + more, d.text)))
    want = plain_manifest([(d.doc_id, d.lang, leaf(d)) for d in docs])
    rows = jobs.document_manifest(spark, odd_dir).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows) == [
        (*r[:4], H(r[4])) for r in want]
    changed = {d.doc_id for d in docs if crc32(str(d.doc_id).encode()) % 7 == 0 and d.n_chars is not None}
    assert {r.doc_id for r in rows if not r.verified} == changed and changed
    assert all((r.folded_root == r.root) == r.verified for r in rows)
