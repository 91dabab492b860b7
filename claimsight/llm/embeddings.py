"""Near-duplicate embeddings: random hyperplanes propose pairs, exact cosines decide.

The signs of a vector's products with random directions form its code. Several tables of codes are
kept, and vectors that share a code in one are compared. Equal vectors are compared once. Large
buckets are cut into blocks, and each pair of blocks is a group of its own, so no task holds a whole
bucket. A pair counts in the first table in which it meets, so every link counts once, and links
leave a group only as counts and as one connection per vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small
from claimsight.llm.components import connected_components
from claimsight.llm.texts import stored

# Vectors per block, and the bucket size that the length of the codes aims at.
BLOCK = 1000
# Probability with which a pair right at the threshold shares no code in any table.
MISSED = 1e-5


def code_size(vectors: int, least: float) -> tuple[int, int]:
    """Bits per code and number of tables for this many vectors and this threshold."""
    bits = max(1, math.ceil(math.log2(max(2, vectors) / BLOCK)))
    same = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same))


def _coded(bits: int, tables: int):
    def coded(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors:
            values = np.asarray(vector.as_py(), np.float64)
            if len(values) not in planes:
                draw = np.random.default_rng([13, len(values)])
                planes[len(values)] = draw.standard_normal((len(values), tables * bits))
            signs = (values @ planes[len(values)] > 0).reshape(tables, bits)
            out.append(signs @ (1 << np.arange(bits)))
        return pa.array(out, pa.list_(pa.int64()))

    planes: dict[int, np.ndarray] = {}
    return F.arrow_udf(coded, "array<long>")


def _compared(least: float):
    """Within one pair of blocks of one bucket: each vector's links and a connection for each."""
    def compared(group: pa.Table) -> pa.Table:
        table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
        node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        vectors = np.stack(group["vector"].to_pylist()).astype(np.float64)
        codes = np.stack(group["codes"].to_pylist())[:, :table]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        left = np.flatnonzero(block == low)
        right = left if low == high else np.flatnonzero(block == high)
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= least)
        a, b = left[a], right[b]
        new = a < b if low == high else np.full(len(a), True)
        for t in range(table):
            new &= codes[a, t] != codes[b, t]
        a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        part, before = np.arange(len(node)), None
        while before is None or (part != before).any():
            before = part.copy()
            np.minimum.at(part, a, before[b])
            np.minimum.at(part, b, before[a])
            part = part[part]
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found].astype(np.int64), "other": node[part[found]]})

    return compared


def _usable(v: Column) -> Column:
    """True for vectors with finite components of which one at least isn't 0."""
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def group(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95,
          output: str = "copies") -> DataFrame:
    """Add ``output``: n_links, component_id and kept, for vectors with a cosine of at least ``least``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest key
    reachable by links, and ``kept`` marks the row that has it. Vectors that are NULL, all 0, or hold
    NULLs or numbers that aren't finite are linked with nothing, and so are vectors of different
    lengths. Rows with a NULL key take part, but are never the smallest.
    """
    node = F.when(_usable(F.col(vector)), F.xxhash64(vector))
    classes = stored(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), node.alias("node")).where("node is not null")
                     .groupBy("node", "vector").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies")))
    bits, tables = code_size(classes.count(), least)
    coded = stored(classes.select("node", "vector", "copies", _coded(bits, tables)("vector").alias("codes")))
    bucket = ["table", "code", "size"]
    places = coded.select("*", F.size("vector").alias("size"), F.posexplode("codes").alias("table", "code"))
    blocks = (places.groupBy(*bucket).count().where("count > 1")
              .select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node", "table"), F.col("blocks")).cast("int")
    pairs = (places.join(blocks, bucket).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = stored(pairs.select(*bucket, "low", "high", "block", "node", "copies", "vector", "codes")
                   .groupBy(*bucket, "low", "high").applyInArrow(_compared(least), "node long, links long, other long"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    first = classes.join(parts, "node").groupBy("component").agg(F.min("key").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = stored(classes.select("node", "key", "copies").join(links, "node", "left").where("copies > 1 or links > 0")
                    .join(parts, "node", "left").join(first, "component", "left")
                    .select(F.struct("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                     F.coalesce("component_id", "key").alias("component_id")).alias("_group")))
    g = F.col("_group")
    component = F.coalesce(g["component_id"], F.col(key))
    return (rows.withColumn(output, node).join(broadcast_if_small(linked), F.col(output) == g["node"], "left")
            .withColumn(output, F.struct(F.coalesce(g["n_links"], F.lit(0)).alias("n_links"), component.alias("component_id"),
                                         F.coalesce(component == F.col(key), component.isNull()).alias("kept")))
            .drop("_group"))
