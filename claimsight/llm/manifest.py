"""A Merkle manifest of a dataset: one hash for all rows, and for each row a proof that leads to it.

Rows are hashed into leaves. Those of a group stand in the order of their keys, and every two neighbours
are hashed into a node above them until one is left, the group's root. The groups' roots are joined in
the same way into the root of the dataset.

A row's proof holds the sibling at each level up to the root. To find it, every node first holds its own
sibling, a segment that reaches one level up. A join with the node at the segment's end appends that
node's segment and doubles the distance, so a tree of a billion leaves takes five joins. Only nodes at
levels that later joins use take part.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.joins import broadcast_if_small
from claimsight.llm.texts import discard, small_batches, stored

# Levels that one task builds above a block of neighbours.
BLOCK_LEVELS = 10
# Nodes up to which a join with the ends of segments is broadcast. A node has at most 1 kB then.
MOST_BROADCAST_NODES = 10_000
# A step of a proof begins with where the sibling stands. A node without one is hashed alone.
ALONE, BEFORE, AFTER = b"\x00", b"\x01", b"\x02"


def leaf(*columns: str | Column) -> Column:
    """A row's hash: SHA-256 of its values as text, each led by its length in bytes; NULL is a dash."""
    def written(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)).cast("binary"), 256)


def _above(nodes: list[bytes]) -> list[bytes]:
    """The next level: each two neighbours' digests, as hexadecimal text, hashed into one."""
    return [sha256("".join(n.hex() for n in nodes[i:i + 2]).encode()).digest() for i in range(0, len(nodes), 2)]


def _block(level: int):
    """The nodes that stand above a block of neighbours, and the steps that lead to them.

    Steps have a node's level and place. The block's last node has no step yet."""
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, place, left = (block[c][0].as_py() for c in ("tree", "place", "size"))
        nodes, at, out = block["digest"].to_pylist(), level, []
        while left > 1 and at < level + BLOCK_LEVELS:
            for i, node in enumerate(nodes):
                other = i ^ 1
                step = ALONE if other >= len(nodes) else (BEFORE if other < i else AFTER) + nodes[other]
                out.append((at, place + i, node, step))
            nodes, place, left, at = _above(nodes), place >> 1, (left + 1) >> 1, at + 1
        out.append((at, place, nodes[0], None))
        levels, places, digests, steps = zip(*out)
        return pa.table({"tree": pa.array([tree] * len(out), pa.int64()), "level": pa.array(levels, pa.int32()), "place": pa.array(places, pa.int64()),
                         "size": pa.array([left] * len(out), pa.int64()), "digest": pa.array(digests, pa.binary()), "proof": pa.array(steps, pa.binary())})

    return build


def _nodes(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots of the trees (tree, level, place, proof), and the roots (tree, digest)."""
    level, below, roots, current = 0, None, None, leaves
    while True:
        built = stored(current.groupBy("tree", F.shiftright("place", BLOCK_LEVELS)).applyInArrow(
            _block(level), "tree long, level int, place long, size long, digest binary, proof binary"))
        steps = built.where("proof is not null").select("tree", "level", "place", "proof")
        done = built.where("proof is null and size = 1").select("tree", "digest")
        below = steps if below is None else below.union(steps)
        roots = done if roots is None else roots.union(done)
        current = built.where("proof is null and size > 1").select("tree", "place", "size", "digest")
        level += BLOCK_LEVELS
        if current.isEmpty():
            return below, roots


def _proofs(below: DataFrame) -> DataFrame:
    """Each leaf's proof (tree, place, proof), by joins that double the distance proofs reach."""
    height = 1 + (below.agg(F.max("level")).first()[0] or 0)
    reach, held = 1, below
    while reach < height:
        ends = held.where(F.col("level") % (2 * reach) == reach).select(
            "tree", (F.col("level") - reach).alias("level"), F.col("place").alias("end"), F.col("proof").alias("more"))
        longer = (held.where(F.col("level") % (2 * reach) == 0).withColumn("end", F.shiftright("place", reach))
                  .join(broadcast_if_small(ends, MOST_BROADCAST_NODES), ["tree", "level", "end"], "left")
                  .select("tree", "level", "place", F.concat("proof", F.coalesce("more", F.lit(b""))).alias("proof")))
        before, held = held, stored(longer)
        discard(before)
        reach *= 2
    return held.select("tree", "place", "proof")


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with the number of their group's ``tree``, their ``place`` in it, and its ``size``.

    The rows are dealt out by ranges of group and order and sorted, so that a large group takes many
    tasks. A row's place is its place in its task, after the group's rows in the tasks before. Equal
    rows are told apart by where they were read, so they don't meet in one task either."""
    order = [F.col(c).asc_nulls_first() for c in ("group", *order, "read")]
    dealt = stored(rows.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*order)
                   .sortWithinPartitions(*order).drop("read").withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33)
    group = Window.partitionBy("group")
    earlier = group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (dealt.groupBy("group", task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
            .select(F.col("group").alias("_group"), "task", F.min("first").over(group).alias("tree"), F.sum("n").over(group).alias("size"),
                    (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (dealt.join(broadcast_if_small(stored(runs)), F.col("group").eqNullSafe(F.col("_group")) & (task == F.col("task")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("_group", "task", "at", "shift"))


def _tree(rows: DataFrame, *order: str) -> tuple[DataFrame, DataFrame]:
    """The rows (group, digest and others) with their tree and proof in it, and each tree's root."""
    placed = _placed(rows, *order)
    below, roots = _nodes(placed.select("tree", "place", "size", "digest"))
    proven = placed.join(_proofs(below), ["tree", "place"], "left").withColumn("proof", F.coalesce("proof", F.lit(b"")))
    return proven.drop("place", "size"), roots


def prove(rows: DataFrame, key: str, group: str, leaf: str = "leaf", output: str = "manifest") -> DataFrame:
    """Add ``output``: subroot, root and proof of each row, whose hash (hexadecimal text) is in ``leaf``.

    The rows of a group (NULL is one of its own) are ordered by ``key``, groups by their value, both with
    NULL first. A group of one row has its leaf as its root. ``proof`` is binary and leads from the leaf to ``root``; see
    ``root_of`` and ``siblings``. Rows with equal keys stand in the order of their leaves, so the roots
    don't depend on how the table was stored. An empty table has no rows and no root.
    """
    small_batches(rows.sparkSession)
    named = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), F.unhex(leaf).alias("digest"))
    leaves, subroots = _tree(named, "key", "digest")
    tops, root = _tree(subroots.select(F.lit(0).alias("group"), F.col("tree").alias("subtree"), "digest"), "subtree")
    tops = stored(tops.join(F.broadcast(root.select("tree", F.col("digest").alias("root"))), "tree")
                  .select(F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("rest")))
    text = lambda c: F.lower(F.hex(c)).alias(c)
    found = F.struct(text("subroot"), text("root"), F.concat("proof", "rest").alias("proof"))
    return (leaves.join(broadcast_if_small(tops), "tree").select("row", found.alias("found"))
            .select(*[F.col("row")[c].alias(c) for c in rows.columns if c != output], F.col("found").alias(output)))


def siblings(proof: Column) -> Column:
    """The digests in a proof as one hexadecimal text, from the leaf's sibling to that below the root."""
    return F.regexp_replace(F.lower(F.hex(proof)), "00|0[12]([0-9a-f]{64})", "$1")


def _folded(leaf: str | None, proof: bytes | None) -> str | None:
    if leaf is None or proof is None:
        return None
    at = 0
    while at < len(proof):
        side, other = proof[at:at + 1], proof[at + 1:at + 33].hex()
        if side == ALONE:
            leaf, at = sha256(leaf.encode()).hexdigest(), at + 1
        else:
            leaf, at = sha256((other + leaf if side == BEFORE else leaf + other).encode()).hexdigest(), at + 33
    return leaf


def root_of(leaf: str | Column, proof: str | Column) -> Column:
    """The root to which a leaf's hash and a proof lead. A changed row gives another than the manifest's."""
    def folded(leaves: pa.Array, proofs: pa.Array) -> pa.Array:
        return pa.array(map(_folded, leaves.to_pylist(), proofs.to_pylist()), pa.string())

    return F.arrow_udf(folded, "string")(leaf, proof)
