"""Near-duplicate texts: MinHash bands propose pairs, odd sketches sift them, full sets decide.

Equal texts form a class, and only classes are compared, so exact copies cost nothing. Classes that
share a band of MinHash values are candidates. In every such bucket all classes are first compared with
one of them, the pivot, which connects most of a group of near copies. Buckets that this leaves in
several parts are merged into groups around their largest part. In small groups all pairs of parts are compared.

Large groups mostly hold texts made from one other text, and what two of them share beyond it is rare. So each
set is reduced to its differences from a centre, the shingles that most of the group has. Two sets can only be
similar if their differences overlap enough, which makes them share one of their rarest differences; only such
pairs are compared. Any centre gives the same links, a good one just gives fewer pairs.

An odd sketch folds a text's MinHash values into a small bitmap by flipping a bit for each. The bits
in which two sketches differ estimate how many values differ, most precisely for similar texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from claimsight.llm.components import connected_components
from claimsight.llm.texts import discard, grouped, mix, small_batches, stored, word_hashes

# At a similarity of 0.8 a pair shares none of the 32 bands of 6 values with probability 6e-5.
BANDS, BAND_VALUES = 32, 6
SKETCH_BITS = 512
# Standard deviations below the threshold's expected sketch distance at which a pair is still checked.
MARGIN = 5
# Largest group in which all pairs are compared.
SMALL_GROUP = 32
# Sets from which a large group's centre is taken.
CENTRE_SETS = 31

_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, (2, BANDS * BAND_VALUES, 1), dtype=np.uint32)
_SEEDS[1] |= np.uint32(1)
_BAND_STEPS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)).reshape(BANDS, BAND_VALUES) | np.uint64(1)
_SLOTS = np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64) << np.uint64(32)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of every ``size`` consecutive words; of all words together if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    parts = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        parts = mix(parts + words[i:len(words) - size + 1 + i]) + np.uint64(i + 1)
    return np.unique(parts)


def _signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set's band keys and its odd sketch."""
    low = found.astype(np.uint32)
    least = np.full(BANDS * BAND_VALUES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(low), 1 << 14):
        values = (low[i:i + (1 << 14)] ^ _SEEDS[0]) * _SEEDS[1]
        np.minimum(least, values.min(axis=1), out=least)
    wide = least.astype(np.uint64)
    bands = mix((wide.reshape(BANDS, BAND_VALUES) * _BAND_STEPS).sum(axis=1, dtype=np.uint64) ^ _BAND_STEPS[:, 0])
    flips = np.bincount(mix(wide | _SLOTS) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
    return bands.view(np.int64), np.packbits(flips.astype(np.uint8)).view(np.int64)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for group in grouped(texts.to_pylist()):
        words, begins = word_hashes(group)
        for start, end in zip(begins, begins[1:]):
            yield shingles(words[start:end], size)


def _described(size: int):
    """The size, band keys and odd sketch of a text's set."""
    kind = pa.struct([("n", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:long,bands:array<long>,sketch:array<long>>")
    def described(texts: pa.Array) -> pa.Array:
        out = []
        for found in _sets(texts, size):
            bands, sketch = _signature(found) if len(found) else (None, None)
            out.append({"n": len(found), "bands": bands, "sketch": sketch})
        return pa.array(out, kind)

    return described


def _hashed(size: int):
    """A text's set as the bytes of its sorted hashes."""
    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([found.tobytes() for found in _sets(texts, size)], pa.binary())

    return hashed


def _similar(percent: int):
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for one, two in zip(a, b):
            both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two)])
            both.sort(kind="stable")  # merges the two sorted runs
            shared = np.count_nonzero(both[1:] == both[:-1])
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return similar


def _differ(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _most_differing(percent: int) -> int:
    """Sketch distance up to which pairs are checked: the threshold's expected one and a margin.

    Both the number of values that differ and the bits they flip vary; their variances add up.
    """
    n, share = BANDS * BAND_VALUES, 1 - percent / 100
    same = np.exp(-4 * n * share / SKETCH_BITS)
    spread = np.sqrt(4 * same ** 2 * n * share * (1 - share) + SKETCH_BITS / 4 * (1 - same ** 2))
    return int(np.ceil(SKETCH_BITS / 2 * (1 - same) + MARGIN * spread))


def _may_match(a: Column, b: Column, percent: int) -> Column:
    """Whether two classes' sizes (n) allow the similarity, and their sketches make it likely."""
    return ((100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]))
            & (_differ(a["sketch"], b["sketch"]) <= _most_differing(percent)))


def _sets_of(wanted: DataFrame, docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """The full sets (node, found) of some classes (node)."""
    texts = docs.select(F.xxhash64(text).alias("node"), F.col(text).cast("binary").alias("text"))
    # Copies of a text are dropped before texts are dealt out by class.
    if wanted.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        texts = texts.join(F.broadcast(wanted), "node").dropDuplicates(["node"])
    else:
        texts = texts.dropDuplicates(["node"]).join(wanted, "node")
    return stored(texts.select("node", _hashed(shingle)("text").alias("found")))


def _confirmed(pairs: DataFrame, sets_of, percent: int, sets: DataFrame | None = None) -> DataFrame:
    """Those pairs of classes (a, b) whose full sets are similar enough. ``sets`` may already hold these."""
    known = sets is not None
    sets = sets if known else sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = stored(pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
                   .where(_similar(percent)("_a", "_b")).select("a", "b"))
    if not known:
        discard(sets)
    return links


def _centre(samples: pa.Array) -> pa.Array:
    """The shingles that several of some sets have, and in how many of them each is."""
    out = []
    for sample in samples:
        found, counts = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in sample.values]), return_counts=True)
        several = counts > min(1, len(sample) - 1)
        out.append({"shingles": found[several].tobytes(), "counts": counts[several].astype(np.uint8).tobytes()})
    return pa.array(out, pa.struct([("shingles", pa.binary()), ("counts", pa.binary())]))


def _differences(sets: pa.Array, shingles: pa.Array, counts: pa.Array, samples: pa.Array) -> pa.Array:
    """The shingles that a set or the centre has alone, those first that few of the sampled sets differ in.

    The centre has what more than half of the samples have. The order is the same for all sets of a group."""
    out = []
    for found, common, count, n in zip(sets, shingles, counts, samples.to_numpy()):
        found, common = (np.frombuffer(x.as_buffer(), np.uint64) for x in (found, common))
        count = np.frombuffer(count.as_buffer(), np.uint8).astype(np.int64)
        central = 2 * count > n
        different = np.setxor1d(found, common[central], assume_unique=True)
        support = np.zeros(len(different), np.int64)
        _, here, there = np.intersect1d(different, common, assume_unique=True, return_indices=True)
        support[here] = np.where(central, n - count, count)[there]
        # A central shingle is missing in some texts of a large group even if no sample lacks it.
        support[here] += central[there]
        out.append(different[np.lexsort((different, support))].view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _pivots(members: DataFrame) -> DataFrame:
    """One class of each bucket (bucket, pivot): the one with the most company in all its buckets, as the text that
    others were made from has."""
    return members.groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("pivot"))


def _open_groups(members: DataFrame) -> DataFrame:
    """The members (home, node, part, company) of buckets with several parts beside the pivot, merged by the largest part.

    Pivots stay in their groups, where they are often the set closest to the centre."""
    homes = (members.where("node <> pivot").groupBy("bucket", "part").count().groupBy("bucket")
             .agg(F.max(F.struct("count", "part"))["part"].alias("home"), F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    return stored(members.join(homes, "bucket").select("home", "node", "part", "company").distinct())


def _large_group_links(groups: DataFrame, sets_of, likely, percent: int) -> tuple[DataFrame, DataFrame]:
    """Two tables of links (a, b) that together connect whatever is linked in these groups.

    Let d be the number of a set's differences from the centre, n its size, and its excess (100 + percent) * d -
    (100 - percent) * n. Two sets are similar enough exactly if 2 * (100 + percent) times the number of differences that
    they share is at least the sum of their excesses. So the set with the least excess is linked with every set for
    which that sum isn't positive. All others share differences with whatever they are linked with, and how many
    they share at least tells how many of the rarest ones hold one of these.
    """
    unit = 2 * (100 + percent)
    sets = sets_of(groups.select("node").distinct())
    sample = (groups.groupBy("home", F.pmod(F.xxhash64("node"), F.lit(CENTRE_SETS)))
              .agg(F.max(F.struct("company", "node"))["node"].alias("node")).select("home", "node"))
    centres = stored(sample.join(sets, "node").groupBy("home").agg(F.collect_list("found").alias("sets"))
                     .select("home", F.arrow_udf(_centre, "struct<shingles:binary,counts:binary>")("sets").alias("centre"), F.size("sets").alias("samples")))
    found = groups.join(sets, "node").join(centres, "home")
    found = found.select("home", "node", "part", (F.octet_length("found") / 8).cast("long").alias("n"),
                         F.arrow_udf(_differences, "array<long>")("found", "centre.shingles", "centre.counts", "samples").alias("differences"))
    reduced = stored(found.withColumn("excess", (100 + percent) * F.size("differences") - (100 - percent) * F.col("n")))
    first = reduced.groupBy("home").agg(F.min(F.struct("excess", "node", "part")).alias("first"))
    found = reduced.join(F.broadcast(first), "home")
    both = F.col("excess") + F.col("first.excess")
    near = stored(found.where((both <= 0) & (F.col("node") != F.col("first.node"))).select(F.col("node").alias("a"), F.col("first.node").alias("b")))
    rarest = lambda rows, n, name: rows.select("home", F.col("node").alias(name), F.col("part").alias(f"{name}_part"),
                                               F.explode(F.slice("differences", F.lit(1), n.cast("int"))).alias("difference"))
    d = F.size("differences")
    apart = rarest(found.where((both > 0) & (F.col("part") != F.col("first.part"))), d - F.ceil(both / unit) + 1, "x")
    others = rarest(found, F.greatest(d - F.floor((F.col("excess") - F.col("first.excess")) / unit), F.lit(0)), "y")
    pairs = likely(apart.join(others, ["home", "difference"]).where("x_part <> y_part")
                   .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    links = _confirmed(pairs, sets_of, percent, sets)
    discard(sets, centres, reduced, pairs)
    return near, links


def _parts(classes: DataFrame, percent: int, sets_of) -> DataFrame:
    """The component of every class that is linked with another."""
    about = classes.select("node", F.struct("n", "sketch").alias("about"))
    likely = lambda pairs: stored(pairs.distinct().join(about.toDF("a", "x"), "a").join(about.toDF("b", "y"), "b")
                                  .where(_may_match(F.col("x"), F.col("y"), percent)).select("a", "b"))
    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    bands = classes.select(F.explode("bands").alias("bucket"), "node")
    shared = stored(bands.join(bands.groupBy("bucket").count().where("count > 1"), "bucket"))
    members = stored(shared.join(shared.groupBy("node").agg(F.sum("count").alias("company")), "node").select("bucket", "node", "company"))
    with_pivots = stored(members.join(_pivots(members), "bucket"))
    pairs = likely(with_pivots.where("node <> pivot").select(*pair("node", "pivot")))
    links = _confirmed(pairs, sets_of, percent)
    parts = connected_components(links)
    discard(shared, members, pairs, links)

    groups = _open_groups(with_pivots.join(parts, "node", "left")
                          .select("bucket", "node", "pivot", "company", F.coalesce("component", "node").alias("part")))
    discard(with_pivots)
    large = groups.groupBy("home").count().where(F.col("count") > SMALL_GROUP).select("home")
    small = groups.join(large, "home", "left_anti").select("home", "node", "part")
    pairs = small.toDF("home", "x", "x_part").join(small.toDF("home", "y", "y_part"), "home").where("x < y and x_part <> y_part").select(*pair("x", "y"))
    pairs = likely(pairs)
    links = _confirmed(pairs, sets_of, percent)
    near, apart = _large_group_links(groups.join(large, "home"), sets_of, likely, percent)
    all_parts = connected_components(links.union(near).union(apart), parts)
    discard(groups, near, apart, pairs, links, parts)
    return all_parts


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row's key, number of shingles and class (node); and the smallest key of the classes that
    have copies or links."""
    small_batches(docs.sparkSession)
    rows = (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("node"),
                        _described(shingle)(F.col(text).cast("binary")).alias("d"))
            .select("key", "node", "d.n", "d.bands", "d.sketch"))
    rows = stored(rows)
    worded = rows.where("n > 0")
    keys = worded.groupBy("node").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"))
    classes = stored(worded.dropDuplicates(["node"]).select("node", "n", "bands", "sketch"))
    parts = _parts(classes, percent, lambda wanted: _sets_of(wanted, docs, text, shingle))
    discard(classes)
    least = keys.join(parts, "node").groupBy("component").agg(F.min("key").alias("component_id"))
    groups = (parts.join(least, "component").select("node", "component_id")
              .union(keys.where("copies > 1").join(parts, "node", "left_anti").select("node", "key")))
    return rows.select("key", "n", "node"), stored(groups.select(F.struct("node", "component_id").alias("_group")))


def _chosen(key: Column) -> list[Column]:
    first = F.coalesce(F.col("_group")["component_id"], key)
    return [first.alias("component_id"), F.coalesce(first == key, first.isNull()).alias("kept")]


def summary(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """A row for each document: its key, n_shingles, component_id and kept, as ``group`` finds them."""
    rows, groups = _grouped(docs, key, text, shingle, percent)
    return (rows.join(broadcast_if_small(groups), F.col("node") == F.col("_group")["node"], "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), *_chosen(F.col("key"))))


def group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80,
          output: str = "copies") -> DataFrame:
    """Add ``output``: component_id and kept, for groups of near-duplicate texts.

    Two texts are linked if their sets of ``shingle``-word shingles share at least ``percent`` per
    cent of their union; texts with fewer words have one shingle. ``component_id`` is the smallest
    key reachable by links, and ``kept`` marks the row that has it. Texts that are NULL or have no
    words are linked with nothing. Rows with a NULL key take part, but are never the smallest. All
    candidates are confirmed on the full sets; a pair at the threshold is overlooked with the
    probability stated at BANDS, a more similar one with less.
    """
    _, groups = _grouped(docs, key, text, shingle, percent)
    return (docs.join(broadcast_if_small(groups), F.xxhash64(text) == F.col("_group")["node"], "left")
            .withColumn(output, F.struct(*_chosen(F.col(key)))).drop("_group"))
