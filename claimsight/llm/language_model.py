"""Scoring texts with a language model whose counts lie in a log-frequency Bloom filter.

Counts of words and word pairs are rounded to levels that grow by a constant factor. The filter holds
an entry for each level up to a pair's own, so a count is read back by asking for one level after the
other until one is missing. It takes a few bits per entry, whatever the words are, and grows with the
words learned from. It is built in segments, by parts of the hash range. A small filter is broadcast to
the workers. A larger one stays in its segments: blocks of texts send them their distinct words and
pairs, and get the levels back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import grouped, mix, small_batches, stored, word_hashes

END = np.uint64(1)
LEVEL = 1.5
PROBES = 3
# Filter bits per word learned from.
BITS_PER_WORD = 5
# Bytes up to which the filter is broadcast. Scores are the same either way.
MOST_BROADCAST_BYTES = 1 << 23
# Word pairs per segment that the number of segments aims at.
SEGMENT_PAIRS = 1 << 20
# Words counted, or looked up in a filter's segments, at once inside a task.
BUFFER_WORDS = 1 << 21
# Distinct words whose exact counts are broadcast; a larger vocabulary is joined instead.
MOST_BROADCAST_WORDS = 8_000_000
# Weight of the single-word estimate in a pair's probability, in words.
BACK_OFF = 2.0
SCORED = "struct<n_tokens:long,n_known:long,base_score:double,score:double>"


def _tokens(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """END, then each text's words and END; and where each text's tokens begin after the first END."""
    words, begins = word_hashes(group)
    return np.insert(words, begins, END), begins[:-1] + np.arange(len(group))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return mix(tokens[:-1] * np.uint64(3) + tokens[1:])


def _buffered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and word pairs of a task's texts, some millions at a time."""
    words, pairs = [], []
    for batch in batches:
        for group in grouped(batch.column(0).to_pylist()):
            tokens, _ = _tokens(group)
            words.append(tokens[1:])
            pairs.append(_pairs(tokens))
            if sum(map(len, words)) >= BUFFER_WORDS:
                yield np.concatenate(words), np.concatenate(pairs)
                words, pairs = [], []
    if words:
        yield np.concatenate(words), np.concatenate(pairs)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, _ in _buffered(batches):
        names, n = np.unique(words, return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": names.view(np.int64), "n": n})


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's segment (its first bits) and the 32 bits after them."""
    return (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64), (keys >> np.uint64(32 - bits)).astype(np.uint32)


def _count_segments(bits: int):
    """Counts of words and pairs in each segment that some fall into, packed: 32 bits of the key and 32
    of the count, which is at most a buffer's words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, pairs in _buffered(batches):
            keys, n = np.unique(np.concatenate([mix(words), pairs]), return_counts=True)
            segment, rest = _split(keys, bits)
            found, starts = np.unique(segment, return_index=True)
            cut = lambda x: [x[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(x)])]
            yield pa.RecordBatch.from_pydict({"segment": found, "keys": cut(rest), "counts": cut(n.astype(np.uint32))})

    return count


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits, below ``size``, that an entry sets."""
    mixed = mix(keys.astype(np.uint64) * np.uint64(64) + np.uint64(level))
    steps = np.arange(PROBES, dtype=np.uint64)[:, None]
    return ((mixed & np.uint64(0xFFFFFFFF)) + steps * (mixed >> np.uint64(32))) % np.uint64(size)


def _fill(size: int):
    def fill(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, np.uint32) for x in group["keys"].to_pylist()])
        n = np.concatenate([np.frombuffer(x, np.uint32) for x in group["counts"].to_pylist()])
        keys, at = np.unique(keys, return_inverse=True)
        levels = 1 + np.floor(np.log(np.bincount(at, n)) / np.log(LEVEL)).astype(int) if len(keys) else keys
        bits = np.zeros(size, np.uint8)
        for level in range(1, levels.max(initial=0) + 1):
            bits[_places(keys[levels >= level], level, size)] = 1
        return pa.table({"segment": group["segment"][:1], "bits": [np.packbits(bits).tobytes()]})

    return fill


def _levels(data: np.ndarray, size: int, keys: np.ndarray, offsets: np.ndarray | int = 0) -> np.ndarray:
    """The level of each key, 0 if absent. Its segment begins at the bit ``offsets`` of the data."""
    offsets = np.broadcast_to(offsets, len(keys))
    levels, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 0
    while len(left) and level < 63:
        level += 1
        places = _places(keys[left], level, size).astype(np.int64) + offsets[left]
        left = left[((data[places >> 3] >> (7 - (places & 7))) & 1).all(axis=0)]
        levels[left] = level
    return levels


def _count_of(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 1, LEVEL ** (levels - 1.0) * (1 + LEVEL) / 2, levels)


@dataclass
class Filter:
    """Counts of hashed words and pairs, rounded to levels. ``size`` is a segment's number of bits.
    ``data`` is None if the filter is too large to be held in one place."""

    data: np.ndarray | None
    segment_bits: int
    size: int

    def counts(self, keys: np.ndarray) -> np.ndarray:
        segment, rest = _split(keys, self.segment_bits)
        return _count_of(_levels(self.data, self.size, rest, segment * self.size))


@dataclass
class Model:
    """What scoring needs: the filter, the words learned from, the vocabulary's size, exact counts,
    and the filter's segments as a table."""

    filter: Filter
    total: int
    vocabulary: int
    counts: DataFrame
    segments: DataFrame


def learn(docs: DataFrame, text: str = "text") -> Model:
    """Count every word and word pair of all texts. NULL counts as an empty text."""
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    bits = max(0, int(np.ceil(np.log2(max(1, 2 * total / SEGMENT_PAIRS)))))
    size = 64 + BITS_PER_WORD * total // (1 << bits) // 8 * 8
    segments = stored(texts.mapInArrow(_count_segments(bits), "segment long, keys binary, counts binary")
                      .groupBy("segment").applyInArrow(_fill(size), "segment long, bits binary"))
    data = None
    if size << bits <= 8 * MOST_BROADCAST_BYTES:
        data = np.zeros((1 << bits, size // 8), np.uint8)
        for row in segments.collect():
            data[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
        data = data.ravel()
    return Model(Filter(data, bits, size), total, vocabulary, counts, segments)


def _summed(texts: list[bytes | None], counts: Callable, exact: tuple | None, unseen: int) -> pa.StructArray:
    """The scores of whole texts. ``counts`` looks up hashed words and pairs; ``exact`` has the sorted
    words and their exact counts, and without it n_known and base_score are 0."""
    out = []
    for group in grouped(texts):
        tokens, begins = _tokens(group)
        distinct, at = np.unique(tokens, return_inverse=True)
        pairs, pair_at = np.unique(_pairs(tokens), return_inverse=True)
        about = counts(mix(distinct))[at]
        single = (about[1:] + 1) / unseen
        both = np.minimum(counts(pairs)[pair_at], np.minimum(about[:-1], about[1:]))
        logs = np.log10((both + BACK_OFF * single) / (about[:-1] + BACK_OFF))
        sums = [np.diff(np.append(begins, len(tokens) - 1))]
        if exact is not None:
            words, n = exact
            place = np.minimum(np.searchsorted(words, distinct), max(0, len(words) - 1))
            seen = np.where(words[place] == distinct, n[place], 0)[at][1:] if len(words) else np.zeros(len(tokens) - 1)
            sums += [np.add.reduceat((seen > 0).astype(np.int64), begins), np.add.reduceat(np.log10((seen + 1) / unseen), begins)]
        else:
            sums += [np.zeros(len(begins), np.int64), np.zeros(len(begins))]
        out.append(np.rec.fromarrays([*sums, np.add.reduceat(logs, begins)]))
    columns = [np.concatenate([part[f"f{i}"] for part in out]) if out else [] for i in range(4)]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 2)],
                                      ["n_tokens", "n_known", "base_score", "score"])


def _scorer(spark, model: Model, exact: tuple | None):
    shared = spark.sparkContext.broadcast((model.filter, exact))
    unseen = model.total + model.vocabulary + 1

    def score(texts: pa.Array) -> pa.Array:
        bloom, exact = shared.value
        return _summed(texts.to_pylist(), bloom.counts, exact, unseen)

    return F.arrow_udf(score, SCORED)


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's texts without their copies, so that these don't meet in one block."""
    seen: set[int] = set()
    for batch in batches:
        new = []
        for i, name in enumerate(batch["_text"].to_pylist()):
            if name not in seen:
                seen.add(name)
                new.append(i)
        yield batch.take(pa.array(new, pa.int64()))


def _looked_up(texts: list[bytes | None]) -> np.ndarray:
    """The distinct hashed words and pairs of a block of texts, in order."""
    found = []
    for group in grouped(texts):
        tokens, _ = _tokens(group)
        found += [mix(np.unique(tokens)), np.unique(_pairs(tokens))]
    return np.unique(np.concatenate(found))


def _scored_in_blocks(texts: DataFrame, model: Model, exact: tuple | None) -> DataFrame:
    """The scores of each distinct text (_text, value), looked up in the filter's segments."""
    shared = texts.sparkSession.sparkContext.broadcast(exact)
    bits, size, unseen = model.filter.segment_bits, model.filter.size, model.total + model.vocabulary + 1
    blocks = -(-model.total // BUFFER_WORDS)

    def ask(block: pa.Table) -> pa.Table:
        segment, rest = _split(_looked_up(block["value"].to_pylist()), bits)
        asked, starts = np.unique(segment, return_index=True)
        keys = [rest[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rest)])]
        return pa.table({"block": np.full(len(asked), block["block"][0].as_py()), "segment": asked, "keys": keys})

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        data = np.frombuffer(segment["bits"][0].as_py(), np.uint8) if len(segment) else np.zeros(size // 8, np.uint8)
        levels = [_levels(data, size, np.frombuffer(keys, np.uint32)).tobytes() for keys in asked["keys"].to_pylist()]
        return pa.table({"block": asked["block"], "segment": asked["segment"], "levels": pa.array(levels, pa.binary())})

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys = _looked_up(block["value"].to_pylist())
        found = _count_of(np.frombuffer(b"".join(answers.sort_by("segment")["levels"].to_pylist()), np.uint8))
        _, first = np.unique(block["_text"].to_numpy(), return_index=True)
        block = block.take(first)
        scores = _summed(block["value"].to_pylist(), lambda k: found[np.searchsorted(keys, k)], shared.value, unseen)
        return pa.table({"_text": block["_text"], "scores": scores})

    dealt = (texts.mapInArrow(_once, "_text long, value binary")
             .withColumn("block", F.pmod("_text", F.lit(max(1, blocks)))))
    asked = dealt.groupBy("block").applyInArrow(ask, "block long, segment long, keys binary")
    answers = (asked.groupBy("segment").cogroup(model.segments.groupBy("segment"))
               .applyInArrow(answer, "block long, segment long, levels binary"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, f"_text long, scores {SCORED}")


def _words_of(texts: pa.Array) -> pa.Array:
    out = []
    for group in grouped(texts.to_pylist()):
        tokens, begins = _tokens(group)
        for a, b in zip(begins, [*begins[1:], len(tokens) - 1]):
            names, n = np.unique(tokens[a + 1:b + 1], return_counts=True)
            out.append(list(zip(names.view(np.int64).tolist(), n.tolist())))
    return pa.array(out, pa.map_(pa.int64(), pa.int64()))


def score(docs: DataFrame, model: Model, text: str = "text", output: str = "fluency") -> DataFrame:
    """Add ``output``: n_tokens, n_known, base_score and score of each whole text.

    Tokens are the words and one end of text. ``score`` is the model's log10 probability.
    ``base_score`` is that of single words with exact counts and one added to each, and ``n_known``
    the number of tokens that were learned from. NULL is scored like an empty text.
    """
    spark = docs.sparkSession
    small_batches(spark)
    value = F.col(text).cast("binary")
    name = F.xxhash64(F.coalesce(text, F.lit("")))
    exact = None
    if model.vocabulary <= MOST_BROADCAST_WORDS:
        table = model.counts.toArrow()
        words, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(words)
        exact = words[order], n[order]
    if model.filter.data is not None:
        scored = docs.withColumn(output, _scorer(spark, model, exact)(value))
    else:
        found = _scored_in_blocks(docs.select(name.alias("_text"), value.alias("value")), model, exact)
        scored = (docs.withColumn("_name", name).join(found.select(F.struct("*").alias("_found")), F.col("_name") == F.col("_found")["_text"])
                  .withColumn(output, F.col("_found")["scores"]).drop("_name", "_found"))
    if exact is not None:
        return scored
    used = (docs.select(name.alias("_text"), value.alias("value")).dropDuplicates(["_text"])
            .select("_text", F.explode(F.arrow_udf(_words_of, "map<long,long>")("value")).alias("word", "times")))
    known = F.coalesce("n", F.lit(0))
    base = (used.join(model.counts, "word", "left").groupBy("_text")
            .agg(F.sum(F.when(known > 0, F.col("times")).otherwise(0)).alias("n_known"),
                 F.sum(F.col("times") * F.log10((known + 1) / F.lit(float(model.total + model.vocabulary + 1)))).alias("base_score"))
            .select(F.struct("_text", "n_known", "base_score").alias("_base")))
    own, b = F.col(output), F.col("_base")
    return (scored.join(base, name == b["_text"])
            .withColumn(output, F.struct(own["n_tokens"].alias("n_tokens"), b["n_known"].alias("n_known"),
                                         b["base_score"].alias("base_score"), own["score"].alias("score"))).drop("_base"))
