"""Passages of benchmark items inside documents, found by a prefix-filtered join.

An item is cut into windows of consecutive words. A document contains a window only if it contains
all of its words, so of the words ordered by how rare they are in the documents the first one is
prefix enough: a document is compared with a window only where that rarest word occurs. Its place
in the window bounds the place of the match, and the words there are then compared exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWWORD_BYTES = 10
# Windows compared at once. More items are worked through in blocks of this size.
BLOCK_WINDOWS = 200_000
# Words are digits, a to z and everything beyond ASCII, after A to Z are lower-cased.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
RESULT = "struct<n_words:long,ranges:array<struct<start:int,end:int>>,items:array<string>>"


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(WORD_BYTES).split()


def _blocks(items: DataFrame, item: str, text: str, n: int) -> Iterator[dict[tuple, set]]:
    """Windows and the items they come from, never more than a block (or one item) at a time."""
    block: dict[tuple, set] = defaultdict(set)
    for name, value in items.select(F.col(item).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        found = words(value)
        for i in range(max(1, len(found) - n + 1) if found else 0):
            block[tuple(found[i:i + n])].add(name)
        if len(block) >= BLOCK_WINDOWS:
            yield dict(block)
            block = defaultdict(set)
    if block:
        yield dict(block)


def _frequencies(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a block occurs in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                total.update(filter(known.value.__contains__, words(value.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.binary()),
                                          "n": pa.array(total.values(), pa.int64())})

    counts = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(w): n for w, n in counts.groupBy("word").agg(F.sum("n")).collect()}


def _index(block: dict[tuple, set], frequency: dict[bytes, int]) -> dict[bytes, list]:
    """By its rarest word: each window, the word's place in it, and its items."""
    index = defaultdict(list)
    for window, names in block.items():
        place = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i]))
        if frequency.get(window[place]):
            index[window[place]].append((place, list(window), sorted(n for n in names if n is not None)))
    return dict(index)


def _search(found: list[bytes], index: dict[bytes, list], ranges: list[dict], items: list[str]) -> dict:
    hit, names = bytearray(len(found)), set(items)
    for r in ranges:
        hit[r["start"]:r["end"]] = b"\1" * (r["end"] - r["start"])
    for i in [i for i, word in enumerate(found) if word in index]:
        for place, window, owners in index[found[i]]:
            start, end = i - place, i - place + len(window)
            if start >= 0 and end <= len(found) and found[start:end] == window:
                hit[start:end] = b"\1" * len(window)
                names.update(owners)
    at, merged = 0, []
    for flag, run in groupby(hit) if any(hit) else ():
        size = sum(1 for _ in run)
        if flag:
            merged.append({"start": at, "end": at + size})
        at += size
    return {"n_words": len(found), "ranges": merged, "items": sorted(names)}


def find(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
         window: int = WINDOWWORD_BYTES, output: str = "leaks") -> DataFrame:
    """Add ``output``: n_words, the ranges of words that repeat a window of an item, and those items.

    Ranges count words from 0, end exclusive, and don't overlap. An item shorter than the window is
    one window; an item or document that is NULL or has no words matches nothing. Item ids are
    returned as sorted text; a passage of an item without an id counts, though no id is listed.
    Each block of items takes two passes over the documents; nothing of the documents is shuffled.
    """
    sc = docs.sparkSession.sparkContext
    result = docs.withColumn(output, F.lit(None).cast(RESULT))
    blocks = 0
    for block in _blocks(items, item, item_text, window):
        if blocks:
            result = result.checkpoint()
        blocks += 1
        index = sc.broadcast(_index(block, _frequencies(docs, text, {w for key in block for w in key})))
        result = result.withColumn(output, _searcher(index)(F.col(text).cast("binary"), F.col(output)))
    return result if blocks else result.withColumn(
        output, _searcher(sc.broadcast({}))(F.col(text).cast("binary"), F.col(output)))


def _searcher(index):
    @F.arrow_udf(RESULT)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for value, old in zip(texts, before):
            old = old.as_py() or {"ranges": [], "items": []}
            out.append(_search(words(value.as_py()), index.value, old["ranges"], old["items"]))
        kind = pa.struct([("n_words", pa.int64()),
                          ("ranges", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                          ("items", pa.list_(pa.string()))])
        return pa.array(out, kind)

    return search
