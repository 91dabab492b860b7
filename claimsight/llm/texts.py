"""What the text operators share: reading tables, folds of rows, and hashed words.

White space here is the space and the characters from tab to carriage return; lower-casing touches
A to Z only. Both hold byte by byte in UTF-8, so words are cut from encoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.session import new_workdir, shared_root
from claimsight.sources.tables import source_table

# Rows sent to a Python worker at once. Documents may be long, so batches are small.
BATCH_ROWS = 1000
# Texts are hashed in groups of about this many bytes, which bounds the arrays in memory.
GROUP_BYTES = 1 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table, with batches for Python workers kept small enough for long texts."""
    small_batches(spark)
    return source_table(spark, tables_dir, name)


def small_batches(spark: SparkSession) -> None:
    """Keep batches small, and make sure that there is a folder for checkpoints."""
    shared_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """The rows, written as a table to the shared folder and read back.

    Later plans start from files alone, so they stay small however many steps came before.
    """
    path = new_workdir(df.sparkSession, "step")
    df.write.parquet(path)
    step = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[step] = path
    return step


def discard(*steps: DataFrame) -> None:
    """Delete the folders that ``stored`` made for these steps, once nothing will read them again.

    Other DataFrames are left alone."""
    for step in steps:
        if path := _FOLDERS.pop(step, None):
            context = step.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def fold(key: str, folds: int) -> Column:
    """A row's fold, 0 to folds - 1, from the CRC-32 of its key as text (NULL counts as empty)."""
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_FORTH, _INVERSE = _powers(_STEP, GROUP_BYTES + (1 << 17)), _powers(_BACK, GROUP_BYTES + (1 << 17))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts in order, and where each text's words begin.

    The second array has one more entry than there are texts. A word's hash is a sum of its bytes
    weighted by position, taken from running sums over the whole group.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    n = len(data)
    forth, inverse = (_FORTH, _INVERSE) if n <= len(_FORTH) else (_powers(_STEP, n), _powers(_BACK, n))
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * forth[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, begins)


def grouped(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts, lower-cased, in groups of about GROUP_BYTES; NULL counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append((text or b"").lower())
        size += len(group[-1]) + 1
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group
