"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped whole to every task; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 100_000
# Most keys that a filter is broadcast for; it takes a few bytes a key.
FILTER_KEY_LIMIT = 1 << 25


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small) table. A table above the limit is
    returned unmarked, so the join falls back to a shuffle join (or to adaptive execution's own
    run-time broadcast decision, which is also size-checked).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def split_by_keys(df: DataFrame, key: str, hashes: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose key may be among some others, and the rows whose key certainly isn't.

    ``hashes`` has the other keys' xxhash64 as its column hash, and ``size`` is about how many there are. A Bloom filter with eight
    bits a key is broadcast, so no row is shuffled. Of the rows without a match about one in 25 is
    taken for a possible one, more if there are more keys than expected.
    """
    if size > FILTER_KEY_LIMIT:
        return df, df.where("false")
    word = lambda h: F.pmod(h, F.lit(size // 8 + 1))
    # A key sets up to three bits of one word.
    bit = lambda h, shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, shift).cast("int").bitwiseAND(63))
    bits = lambda h: bit(h, 58).bitwiseOR(bit(h, 52)).bitwiseOR(bit(h, 46))
    filled = hashes.groupBy(word(F.col("hash")).alias("_word")).agg(F.bit_or(bits(F.col("hash"))).alias("_bits"))
    own = F.xxhash64(key)
    marked = df.join(F.broadcast(filled), word(own) == F.col("_word"), "left")
    possible = F.coalesce(F.col("_bits").bitwiseAND(bits(own)) == bits(own), F.lit(False))
    return marked.where(possible).select(*df.columns), marked.where(~possible).select(*df.columns)
