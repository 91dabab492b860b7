"""Stored tables in generations: what a refresh writes, repeats, removed providers and live alerts."""

from claimsight.functions.joins import split_by_keys
from claimsight.operators import gold, silver
from claimsight.sources import messages


def files(spark, path):
    return set(spark.read.parquet(path).inputFiles())


# Made-up claims of three providers on several days.
CLAIMS = [(f"c{i}", "m", f"p{i % 3}", "99213", "Visit", 10.0 + i, f"2026-07-{1 + i // 3:02d}T08:00:00") for i in range(30)]


def test_few_rows_without_a_match_are_taken_for_possible_ones(spark):
    rows, keys = spark.range(40_000).selectExpr("cast(id as string) as key"), spark.range(10_000).selectExpr("xxhash64(cast(id as string)) as hash")
    possible, others = split_by_keys(rows, "key", keys, 10_000)
    taken = {int(r.key) for r in possible.collect()}
    assert set(range(10_000)) <= taken and len(taken) < 10_000 + 30_000 // 15
    assert {int(r.key) for r in others.collect()} == set(range(40_000)) - taken
