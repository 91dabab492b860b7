"""Serving round trip, catalog models, the daily job and the incremental refreshes."""

from collections import Counter

from claimsight.operators import gold, silver
from claimsight.session import new_workdir
from claimsight.sources import messages
from oracle import normalize


def as_counter(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def test_serving_load_overwrites_by_default(spark, odd_dir):
    from claimsight.operators import publishing
    from claimsight.sources.tables import read_table
    fact = gold.provider_daily_billing(silver.silver_claims(
        spark.read.parquet(f"{odd_dir}/claim_events.parquet")))
    work = new_workdir(spark, "load-test")
    publishing.export_csv(fact, f"{work}/csv")
    publishing.load_serving(spark, f"{work}/csv", f"{work}/table")
    publishing.load_serving(spark, f"{work}/csv", f"{work}/table")
    assert read_table(spark, f"{work}/table").count() == fact.count()
    publishing.load_serving(spark, f"{work}/csv", f"{work}/table", mode="append")
    assert read_table(spark, f"{work}/table").count() == 2 * fact.count()
