"""Provider and procedure profiles that stay cheap at any scale.

Distinct patients per provider are counted from distinct (provider, patient) pairs (or, as an
option, with HyperLogLog++ sketches); price quantiles use a bounded-memory quantile summary merged
map-side, so a procedure holding a large share of the claims costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_patients(silver: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Per provider: exact claim count and the number of distinct patients.

    ``method="exact"`` (the default) counts distinct (provider, patient) pairs in two shuffles: the
    first is keyed by the pair, so even a provider holding a large share of the claims spreads over
    all tasks, and duplicates are dropped map-side before it; the second moves one partial count
    per provider and task. ``method="sketch"`` uses HyperLogLog++ with relative error ``rsd``
    instead: fixed memory per provider, but each map task ships a sketch of about 2^14 registers
    per provider it sees, which costs more than the pairs unless providers have very many
    patients per task.
    """
    if method == "sketch":
        patients = F.approx_count_distinct("patient_id", rsd)
    elif method == "exact":
        patients = F.count_distinct("patient_id")
    else:
        raise ValueError(f"unknown method {method!r}")
    return (silver.groupBy("provider_id")
            .agg(F.count(F.lit(1)).alias("claims"), patients.alias("approx_patients")))


def procedure_price_quantiles(silver: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Per procedure code: claim count and approximate p50, p90 and p99 of billed amounts.

    The rank error is at most n / ``accuracy`` for n claims of a code.
    """
    q = F.percentile_approx(F.col("billed_amount").cast("double"), list(quantiles), accuracy)
    return (silver.where(F.col("billed_amount").isNotNull() & F.col("procedure_code").isNotNull())
            .groupBy("procedure_code")
            .agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
            .select("procedure_code", "claims",
                    *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(quantiles)]))
