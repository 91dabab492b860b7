"""Silver layer: one clean row per claim.

Bronze keeps every delivery of a claim, duplicates and resubmissions included. Silver keeps the
latest delivery of each claim id, drops claims whose latest delivery is invalid, trims the ids and
casts amount and time. The order matters: deduplication comes first, so a claim whose newest row is
invalid disappears even if an older row was valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.functions.parsing import clean_amount, parse_submitted_at, trim_spaces
from claimsight.schemas import CLAIM_FIELDS, SILVER_COLUMNS

# Which delivery of a claim wins: the greatest raw submitted_at text, then the remaining columns
# as tie-breakers, each compared with NULL lowest.
LATEST_ORDER = ["submitted_at", "billed_amount", "provider_id", "patient_id",
                "procedure_code", "procedure_desc"]


def latest_per_key(df: DataFrame, key: str = "claim_id", order: list[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the row greatest by ``order`` (lexicographic, NULL lowest).

    Implemented as a grouped ``max`` over a struct of the ordering columns, not a ranking window:
    the maximum is computed partially on each map task before the shuffle, so one very frequent
    key (all NULL ids form one group) reaches the reducer as one row per map task instead of all of
    its rows. Exact copies collapse into one row for free.
    """
    order = order or LATEST_ORDER
    rest = [c for c in df.columns if c != key and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    return (df.groupBy(key).agg(winner)
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in order + rest]))


def dedup_latest(raw: DataFrame) -> DataFrame:
    """The latest delivery of every claim id, all seven raw columns unchanged.

    Ids compare exactly (case and spaces count) and all NULL ids form one group. Latest means the
    greatest submitted_at compared as text, so '2026-07-02T01:00:00' beats '2026-07-02 23:00:00'.
    """
    return latest_per_key(raw.select(*CLAIM_FIELDS)).select(*CLAIM_FIELDS)


def is_valid_claim(of: str = "") -> Column:
    """True for an id, a provider (before trimming) and a raw amount above zero (NaN passes); ``of`` stands before the column names."""
    return (F.col(f"{of}claim_id").isNotNull() & F.col(f"{of}provider_id").isNotNull()
            & (F.col(f"{of}billed_amount") > 0))


def normalized_fields(of: str = "") -> list[Column]:
    """Silver's columns from raw ones: trimmed ids and procedure code, cast amount and time."""
    return [
        F.col(f"{of}claim_id").alias("claim_id"),
        trim_spaces(f"{of}provider_id").alias("provider_id"),
        trim_spaces(f"{of}patient_id").alias("patient_id"),
        trim_spaces(f"{of}procedure_code").alias("procedure_code"),
        F.col(f"{of}procedure_desc").alias("procedure_desc"),
        clean_amount(f"{of}billed_amount").alias("billed_amount"),
        parse_submitted_at(f"{of}submitted_at").alias("submitted_at"),
    ]


def valid_claims(df: DataFrame) -> DataFrame:
    """Claims with an id, a provider (before trimming) and a raw amount above zero (NaN passes)."""
    return df.where(is_valid_claim())


def normalize_claims(df: DataFrame) -> DataFrame:
    """Trim provider, patient and procedure code; cast amount and time; keep Silver's columns."""
    return df.select(*normalized_fields())


def silver_claims(bronze: DataFrame) -> DataFrame:
    """Silver model: latest row per claim, then validity filter, then trimming and casts."""
    return bronze.transform(dedup_latest).transform(valid_claims).transform(normalize_claims) \
        .select(*SILVER_COLUMNS)
