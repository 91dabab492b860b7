"""Amount corrections as numbered table versions, and reads of the claims table as of a version.

Version 0 is the original load (the base table, never rewritten). Each later version is a set of
correction rows (claim_id, version, billed_amount, committed_at) kept in an ordinary table, so an
old version stays readable and an as-of read is a join of the base with the latest correction per
claim at or below the version.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.operators.silver import dedup_latest
from claimsight.schemas import CLAIM_FIELDS, CORRECTION_SCHEMA
from claimsight.sources.tables import is_path, read_table, write_table


def update_where(df: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Set columns to new values on every row matching ``condition``; other rows unchanged."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


def latest_corrections(corrections: DataFrame, version: int) -> DataFrame:
    """Per claim id, the amount set by the highest correction version at or below ``version``.

    Repeated correction rows count once; a NULL amount is a correction to NULL.
    """
    winner = F.max(F.struct("version", "billed_amount")).alias("_c")
    return (corrections.where(F.col("version") <= version).groupBy("claim_id").agg(winner)
            .select("claim_id", F.col("_c.billed_amount").alias("_corrected_amount"),
                    F.lit(True).alias("_corrected")))


def as_of(base: DataFrame, corrections: DataFrame, version: int) -> DataFrame:
    """The claims table as it stood at ``version``: base rows with corrections applied.

    Every row with exactly the corrected claim id takes the corrected amount; ids that the base
    lacks add nothing, and the row count never changes. The corrections side is one row per
    corrected claim, so adaptive execution can broadcast it when it is small and shuffle otherwise.
    """
    fixes = latest_corrections(corrections.where(F.col("claim_id").isNotNull()), version)
    keyed = base.where(F.col("claim_id").isNotNull())
    joined = keyed.join(fixes, "claim_id", "left")
    amount = F.when(F.col("_corrected"), F.col("_corrected_amount")).otherwise(F.col("billed_amount"))
    corrected = joined.select(*[amount.alias(c) if c == "billed_amount" else F.col(c)
                                for c in base.columns])
    # Rows without a claim id never match a correction; they bypass the join instead of all
    # hashing to one join task.
    return corrected.unionByName(base.where(F.col("claim_id").isNull()))


def change_history(corrections: DataFrame, load_time: datetime, spark: SparkSession) -> DataFrame:
    """Version history: version 0 'WRITE' at ``load_time``, then one 'UPDATE' per version."""
    updates = (corrections.groupBy("version").agg(F.min("committed_at").alias("timestamp"))
               .select("version", "timestamp", F.lit("UPDATE").alias("operation")))
    load = _utc_naive(load_time)
    write = spark.createDataFrame([(0,)], "version bigint").select(
        "version", F.lit(load.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp").alias("timestamp"),
        F.lit("WRITE").alias("operation"))
    return write.unionByName(updates).orderBy("version")


def diff_versions(old: DataFrame, new: DataFrame, key: str = "claim_id",
                  column: str = "billed_amount") -> DataFrame:
    """Old and new value of ``column`` for every key whose deduplicated row differs.

    Each side keeps the row ``dedup_latest`` keeps per key; a NULL and a number differ, two NULLs
    or two NaNs do not.
    """
    a = dedup_latest(old).where(F.col(key).isNotNull()).select(key, F.col(column).alias("_old"))
    b = dedup_latest(new).where(F.col(key).isNotNull()).select(key, F.col(column).alias("_new"))
    return (a.join(b, key).where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(key, F.col("_old").alias(f"old_{column}"), F.col("_new").alias(f"new_{column}")))


def changed_amounts(base: DataFrame, corrections: DataFrame, old: int, new: int) -> DataFrame:
    """Old and new amount of every claim whose amount differs between two versions.

    Only claims corrected after the earlier version and up to the later one can differ, so the others
    are left out before either version is built.
    """
    first, last = sorted((old, new))
    between = corrections.where((F.col("version") > first) & (F.col("version") <= last)).select("claim_id")
    touched = base.join(between, "claim_id", "left_semi")
    return diff_versions(as_of(touched, corrections, old), as_of(touched, corrections, new))


def _utc_naive(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


class VersionedClaims:
    """A claims table with numbered versions: a base load plus appended correction rows.

    ``root`` holds ``base`` (version 0, written once by ``load``), ``load`` (when that was) and
    ``corrections``. Updates never rewrite the base, so every earlier version stays readable with ``as_of``.
    """

    def __init__(self, spark: SparkSession, root: str):
        if not is_path(root):
            raise ValueError("a versioned table lives at a storage path")
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = f"{self.root}/base"
        self.corrections_path = f"{self.root}/corrections"
        self.load_path = f"{self.root}/load"

    def load(self, claims: DataFrame, load_time: datetime | None = None) -> None:
        """Load ``claims`` as version 0 of a new table and start an empty correction log."""
        write_table(claims.select(*CLAIM_FIELDS), self.base_path, mode="errorifexists")
        write_table(self.spark.createDataFrame([], CORRECTION_SCHEMA), self.corrections_path,
                    mode="errorifexists")
        when = _utc_naive(load_time or datetime.now(timezone.utc))
        write_table(self.spark.createDataFrame([(when.isoformat(),)], "loaded_at string"), self.load_path,
                    mode="errorifexists")

    def base(self) -> DataFrame:
        return read_table(self.spark, self.base_path).select(*CLAIM_FIELDS)

    def corrections(self) -> DataFrame:
        return read_table(self.spark, self.corrections_path).select(*CORRECTION_SCHEMA.names)

    def current_version(self) -> int:
        v = self.corrections().agg(F.max("version")).first()[0]
        return int(v or 0)

    def update(self, condition: Column, billed_amount: float | None,
               committed_at: datetime | None = None) -> int:
        """Record a new version setting the amount on every claim matching ``condition``.

        The matching claim ids are found by Spark and appended as correction rows; returns the new
        version number. A claim is corrected as a whole: if the condition matches one delivery of it,
        all its deliveries take the amount.
        """
        version = self.current_version() + 1
        when = _utc_naive(committed_at or datetime.now(timezone.utc))
        rows = (self.as_of(version - 1).where(condition & F.col("claim_id").isNotNull())
                .select("claim_id").distinct()
                .select("claim_id", F.lit(version).cast("bigint").alias("version"),
                        F.lit(billed_amount).cast("double").alias("billed_amount"),
                        F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
                        .alias("committed_at")))
        write_table(rows, self.corrections_path, mode="append")
        return version

    def as_of(self, version: int) -> DataFrame:
        if version <= 0:
            return self.base()
        return as_of(self.base(), self.corrections(), version)

    def history(self) -> DataFrame:
        loaded_at = read_table(self.spark, self.load_path).first()["loaded_at"]
        return change_history(self.corrections(), datetime.fromisoformat(loaded_at), self.spark)
