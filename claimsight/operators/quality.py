"""Data-quality checks. Each generic check returns the offending rows; no rows means it passes.

``run_checks`` evaluates a suite into one report of failure counts. Only counts reach the driver,
never the offending rows themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimsight.schemas import CHECK_REPORT_SCHEMA


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, columns: str | list[str], count_name: str = "occurrences") -> DataFrame:
    """Each non-NULL value (or value combination) held by more than one row, with its row count."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-NULL ``column`` equals none of ``values`` (a list, or a one-column DataFrame).

    A DataFrame of values is applied with an anti join, so the list is never collected to the
    driver however long it grows.
    """
    present = df.where(F.col(column).isNotNull())
    if isinstance(values, DataFrame):
        allowed = values.select(F.col(values.columns[0]).alias("_accepted")).distinct()
        return present.join(allowed, F.col(column) == F.col("_accepted"), "left_anti")
    return present.where(~F.col(column).isin(list(values)))


def _outside(column: str, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    c, outside = F.col(column), F.lit(False)
    if min_value is not None:
        outside = outside | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        outside = outside | ((c > max_value) if inclusive else (c >= max_value))
    return c.isNotNull() & outside


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True, where: str | Column | None = None) -> DataFrame:
    """Rows (under the optional ``where`` filter) whose non-NULL value lies outside the bounds.

    Spark orders NaN above every number, so NaN fails a maximum and passes a minimum.
    """
    rows = df.where(where) if where is not None else df
    return rows.where(_outside(column, min_value, max_value, inclusive))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str,
                  reduce_parent: bool = False) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field`` value of ``parent`` (anti join).

    Set ``reduce_parent`` for a child far smaller than its parent: only the parent keys that it names
    then reach the join, and a parent isn't shuffled whole if Spark finds the child's keys small enough
    to broadcast.
    """
    keyed = child.where(F.col(column).isNotNull())
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    if reduce_parent:
        named = keyed.select(F.col(column).alias("_child_key"))
        keys = keys.join(named, F.col("_parent_key") == F.col("_child_key"), "left_semi").distinct()
    return keyed.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


@dataclass(frozen=True)
class Check:
    """One declared test: the table it runs on, its name, the column and the failing rows."""
    table_name: str
    check_name: str
    column_name: str
    failing: DataFrame
    meta: dict = field(default_factory=dict)


@dataclass(frozen=True)
class RowRule:
    """A declared test that a row passes or fails by itself; ``fails`` is true for the rows that fail."""
    table_name: str
    check_name: str
    column_name: str
    fails: Column

    def check(self, df: DataFrame) -> Check:
        return Check(self.table_name, self.check_name, self.column_name, df.where(self.fails))


class WriteCounts:
    """Counts the rows that break each rule while they are written, which spares reading them again."""

    def __init__(self, rules: list[RowRule]):
        self.rules, self._observed = rules, Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """The same rows; write them, and nothing else, before asking for the counts."""
        broken = [F.count_if(rule.fails).alias(f"rule_{i}") for i, rule in enumerate(self.rules)]
        return rows.observe(self._observed, *broken)

    def results(self) -> list[tuple]:
        counts = self._observed.get
        return [_result(rule, counts.get(f"rule_{i}") or 0) for i, rule in enumerate(self.rules)]


def _result(check: Check | RowRule, failures: int) -> tuple:
    return (check.table_name, check.check_name, check.column_name, int(failures), "fail" if failures else "pass")


def run_checks(spark, checks: list[Check], written: list[WriteCounts] = ()) -> DataFrame:
    """Evaluate checks into a report of (table, check, column, failures, status).

    All checks are counted in one job: each check's failing rows are tagged with the check's number,
    the tagged rows are unioned and counted per tag. Shared inputs are scanned once (identical
    shuffles are reused), and only one count per check reaches the driver. The report begins with the
    rules that were counted when the tables were ``written``.
    """
    rows = [result for counts in written for result in counts.results()]
    if checks:
        tagged = [chk.failing.select(F.lit(i).alias("_check")) for i, chk in enumerate(checks)]
        counts = dict(reduce(DataFrame.unionAll, tagged).groupBy("_check").count().collect())
        rows += [_result(chk, counts.get(i, 0)) for i, chk in enumerate(checks)]
    return spark.createDataFrame(rows, CHECK_REPORT_SCHEMA)


def all_passed(report: DataFrame) -> bool:
    return report.where(F.col("status") != "pass").limit(1).count() == 0


def dimension_rules() -> list[RowRule]:
    table = "dim_providers"
    return [RowRule(table, "not_null", "provider_id", F.col("provider_id").isNull()),
            RowRule(table, "accepted_range", "total_billed", _outside("total_billed", min_value=0))]


def fact_rules(table: str = "fct_provider_daily_billing") -> list[RowRule]:
    """What holds for each row of the daily fact, and of the mart made from it."""
    spike = F.col("is_billing_spike")
    return [RowRule(table, "not_null", "provider_id", F.col("provider_id").isNull()),
            RowRule(table, "not_null", "claim_date", F.col("claim_date").isNull()),
            RowRule(table, "accepted_values", "is_billing_spike", spike.isNotNull() & ~spike.isin(True, False))]


def mart_rules() -> list[RowRule]:
    """The four declared tests on the serving mart."""
    table = "mart_fraud_signals"
    return [*fact_rules(table), RowRule(table, "accepted_range", "spike_ratio", _outside("spike_ratio", min_value=0))]


def key_checks(dim: DataFrame, fact: DataFrame) -> list[Check]:
    """The declared tests on the Gold tables that compare rows with one another."""
    return [Check("dim_providers", "unique", "provider_id", unique(dim, "provider_id")),
            Check("fct_provider_daily_billing", "relationships", "provider_id",
                  relationships(fact, "provider_id", dim, "provider_id"))]


def lakehouse_checks(dim: DataFrame, fact: DataFrame) -> list[Check]:
    """The seven declared tests on the Gold tables."""
    return [*key_checks(dim, fact), *(r.check(dim) for r in dimension_rules()), *(r.check(fact) for r in fact_rules())]


def serving_checks(mart: DataFrame) -> list[Check]:
    """The four declared tests on the serving mart."""
    return [rule.check(mart) for rule in mart_rules()]


def freshness(df: DataFrame, column: Column | str, source: str, warn_after: timedelta,
              error_after: timedelta, now: datetime) -> DataFrame:
    """Grade the age of the newest ``column`` value: 'pass', 'warn' or 'error'.

    ``now`` is an argument so the grade is repeatable; a naive ``now`` is read as UTC, as is the
    session. The age is in hours; it passes up to the
    warn limit, warns up to the error limit and errors above it or when there is no value at all.
    """
    c = F.col(column) if isinstance(column, str) else column
    if now.tzinfo is not None:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    now_lit = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    newest = df.agg(F.max(c).alias("newest_at"))
    age = (F.unix_micros(now_lit) - F.unix_micros(F.col("newest_at"))) / F.lit(3_600_000_000.0)
    warn_h = warn_after.total_seconds() / 3600
    error_h = error_after.total_seconds() / 3600
    status = (F.when(F.col("age_hours").isNull(), "error")
              .when(F.col("age_hours") <= warn_h, "pass")
              .when(F.col("age_hours") <= error_h, "warn")
              .otherwise("error"))
    return (newest.withColumn("age_hours", age)
            .withColumn("status", status)
            .select(F.lit(source).alias("source"), "newest_at", "age_hours", "status"))
