"""Column expressions that turn raw claim text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code generation. Casts use
``try_cast``: a bad value becomes NULL instead of failing the job, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsight.schemas import AMOUNT

# ISO-8601 shapes accepted for submitted_at: a bare date, or a date and time joined by 'T' or a
# space, with an optional fraction of a second and an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date_time(c: str | Column) -> Column:
    """True when the text has one of the accepted ISO-8601 shapes (calendar validity aside)."""
    return _col(c).rlike(ISO_DATE_TIME)


def parse_submitted_at(c: str | Column) -> Column:
    """Raw submission text to a UTC timestamp; NULL for anything that is not valid ISO-8601.

    Offsets are converted to UTC and bare dates mean midnight. Zone-less text is read as UTC, which
    needs the session time zone pinned to UTC (see ``claimsight.session.ensure_utc``).
    """
    col = _col(c)
    return F.when(is_iso_date_time(col), col.try_cast("timestamp"))


def submitted_date(c: str | Column) -> Column:
    """The calendar date written at the start of valid ISO-8601 text, any offset ignored.

    This is the Bronze partition value. It differs from the UTC day of ``parse_submitted_at`` when
    the text carries an offset: '2026-07-02T23:30:00-05:00' is dated 2 July here.
    """
    col = _col(c)
    valid = is_iso_date_time(col) & col.try_cast("timestamp").isNotNull()
    return F.when(valid, F.substring(col, 1, 10).try_cast("date"))


def clean_amount(c: str | Column) -> Column:
    """Raw double amount to decimal(10,2), rounded half up; NaN and overflow become NULL."""
    return _col(c).try_cast(AMOUNT)


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def utc_day(c: str | Column) -> Column:
    """A UTC timestamp truncated to midnight of its day, kept as a timestamp."""
    return F.date_trunc("day", _col(c))


# How JSON is read everywhere: a bare NaN is a number, and texts stand in double quotes.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def is_enclosed_object(text: Column) -> Column:
    """True when the text reads as an object that is a field of another object."""
    field = F.from_json(F.concat(F.lit('{"_":'), text, F.lit("}")), "_ string", JSON_OPTIONS)["_"]
    return F.coalesce(field.startswith("{"), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON object (NaN allowed); never NULL.

    The JSON reader ignores what follows the value it was asked for. So the text is read twice, as the
    only element of a list and as the field of an object: what ends the one early is an error in the other.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)
    return F.coalesce(F.size(listed) == 1, F.lit(False)) & is_enclosed_object(text)
