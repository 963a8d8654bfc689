"""Column expressions shared by the transfer, audit and report jobs.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so
the work stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Write modes a target accepts, after trimming and lower-casing. 'error' is an alias.
WRITE_MODES = ("overwrite", "append", "ignore", "errorifexists")
MODE_ALIASES = {"error": "errorifexists"}
DEFAULT_MODE = "overwrite"

WHITE_SPACE = " \t\n\x0b\f\r"

# Message used when a failed attempt recorded no error text.
UNKNOWN_ERROR = "Unknown error"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_ms(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (the microsecond difference, truncated).

    Null when either is null; independent of the session time zone.
    """
    return F.timestamp_diff("MILLISECOND", col_of(start), col_of(end))


def rate_per_second(rows: str | Column, duration_ms: str | Column) -> Column:
    """Rows per second, 0.0 for a non-positive duration and null for a null one.

    The division is guarded so it cannot fail under ANSI mode.
    """
    d = col_of(duration_ms)
    return (
        F.when(d.isNull(), F.lit(None).cast("double"))
        .when(d > 0, col_of(rows).cast("double") / (d.cast("double") / F.lit(1000.0)))
        .otherwise(F.lit(0.0))
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_midnight(day: date | str, minus_days: int = 0) -> datetime:
    """Midnight UTC of ``day`` minus ``minus_days``, as an aware datetime for ``F.lit``."""
    if isinstance(day, str):
        day = date.fromisoformat(day)
    return datetime.combine(day - timedelta(days=minus_days), time(0), tzinfo=timezone.utc)


def blank_to_null(c: str | Column) -> Column:
    """Null for a null, empty or all-blank string; otherwise the value unchanged."""
    v = col_of(c)
    return F.when(F.trim(v) == F.lit(""), F.lit(None).cast("string")).otherwise(v)


def normalized_mode(c: str | Column) -> Column:
    """A write mode trimmed and lower-cased; null becomes overwrite, error becomes errorifexists."""
    m = F.lower(F.trim(col_of(c)))
    expr = F.coalesce(m, F.lit(DEFAULT_MODE))
    for alias, target in MODE_ALIASES.items():
        expr = F.when(expr == F.lit(alias), F.lit(target)).otherwise(expr)
    return expr


def normalize_mode(mode: str | None) -> str:
    """Python twin of :func:`normalized_mode` for modes given as arguments."""
    if mode is None:
        return DEFAULT_MODE
    m = mode.strip().lower()
    return MODE_ALIASES.get(m, m)


def first_line_message(c: str | Column, unknown: str = "unknown error") -> Column:
    """An error message cut at its first line break, trimmed and lower-cased.

    Null, empty and blank messages all become ``unknown``.
    """
    first = F.trim(F.regexp_extract(col_of(c), r"^([^\r\n]*)", 1), F.lit(WHITE_SPACE))
    low = F.lower(first)
    return F.when(col_of(c).isNull() | (low == F.lit("")), F.lit(unknown)).otherwise(low)


def message_or_unknown(c: str | Column) -> Column:
    """The recorded message unchanged, or 'Unknown error' when there is none."""
    return F.coalesce(col_of(c), F.lit(UNKNOWN_ERROR))


