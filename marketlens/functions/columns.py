"""Column expressions shared by the operators.

Cleaning follows one rule set: trim spaces (only the space character, so tabs
and newlines survive), turn blank text into NULL where a type needs it, and cast
strictly so malformed text fails the query instead of becoming NULL.
Ratios are computed as exact decimals and rounded half up once, on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole seconds in a day without time zone, for fractional-day durations.
SECONDS_PER_DAY = 86400

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trim leading and trailing spaces only."""
    return F.trim(col(c))


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when the trimmed text is empty."""
    return F.nullif(clean(c), F.lit(""))


def to_ts(c) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text as a zone-less timestamp; blank is NULL.

    The cast is strict under ANSI mode, so malformed non-blank text fails.
    """
    return blank_to_null(c).cast("timestamp_ntz")


def to_int(c) -> Column:
    return blank_to_null(c).cast("int")


def to_money(c) -> Column:
    """Exact two-place money from text such as '58.9', '58.90' or '58'; finer amounts fail instead of being rounded."""
    text = blank_to_null(c)
    finer = F.raise_error(F.concat(F.lit("money with more than two decimals: "), text)).cast("decimal(10,2)")
    return F.when(text.rlike(r"\.\d\d\d*[1-9]"), finer).otherwise(text.cast("decimal(10,2)"))


def lower_text(c) -> Column:
    return F.lower(clean(c))


def upper_text(c) -> Column:
    return F.upper(clean(c))


def ts_micros(c) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, independent of session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, {c})") if isinstance(c, str) else c


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less, so every day has 86,400)."""
    return F.expr(f"timestampdiff(SECOND, {start}, {end})")


def fractional_days(start: str, end: str, places: int = 2) -> Column:
    """Seconds between two timestamps over 86,400, rounded half up to ``places``."""
    secs = seconds_between(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(SECONDS_PER_DAY).cast("decimal(20,0)"), places).cast(
        f"decimal(10,{places})"
    )


def raw_days(start: str, end: str) -> Column:
    """Unrounded days between two timestamps as a double."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def exact_ratio(num, den) -> Column:
    """num / den as an exact decimal; NULL when den is zero or NULL.

    Both sides are integer counts or two-place money; as decimal(24,2) their
    quotient keeps 14 places, so a later half-up rounding to 2-4 places is exact.
    """
    return F.try_divide(col(num).cast("decimal(24,2)"), col(den).cast("decimal(24,2)"))


def rounded_ratio(num, den, places: int) -> Column:
    """num / den rounded half up to ``places`` and returned as a double."""
    return F.round(exact_ratio(num, den), places).cast("double")


def plain_ratio(num, den) -> Column:
    """num / den as a double, NULL when den is zero or NULL."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_where(value, cond: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; NULL when none."""
    return F.sum(F.when(cond, col(value)))


def month_start(c) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def date_key(c) -> Column:
    """yyyymmdd integer key of a timestamp or date."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row frame (an overall aggregate) to each row of ``df``.

    The frame becomes one uncorrelated scalar subquery: Spark runs it once,
    reuses its result for every column taken from it and evaluates the
    columns inside the projection, so no join is planned. A frame with more
    than one row fails the query; an empty frame gives NULLs.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in one_row.columns])
