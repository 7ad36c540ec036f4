"""Row filters with explicit missing-value rules.

Spark drops a row whenever a predicate evaluates to NULL.  Exclusions in surveillance
cleaning must keep rows whose label is missing, so the helpers here coalesce the
predicate to ``False`` where the rule says "keep".
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import as_column

DateLike = dt.date | str


def _date_lit(value: DateLike) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values`` exactly; NULL labels stay."""
    hit = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return df.where(~hit)


def exclude_pattern(df: DataFrame, col: str, pattern: str, regex: bool = False) -> DataFrame:
    """Drop rows whose ``col`` contains ``pattern`` (literal text, or a regular expression
    when ``regex``); NULL labels stay."""
    c = F.col(col)
    hit = c.rlike(pattern) if regex else c.contains(pattern)
    return df.where(~F.coalesce(hit, F.lit(False)))


def valid_range(df: DataFrame, col: str, upper: float, lower: float | None = None) -> DataFrame:
    """Keep rows with ``col <= upper`` (and ``>= lower`` when given).  A NULL value fails
    the test, so the whole row goes, other measures included."""
    cond = F.col(col) <= F.lit(upper)
    if lower is not None:
        cond = cond & (F.col(col) >= F.lit(lower))
    return df.where(cond)


def is_valid_percentile(col: str = "percentile", upper: float = 100.0) -> Column:
    """The validity test of wastewater rows: a percentile of at most ``upper``.  NULL and
    the 999 sentinel fail."""
    return F.coalesce(F.col(col) <= F.lit(upper), F.lit(False))


def date_range(
    df: DataFrame, col: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Inclusive bounds on the date part of ``col`` (a date or timestamp column).

    Written as comparisons of the raw column with date literals, so Catalyst can push
    them into the Parquet scan: date part >= start means col >= start, and date part
    <= end means col < end + 1 day.
    """
    if start is not None:
        df = df.where(F.col(col) >= _date_lit(start))
    if end is not None:
        df = df.where(F.col(col) < F.date_add(_date_lit(end), 1))
    return df


def at_vintage(df: DataFrame, col: str, posted: DateLike) -> DataFrame:
    """Keep exactly one publication vintage: rows whose ``col`` date part equals
    ``posted``, whatever the time of day."""
    return date_range(df, col, posted, posted)


def on_weekday(df: DataFrame, date_col: str, day: int = 7) -> DataFrame:
    """Thin a daily series to one weekday (Sunday = 1 ... Saturday = 7) by selection."""
    return df.where(F.dayofweek(as_column(date_col)) == F.lit(day))


def weekly_plus_latest(df: DataFrame, date_col: str, latest: Column, day: int = 7) -> DataFrame:
    """Keep rows on the given weekday plus rows dated ``latest``.

    ``latest`` is a scalar Column, typically ``latest_date(other).scalar()``: Catalyst
    plans it as an uncorrelated scalar subquery that runs once, so no join is needed.
    """
    d = F.col(date_col)
    keep = (F.dayofweek(d) == F.lit(day)) | F.coalesce(d == latest, F.lit(False))
    return df.where(keep)


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
