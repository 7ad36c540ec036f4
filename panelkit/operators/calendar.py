"""Calendar completion: give every series a row for each day (or each Saturday) from
its first date to a run date.

The calendar is generated per series with ``sequence`` + ``explode`` from one
aggregated row per series, so its size is series x days — the size of the output —
and never depends on how many raw rows a series has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def day_sequence(start: Column, as_of: dt.date | str, step_days: int = 1) -> Column:
    """Inclusive run of dates from ``start`` to ``as_of``; empty when ``start`` is later
    (``sequence`` would otherwise run backwards)."""
    end = _as_date(as_of)
    seq = F.sequence(start, end, F.expr(f"INTERVAL {int(step_days)} DAY"))
    return F.when(start <= end, seq).otherwise(F.array().cast("array<date>"))


def first_weekday_on_or_after(c: Column, day: int = 7) -> Column:
    """The first date on or after ``c`` falling on weekday ``day`` (Sunday = 1)."""
    return F.date_add(c, F.pmod(F.lit(day) - F.dayofweek(c), F.lit(7)))


def calendar(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    as_of: dt.date | str,
    weekday: int | None = None,
) -> DataFrame:
    """One row per series key and calendar day from the series' first ``date_col`` to
    ``as_of``; with ``weekday``, only days on that weekday."""
    firsts = df.groupBy(*keys).agg(F.min(date_col).alias("__first"))
    start = F.col("__first")
    step = 1
    if weekday is not None:
        start = first_weekday_on_or_after(start, weekday)
        step = 7
    return firsts.select(*keys, F.explode(day_sequence(start, as_of, step)).alias(date_col))


def complete_dates(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    as_of: dt.date | str,
    weekday: int | None = None,
) -> DataFrame:
    """Add a row for every missing calendar day of each series, measures NULL.

    Existing rows all stay (repeats included, rows after ``as_of`` included); a day
    that already has rows gets no extra row.  With ``weekday`` only days of that
    weekday are added.  Completing twice changes nothing.
    """
    cal = calendar(df, keys, date_col, as_of, weekday)
    present = df.select(*keys, date_col).distinct()
    missing = cal.join(present, [*keys, date_col], "left_anti")
    return df.unionByName(missing, allowMissingColumns=True)
