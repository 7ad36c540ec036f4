"""Per-series window computations: rolling means and sums that count rows, lags,
percent changes, first differences and fills.

Every window is partitioned by the series key and ordered explicitly.  Frames count
rows, not days: a missing date stretches the window.  The series these run on are
aggregated to one row per (key, date) first wherever the data allows, so a partition
holds at most one row per calendar day however large the feed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.functions import as_column, pct_change


def series_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """``Window.partitionBy(keys).orderBy(order)``."""
    return Window.partitionBy(*keys).orderBy(*order)


BLOCK_DAYS = 364


def over_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Mapping[str, Callable[[WindowSpec], Column]],
    overlap: int,
    date: str = "date",
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Add window columns that look back at most ``overlap`` rows, without gathering a series in one task.

    Each series is cut into blocks of ``block_days`` days, and every block also gets the last
    ``overlap`` rows before it, from as many earlier blocks as it takes.  ``columns`` maps a name to a
    function of the window; they are added in order, and later ones may use earlier ones.  ``order``
    must start with ``date``.  Only the ends of blocks are gathered by series.
    """
    number = F.coalesce(F.floor(F.unix_date(F.col(date).cast("date")) / block_days), F.lit(-(2**40)))
    rows = df.withColumn("__block", number)
    within = Window.partitionBy(*keys, "__block")
    place = F.row_number().over(within.orderBy(*order))
    ends = rows.withColumn("__place", place).withColumn("__size", F.count(F.lit(1)).over(within))
    ends = ends.where(F.col("__size") - F.col("__place") < overlap)
    # A later block needs this row if it starts within the next ``overlap`` of these rows.
    opens = F.when((F.col("__place") == 1) | (F.col("__place") == F.col("__size") - overlap + 1), F.col("__block"))
    ahead = Window.partitionBy(*keys).orderBy("__block", "__place").rowsBetween(1, overlap)
    ends = ends.withColumn("__needed", F.collect_set(opens).over(ahead))
    later = F.explode(F.filter("__needed", lambda b: b > F.col("__block")))
    before = ends.select(*df.columns, later.alias("__block"), F.lit(False).alias("__own"))
    out = rows.withColumn("__own", F.lit(True)).unionByName(before)
    w = series_window([*keys, "__block"], order)
    for name, column in columns.items():
        out = out.withColumn(name, column(w))
    return out.where("__own").drop("__block", "__own")


def rolling_mean(c: Column | str, w: WindowSpec, k: int = 7) -> Column:
    """Trailing mean over the row and the ``k - 1`` rows before it; NULL until ``k`` rows
    exist and while any of them is NULL."""
    col = as_column(c)
    frame = w.rowsBetween(1 - k, Window.currentRow)
    return F.when(F.count(col).over(frame) == F.lit(k), F.avg(col).over(frame))


def rolling_sum(c: Column | str, w: WindowSpec, k: int = 7) -> Column:
    """Trailing sum with the same completeness rule as :func:`rolling_mean`."""
    col = as_column(c)
    frame = w.rowsBetween(1 - k, Window.currentRow)
    return F.when(F.count(col).over(frame) == F.lit(k), F.sum(col).over(frame))


def lagged_pct_change(c: Column | str, w: WindowSpec, n: int = 1, on_zero: str = "null") -> Column:
    """Percent change of ``c`` against its value ``n`` rows earlier in the series."""
    col = as_column(c)
    return pct_change(col, F.lag(col, n).over(w), on_zero=on_zero)


def increments(c: Column | str, w: WindowSpec) -> Column:
    """First difference of a running total; NULL on the first row, negatives kept."""
    col = as_column(c)
    return col - F.lag(col, 1).over(w)


def fill_forward(c: Column | str, keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Replace NULL with the last earlier non-NULL value of the series."""
    frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.last(as_column(c), ignorenulls=True).over(frame)


def fill_backward(c: Column | str, keys: Sequence[str], order_desc: Sequence[Column]) -> Column:
    """Replace NULL with the next later non-NULL value of the series.

    ``order_desc`` is the series order reversed (e.g. ``[F.col("date").desc()]``).  A
    running frame over the reversed order is linear per partition; a frame ending at
    ``unboundedFollowing`` would be quadratic.
    """
    frame = Window.partitionBy(*keys).orderBy(*order_desc).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.last(as_column(c), ignorenulls=True).over(frame)
