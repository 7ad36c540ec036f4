"""Grouped aggregations: rollups with a national total, latest and first dates.

All of them are single ``groupBy``/``groupingSets`` plans, so Spark runs a partial
aggregate before the shuffle and a hot key (one state, one county) is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import recode


def with_total(
    df: DataFrame,
    dims: Sequence[str],
    geo: str,
    aggs: Sequence[Column],
    total_label: str | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Aggregate per (dims, geo) and add one total row per ``dims`` in the same pass.

    Uses grouping sets, so every input row is read once and both levels come from the
    underlying rows (the total is never a sum of rounded group results).  The total
    row is told apart with ``grouping(geo)``, never by a NULL ``geo`` (a NULL place is
    a group of its own).  ``total_label`` names the total row's ``geo``; ``flag_col``
    adds a boolean column that is true on total rows.
    """
    dims = list(dims)
    grouped = df.groupingSets([dims + [geo], dims], *dims, geo)
    is_total = F.grouping(geo) == F.lit(1)
    out = grouped.agg(*aggs, is_total.alias("__is_total"))
    if total_label is not None:
        out = out.withColumn(
            geo, F.when(F.col("__is_total"), F.lit(total_label)).otherwise(F.col(geo))
        )
    if flag_col is not None:
        out = out.withColumnRenamed("__is_total", flag_col)
    else:
        out = out.drop("__is_total")
    return out


def merge_regions(
    df: DataFrame, col: str, mapping: Mapping[str, str], keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Fold separately reporting places into their parent (``mapping``, exact match),
    then aggregate per ``keys`` (which should include ``col``)."""
    return df.withColumn(col, recode(col, mapping)).groupBy(*keys).agg(*aggs)


def latest_date(df: DataFrame, col: str, name: str = "latest") -> DataFrame:
    """One-row DataFrame holding the largest value of ``col`` (NULLs ignored).

    Kept as a DataFrame so callers can use ``.scalar()`` as an uncorrelated subquery
    rather than collecting to the driver.
    """
    return df.agg(F.max(col).alias(name))
