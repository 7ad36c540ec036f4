"""Reshaping between wide day-column files and long (place, day, value) tables, and
pivoting categories into columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_columns(df: DataFrame, after: str) -> list[str]:
    """The columns that follow ``after`` in the file header: the day columns of a wide
    series, whatever dates the file holds."""
    cols = df.columns
    return cols[cols.index(after) + 1 :]


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unpivot_dates(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    header_name: str = "day_header",
    value_name: str = "value",
    header_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Turn day columns into (ids, header, value) rows, keeping NULL cells as rows.

    ``header_fields`` adds fields computed from each header: name -> SQL template with
    ``{h}`` standing for the header text.  The header is a literal in each struct, so
    Catalyst folds these expressions once per column at planning time instead of
    evaluating them once per output row.

    Written as ``inline(array(named_struct(...)))``: one generator expression per row.
    ``DataFrame.unpivot`` plans an Expand with one projection per day column, and on a
    file wider than the code-generation field limit each of those projections is
    compiled separately, which costs more than the reshaping itself.
    """
    extra = dict(header_fields or {})

    def item(c: str) -> str:
        fields = [sql_text(header_name), sql_text(c)]
        for name, template in extra.items():
            fields += [sql_text(name), template.replace("{h}", sql_text(c))]
        fields += [sql_text(value_name), _ident(c)]
        return "named_struct(" + ", ".join(fields) + ")"

    items = ", ".join(item(c) for c in value_cols)
    return df.selectExpr(*[_ident(c) for c in id_cols], f"inline(array({items}))")


def pivot_categories(
    df: DataFrame,
    keys: Sequence[str],
    names: str,
    value: Column | str,
    categories: Sequence[str],
    aliases: Sequence[str] | None = None,
) -> DataFrame:
    """One column per category holding the largest ``value`` of that (keys, category);
    an absent combination is NULL.

    The category list is passed explicitly, so Spark needs no extra job to discover
    the distinct values, and the output schema does not depend on the data.
    """
    val = F.col(value) if isinstance(value, str) else value
    aliases = list(aliases) if aliases is not None else list(categories)
    aggs = [
        F.max(F.when(F.col(names) == F.lit(cat), val)).alias(alias)
        for cat, alias in zip(categories, aliases)
    ]
    return df.groupBy(*keys).agg(*aggs)
