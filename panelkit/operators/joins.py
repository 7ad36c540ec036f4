"""Joins for panels and dimensions.

Lookups (the state dimension, the hand-kept site table) carry no broadcast hint: the planner
broadcasts a side whose size in bytes is below its threshold, and adaptive execution converts or
splits the other joins at run time.
Panel alignment is a full outer join with NULL-safe keys, because a missing place
must meet a missing place the way the report's text keys did.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition ``left.a <=> right.b AND ...`` for the given column pairs."""
    cond = None
    for a, b in pairs:
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond


def align(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    out_names: Sequence[str],
) -> DataFrame:
    """Full outer join on NULL-safe equal keys, rebuilding each key from whichever side
    has it (left first).

    ``pairs`` lists (left column, right column) key pairs and ``out_names`` the name of
    each rebuilt key.  The key columns of both sides are dropped; all other columns are
    kept.  Repeated keys multiply rows, as in any equi-join.
    """
    la = left.alias("__l")
    ra = right.alias("__r")
    cond = None
    for a, b in pairs:
        term = F.col(f"__l.{a}").eqNullSafe(F.col(f"__r.{b}"))
        cond = term if cond is None else cond & term
    joined = la.join(ra, cond, "full")
    keys = [
        F.coalesce(F.col(f"__l.{a}"), F.col(f"__r.{b}")).alias(name)
        for (a, b), name in zip(pairs, out_names)
    ]
    left_keys = {a for a, _ in pairs}
    right_keys = {b for _, b in pairs}
    rest = [F.col(f"__l.{c}") for c in left.columns if c not in left_keys]
    rest += [F.col(f"__r.{c}") for c in right.columns if c not in right_keys]
    return joined.select(*keys, *rest)


def enrich(
    panel: DataFrame, feed: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Left join ``feed`` onto existing panel rows on equal keys; adds no new keys and
    drops the feed's key columns."""
    pa = panel.alias("__p")
    fa = feed.alias("__f")
    cond = None
    for a, b in pairs:
        term = F.col(f"__p.{a}") == F.col(f"__f.{b}")
        cond = term if cond is None else cond & term
    feed_keys = {b for _, b in pairs}
    cols = [F.col(f"__p.{c}") for c in panel.columns]
    cols += [F.col(f"__f.{c}") for c in feed.columns if c not in feed_keys]
    return pa.join(fa, cond, "left").select(*cols)


def repair_key(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    col: str,
    lookup_col: str,
    out: str | None = None,
) -> DataFrame:
    """Fill a missing ``col`` from ``lookup`` matched on ``on``; a present value wins.

    Every matching lookup row yields its own output row (a site listed twice gives
    two rows), and unmatched rows appear once.
    """
    out = out or col
    lk = lookup.select(F.col(on).alias("__lk_on"), F.col(lookup_col).alias("__lk_val"))
    joined = df.join(lk, df[on] == lk["__lk_on"], "left")
    return joined.withColumn(out, F.coalesce(F.col(col), F.col("__lk_val"))).drop("__lk_on", "__lk_val")


def name_codes(
    df: DataFrame,
    code_col: str,
    dim: DataFrame,
    dim_code: str,
    dim_name: str,
    out: str,
    overrides: Mapping[str, str] | None = None,
    drop_unknown: bool = False,
) -> DataFrame:
    """Attach a place name to a code column.

    The dimension matches ignoring case.  ``overrides`` (exact match) are applied on
    top and win over the dimension.  Unknown codes keep their rows with a NULL name,
    unless ``drop_unknown``, which turns the lookup into an inner join.
    """
    lk = dim.select(F.upper(F.col(dim_code)).alias("__code"), F.col(dim_name).alias("__name"))
    how = "inner" if drop_unknown else "left"
    joined = df.join(lk, F.upper(df[code_col]) == lk["__code"], how)
    name = F.col("__name")
    for code, label in (overrides or {}).items():
        name = F.when(F.col(code_col) == F.lit(code), F.lit(label)).otherwise(name)
    return joined.withColumn(out, name).drop("__code", "__name")
