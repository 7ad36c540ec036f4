"""NULL-aware column expressions.

Surveillance feeds are full of missing values, and the reports built from them must
never turn "missing" into a silent undercount.  These helpers spell out the missing
value rule of every computation once, so the pipelines can stay declarative.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(c: ColumnOrName) -> Column:
    """Return ``c`` as a Column, treating a string as a column name."""
    return F.col(c) if isinstance(c, str) else c


def to_day(c: ColumnOrName) -> Column:
    """Date part of a timestamp, date or ISO text column; unparseable text gives NULL."""
    col = as_column(c)
    return col.try_cast("date")


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is NULL as soon as one input row is NULL.

    ``count(c)`` counts the non-NULL inputs and ``count(1)`` all rows, so the guard is
    a plain partial aggregate and the sum still combines map-side.
    """
    col = as_column(c)
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def lenient_sum(c: ColumnOrName) -> Column:
    """Sum of the non-NULL inputs, 0 when every input is NULL."""
    col = as_column(c)
    return F.coalesce(F.sum(col), F.lit(0))


def null_to_zero(c: ColumnOrName) -> Column:
    """Treat a reported but empty rate as 0."""
    return F.coalesce(as_column(c), F.lit(0.0))


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace the listed labels (exact match) and pass every other value through."""
    col = as_column(c)
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    return out


def pad_code(c: ColumnOrName, width: int = 5) -> Column:
    """Restore the leading zeros of a numeric place code.

    A trailing ``.0`` (left by number formatting) is dropped first; text shorter than
    ``width`` is left-padded with zeros; longer text, such as a comma-separated list of
    codes, is kept whole.  NULL stays NULL.
    """
    text = F.regexp_replace(as_column(c).cast("string"), r"\.0$", "")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def concat_label(*parts: ColumnOrName, sep: str = ", ", missing: str = "NA") -> Column:
    """Join label parts with ``sep``; a NULL part is written as ``missing``, so the
    label itself is never NULL."""
    cols = [F.coalesce(as_column(p).cast("string"), F.lit(missing)) for p in parts]
    return F.concat_ws(sep, *cols)


def composite_key(*parts: ColumnOrName) -> Column:
    """Space-separated text key of several columns, NULL written as ``NA``."""
    return concat_label(*parts, sep=" ")


def rate_to_count(rate: ColumnOrName, population: ColumnOrName, per: float = 100000.0) -> Column:
    """Estimate a count from a rate per ``per`` people, unrounded: rate / per * population."""
    return as_column(rate) / F.lit(float(per)) * as_column(population)


def pct_change(current: ColumnOrName, previous: ColumnOrName, on_zero: str = "null") -> Column:
    """100 * (current - previous) / previous.

    A NULL or zero base gives NULL; ``on_zero="inf"`` instead returns the signed
    infinity (or NaN for 0/0) that plain floating point division would.
    """
    cur = as_column(current).cast("double")
    prev = as_column(previous).cast("double")
    change = F.lit(100.0) * (cur - prev) / prev
    if on_zero == "inf":
        diff = cur - prev
        at_zero = (
            F.when(diff > 0, F.lit(float("inf")))
            .when(diff < 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan")))
        )
        return F.when(prev == 0, at_zero).otherwise(change)
    if on_zero != "null":
        raise ValueError(f"on_zero must be 'null' or 'inf', not {on_zero!r}")
    return F.when(prev != 0, change)


def add_measures(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a + b, NULL if either is NULL."""
    return as_column(a) + as_column(b)


def available_capacity(total: ColumnOrName, used: ColumnOrName) -> Column:
    """Free capacity, total - used; negative when a feed reports more used than total."""
    return as_column(total) - as_column(used)


def shift_date(c: ColumnOrName, days: int) -> Column:
    """Date moved by a fixed number of days (not snapped to a weekday)."""
    return F.date_add(as_column(c), days)


def saturday_on_or_after(c: ColumnOrName) -> Column:
    """The Saturday that ends the Sunday-to-Saturday week holding the date."""
    day = as_column(c)
    return F.date_add(day, 7 - F.dayofweek(day))


def parse_day_header(c: ColumnOrName, prefix: str = "d_") -> Column:
    """Parse a day column header such as ``d_1_22_20`` (month_day_two-digit year) into a
    date in 20YY; anything else gives NULL."""
    text = as_column(c)
    pattern = "^" + prefix + r"(\d{1,2})_(\d{1,2})_(\d{2})$"
    body = F.when(text.rlike(pattern), F.regexp_replace(text, "^" + prefix, ""))
    return F.try_to_date(body, "M_d_yy")


def header_day(header: str, prefix: str = "d_") -> dt.date | None:
    """The date that :func:`parse_day_header` gives for one column name, for plans made from a schema."""
    found = re.fullmatch(re.escape(prefix) + r"(\d{1,2})_(\d{1,2})_(\d{2})", header)
    try:
        return dt.date(2000 + int(found[3]), int(found[1]), int(found[2])) if found else None
    except ValueError:
        return None


def sorted_median(c: ColumnOrName) -> Column:
    """Median of a sorted array, the mean of the middle two for an even number."""
    values = as_column(c)
    low, high = F.floor((F.size(values) + 1) / 2), F.floor(F.size(values) / 2) + 1
    return (F.element_at(values, low.cast("int")) + F.element_at(values, high.cast("int"))) / 2


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.  Without it the
    optimizer may copy an expensive value into every use, even for each element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def value_key(columns: Sequence[str], name: str) -> dict[str, Column]:
    """Two 64-bit columns, ``name`` and ``name_2``, that together stand for the values of ``columns``: equal
    exactly when all values are equal, NULL equal to NULL, up to a chance of 2**-128 for each pair of rows.

    Rows are grouped or joined by them where whole rows would fill memory.  Hashes skip NULLs, so it is hashed
    too which values are NULL."""
    cells = [F.col(f"`{c}`") for c in columns]
    cells += [c.isNull() for c in cells]
    return {key: F.xxhash64(F.lit(key), *cells) for key in (name, f"{name}_2")}
