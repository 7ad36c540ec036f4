"""Column expressions shared by the operators and pipelines.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins, so they
stay inside whole-stage code generation and never call back into Python.
"""

from panelkit.functions.exprs import (
    add_measures,
    as_column,
    available_capacity,
    composite_key,
    concat_label,
    header_day,
    lenient_sum,
    let,
    null_to_zero,
    pad_code,
    parse_day_header,
    pct_change,
    rate_to_count,
    recode,
    saturday_on_or_after,
    shift_date,
    sorted_median,
    strict_sum,
    to_day,
    value_key,
)

__all__ = [
    "add_measures",
    "as_column",
    "available_capacity",
    "composite_key",
    "concat_label",
    "header_day",
    "lenient_sum",
    "let",
    "null_to_zero",
    "pad_code",
    "parse_day_header",
    "pct_change",
    "rate_to_count",
    "recode",
    "saturday_on_or_after",
    "shift_date",
    "sorted_median",
    "strict_sum",
    "to_day",
    "value_key",
]
