"""Feed readers.

Landed feeds are read by name under a declared contract instead of type inference:
inference turns county code ``01001`` into the number 1001 and a schema handed to the
CSV reader binds columns by position.  Text is read as text, then each contract
column is selected by its header name and converted with ``try_cast``, so a bad cell
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column contracts of the raw feeds: column name -> Spark type.  Only the columns the
# jobs use are listed; feeds may carry more.
HOSPITAL_DAILY = {
    "state": "string",
    "date": "date",
    "inpatient_beds": "bigint",
    "inpatient_beds_used": "bigint",
    "inpatient_beds_used_covid": "bigint",
    "total_staffed_adult_icu_beds": "bigint",
    "staffed_adult_icu_bed_occupancy": "bigint",
    "staffed_icu_adult_patients_confirmed_covid": "bigint",
    "previous_day_admission_adult_covid_confirmed": "bigint",
    "previous_day_admission_pediatric_covid_confirmed": "bigint",
    "critical_staffing_shortage_today_yes": "bigint",
}

MISSING_TOKENS = ("NA", "")


def table_path(root: str, name: str) -> str:
    """Location of a landed Parquet table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def typed(col: Column, type_name: str) -> Column:
    """Convert a text cell to ``type_name``; unparseable text gives NULL.

    Counts go through ``decimal`` when the text is not a plain integer, so ``12.0``
    reads as 12 rather than NULL, and large ids keep every digit.
    """
    if type_name in ("bigint", "long", "int", "integer"):
        return F.coalesce(col.try_cast("bigint"), col.try_cast("decimal(38,9)").try_cast("bigint"))
    if type_name == "date":
        return col.try_cast("date")
    return col.try_cast(type_name)


def _text_cell(name: str, missing: Sequence[str]) -> Column:
    c = F.col(f"`{name}`")
    return F.when(~F.coalesce(c.isin(list(missing)), F.lit(False)), c)


def read_feed(
    spark: SparkSession,
    path: str,
    contract: Mapping[str, str],
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a headed CSV feed and return the contract's columns, typed.

    Columns bind by header name (any order); empty cells and the ``missing`` tokens
    are NULL; codes stay text so leading zeros survive.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True)
    absent = [c for c in contract if c not in raw.columns]
    if absent:
        raise ValueError(f"feed {path} lacks contract columns {absent}")
    return raw.select(
        *[typed(_text_cell(name, missing), t).alias(name) for name, t in contract.items()]
    )


def _typed_sql(name: str, type_name: str, missing: Sequence[str]) -> str:
    """SQL text of :func:`typed` over a text cell, with the missing tokens as NULL."""
    ident = "`" + name.replace("`", "``") + "`"
    tokens = ", ".join("'" + t.replace("'", "\\'") + "'" for t in missing)
    cell = f"CASE WHEN {ident} IN ({tokens}) THEN NULL ELSE {ident} END" if tokens else ident
    if type_name in ("bigint", "long", "int", "integer"):
        expr = f"coalesce(try_cast({cell} AS BIGINT), try_cast(try_cast({cell} AS DECIMAL(38,9)) AS BIGINT))"
    else:
        expr = f"try_cast({cell} AS {type_name.upper()})"
    return f"{expr} AS {ident}"


def read_wide(
    spark: SparkSession,
    path: str,
    id_contract: Mapping[str, str],
    value_type: str = "bigint",
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a headed CSV whose value columns are known only from its header.

    The ``id_contract`` columns are typed as declared; every other column is a value
    column of ``value_type``, kept in file order.  The conversions are handed to Spark
    as one SQL projection, since the file may have a thousand or more columns.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True)
    absent = [c for c in id_contract if c not in raw.columns]
    if absent:
        raise ValueError(f"file {path} lacks identifier columns {absent}")
    ids = [_typed_sql(n, t, missing) for n, t in id_contract.items()]
    values = [_typed_sql(n, value_type, missing) for n in raw.columns if n not in id_contract]
    return raw.selectExpr(*ids, *values)


def read_lookup(
    spark: SparkSession, path: str, key: str, value: str, fmt: str | None = None
) -> DataFrame:
    """Load a hand-kept lookup (CSV or Parquet) as (key, value) text columns."""
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        df = spark.read.csv(path, header=True, inferSchema=False, escape='"')
    else:
        df = spark.read.parquet(path)
    return df.select(F.col(key).cast("string").alias(key), F.col(value).cast("string").alias(value))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Opt-in row cap: the first ``n`` rows in a stated order (not an arbitrary subset).

    Rows are dealt into ranges of the order, and the ranges are counted.  Ranges before the one in
    which row ``n`` lies are kept whole, later ones dropped, and only that one range is ordered.  One
    count per range reaches the driver.  The ranges are checkpointed, because they come from a sample
    that another run would draw differently.
    """
    from panelkit.sources.sinks import cut_lineage

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(parts, *order_by).withColumn("__range", F.spark_partition_id()))
    before = 0
    for last, size in sorted(ranged.groupBy("__range").count().collect()):
        if before + size >= n:
            whole = ranged.where(F.col("__range") < last)
            return whole.unionAll(ranged.where(F.col("__range") == last).orderBy(*order_by).limit(n - before)).drop("__range")
        before += size
    return ranged.drop("__range")
