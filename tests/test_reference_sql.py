"""Every job that states its result as reference SQL must return the same rows as
that SQL run by DuckDB over the same landed tables."""

import importlib
import pkgutil

import pytest
from compare import diff, duck_columns, duck_connection, duck_rows, spark_rows
from tables import data_root

import panelkit.plans as plans

# Jobs whose reference SQL needs the bigger panels; checked on every scale below.
PIPELINES = {"state_panel", "county_panel", "state_extract", "county_extract", "weekly_county_cases"}


def job_sql_pairs():
    pairs = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"panelkit.plans.{info.name}")
        for attr in sorted(dir(mod)):
            if not attr.startswith("run_") or getattr(mod, attr).__module__ != mod.__name__:
                continue
            name = attr[len("run_"):]
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                pairs.append(pytest.param(getattr(mod, attr), sql, id=name))
    return pairs


PAIRS = job_sql_pairs()


def test_every_module_job_pair_found():
    assert len(PAIRS) >= 60


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = data_root(request.param)
    return root, duck_connection(root)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, tables, job, sql):
    root, con = tables
    df = job(spark, root)
    assert df.columns == duck_columns(con, sql)
    got, want = spark_rows(df), duck_rows(con, sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("job,sql", [p for p in PAIRS if p.id in PIPELINES])
def test_pipelines_match_at_sf001(spark, job, sql):
    root = data_root("sf0.01")
    con = duck_connection(root)
    got, want = spark_rows(job(spark, root)), duck_rows(con, sql)
    assert got == want, diff(got, want)
