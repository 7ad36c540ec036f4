"""Command line: run one job over landed tables and write its result.

    python -m panelkit list
    python -m panelkit state_extract --root <landed tables> --out <folder> [--format csv]
    spark-submit --py-files panelkit.zip -m panelkit county_panel --root ... --out ...
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import panelkit.plans as plans


def jobs() -> dict:
    """Every ``run_<name>`` job defined in the plans modules, by name."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"panelkit.plans.{info.name}")
        for attr in dir(mod):
            fn = getattr(mod, attr)
            if attr.startswith("run_") and callable(fn) and fn.__module__ == mod.__name__:
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--root", help="folder holding <table>.parquet for every feed")
    parser.add_argument("--out", help="folder to write the result to; omitted: print a sample")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing --root; try 'list'")
    spark = SparkSession.builder.appName(f"panelkit-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.root)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
