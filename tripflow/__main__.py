"""Run one job from the command line and write its result.

    python -m tripflow JOB --tables DIR [--landing DIR] [--table DIR] --out DIR [--format parquet]
    python -m tripflow --list

Report and feed jobs read the tables in ``--tables``; landing jobs read the
landing files in ``--landing``; load jobs also take the target ``--table``
(or warehouse folder).  The result is written to ``--out`` (or shown with
``--show N``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import (declared_tables, demand_reports, feed_loads, feed_reports, feed_streams, landing_scans,
                            monthly_loads, trip_reports, warehouse_loads)

MODULES = (trip_reports, demand_reports, declared_tables, feed_loads, feed_reports, feed_streams, landing_scans, warehouse_loads, monthly_loads)


def jobs() -> dict:
    """Public job functions returning a DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if returns_frame and params[:2] in (["spark", "tables_dir"], ["spark", "landing_root"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--tables", help="folder of warehouse tables")
    parser.add_argument("--landing", help="landing folder")
    parser.add_argument("--table", help="target table or warehouse folder for load jobs")
    parser.add_argument("--zones", help="zone table folder for the green trip load")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=0, help="show N rows instead of writing")
    args = parser.parse_args(argv)
    found = jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    fn = found[args.job]
    spark = SparkSession.builder.appName(f"tripflow-{args.job}").getOrCreate()
    params = list(inspect.signature(fn).parameters)
    positional = [args.tables if params[1] == "tables_dir" else args.landing]
    if len(params) > 2 and params[2] == "zones":
        positional.append(spark.read.parquet(args.zones))
        params = params[:2] + params[3:]
    if len(params) > 2 and params[2] in ("table", "zone_table", "trip_table", "warehouse_dir"):
        positional.append(args.table)
    result = fn(spark, *positional)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
