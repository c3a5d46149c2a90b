"""Command-line entry for scheduled runs, e.g. with spark-submit.

    spark-submit lodgewatch/plans/cli.py refresh --tables /data/larkford --registry /shared/registry
    python -m lodgewatch.plans.cli query compliance_status --tables /data/larkford --out /shared/out/compliance

Every command needs ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from lodgewatch import DEFAULT_CITY
from lodgewatch.plans import jobs
from lodgewatch.plans import registry as registry_jobs
from lodgewatch.plans import reports
from lodgewatch.sources import versions
from lodgewatch.sources.files import land_file
from lodgewatch.sources.tables import read_table
from lodgewatch.streaming.refresh import run_incremental_refresh


def query_names() -> list[str]:
    """Names of the queries taking (spark, tables_dir)."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "d"]
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lodgewatch", description="Short-term rental listing jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    def common(p):
        p.add_argument("--tables", required=True, help="folder holding the landed <table>.parquet files")
        p.add_argument("--city", default=DEFAULT_CITY)

    p = sub.add_parser("refresh", help="refresh the registry from one crawl (default: the latest)")
    common(p)
    p.add_argument("--registry", required=True, help="versions root of the registry")
    p.add_argument("--crawl", type=int, default=None)
    p.add_argument("--seed", default=None, help="stored registry table to start from when the root is empty")
    p.add_argument("--strict", action="store_true", help="fail when any page is quarantined")

    p.add_argument("--records", default=None, help="folder of permits and parcels, if not beside the pages")

    p = sub.add_parser("land", help="land a headed CSV or GeoJSON file as a table")
    p.add_argument("table", choices=["registry", "permits", "parcels", "parcel_sales", "neighborhoods", "streets"])
    p.add_argument("file")
    p.add_argument("--tables", required=True)

    p = sub.add_parser("rebuild", help="rebuild the registry from every landed crawl")
    common(p)
    p.add_argument("--registry", required=True)
    p.add_argument("--seed", default=None)
    p.add_argument("--strict", action="store_true")

    p = sub.add_parser("stream-refresh", help="fold every landed search-page file into the registry")
    common(p)
    p.add_argument("--landing", required=True, help="folder the search-page files land in")
    p.add_argument("--work", required=True, help="folder for the stream's checkpoint, state and versions")
    p.add_argument("--seed", default=None)
    p.add_argument("--glob", default=None, help="only landed files whose name matches, e.g. '*.parquet'")

    p = sub.add_parser("sales-report", help="latest sales since a cutoff of listed properties per neighbourhood")
    common(p)
    p.add_argument("--out", required=True, help="versions root of the report")
    p.add_argument("--cutoff", default="2000-01-01", help="first day counted, YYYY-MM-DD (UTC)")
    p.add_argument("--neighborhoods", default=None, help="Parquet table replacing the landed neighbourhoods")

    p = sub.add_parser("map-layer", help="write the compliance map as one GeoJSON feature collection")
    common(p)
    p.add_argument("--out", required=True)

    p = sub.add_parser("query", help="run a named query and write its rows as Parquet")
    p.add_argument("name", choices=query_names())
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True, help="versions root of the output")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"lodgewatch-{args.command}").getOrCreate()
    if args.command == "refresh":
        out = registry_jobs.run_refresh(
            spark, args.tables, args.registry, args.crawl, args.city, seed_table=args.seed, strict=args.strict,
            records_dir=args.records,
        )
    elif args.command == "land":
        out = land_file(spark, args.file, args.table, args.tables)
    elif args.command == "rebuild":
        out = registry_jobs.run_rebuild(spark, args.tables, args.registry, args.city, seed_table=args.seed, strict=args.strict)
    elif args.command == "stream-refresh":
        out = run_incremental_refresh(
            spark, args.tables, args.landing, args.work, args.city, seed_table=args.seed, file_glob=args.glob
        )
    elif args.command == "sales-report":
        cutoff = dt.datetime.strptime(args.cutoff, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
        _, out = reports.run_region_sales(spark, args.tables, args.out, cutoff, args.neighborhoods)
    elif args.command == "map-layer":
        classified = jobs._classified(spark, args.tables)
        _, out = reports.run_map_layer(classified, read_table(spark, args.tables, "streets"), args.out)
    else:
        out = versions.write_version(getattr(jobs, args.name)(spark, args.tables), args.out)
    print(out)
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
