"""Command line: run the daily refresh, or write one report to Parquet.

    python -m estate_analytics refresh --raw RAW_FOLDER --out LAKE_FOLDER [--from silver]
    python -m estate_analytics report NAME --tables TABLE_FOLDER --out OUTPUT_FOLDER
    python -m estate_analytics list

``--master`` picks the Spark master; without it the master comes from
``spark-submit`` (or Spark's own default when run with plain ``python``).
"""

from __future__ import annotations

import argparse
import inspect

from estate_analytics.plans import jobs, refresh


def _reports() -> dict:
    """Every read-only job: public functions of ``plans.jobs`` taking (spark, root)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estate_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="raw CSV extracts through bronze, silver, gold and reports")
    run.add_argument("--raw", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--from", dest="start_from", default="bronze", choices=refresh.LAYER_ORDER)
    one = sub.add_parser("report", help="write one report as Parquet")
    one.add_argument("name")
    one.add_argument("--tables", required=True, help="folder of the delivered tables")
    one.add_argument("--out", required=True)
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_reports())))
        return 0

    from estate_analytics.session import build_session

    spark = build_session(args.master)
    if args.command == "refresh":
        counts = refresh.daily_refresh(spark, args.raw, args.out, start_from=args.start_from)
        for row in counts.collect():
            print(f"{row['table_name']}\t{row['num_rows']}")
        return 0
    reports = _reports()
    if args.name not in reports:
        parser.error(f"unknown report {args.name!r}; see `list`")
    reports[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
