"""Command line: run the warehouse refresh or one query.

    python -m ledgerline refresh --source /data/extracts/2025-01-01 --warehouse /warehouse --run-id 2025-01-01
    python -m ledgerline report agg_sales_monthly --source /data/extracts/2025-01-01 --out /reports/monthly

Submit it with ``spark-submit`` on a cluster; the session takes its settings
(master, ``spark.checkpoint.dir``, shuffle partitions) from the submission.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from ledgerline import settings
from ledgerline.plans import checks, jobs, layers, reports, steps
from ledgerline.session import build_session

QUERY_MODULES = (layers, reports, checks, steps)


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run the whole warehouse from extracts to gold")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--run-id", required=True)
    refresh.add_argument("--as-of", default=settings.DEFAULT_AS_OF.isoformat())
    refresh.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    report = sub.add_parser("report", help="run one query and write its rows as Parquet")
    report.add_argument("name")
    report.add_argument("--source", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        counts = jobs.refresh_warehouse(spark, args.source, args.warehouse, args.run_id,
                                        as_of=_dt.date.fromisoformat(args.as_of), fmt=args.format)
        counts.show(truncate=False)
    else:
        find_query(args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
