"""Command line for the scheduled jobs, for use with ``spark-submit``.

    spark-submit --py-files ledgerline.zip ledgerline/cli.py daily --export /landing/retails.csv \
        --root /lake/retail --run-id 2024-05-01 --refresh
    spark-submit --py-files ledgerline.zip ledgerline/cli.py refresh --root /lake/retail
    spark-submit --py-files ledgerline.zip ledgerline/cli.py index --docs /reports --root /lake/retail
    spark-submit --py-files ledgerline.zip ledgerline/cli.py stream-silver --landing /landing --root /lake/stream

The salt comes from ``spark.ledgerline.piiSalt`` (pass it with ``--conf``), never from the
command line. Each command prints its one-row or per-layer report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerline.operators.retrieval import index_summary
from ledgerline.plans import medallion, refresh
from ledgerline.session import session_salt
from ledgerline.sources.files import markdown_folder_scan
from ledgerline.streaming import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="ingest, clean and aggregate one export")
    daily.add_argument("--export", required=True, help="the export file or folder")
    daily.add_argument("--format", default="csv", choices=["csv", "parquet"])
    daily.add_argument("--root", required=True, help="lake folder of the layers")
    daily.add_argument("--run-id", default=None, help="reuse to resume a stopped run")
    daily.add_argument("--refresh", action="store_true", help="run the report refresh after gold")
    ref = sub.add_parser("refresh", help="rebuild reports and index when silver changed")
    ref.add_argument("--root", required=True)
    ref.add_argument("--force", action="store_true")
    ref.add_argument("--check-only", action="store_true")
    index = sub.add_parser("index", help="index a folder of Markdown files")
    index.add_argument("--docs", required=True)
    index.add_argument("--root", required=True)
    stream = sub.add_parser("stream-silver", help="upsert arriving export files into silver")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--root", required=True)
    stream.add_argument("--files-per-batch", type=int, default=None)
    return parser


def _refresh(spark: SparkSession, root: str, force: bool = False, check_only: bool = False) -> None:
    refresh.refresh_published(spark, root, force=force, check_only=check_only).show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.command == "daily":
        raw = medallion.read_export(spark, args.export, args.format)
        salt = session_salt(spark)

        def hand_off(root: str) -> None:
            _refresh(spark, root)

        medallion.run_daily(
            spark, raw, args.root, salt, run_id=args.run_id, on_gold=hand_off if args.refresh else None
        ).show()
    elif args.command == "refresh":
        _refresh(spark, args.root, args.force, args.check_only)
    elif args.command == "index":
        path = refresh.build_index(markdown_folder_scan(spark, args.docs), f"{args.root}/index")
        if path:
            index_summary(spark.read.parquet(path)).show(truncate=False)
        else:
            print("no chunks: the previous index stays in place")
    elif args.command == "stream-silver":
        salt = session_salt(spark)
        jobs.run_silver_upsert(
            spark, args.landing, args.root, f"{args.root}/_checkpoint", salt, files_per_batch=args.files_per_batch
        )
        jobs.read_stream_monthly(spark, args.root).orderBy("sale_month").show(200)


if __name__ == "__main__":
    main()

