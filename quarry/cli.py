"""Command-line entry points for the jobs that run over raw files.

    spark-submit --py-files quarry.zip quarry/cli.py <job> <arguments>
    python -m quarry.cli <job> <arguments>            (with the package on the Python path)

Jobs:
  comma-token-counts INPUT OUTPUT      count comma tokens of text lines; write (token,count) lines
  log-level-counts INPUT OUTPUT        count ERROR/INFO lines by fifth hyphen field; write (field,count)
  inverted-index FOLDER OUTPUT [--min-total N]  index a folder of text files; write each frequent word's top file
  daily-revenue-stats ORDERS ITEMS OUTPUT  per-date total/max/min of line subtotals from headerless CSV
  payments-clean EXPORT OUTPUT REPORT [--jdbc-url URL --jdbc-driver CLASS]  clean a payments CSV export;
                                       write the amounts that cannot be read to REPORT
  revenue-report --jdbc-url URL [--jdbc-driver CLASS]  revenue by date and product, appended in the database
  stream-word-counts KIND SOURCE CHECKPOINT SINK [--interval ...]  run a stream job on a fixed trigger

Output folders must not exist (the jobs fail rather than overwrite), except the
payments folders, which are replaced. Results are written whole; the console shows their head. Database credentials come from the
JDBC_USER and JDBC_PASSWORD environment variables when set.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas
from quarry.jobs.payments import report_unreadable_amounts
from quarry.plans import logs, payments, retail, text
from quarry.session import build_session
from quarry.sources import files, jdbc


def _props(args) -> dict[str, str]:
    props = {}
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    if os.environ.get("JDBC_USER"):
        props["user"] = os.environ["JDBC_USER"]
    if os.environ.get("JDBC_PASSWORD"):
        props["password"] = os.environ["JDBC_PASSWORD"]
    return props


def _write_and_show(df: DataFrame, args) -> None:
    files.write_json(df, args.output, mode="error")
    df.sparkSession.read.schema(df.schema).json(args.output).show(args.rows, truncate=False)


def comma_token_counts(spark: SparkSession, args) -> None:
    counts = text.comma_token_counts(files.read_lines(spark, args.input))
    files.write_pairs(counts, args.output, "token", "count", mode="error")


def log_level_counts(spark: SparkSession, args) -> None:
    counts = logs.log_level_counts(files.read_lines(spark, args.input))
    files.write_pairs(counts, args.output, "field", "count", mode="error")


def inverted_index(spark: SparkSession, args) -> None:
    docs = files.read_documents(spark, args.folder)
    text.inverted_index(docs).createOrReplaceTempView("inverted_index")
    found = spark.sql(
        "SELECT word, totalcount, locations[0] AS top_location, counts[0] AS top_count "
        "FROM inverted_index WHERE totalcount >= :n ORDER BY word",
        args={"n": args.min_total},
    )
    _write_and_show(found, args)


def daily_revenue_stats(spark: SparkSession, args) -> None:
    orders = files.read_csv_typed(spark, args.orders, schemas.SHOP_ORDERS)
    items = files.read_csv_typed(spark, args.items, schemas.ORDER_LINES)
    _write_and_show(retail.daily_revenue_stats(orders, items), args)


def payments_clean(spark: SparkSession, args) -> None:
    raw = files.read_csv_header(spark, args.export)
    report_unreadable_amounts(raw, args.report, args.rows)
    clean = payments.clean_payments(raw).cache()
    files.write_json(clean, args.output, mode="overwrite")
    for report in (payments.large_payment_natures(clean), payments.top_natures_by_count(clean),
                   payments.top_natures_by_amount(clean), payments.top_specialties_by_amount(clean)):
        report.show(truncate=False)
    if args.jdbc_url:
        jdbc.write_jdbc(clean, args.jdbc_url, args.jdbc_table, "append", _props(args))
    clean.unpersist()


def revenue_report(spark: SparkSession, args) -> None:
    from quarry.jobs.storage import revenue_report_from_database

    revenue_report_from_database(spark, args.jdbc_url, _props(args), args.target).show(args.rows, truncate=False)


def stream_word_counts(spark: SparkSession, args) -> None:
    from quarry.streaming import jobs

    paths = jobs.StreamPaths(args.source, args.checkpoint, args.sink, args.max_files_per_trigger)
    trigger = {"availableNow": True} if args.available_now else {"processingTime": args.trigger}
    kinds = {
        "batch": lambda: jobs.stream_batch_word_counts(spark, paths, args.interval, trigger),
        "running": lambda: jobs.stream_running_word_counts(spark, paths, trigger),
        "sliding": lambda: jobs.stream_sliding_word_counts(spark, paths, args.length, args.slide, trigger),
        "elements": lambda: jobs.stream_window_element_count(spark, paths, args.interval, args.length, args.slide,
                                                             trigger),
        "watermark": lambda: jobs.stream_word_counts_with_watermark(spark, paths, "1 minute", args.delay, trigger),
        "log-levels": lambda: jobs.stream_log_level_counts(spark, paths, trigger),
        "errors": lambda: jobs.stream_errors_per_minute(spark, paths, trigger),
        "words": lambda: jobs.stream_words_to_folder(spark, paths, trigger),
    }
    kinds[args.kind]()
    if not args.available_now:
        spark.streams.awaitAnyTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("comma-token-counts")
    s.add_argument("input")
    s.add_argument("output")
    s.set_defaults(run=comma_token_counts)

    s = sub.add_parser("log-level-counts")
    s.add_argument("input")
    s.add_argument("output")
    s.set_defaults(run=log_level_counts)

    s = sub.add_parser("inverted-index")
    s.add_argument("folder")
    s.add_argument("output")
    s.add_argument("--min-total", type=int, default=10)
    s.add_argument("--rows", type=int, default=20)
    s.set_defaults(run=inverted_index)

    s = sub.add_parser("daily-revenue-stats")
    s.add_argument("orders")
    s.add_argument("items")
    s.add_argument("output")
    s.add_argument("--rows", type=int, default=20)
    s.set_defaults(run=daily_revenue_stats)

    s = sub.add_parser("payments-clean")
    s.add_argument("export")
    s.add_argument("output")
    s.add_argument("report")
    s.add_argument("--rows", type=int, default=20)
    s.add_argument("--jdbc-url")
    s.add_argument("--jdbc-driver")
    s.add_argument("--jdbc-table", default="payment")
    s.set_defaults(run=payments_clean)

    s = sub.add_parser("revenue-report")
    s.add_argument("--jdbc-url", required=True)
    s.add_argument("--jdbc-driver")
    s.add_argument("--target", default="revenue_by_date_and_product")
    s.add_argument("--rows", type=int, default=20)
    s.set_defaults(run=revenue_report)

    s = sub.add_parser("stream-word-counts")
    s.add_argument("kind", choices=["batch", "running", "sliding", "elements", "watermark", "log-levels",
                                    "errors", "words"])
    s.add_argument("source")
    s.add_argument("checkpoint")
    s.add_argument("sink")
    s.add_argument("--interval", default="40 seconds")
    s.add_argument("--length", default="30 seconds")
    s.add_argument("--slide", default="10 seconds")
    s.add_argument("--delay", default="10 minutes")
    s.add_argument("--trigger", default="40 seconds")
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--available-now", action="store_true")
    s.set_defaults(run=stream_word_counts)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    session = spark or build_session(f"quarry-{args.job}")
    args.run(session, args)


if __name__ == "__main__":
    main(sys.argv[1:])
