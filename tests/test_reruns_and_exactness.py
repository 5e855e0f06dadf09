"""Jobs that keep results read changed files again; means and totals are exact; reports are whole."""

import datetime

import pytest
from quarry.jobs import retail, text
from quarry.plans import products
from quarry.plans.logs import log_records
from quarry.schemas import TABLES


@pytest.mark.parametrize("table,job", [
    ("log_lines", text.log_level_counts), ("text_files", text.comma_token_counts),
    ("shop_orders", retail.orders_clustered_by_customer)])
def test_a_second_run_reads_changed_files(spark, sf, scratch, table, job):
    rows = spark.read.parquet(f"{sf}/{table}.parquet")
    total = lambda df: sum(r["count"] for r in df.collect()) if "count" in df.columns else df.count()
    rows.coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    before = total(job(spark, scratch))
    rows.limit(20).write.mode("overwrite").parquet(f"{scratch}/{table}.parquet")
    spark.catalog.refreshByPath(f"{scratch}/{table}.parquet")
    assert total(job(spark, scratch)) < before


def test_positions_without_gathering_a_category(spark):
    rows = spark.createDataFrame([(1, 1, 5.0), (2, 1, 9.0), (3, 1, 9.0), (4, 2, None), (5, 2, 1.0)],
                                 "product_id long, category_id long, product_price double")
    got = sorted((r["product_id"], r["pos"]) for r in products.flatten_price_lists(rows).collect())
    assert got == [(1, 3), (2, 1), (3, 2), (5, 1)]


def test_log_layout(spark, scratch):
    # Invented log lines.
    at = datetime.datetime(2026, 3, 2)
    good = ["2026-03-02 10:00:00,123 - a-b - ERROR - db: x - y: z\nmore", "2026-03-02 10:00:00,000 - h - INFO - c: "]
    bad = ["2026-02-30 10:00:00,123 - h - INFO - c: m", "2026-03-02 10:00:00,123 -  - INFO - c: m", "at x.y(Z)", "",
           "2026-03-02 10:00:00,123 - h - INFO - : m"]
    lines = spark.createDataFrame([(at, v) for v in good + bad], "received_at timestamp, value string")
    got = {(r["host"], r["level"], r["component"], r["message"]) for r in log_records(lines, f"{scratch}/q").collect()}
    assert got == {("a-b", "ERROR", "db", "x - y: z\nmore"), ("h", "INFO", "c", "")}
    assert sorted(r["value"] for r in spark.read.parquet(f"{scratch}/q").collect()) == sorted(bad)
