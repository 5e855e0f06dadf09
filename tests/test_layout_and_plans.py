"""Layout laws of the partitioning jobs and the shape of the physical plans."""

import pytest
from pyspark.sql import functions as F

from helpers import plan_text
from quarry.jobs import products, retail
from quarry.jobs import graph as graph_jobs
from quarry.plans import products as products_plan
from quarry.plans import retail as retail_plan
from quarry.sources.tables import load_table


def _placed(df):
    rows = df.withColumn("_pid", F.spark_partition_id()).withColumn("_idx", F.monotonically_increasing_id())
    return sorted(rows.collect(), key=lambda r: r["_idx"])


def test_sorted_within_category_law(spark, sf):
    p = load_table(spark, sf, "products")
    rows = _placed(products_plan.products_sorted_within_category(p))
    assert len(rows) == p.count()
    by_cat = {}
    for i, r in enumerate(rows):
        by_cat.setdefault(r["category_id"], []).append((i, r))
    for cat_rows in by_cat.values():
        assert len({r["_pid"] for _, r in cat_rows}) == 1
        positions = [i for i, _ in cat_rows]
        assert positions == list(range(positions[0], positions[0] + len(positions)))
        keys = [(r["product_price"] is None, -(r["product_price"] or 0), r["product_id"]) for _, r in cat_rows]
        assert keys == sorted(keys)


def test_distributed_by_category_law(spark, sf):
    p = load_table(spark, sf, "products")
    rows = _placed(products_plan.products_distributed_by_category(p))
    pid_of = {}
    for r in rows:
        assert pid_of.setdefault(r["category_id"], r["_pid"]) == r["_pid"]
    for pid in {r["_pid"] for r in rows}:
        prices = [r["product_price"] for r in rows if r["_pid"] == pid]
        keys = [(x is None, -(x or 0)) for x in prices]
        assert keys == sorted(keys)


@pytest.mark.parametrize("by", ["range", "hash"])
def test_clustered_by_customer_law(spark, data_dir, by):
    o = load_table(spark, f"{data_dir}/odd", "shop_orders")
    laid = retail_plan.orders_clustered_by_customer(o, n=4, by=by)
    assert laid.rdd.getNumPartitions() <= 4
    assert laid.is_cached
    rows = _placed(laid)
    assert len(rows) == o.count()
    pid_of = {}
    for r in rows:
        assert pid_of.setdefault(r["customer_id"], r["_pid"]) == r["_pid"]
    if by == "range":
        spans = {}
        for r in rows:
            if r["customer_id"] is not None:
                lo, hi = spans.get(r["_pid"], (r["customer_id"], r["customer_id"]))
                spans[r["_pid"]] = (min(lo, r["customer_id"]), max(hi, r["customer_id"]))
        ordered = [spans[p] for p in sorted(spans)]
        assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
    laid.unpersist()


def test_positions_are_a_global_order(spark, sf):
    rows = products.products_by_category_and_price(spark, sf).collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["category_id"], r["product_price"] is None, -(r["product_price"] or 0), r["product_id"]) for r in rows]
    assert keys == sorted(keys)


def test_filters_reach_the_scan(spark, sf):
    plan = plan_text(retail.orders_with_status(spark, sf))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,COMPLETE)]" in plan


def test_projection_reaches_the_scan(spark, sf):
    plan = plan_text(retail.total_revenue(spark, sf))
    assert "ReadSchema: struct<item_id:bigint,order_id:bigint,subtotal:double>" in plan


def test_topk_and_group_limit(spark, sf):
    assert "TakeOrderedAndProject" in plan_text(products.top_k_products_by_price(spark, sf))
    assert "WindowGroupLimit" in plan_text(products.top_n_products_per_category(spark, sf))
    assert "WindowGroupLimit" in plan_text(products.dense_top_n_products_per_category(spark, sf))


def test_partial_aggregation_before_shuffle(spark, sf):
    plan = plan_text(graph_jobs.node_degrees(spark, sf))
    assert plan.count("HashAggregate") >= 2
