"""Hot keys and hot groups of copies: results stay whole and the work is split."""

from pyspark.sql import functions as F

from quarry.operators.ranking import with_position
from quarry.plans import retail

ORDERS = "order_id bigint, order_date string, customer_id bigint, order_status string"
LINES = "item_id bigint, order_id bigint, product_id bigint, quantity int, subtotal double, product_price double"
DAY = "2024-01-01 00:00:00.0"


def test_copies_are_split_across_range_partitions(spark):
    rows = [(i, DAY, i % 50, "COMPLETE") for i in range(2000)] + [(7, DAY, 7, "COMPLETE")] * 1000
    o = spark.createDataFrame(rows, ORDERS).repartition(8)
    # Small test data would otherwise be merged into one partition by adaptive execution.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        numbered = with_position(o, [F.col("order_id"), F.col("order_date"), F.col("customer_id"),
                                     F.col("order_status")])
        placed = numbered.withColumn("_pid", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(key, "true")
    assert sorted(r["pos"] for r in placed) == list(range(1, 3001))
    hot = [r for r in placed if r["order_id"] == 7]
    assert len(hot) == 1001
    assert len({r["_pid"] for r in hot}) > 1
    positions = sorted(r["pos"] for r in hot)
    assert positions == list(range(positions[0], positions[0] + 1001))


def test_hot_product_and_customer_totals(spark):
    orders = [(i, DAY, 1 if i % 3 else i, "COMPLETE") for i in range(300)]
    lines = [(i, i % 300, 1 if i % 3 == 0 else i % 7 + 2, 1, 1.25, 1.25) for i in range(900)]
    lines += [(5, 5, 1, 1, 1.25, 1.25)] * 400
    o = spark.createDataFrame(orders, ORDERS)
    li = spark.createDataFrame(lines, LINES)
    spend = {r["customer_id"]: r["total"] for r in retail.customer_spend(o, li).collect()}
    want = {}
    for item_id, order_id, *_ in {r[:2] + (None,) for r in lines}:
        cust = orders[order_id][2]
        want[cust] = want.get(cust, 0) + 1.25
    assert spend == {k: round(v, 2) for k, v in want.items()}
    assert retail.total_revenue(li).collect()[0]["total"] == 900 * 1.25
