"""Retail jobs on small orders and lines, including copies, ties and unknown orders."""

from quarry.plans import retail

ORDERS = "order_id bigint, order_date string, customer_id bigint, order_status string"
LINES = "item_id bigint, order_id bigint, product_id bigint, quantity int, subtotal double, product_price double"
DAY = "2024-01-01 00:00:00.0"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_daily_figures(spark):
    o = _orders(spark, [(1, DAY, 7, "COMPLETE"), (2, DAY, 8, "COMPLETE"), (3, DAY, 9, "CLOSED"),
                        (2, DAY, 8, "COMPLETE")])
    li = _lines(spark, [(10, 1, 1, 1, 10.0, 10.0), (11, 1, 1, 1, 20.0, 20.0), (12, 2, 1, 1, 30.0, 30.0),
                        (12, 2, 1, 1, 30.0, 30.0), (13, 99, 1, 1, 5.0, 5.0)])
    row = retail.daily_revenue_and_orders(o, li).collect()[0]
    assert tuple(row) == (DAY, 60.0, 2, 3)
    assert retail.daily_average_order_revenue(o, li).collect()[0]["avg_revenue"] == 30.0
    assert retail.total_revenue(li).collect()[0]["total"] == 65.0
    joined = retail.daily_order_counts_joined(o, li).collect()
    assert [tuple(r) for r in joined] == [tuple(row)]
    avg = retail.average_order_revenue(li).collect()[0]
    assert (avg["total"], avg["orders"], avg["average"]) == (65.0, 3, 65.0 / 3)


def test_money_is_exact(spark):
    o = _orders(spark, [(1, DAY, 1, "COMPLETE")])
    li = _lines(spark, [(i, 1, 1, 1, 0.1, 0.1) for i in range(10)])
    assert retail.daily_revenue(o, li).collect()[0]["revenue"] == 1.0


def test_average_rounds_half_up(spark):
    o = _orders(spark, [(1, DAY, 1, "X"), (2, DAY, 1, "X")])
    li = _lines(spark, [(1, 1, 1, 1, 0.01, 0.01), (2, 2, 1, 1, 0.02, 0.02)])
    assert retail.daily_average_order_revenue(o, li).collect()[0]["avg_revenue"] == 0.02


def test_top_customer_ties(spark):
    o = _orders(spark, [(1, DAY, 2, "COMPLETE"), (2, DAY, 1, "COMPLETE"), (3, DAY, None, "COMPLETE")])
    li = _lines(spark, [(1, 1, 1, 1, 30.0, 30.0), (2, 2, 1, 1, 30.0, 30.0), (3, 3, 1, 1, 99.0, 99.0)])
    assert [tuple(r) for r in retail.top_customer_per_day(o, li).collect()] == [(DAY, 1, 30.0)]
    ties = sorted(tuple(r) for r in retail.top_customers_with_ties(o, li).collect())
    assert ties == [(DAY, 1, 30.0), (DAY, 2, 30.0)]


def test_large_cancelled_orders_bound_inclusive(spark):
    o = _orders(spark, [(1, DAY, 1, "CANCELED"), (2, DAY, 1, "CANCELLED"), (3, DAY, 1, "CANCELED")])
    li = _lines(spark, [(1, 1, 1, 1, 1000.0, 1000.0), (2, 2, 1, 1, 5000.0, 5000.0), (3, 3, 1, 1, 999.99, 1.0)])
    assert [tuple(r) for r in retail.large_cancelled_orders(o, li).collect()] == [(1, 1000.0, 1)]


def ids(df):
    return sorted(r["order_id"] for r in df.collect())


def test_status_filters(spark):
    o = _orders(spark, [(5, DAY, 1, "PENDING"), (2000, DAY, 1, "PENDING_PAYMENT"), (3000, DAY, 1, "CANCELLED"),
                        (4000, DAY, 1, "CANCELED"), (5000, DAY, 1, "COMPLETE"), (6000, DAY, 1, "complete"),
                        (6000, DAY, 1, "complete")])
    assert ids(retail.orders_with_status(o)) == [5000]
    assert ids(retail.orders_status_contains(o)) == [5, 2000]
    assert ids(retail.orders_after_or_pending(o)) == [5, 2000, 3000, 4000, 5000, 6000]
    assert ids(retail.orders_pending_or_cancelled(o)) == [2000, 3000]
    assert ids(retail.orders_incomplete(o)) == [2000, 3000, 4000, 6000]
    assert sorted(r["order_id"] for r in retail.cancelled_orders_union(o).collect()) == [3000, 4000]
    assert {r["parity"]: r["count"] for r in retail.parity_counts(o).collect()} == {"impair": 1, "pair": 5}


def test_outer_joins_and_cogroup(spark):
    o = _orders(spark, [(1, DAY, 1, "A"), (2, DAY, 1, "B"), (2, DAY, 1, "B")])
    li = _lines(spark, [(10, 1, 1, 1, 1.0, 1.0), (11, 3, 1, 1, 2.0, 2.0), (11, 3, 1, 1, 2.0, 2.0)])
    full = sorted((r["order_id"], r["item_id"]) for r in retail.orders_full_join_lines(o, li).collect())
    assert full == [(1, 10), (2, None), (3, 11)]
    left = sorted((r["order_id"], r["item_id"]) for r in retail.orders_left_join_lines(o, li).collect())
    assert left == [(1, 10), (2, None)]
    right = sorted((r["order_id"], r["order_status"]) for r in retail.orders_right_join_lines(o, li).collect())
    assert right == [(1, "A"), (3, None)]
    cg = {r["order_id"]: (r["statuses"], r["item_ids"]) for r in retail.order_cogroup(o, li).collect()}
    assert cg == {1: (["A"], [10]), 2: (["B"], []), 3: ([], [11])}
    nested = {r["order_id"]: r for r in retail.nested_order_records(o, li).collect()}
    assert nested[2]["lines"] == [] and nested[1]["lines"][0]["item_id"] == 10
    assert nested[1]["header"]["order_status"] == "A" and 3 not in nested


def test_json_strings_leave_out_nulls(spark):
    o = _orders(spark, [(1, DAY, None, "A")])
    assert retail.orders_as_json_strings(o).collect()[0]["json"] == (
        '{"order_id":1,"order_date":"2024-01-01 00:00:00.0","order_status":"A"}')


def test_sample_is_repeatable_and_distinct(spark):
    o = _orders(spark, [(i, DAY, i, "A") for i in range(50)] + [(3, DAY, 3, "A")] * 5)
    a = [r["order_id"] for r in retail.sample_orders(o, n=10, seed=1).collect()]
    b = [r["order_id"] for r in retail.sample_orders(o, n=10, seed=1).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 10
    assert len(retail.sample_orders(o, n=100).collect()) == 50


def test_sorted_by_id_positions(spark):
    o = _orders(spark, [(i % 7, DAY, i, "A") for i in range(40)])
    rows = retail.orders_sorted_by_id(o).collect()
    assert [r["pos"] for r in rows] == list(range(1, 41))
    assert [r["order_id"] for r in rows] == sorted(r["order_id"] for r in rows)
    rows = retail.orders_sorted_by_id(o, descending=True).collect()
    assert [r["order_id"] for r in sorted(rows, key=lambda r: r["pos"])] == sorted(
        (r["order_id"] for r in rows), reverse=True)
