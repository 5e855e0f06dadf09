"""Subtotals, active customers, product sets, upserts and phrases on small tables with odd rows."""

import collections
import datetime
import glob
import itertools

import numpy as np
import pytest

from helpers import plan_text
from pyspark.sql import functions as F
from quarry.operators import upsert
from quarry.plans import sales, text

ORDERS = "order_id long, order_date string, customer_id long, order_status string"
LINES = "item_id long, order_id long, product_id long, quantity int, subtotal double"


def test_subtotals_tell_unknown_products_from_totals(spark):
    orders = spark.createDataFrame([(1, "2024-01-31 00:00:00.0", 1, "X"), (1, "2024-01-31 00:00:00.0", 1, "X"), (2, "2024-02-01 00:00:00.0", 1, "X")], ORDERS)
    lines = spark.createDataFrame([(1, 1, 7, 1, 0.1), (1, 1, 7, 1, 0.1), (2, 1, 8, 1, 0.2), (3, 2, 7, 1, None), (4, 9, 7, 1, 5.0)], LINES)
    products = spark.createDataFrame([(7, 70)], "product_id long, category_id long")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sales.revenue_rollup(orders, lines, products).collect()}
    assert got == {
        ("total", None, None, None): (0.3, 3, 2),
        ("category", 70, None, None): (0.1, 2, 2), ("category", None, None, None): (0.2, 1, 1),
        ("product", 70, 7, None): (0.1, 2, 2), ("product", None, 8, None): (0.2, 1, 1),
        ("month", 70, 7, "2024-01"): (0.1, 1, 1), ("month", 70, 7, "2024-02"): (None, 1, 1), ("month", None, 8, "2024-01"): (0.2, 1, 1)}
    assert sales.revenue_rollup(orders.limit(0), lines, products).collect() == []


def test_subtotals_are_repeated_by_level_only_after_orders_are_folded(spark):
    orders = spark.createDataFrame([(i, f"2024-0{i % 2 + 1}-01 00:00:00.0", 1, "X") for i in range(50)], ORDERS)
    lines = spark.createDataFrame([(i, i % 60, i % 7, 1, 1.0) for i in range(400)], LINES)
    products = spark.createDataFrame([(i, i % 2) for i in range(6)], "product_id long, category_id long")
    found = sales.revenue_rollup(orders, lines, products)
    known = [(None if i % 7 == 6 else i % 7 % 2, i % 7, f"2024-0{i % 60 % 2 + 1}", i % 60) for i in range(400) if i % 60 < 50]
    for level, kept in {"total": 0, "category": 1, "product": 2, "month": 3}.items():
        want = collections.defaultdict(set)
        for row in known:
            want[row[:kept]].add(row[3])
        got = {tuple(r)[1 : 1 + kept]: r["orders"] for r in found.where(F.col("level") == level).collect()}
        assert got == {group: len(ids) for group, ids in want.items()}
    # What is repeated for every level has no order ids any more.
    plan = plan_text(found)
    assert "order_id" not in plan[plan.index("Expand") :].split("\n")[0]


@pytest.mark.parametrize("days", [1, 30])
def test_active_customers_are_close_to_the_exact_number(spark, days):
    rng = np.random.default_rng(0)
    start = datetime.date(2024, 1, 1)
    rows = [(i, f"{start + datetime.timedelta(days=int(d))} 00:00:00.0", int(c), "X") for i, (d, c) in
            enumerate(zip(rng.integers(0, 60, 40_000), rng.integers(0, 20_000, 40_000)))]
    rows += [(-1, f"{start + datetime.timedelta(days=119)} 00:00:00.0", None, "X")]
    seen = collections.defaultdict(set)
    for _, day, customer, _ in rows:
        for ahead in range(days if customer is not None else 0):
            seen[datetime.date.fromisoformat(day[:10]) + datetime.timedelta(days=ahead)].add(customer)
    got = sales.rolling_distinct_customers(spark.createDataFrame(rows, ORDERS), days).collect()
    assert sorted(r["day"] for r in got) == [start + datetime.timedelta(days=i) for i in range(120)]
    for r in got:
        exact = len(seen[r["day"]])
        assert abs(r["customers"] - exact) <= 0.05 * exact


def test_cohorts_have_no_gaps(spark):
    days = [(1, "2023-11-30"), (1, "2024-02-01"), (1, "2024-02-09"), (2, "2023-11-01"), (3, "2024-01-05"), (None, "2024-09-01"), (4, None)]
    orders = spark.createDataFrame([(i, d and f"{d} 00:00:00.0", c, "X") for i, (c, d) in enumerate([*days, days[0]])], ORDERS)
    assert sorted(map(tuple, sales.customer_cohorts(orders).collect())) == [
        ("2023-11", 0, 2, 2, 1.0), ("2023-11", 1, 2, 0, 0.0), ("2023-11", 2, 2, 0, 0.0), ("2023-11", 3, 2, 1, 0.5),
        ("2024-01", 0, 1, 1, 1.0), ("2024-01", 1, 1, 0, 0.0)]
    assert sales.customer_cohorts(orders.limit(0)).collect() == []


def test_product_sets_equal_a_plain_count(spark):
    rng = np.random.default_rng(1)
    baskets = [set(rng.choice(8, rng.integers(0, 7), replace=False).tolist()) for _ in range(40)]
    lines = [(i, o, p, 1, 1.0) for i, (o, p) in enumerate((o, p) for o, b in enumerate(baskets) for p in [*b, *b])]
    counts = collections.Counter(s for b in baskets for n in range(3, 9) for s in itertools.combinations(sorted(b), n))
    want = {(s, len(s), n) for s, n in counts.items() if n >= 3}
    got = sales.frequent_product_sets(spark.createDataFrame(lines, LINES)).collect()
    assert {(tuple(r["products"]), r["size"], r["orders"]) for r in got} == want and len(got) == len(want)
    assert sales.frequent_product_sets(spark.createDataFrame(lines[:4], LINES)).collect() == []


def test_product_sets_are_kept_as_rows_of_files(spark):
    """Their counts come from files in the shared folder, not from trees that a task holds."""
    lines = spark.createDataFrame([(i, i // 4, i % 4, 1, 1.0) for i in range(16)], LINES)
    found = sales.frequent_product_sets(lines)
    assert found.count() == 5 and "FileScan parquet" in plan_text(found)


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    rows = [(1, "a", "m1"), (2, None, "m1"), (3, "c", "m2"), (4, "d", "m3"), (5, "e", "m4")]
    schema = "id long, value string, month string"
    upsert.create_stored(spark.createDataFrame(rows, schema), scratch, "month")
    files = lambda month: set(glob.glob(f"{scratch}/month={month}/*.parquet"))
    before = {m: files(m) for m in ("m1", "m2", "m3", "m4")}
    # Row 3 changes, row 4 moves to another month and leaves its own empty, and row 9 is new.
    batch = spark.createDataFrame([(3, "C", "m2"), (4, "D", "m5"), (9, None, "m5"), (9, None, "m5")], schema)
    want = [(1, "a", "m1"), (2, None, "m1"), (3, "C", "m2"), (4, "D", "m5"), (5, "e", "m4"), (9, None, "m5")]
    for _ in range(2):
        upsert.upsert(batch, scratch, "id", "month")
        got = upsert.read_stored(spark, scratch, "id").select("id", "value", "month").collect()
        assert sorted(map(tuple, got)) == want
        assert (files("m1"), files("m4")) == (before["m1"], before["m4"]) and files("m2") != before["m2"]


def test_phrases_of_an_index(spark, scratch):
    files = spark.createDataFrame([("a", "For for, FOR\nfor_ it"), ("b", ""), ("c", "it for"), ("d", "é for-for é")], "path string, text string")
    text.write_position_index(files, scratch)
    index = spark.read.parquet(scratch)
    find = lambda phrase: {r["path"]: r["positions"] for r in text.phrase_search(index, phrase).collect()}
    assert find("for for") == {"a": [1, 2], "d": [1]}
    assert find("For, for... FOR") == {"a": [1]}
    assert find("it") == {"a": [5], "c": [1]}
    assert find("for it") == find("?!") == find("") == {}
