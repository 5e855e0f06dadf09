"""Sales analysis over orders and their lines: subtotals, active and returning customers, and products that sell together.

Inputs are the raw tables; repeated rows count once, as in ``quarry.plans.retail``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import as_double, money_sum
from quarry.plans.retail import distinct_lines, distinct_orders
from quarry.session import fresh_path

# Levels of the revenue subtotals, by how many of category, product and month they leave out.
LEVELS = {0: "month", 1: "product", 3: "category", 7: "total"}


def revenue_rollup(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, lines and orders by category, product and month, with the subtotals of every level and the total.

    ``level`` tells subtotals from groups whose category is unknown. All levels come from one pass over sums per
    order, product and month. An order's rows are sorted once, and each tells whether it is the order's first in its
    category and of all. Counting those counts the orders of every level, so no task keeps order ids, and only one row per
    category, product and month is repeated by level.
    """
    month = F.substring("order_date", 1, 7)
    dated = distinct_lines(lines).join(distinct_orders(orders, "order_date"), "order_id")
    sums = dated.groupBy("order_id", "product_id", month.alias("month")).agg(money_sum("subtotal").alias("revenue"), F.count("*").alias("lines"))
    known = sums.join(products.select("product_id", "category_id"), "product_id", "left")
    of_order = Window.partitionBy("order_id").orderBy("category_id", "product_id", "month")
    # Null for an order's first row, as a struct is never null itself.
    before = F.lag(F.struct("category_id", "product_id")).over(of_order)
    first = before.isNull()
    in_category = first | ~before["category_id"].eqNullSafe(F.col("category_id"))
    in_product = in_category | ~before["product_id"].eqNullSafe(F.col("product_id"))
    marked = known.select("category_id", "product_id", "month", "revenue", "lines", first.alias("in_total"),
                          in_category.alias("in_category"), in_product.alias("in_product"))
    months = marked.groupBy("category_id", "product_id", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"), F.count("*").alias("in_month"),
        *(F.count_if(c).alias(c) for c in ("in_product", "in_category", "in_total")))
    left_out = F.grouping_id()
    orders_of = F.when(left_out == 0, F.sum("in_month")).when(left_out == 1, F.sum("in_product")).when(
        left_out == 3, F.sum("in_category")).otherwise(F.sum("in_total"))
    levels = months.rollup("category_id", "product_id", "month").agg(
        left_out.alias("left_out"), as_double(F.sum("revenue")).alias("revenue"), F.sum("lines").alias("lines"), orders_of.alias("orders"))
    names = F.create_map(*(F.lit(x) for pair in LEVELS.items() for x in pair))
    # With no lines at all there is no total either.
    return levels.where("lines > 0").select(names[F.col("left_out").cast("int")].alias("level"), "category_id", "product_id", "month",
                                            "revenue", "lines", "orders")


REVENUE_ROLLUP_SQL = """WITH l AS (SELECT DISTINCT item_id, order_id, product_id, subtotal FROM order_lines),
o AS (SELECT DISTINCT order_id, order_date[1:7] AS month FROM shop_orders),
j AS (SELECT p.category_id, l.product_id, o.month, l.order_id, CAST(l.subtotal AS DECIMAL(18,2)) AS s
      FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN products p ON l.product_id = p.product_id)
SELECT 'total' AS level, NULL AS category_id, NULL AS product_id, NULL AS month, CAST(SUM(s) AS DOUBLE) AS revenue,
  COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders FROM j HAVING COUNT(*) > 0
UNION ALL SELECT 'category', category_id, NULL, NULL, CAST(SUM(s) AS DOUBLE), COUNT(*), COUNT(DISTINCT order_id) FROM j GROUP BY category_id
UNION ALL SELECT 'product', category_id, product_id, NULL, CAST(SUM(s) AS DOUBLE), COUNT(*), COUNT(DISTINCT order_id)
  FROM j GROUP BY category_id, product_id
UNION ALL SELECT 'month', category_id, product_id, month, CAST(SUM(s) AS DOUBLE), COUNT(*), COUNT(DISTINCT order_id)
  FROM j GROUP BY category_id, product_id, month"""


def rolling_distinct_customers(orders: DataFrame, days: int = 30, precision: int = 14) -> DataFrame:
    """(day, customers): about how many different customers ordered on each day or the ``days`` - 1 before it.

    Every day gets one sketch of its customers, of at most 2**``precision`` bytes; a window merges its days' sketches,
    so no customer is counted or moved more than once. The standard error is 1.04 / sqrt(2**precision), 0.8 percent by
    default. Days without orders are included; days whose window holds no customer have 0.
    """
    day = F.to_date(F.substring("order_date", 1, 10))
    daily = orders.groupBy(day.alias("day")).agg(F.hll_sketch_agg("customer_id", precision).alias("sketch"))
    bounds = orders.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    calendar = bounds.where("first is not null").select(F.explode(F.expr("sequence(first, last)")).alias("day"), "last")
    # Each day's sketch goes to every day whose window it is in.
    reach = F.expr(f"sequence(day, date_add(day, {days - 1}))")
    spread = daily.select(F.explode(reach).alias("day"), "sketch").groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    return calendar.join(spread, "day", "left").select("day", F.coalesce("customers", F.lit(0)).alias("customers"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """(cohort, months_later, cohort_size, customers, share): how many customers of a first month ordered again in each later one.

    A cohort holds the customers whose earliest order is of that month. Its rows run from its own month to the last
    month of any order, with 0 for months in which none of them ordered. Orders without a customer or a date do not count.
    """
    # Months since year 0. A customer's months fit one row, so customers are shuffled once, as sets folded in each task.
    month = F.substring("order_date", 1, 4).cast("int") * 12 + F.substring("order_date", 6, 2).cast("int") - 1
    active = orders.where("customer_id is not null and order_date is not null").groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    counts = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month")).groupBy("first", "month").agg(
        F.count("*").alias("customers"))
    last = counts.agg(F.max("month")).scalar()
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "customers"))).alias("found")
    rows = counts.groupBy("first").agg(by_month).select("first", "found", F.explode(F.sequence("first", last)).alias("month"))
    size, customers = F.col("found")[F.col("first")], F.coalesce(F.col("found")[F.col("month")], F.lit(0))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return rows.select(name.alias("cohort"), (F.col("month") - F.col("first")).alias("months_later"), size.alias("cohort_size"),
                       customers.alias("customers"), (customers / size).alias("share"))


CUSTOMER_COHORTS_SQL = """WITH a AS (SELECT DISTINCT customer_id, CAST(order_date[1:7] || '-01' AS DATE) AS month FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS first FROM a GROUP BY customer_id),
s AS (SELECT first, COUNT(*) AS n FROM f GROUP BY first),
g AS (SELECT first, n, CAST(UNNEST(generate_series(first, (SELECT MAX(month) FROM a), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
c AS (SELECT first, month, COUNT(*) AS n FROM a JOIN f USING (customer_id) GROUP BY first, month)
SELECT strftime(g.first, '%Y-%m') AS cohort, CAST(date_diff('month', g.first, g.month) AS INTEGER) AS months_later, g.n AS cohort_size,
  COALESCE(c.n, 0) AS customers, COALESCE(c.n, 0) / g.n AS share
FROM g LEFT JOIN c ON c.first = g.first AND c.month = g.month"""


def frequent_product_sets(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """(products, size, orders): every set of three or more products that at least ``min_orders`` orders hold.

    Sets grow by one product at a time and within single orders: two sets of an order that differ in their last product
    alone make the next larger one. Each step drops the sets that are not frequent and goes through the shared folder, so
    rows are all that a task ever holds, and plans stay short.
    """
    spark = lines.sparkSession
    path = fresh_path(spark, "product-sets")
    held = lines.where("product_id is not null").select("order_id", F.array("product_id").alias("products")).distinct()
    size, kind = 1, "products array<bigint>"
    while True:
        counts = held.groupBy("products").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
        counts.write.parquet(f"{path}/sets/size={size}")
        frequent = spark.read.schema(kind).parquet(f"{path}/sets/size={size}")
        held.join(frequent, "products", "left_semi").select("order_id", "products").write.parquet(f"{path}/orders/size={size}")
        kept = spark.read.schema(f"order_id long, {kind}").parquet(f"{path}/orders/size={size}")
        if kept.isEmpty():
            break
        ends = kept.groupBy("order_id", F.slice("products", 1, size - 1).alias("start")).agg(
            F.array_sort(F.collect_list(F.element_at("products", -1))).alias("ends"))
        # An order of two products holds no set of three.
        ends = ends.where(F.size("ends") > (2 if size == 1 else 1))
        one = ends.select("order_id", "start", "ends", F.posexplode("ends").alias("i", "a"))
        two = one.select("order_id", "start", "a", F.explode(F.expr("slice(ends, i + 2, size(ends))")).alias("b"))
        held, size = two.select("order_id", F.concat("start", F.array("a", "b")).alias("products")), size + 1
    found = spark.read.schema(f"{kind}, orders long, size int").parquet(f"{path}/sets")
    return found.where("size > 2").select("products", "size", "orders")
