"""Retail reporting over a web shop's orders and order lines.

Inputs are the raw ``shop_orders`` and ``order_lines`` tables (and the
``products`` catalog where names or categories are needed). Both tables may
hold re-sent copies of a row: orders count once per ``order_id`` and lines
once per ``item_id``. Money is summed as an exact two-decimal value and
returned as double.

Plans aggregate lines per order (or per product) before joining, so the join
and the later shuffles carry one row per order rather than one per line, and
a hot product or customer is folded by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import as_double, mean_half_up, money_sum, round_half_up
from quarry.functions.records import row_as_json
from quarry.operators import groups
from quarry.operators.layout import cluster_by_key
from quarry.operators.ranking import top_n_per_group, with_position
from quarry.operators.relational import one_per_key, union_all
from quarry.operators.sampling import sample_rows

ORDER_COLUMNS = ["order_id", "order_date", "customer_id", "order_status"]
LINE_COLUMNS = ["item_id", "product_id", "quantity", "subtotal"]

# Shared prelude of the check queries: one row per order and per line.
_DEDUP = """WITH o AS (SELECT DISTINCT order_id, order_date, customer_id, order_status FROM shop_orders),
l AS (SELECT DISTINCT item_id, order_id, product_id, quantity, subtotal FROM order_lines)
"""
_MONEY_SUM = "CAST(SUM(CAST({} AS DECIMAL(18,2))) AS DOUBLE)"


def distinct_orders(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per order with ``cols`` (all order columns by default).

    Copies of an order are exact, so a distinct over the needed columns is one
    row per order id; it runs as a hash aggregate on its keys with map-side
    partial de-duplication, where keeping text columns through ``first`` would
    force a sort-based aggregate.
    """
    wanted = [c for c in (cols or ORDER_COLUMNS[1:]) if c != "order_id"]
    return orders.select("order_id", *wanted).distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line. Copies of a line share their order, so the key includes the order id:
    on tables bucketed by order id the de-duplication then needs no shuffle."""
    return one_per_key(lines.select("item_id", "order_id", "product_id", "quantity", "subtotal"),
                       "order_id", "item_id")


def per_order_totals(lines: DataFrame) -> DataFrame:
    """One row per order id found in the lines: exact revenue and line count."""
    return distinct_lines(lines).groupBy("order_id").agg(
        money_sum("subtotal").alias("revenue"), F.count(F.lit(1)).alias("n_lines")
    )


def _orders_with_totals(orders: DataFrame, lines: DataFrame, *order_cols: str) -> DataFrame:
    """Per-order totals joined to their order's columns (inner join)."""
    o = distinct_orders(orders, *order_cols)
    return per_order_totals(lines).join(o, "order_id", "inner")


# ---------------------------------------------------------------- totals

def total_revenue(lines: DataFrame) -> DataFrame:
    """Sum of all line subtotals, each line once; lines of unknown orders included."""
    return distinct_lines(lines).agg(as_double(money_sum("subtotal")).alias("total"))


TOTAL_REVENUE_SQL = _DEDUP + f"SELECT {_MONEY_SUM.format('subtotal')} AS total FROM l"


def order_revenue(lines: DataFrame, order_id: int) -> DataFrame:
    """Revenue of one order; no row when no line has that order id."""
    one = lines.where(F.col("order_id") == F.lit(order_id))
    return (
        one_per_key(one.select("item_id", "order_id", "subtotal"), "item_id")
        .groupBy("order_id")
        .agg(as_double(money_sum("subtotal")).alias("revenue"))
    )


def average_order_revenue(lines: DataFrame) -> DataFrame:
    """Total revenue, number of distinct orders with lines and their ratio."""
    per_order = per_order_totals(lines)
    agg = per_order.agg(
        as_double(F.sum("revenue")).alias("total"), F.count("order_id").alias("orders")
    )
    return agg.select(
        "total", "orders", F.try_divide(F.col("total"), F.col("orders").cast("double")).alias("average")
    )


AVERAGE_ORDER_REVENUE_SQL = _DEDUP + f"""
SELECT {_MONEY_SUM.format('subtotal')} AS total, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       {_MONEY_SUM.format('subtotal')} / NULLIF(COUNT(DISTINCT order_id), 0) AS average
FROM l"""


# ---------------------------------------------------------------- per day

def daily_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum of line subtotals per order date (inner join of lines to orders)."""
    return (
        _orders_with_totals(orders, lines, "order_date")
        .groupBy("order_date")
        .agg(as_double(F.sum("revenue")).alias("revenue"))
    )


DAILY_REVENUE_SQL = _DEDUP + f"""
SELECT o.order_date, {_MONEY_SUM.format('l.subtotal')} AS revenue
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.order_date"""


def daily_revenue_and_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order date: revenue, distinct orders and lines, in date order."""
    return (
        _orders_with_totals(orders, lines, "order_date")
        .groupBy("order_date")
        .agg(
            as_double(F.sum("revenue")).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("n_lines").cast("bigint").alias("lines"),
        )
        .orderBy("order_date")
    )


def daily_order_counts_joined(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The same figures as ``daily_revenue_and_orders``, as a join of two per-date tables."""
    joined = distinct_lines(lines).join(distinct_orders(orders, "order_date"), "order_id")
    counts = joined.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines")
    )
    revenue = joined.groupBy("order_date").agg(as_double(money_sum("subtotal")).alias("revenue"))
    return revenue.join(counts, "order_date").select("order_date", "revenue", "orders", "lines").orderBy("order_date")


DAILY_REVENUE_AND_ORDERS_SQL = _DEDUP + f"""
SELECT o.order_date, {_MONEY_SUM.format('l.subtotal')} AS revenue,
       CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders, CAST(COUNT(DISTINCT l.item_id) AS BIGINT) AS lines
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.order_date ORDER BY o.order_date"""


def daily_average_order_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean order total per order date, rounded half up to cents."""
    totals = _orders_with_totals(orders, lines, "order_date").where(F.col("revenue").isNotNull())
    return totals.groupBy("order_date").agg(
        mean_half_up(F.sum("revenue"), F.count(F.lit(1))).alias("avg_revenue")
    )


# Exact half-up rounding of a mean of cents: floor((2 * cents + n) / (2 * n)).
DAILY_AVERAGE_ORDER_REVENUE_SQL = _DEDUP + """,
t AS (SELECT o.order_date, l.order_id, SUM(CAST(ROUND(l.subtotal * 100) AS BIGINT)) AS cents
      FROM l JOIN o ON l.order_id = o.order_id WHERE l.subtotal IS NOT NULL GROUP BY o.order_date, l.order_id)
SELECT order_date,
       CAST(CAST(FLOOR((2 * SUM(cents) + COUNT(*)) / (2 * COUNT(*))) AS BIGINT) AS DOUBLE) / 100 AS avg_revenue
FROM t GROUP BY order_date"""


# One SQL statement over two registered views (orders, order_items).
DAILY_REVENUE_STATS_VIEW_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM {orders}),
     l AS (SELECT DISTINCT item_id, order_id, subtotal FROM {order_items}),
     per_order AS (SELECT order_id, SUM(CAST(subtotal AS DECIMAL(18,2))) AS total,
                          MAX(subtotal) AS maximum, MIN(subtotal) AS minimum
                   FROM l GROUP BY order_id)
SELECT o.order_date,
       CAST(SUM(p.total) AS DOUBLE) AS total,
       MAX(p.maximum) AS maximum,
       MIN(p.minimum) AS minimum
FROM per_order p JOIN o ON p.order_id = o.order_id
GROUP BY o.order_date
ORDER BY total DESC NULLS LAST, o.order_date"""

# Stated at line level, independently of the per-order form the job runs.
DAILY_REVENUE_STATS_SQL = _DEDUP + f"""
SELECT o.order_date, {_MONEY_SUM.format('l.subtotal')} AS total, MAX(l.subtotal) AS maximum, MIN(l.subtotal) AS minimum
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.order_date ORDER BY total DESC NULLS LAST, o.order_date"""


def daily_revenue_stats(orders: DataFrame, lines: DataFrame, orders_view: str = "orders",
                        items_view: str = "order_items") -> DataFrame:
    """Total, largest and smallest line subtotal per order date, largest total first.

    Registers both inputs as SQL views and answers with one SQL statement,
    which sums lines per order before joining the orders.
    """
    spark = orders.sparkSession
    orders.createOrReplaceTempView(orders_view)
    lines.createOrReplaceTempView(items_view)
    return spark.sql(DAILY_REVENUE_STATS_VIEW_SQL.format(orders=orders_view, order_items=items_view))


def daily_status_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue and distinct orders per order date and status."""
    return (
        _orders_with_totals(orders, lines, "order_date", "order_status")
        .groupBy("order_date", "order_status")
        .agg(as_double(F.sum("revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )


DAILY_STATUS_REVENUE_SQL = _DEDUP + f"""
SELECT o.order_date, o.order_status, {_MONEY_SUM.format('l.subtotal')} AS revenue,
       CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.order_date, o.order_status"""


def _daily_customer_revenue_exact(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        _orders_with_totals(orders, lines, "order_date", "customer_id")
        .groupBy("order_date", "customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    )


def daily_customer_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per order date and customer; a null customer is its own group."""
    return _daily_customer_revenue_exact(orders, lines).select(
        "order_date", "customer_id", as_double("revenue").alias("revenue")
    )


DAILY_CUSTOMER_REVENUE_SQL = _DEDUP + f"""
SELECT o.order_date, o.customer_id, {_MONEY_SUM.format('l.subtotal')} AS revenue
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.order_date, o.customer_id"""


def _customer_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return _daily_customer_revenue_exact(orders, lines).where(
        F.col("customer_id").isNotNull() & F.col("revenue").isNotNull()
    )


def _tied_top_customers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    cand = _customer_candidates(orders, lines)
    best = cand.groupBy("order_date").agg(F.max("revenue").alias("revenue"))
    return cand.join(best, ["order_date", "revenue"], "left_semi")


def top_customer_per_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order date, the customer with the highest revenue; ties to the smallest id.

    One arg-max per date, partially aggregated in each task before the shuffle,
    so a busy day sends one row per task rather than all its customers.
    """
    cand = _customer_candidates(orders, lines)
    best = F.struct(F.col("revenue"), (-F.col("customer_id")).alias("neg_id"))
    return cand.groupBy("order_date").agg(
        F.max_by("customer_id", best).alias("customer_id"),
        as_double(F.max("revenue")).alias("revenue"),
    )


_CUSTOMER_REVENUE_CTE = _DEDUP + """,
c AS (SELECT o.order_date, o.customer_id, SUM(CAST(l.subtotal AS DECIMAL(18,2))) AS revenue
      FROM l JOIN o ON l.order_id = o.order_id
      WHERE o.customer_id IS NOT NULL GROUP BY o.order_date, o.customer_id HAVING SUM(l.subtotal) IS NOT NULL)
"""

TOP_CUSTOMER_PER_DAY_SQL = _CUSTOMER_REVENUE_CTE + """
SELECT order_date, arg_max(customer_id, (revenue, -customer_id)) AS customer_id, CAST(MAX(revenue) AS DOUBLE) AS revenue
FROM c GROUP BY order_date"""


def top_customers_with_ties(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order date, every customer whose revenue equals that day's maximum.

    The daily maximum is an aggregate joined back on (date, revenue), so a busy
    day is never gathered into one task as a window partition would be.
    """
    return _tied_top_customers(orders, lines).select(
        "order_date", "customer_id", as_double("revenue").alias("revenue")
    )


TOP_CUSTOMERS_WITH_TIES_SQL = _CUSTOMER_REVENUE_CTE + """
SELECT order_date, customer_id, CAST(revenue AS DOUBLE) AS revenue FROM c
WHERE (order_date, revenue) IN (SELECT (order_date, MAX(revenue)) FROM c GROUP BY order_date)"""


def customer_spend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Total spent per customer, smallest first; null customers form one group."""
    return (
        _orders_with_totals(orders, lines, "customer_id")
        .groupBy("customer_id")
        .agg(as_double(F.sum("revenue")).alias("total"))
        .orderBy(F.col("total").asc_nulls_first(), F.col("customer_id").asc_nulls_first())
    )


CUSTOMER_SPEND_SQL = _DEDUP + f"""
SELECT o.customer_id, {_MONEY_SUM.format('l.subtotal')} AS total
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.customer_id ORDER BY total NULLS FIRST, o.customer_id NULLS FIRST"""


def large_cancelled_orders(orders: DataFrame, lines: DataFrame, status: str = "CANCELED",
                           min_total: float = 1000) -> DataFrame:
    """Orders with ``status`` whose line total is at least ``min_total``, with their count.

    The filter on status reaches the orders scan; the count is a scalar
    subquery, computed once and attached to every row without a single-task
    window or a cross join.
    """
    o = orders.where(F.col("order_status") == F.lit(status)).select("order_id").distinct()
    # Only the lines of these orders are de-duplicated and summed.
    totals = per_order_totals(lines.join(o, "order_id", "left_semi"))
    big = totals.where(F.col("revenue") >= F.lit(min_total).cast("decimal(20,2)")).select(
        "order_id", as_double("revenue").alias("total")
    )
    n = big.select(F.count(F.lit(1))).scalar()
    return big.withColumn("n_orders", n)


LARGE_CANCELLED_ORDERS_SQL = _DEDUP + """,
t AS (SELECT l.order_id, SUM(CAST(l.subtotal AS DECIMAL(18,2))) AS total FROM l
      JOIN o ON l.order_id = o.order_id WHERE o.order_status = 'CANCELED' GROUP BY l.order_id),
b AS (SELECT order_id, CAST(total AS DOUBLE) AS total FROM t WHERE total >= 1000)
SELECT order_id, total, (SELECT CAST(COUNT(*) AS BIGINT) FROM b) AS n_orders FROM b"""


# ---------------------------------------------------------------- order counts and filters

def orders_by_status(orders: DataFrame) -> DataFrame:
    """Distinct orders per exact status text."""
    return orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))


ORDERS_BY_STATUS_SQL = """SELECT order_status, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM shop_orders GROUP BY order_status"""


def orders_by_date_and_status(orders: DataFrame) -> DataFrame:
    """Distinct orders per (order date, status)."""
    return orders.groupBy("order_date", "order_status").agg(F.count_distinct("order_id").alias("orders"))


ORDERS_BY_DATE_AND_STATUS_SQL = """SELECT order_date, order_status, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM shop_orders GROUP BY order_date, order_status"""


def parity_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders with even (``pair``) and odd (``impair``) ids."""
    return groups.parity_counts(orders, "order_id")


PARITY_COUNTS_SQL = """SELECT CASE WHEN order_id % 2 = 0 THEN 'pair' ELSE 'impair' END AS parity,
CAST(COUNT(DISTINCT order_id) AS BIGINT) AS count FROM shop_orders GROUP BY 1"""


def _filtered_orders(orders: DataFrame, cond) -> DataFrame:
    return distinct_orders(orders.where(cond))


def orders_with_status(orders: DataFrame, status: str = "COMPLETE") -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    return _filtered_orders(orders, F.col("order_status") == F.lit(status))


ORDERS_WITH_STATUS_SQL = "SELECT DISTINCT * FROM shop_orders WHERE order_status = 'COMPLETE'"


def orders_status_contains(orders: DataFrame, text: str = "PENDING") -> DataFrame:
    """Orders whose status contains ``text`` (case-sensitive)."""
    return _filtered_orders(orders, F.col("order_status").contains(text))


ORDERS_STATUS_CONTAINS_SQL = "SELECT DISTINCT * FROM shop_orders WHERE contains(order_status, 'PENDING')"


def orders_after_or_pending(orders: DataFrame, min_id: int = 100, text: str = "PENDING") -> DataFrame:
    """Orders with id above ``min_id`` or whose status contains ``text``."""
    return _filtered_orders(orders, (F.col("order_id") > min_id) | F.col("order_status").contains(text))


ORDERS_AFTER_OR_PENDING_SQL = """SELECT DISTINCT * FROM shop_orders
WHERE order_id > 100 OR contains(order_status, 'PENDING')"""


def orders_pending_or_cancelled(orders: DataFrame, min_id: int = 1000) -> DataFrame:
    """Orders above ``min_id`` whose status contains PENDING or equals CANCELLED."""
    cond = (F.col("order_id") > min_id) & (
        F.col("order_status").contains("PENDING") | (F.col("order_status") == "CANCELLED")
    )
    return _filtered_orders(orders, cond)


ORDERS_PENDING_OR_CANCELLED_SQL = """SELECT DISTINCT * FROM shop_orders
WHERE order_id > 1000 AND (contains(order_status, 'PENDING') OR order_status = 'CANCELLED')"""


def orders_incomplete(orders: DataFrame, min_id: int = 1000) -> DataFrame:
    """Orders above ``min_id`` whose status is not exactly COMPLETE."""
    return _filtered_orders(orders, (F.col("order_id") > min_id) & (F.col("order_status") != "COMPLETE"))


ORDERS_INCOMPLETE_SQL = """SELECT DISTINCT * FROM shop_orders
WHERE order_id > 1000 AND order_status <> 'COMPLETE'"""


def distinct_order_dates(orders: DataFrame) -> DataFrame:
    """The distinct order date texts."""
    return orders.select("order_date").distinct()


DISTINCT_ORDER_DATES_SQL = "SELECT DISTINCT order_date FROM shop_orders"


def cancelled_orders_union(orders: DataFrame, first: str = "CANCELED", second: str = "CANCELLED") -> DataFrame:
    """Rows with status ``first`` followed by rows with status ``second``, duplicates kept."""
    o = orders.select(*ORDER_COLUMNS)
    return union_all(o.where(F.col("order_status") == first), o.where(F.col("order_status") == second))


CANCELLED_ORDERS_UNION_SQL = """SELECT * FROM shop_orders WHERE order_status = 'CANCELED'
UNION ALL SELECT * FROM shop_orders WHERE order_status = 'CANCELLED'"""


# ---------------------------------------------------------------- joins

def order_lines_joined(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line with its order's date, customer and status (inner join)."""
    joined = distinct_lines(lines).join(distinct_orders(orders), "order_id", "inner")
    return joined.select("item_id", "order_id", "product_id", "quantity", "subtotal",
                         "order_date", "customer_id", "order_status")


ORDER_LINES_JOINED_SQL = _DEDUP + """SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.subtotal,
o.order_date, o.customer_id, o.order_status FROM l JOIN o ON l.order_id = o.order_id"""

_JOINED_COLUMNS = ORDER_COLUMNS + LINE_COLUMNS


def orders_left_join_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with each of its lines; orders without lines keep one row."""
    return distinct_orders(orders).join(distinct_lines(lines), "order_id", "left").select(*_JOINED_COLUMNS)


ORDERS_LEFT_JOIN_LINES_SQL = _DEDUP + """SELECT o.order_id, o.order_date, o.customer_id, o.order_status,
l.item_id, l.product_id, l.quantity, l.subtotal FROM o LEFT JOIN l ON l.order_id = o.order_id"""


def orders_right_join_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line with its order's columns; lines of unknown orders keep nulls."""
    return distinct_orders(orders).join(distinct_lines(lines), "order_id", "right").select(*_JOINED_COLUMNS)


ORDERS_RIGHT_JOIN_LINES_SQL = _DEDUP + """SELECT l.order_id, o.order_date, o.customer_id, o.order_status,
l.item_id, l.product_id, l.quantity, l.subtotal FROM o RIGHT JOIN l ON l.order_id = o.order_id"""


def orders_full_join_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and lines with unmatched rows of both sides kept."""
    return distinct_orders(orders).join(distinct_lines(lines), "order_id", "full").select(*_JOINED_COLUMNS)


ORDERS_FULL_JOIN_LINES_SQL = _DEDUP + """SELECT COALESCE(o.order_id, l.order_id) AS order_id, o.order_date,
o.customer_id, o.order_status, l.item_id, l.product_id, l.quantity, l.subtotal
FROM o FULL JOIN l ON l.order_id = o.order_id"""


def order_cogroup(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order id of either table: its order's status list and its sorted item ids."""
    statuses = distinct_orders(orders).select("order_id", F.array("order_status").alias("statuses"))
    # collect_set folds re-sent copies of a line on the map side.
    items = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    joined = statuses.join(items, "order_id", "full")
    return joined.select(
        "order_id",
        F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
    )


def nested_order_records(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One record per order: its header as a struct and its lines, by item id, as a list."""
    line = F.struct("item_id", "product_id", "quantity", "subtotal")
    per_order = lines.groupBy("order_id").agg(F.array_sort(F.collect_set(line)).alias("lines"))
    o = distinct_orders(orders)
    joined = o.join(per_order, "order_id", "left")
    empty = F.array().cast("array<struct<item_id:bigint,product_id:bigint,quantity:int,subtotal:double>>")
    nested = groups.nest_columns(joined, ["order_id", "lines"],
                                 {"header": ["order_date", "customer_id", "order_status"]})
    return nested.select("order_id", "header", F.coalesce("lines", empty).alias("lines"))


def orders_as_json_strings(orders: DataFrame) -> DataFrame:
    """Each order row as one compact JSON object; null fields are left out."""
    return orders.select(row_as_json(orders, ORDER_COLUMNS).alias("json"))


# ---------------------------------------------------------------- products and customers

def revenue_by_date_and_product(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per order date and product name, rounded to cents, largest first.

    Lines are first summed per (date, product id), so the product join sees one
    row per product and day however hot a product is; names are grouped after.
    """
    dated = distinct_lines(lines).join(distinct_orders(orders, "order_date"), "order_id")
    per_product = dated.groupBy("order_date", "product_id").agg(money_sum("subtotal").alias("revenue"))
    named = per_product.join(products.select("product_id", "product_name"), "product_id")
    return (
        named.groupBy("order_date", "product_name")
        .agg(as_double(round_half_up(F.sum("revenue"), 2)).alias("total"))
        .orderBy(F.col("total").desc_nulls_last(), "order_date", "product_name")
    )


REVENUE_BY_DATE_AND_PRODUCT_SQL = _DEDUP + """
SELECT o.order_date, p.product_name, CAST(SUM(CAST(l.subtotal AS DECIMAL(18,2))) AS DOUBLE) AS total
FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
GROUP BY o.order_date, p.product_name ORDER BY total DESC NULLS LAST, o.order_date, p.product_name"""


def customer_category_interactions(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Number of order lines per customer and product category, as ``rating``."""
    cust = distinct_orders(orders.where(F.col("customer_id").isNotNull()), "customer_id")
    per_product = groups.interaction_counts(distinct_lines(lines).join(cust, "order_id"),
                                            "customer_id", "product_id", "n")
    return (
        per_product.join(products.select("product_id", "category_id"), "product_id")
        .groupBy("customer_id", "category_id")
        .agg(F.sum("n").cast("bigint").alias("rating"))
    )


CUSTOMER_CATEGORY_INTERACTIONS_SQL = _DEDUP + """
SELECT o.customer_id, p.category_id, CAST(COUNT(DISTINCT l.item_id) AS BIGINT) AS rating
FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id, p.category_id"""


def top_revenue_products_per_category(lines: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with the most revenue in each category, ranked."""
    per_product = (
        distinct_lines(lines).groupBy("product_id").agg(money_sum("subtotal").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    joined = per_product.join(products.select("product_id", "category_id", "product_name"), "product_id")
    ranked = top_n_per_group(joined, ["category_id"], [F.col("revenue").desc(), F.col("product_id").asc()], n,
                             rank_col="rank")
    return ranked.select("category_id", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
                         as_double("revenue").alias("revenue"))


TOP_REVENUE_PRODUCTS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT item_id, product_id, subtotal FROM order_lines),
r AS (SELECT p.category_id, p.product_id, p.product_name, SUM(CAST(l.subtotal AS DECIMAL(18,2))) AS revenue
      FROM l JOIN products p ON l.product_id = p.product_id GROUP BY ALL HAVING SUM(l.subtotal) IS NOT NULL),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id) AS rank FROM r)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, CAST(revenue AS DOUBLE) AS revenue
FROM k WHERE rank <= 3"""


# ---------------------------------------------------------------- layouts and samples

def orders_sorted_by_id(orders: DataFrame, descending: bool = False) -> DataFrame:
    """Every order row in global order-id order, numbered from 1; copies adjacent."""
    first = F.col("order_id").desc() if descending else F.col("order_id").asc()
    order = [first, F.col("order_date").asc(), F.col("customer_id").asc_nulls_first(), F.col("order_status").asc()]
    return with_position(orders.select(*ORDER_COLUMNS), order, "pos")


def orders_clustered_by_customer(orders: DataFrame, n: int = 8, by: str = "range") -> DataFrame:
    """Orders in ``n`` partitions by customer (range or hash), persisted for reuse."""
    return cluster_by_key(orders.select(*ORDER_COLUMNS), "customer_id", n, by)


def sample_orders(orders: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """A repeatable sample of ``n`` distinct orders."""
    return sample_rows(distinct_orders(orders), "order_id", n, seed)


ORDER_COGROUP_SQL = _DEDUP + """, s AS (SELECT order_id, [order_status] AS statuses FROM o),
i AS (SELECT order_id, list(item_id ORDER BY item_id) AS item_ids FROM l GROUP BY order_id)
SELECT COALESCE(s.order_id, i.order_id) AS order_id, COALESCE(s.statuses, []::VARCHAR[]) AS statuses,
       COALESCE(i.item_ids, []::BIGINT[]) AS item_ids FROM s FULL JOIN i ON s.order_id = i.order_id"""

NESTED_ORDER_RECORDS_SQL = _DEDUP + """, n AS (
  SELECT order_id, list(struct_pack(item_id := item_id, product_id := product_id, quantity := quantity,
                                    subtotal := subtotal) ORDER BY item_id) AS lines FROM l GROUP BY order_id)
SELECT o.order_id, struct_pack(order_date := o.order_date, customer_id := o.customer_id,
                               order_status := o.order_status) AS header,
       COALESCE(n.lines, []) AS lines
FROM o LEFT JOIN n ON o.order_id = n.order_id"""

ORDERS_SORTED_BY_ID_SQL = """SELECT ROW_NUMBER() OVER (ORDER BY order_id, order_date, customer_id NULLS FIRST, order_status) AS pos,
order_id, order_date, customer_id, order_status FROM shop_orders"""

# Layout jobs keep every source row unchanged.
ORDERS_CLUSTERED_BY_CUSTOMER_SQL = "SELECT order_id, order_date, customer_id, order_status FROM shop_orders"


def write_bucketed_orders_and_lines(orders: DataFrame, lines: DataFrame, location: str, buckets: int,
                                    orders_table: str = "shop_orders_by_order",
                                    lines_table: str = "order_lines_by_order") -> None:
    """Store one row per order and per line as catalog tables bucketed and sorted by order id.

    Written once, they let every report here skip the shuffles of its
    de-duplication, per-order sums and order joins: both sides arrive already
    partitioned by order id in matching buckets.
    """
    o = orders.select(*ORDER_COLUMNS).distinct()
    li = lines.select("item_id", "order_id", "product_id", "quantity", "subtotal", "product_price").distinct()
    o.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", f"{location}/orders") \
        .saveAsTable(orders_table)
    li.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", f"{location}/lines") \
        .saveAsTable(lines_table)


def complete_orders(orders: DataFrame, rule: str = "any", columns: list[str] | None = None) -> DataFrame:
    """Orders without missing values: dropped are those with ``any`` (or only when ``all``) of ``columns`` null."""
    return orders.select("order_id", "order_date", "customer_id", "order_status").na.drop(how=rule, subset=columns)


COMPLETE_ORDERS_SQL = """SELECT order_id, order_date, customer_id, order_status FROM shop_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL"""


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Per two products of a common order: the orders holding both, and their lift over chance.

    Pairs are made within single orders only, so their number grows with the lines and not with a product's fame.
    """
    held = lines.select("order_id", "product_id").distinct()
    per_order = held.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("p"))
    pairs = per_order.select(F.posexplode("p").alias("i", "product_a"), "p").select(
        "product_a", F.explode(F.expr("slice(p, i + 2, size(p))")).alias("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n = per_order.select(F.count(F.lit(1))).scalar()
    counted = both.join(single.toDF("product_a", "a"), "product_a").join(single.toDF("product_b", "b"), "product_b")
    lift = F.col("orders").cast("double") * n / (F.col("a").cast("double") * F.col("b"))
    return counted.select("product_a", "product_b", "orders", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines),
s AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM order_lines)
    / (CAST(MAX(a.n) AS DOUBLE) * MAX(b.n)) AS lift
FROM h x JOIN h y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN s a ON a.product_id = x.product_id JOIN s b ON b.product_id = y.product_id GROUP BY 1, 2"""
