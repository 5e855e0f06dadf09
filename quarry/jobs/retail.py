"""Runnable retail jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import retail, sales
from quarry.sources.tables import load_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "shop_orders")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "order_lines")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "products")


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.total_revenue(_lines(spark, folder))


def order_revenue(spark: SparkSession, folder: str, order_id: int = 2) -> DataFrame:
    """Revenue of one order (order 2 unless another id is given); no row if it has no lines."""
    return retail.order_revenue(_lines(spark, folder), order_id)


def average_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.average_order_revenue(_lines(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_revenue(_orders(spark, folder), _lines(spark, folder))


def daily_revenue_and_orders(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_revenue_and_orders(_orders(spark, folder), _lines(spark, folder))


def daily_average_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_average_order_revenue(_orders(spark, folder), _lines(spark, folder))


def daily_revenue_stats(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_revenue_stats(_orders(spark, folder), _lines(spark, folder))


def daily_status_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_status_revenue(_orders(spark, folder), _lines(spark, folder))


def daily_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_customer_revenue(_orders(spark, folder), _lines(spark, folder))


def top_customer_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return retail.top_customer_per_day(_orders(spark, folder), _lines(spark, folder))


def top_customers_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    return retail.top_customers_with_ties(_orders(spark, folder), _lines(spark, folder))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_spend(_orders(spark, folder), _lines(spark, folder))


def large_cancelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    return retail.large_cancelled_orders(_orders(spark, folder), _lines(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_by_status(_orders(spark, folder))


def orders_by_date_and_status(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_by_date_and_status(_orders(spark, folder))


def parity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return retail.parity_counts(_orders(spark, folder))


def orders_with_status(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_with_status(_orders(spark, folder))


def orders_status_contains(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_status_contains(_orders(spark, folder))


def orders_after_or_pending(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_after_or_pending(_orders(spark, folder))


def orders_pending_or_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_pending_or_cancelled(_orders(spark, folder))


def orders_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_incomplete(_orders(spark, folder))


def distinct_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return retail.distinct_order_dates(_orders(spark, folder))


def cancelled_orders_union(spark: SparkSession, folder: str) -> DataFrame:
    return retail.cancelled_orders_union(_orders(spark, folder))


def order_lines_joined(spark: SparkSession, folder: str) -> DataFrame:
    return retail.order_lines_joined(_orders(spark, folder), _lines(spark, folder))


def orders_left_join_lines(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_left_join_lines(_orders(spark, folder), _lines(spark, folder))


def orders_right_join_lines(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_right_join_lines(_orders(spark, folder), _lines(spark, folder))


def orders_full_join_lines(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_full_join_lines(_orders(spark, folder), _lines(spark, folder))


def order_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    return retail.order_cogroup(_orders(spark, folder), _lines(spark, folder))


def nested_order_records(spark: SparkSession, folder: str) -> DataFrame:
    return retail.nested_order_records(_orders(spark, folder), _lines(spark, folder))


def orders_as_json_strings(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_as_json_strings(_orders(spark, folder))


def revenue_by_date_and_product(spark: SparkSession, folder: str) -> DataFrame:
    return retail.revenue_by_date_and_product(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))


def customer_category_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_category_interactions(
        _orders(spark, folder), _lines(spark, folder), _products(spark, folder)
    )


def top_revenue_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return retail.top_revenue_products_per_category(_lines(spark, folder), _products(spark, folder))


def orders_sorted_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_sorted_by_id(_orders(spark, folder))


def orders_clustered_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orders_clustered_by_customer(_orders(spark, folder))


def sample_orders(spark: SparkSession, folder: str) -> DataFrame:
    return retail.sample_orders(_orders(spark, folder))


def complete_orders(spark: SparkSession, folder: str) -> DataFrame:
    return retail.complete_orders(load_table(spark, folder, "shop_orders"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return retail.products_bought_together(load_table(spark, folder, "order_lines"))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_rollup(_orders(spark, folder), _lines(spark, folder), _products(spark, folder))


def rolling_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.rolling_distinct_customers(_orders(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return sales.frequent_product_sets(_lines(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_cohorts(_orders(spark, folder))
