"""Runnable product catalog jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import products as plan
from quarry.session import fresh_path
from quarry.sources.tables import load_table


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "products")


def max_priced_product(spark: SparkSession, folder: str) -> DataFrame:
    return plan.max_priced_product(_products(spark, folder))


def top_k_products_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return plan.top_k_products_by_price(_products(spark, folder))


def bottom_k_products_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return plan.bottom_k_products_by_price(_products(spark, folder))


def top_n_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.top_n_products_per_category(_products(spark, folder))


def dense_top_n_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.dense_top_n_products_per_category(_products(spark, folder))


def max_priced_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.max_priced_products_per_category(_products(spark, folder))


def first_n_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.first_n_products_per_category(_products(spark, folder))


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.products_by_category(_products(spark, folder))


def sorted_price_lists_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.sorted_price_lists_per_category(_products(spark, folder))


def flatten_price_lists(spark: SparkSession, folder: str) -> DataFrame:
    return plan.flatten_price_lists(_products(spark, folder))


def products_sorted_within_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.products_sorted_within_category(_products(spark, folder))


def products_distributed_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.products_distributed_by_category(_products(spark, folder))


def products_by_category_and_price(spark: SparkSession, folder: str) -> DataFrame:
    return plan.products_by_category_and_price(_products(spark, folder))


def quarantine_malformed_products(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_path(spark, "products-export")
    return plan.quarantine_malformed_products(_products(spark, folder), f"{out}/clean", f"{out}/quarantine")
