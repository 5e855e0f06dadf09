"""Runnable graph degree jobs.

Each takes a session and the folder holding the tables and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import graph as plan
from quarry.sources.tables import load_table


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "hero_links")


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "hero_names")


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return plan.node_degrees(_links(spark, folder))


def node_names(spark: SparkSession, folder: str) -> DataFrame:
    return plan.node_names(_names(spark, folder))


def named_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return plan.named_degrees(_links(spark, folder), _names(spark, folder))


def most_connected_named(spark: SparkSession, folder: str) -> DataFrame:
    return plan.most_connected_named(_links(spark, folder), _names(spark, folder))


def most_connected(spark: SparkSession, folder: str) -> DataFrame:
    return plan.most_connected(_links(spark, folder), _names(spark, folder))


def hero_lines_for_top_node(spark: SparkSession, folder: str) -> DataFrame:
    return plan.hero_lines_for_top_node(_links(spark, folder))


def hero_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return plan.hero_degree_histogram(_links(spark, folder))


def hero_separation(spark: SparkSession, folder: str) -> DataFrame:
    return plan.hero_separation(_links(spark, folder), _names(spark, folder))


def hero_rank(spark: SparkSession, folder: str) -> DataFrame:
    return plan.hero_rank(_links(spark, folder), _names(spark, folder))


def hero_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return plan.hero_triangles(_links(spark, folder), _names(spark, folder))
