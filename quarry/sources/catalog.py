"""Catalog tables: create from a query result, insert, scan by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table_as(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> None:
    """Store ``df`` as catalog table ``name`` with its files at ``location``."""
    df.write.format(fmt).option("path", location).saveAsTable(name)


def insert_into(df: DataFrame, name: str) -> None:
    """Append rows to an existing catalog table (columns by position)."""
    df.write.insertInto(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def query_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
