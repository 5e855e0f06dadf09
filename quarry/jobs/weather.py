"""Runnable weather station jobs.

Each takes a session and the folder holding the tables and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import weather as plan
from quarry.sources.tables import load_table


def station_min_reading(spark: SparkSession, folder: str) -> DataFrame:
    return plan.station_min_reading(load_table(spark, folder, "station_readings"))


def station_min_fahrenheit(spark: SparkSession, folder: str) -> DataFrame:
    return plan.station_min_fahrenheit(load_table(spark, folder, "station_readings"))


def station_max_fahrenheit(spark: SparkSession, folder: str) -> DataFrame:
    return plan.station_max_fahrenheit(load_table(spark, folder, "station_readings"))


def station_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    return plan.station_temperature_range(load_table(spark, folder, "station_readings"))
