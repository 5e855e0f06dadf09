"""Runnable people jobs.

Each takes a session and the folder holding the tables and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import people as plan
from quarry.sources.tables import load_table


def people_in_age_range(spark: SparkSession, folder: str) -> DataFrame:
    return plan.people_in_age_range(load_table(spark, folder, "people"))


def friends_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return plan.friends_by_age(load_table(spark, folder, "people"))
