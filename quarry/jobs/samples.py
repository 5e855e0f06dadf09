"""Runnable jobs over labelled samples.

Each takes a session and the folder holding the tables and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import samples as plan
from quarry.sources.tables import load_table


def binarize_labels(spark: SparkSession, folder: str) -> DataFrame:
    return plan.binarize_labels(load_table(spark, folder, "labelled_samples"))


def sample_class_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return plan.sample_class_predictions(load_table(spark, folder, "labelled_samples"))
