"""Log-line metrics over a stream: running field counts and per-minute error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.logs import log_field, log_level_counts

TS = "received_at"


def running_log_level_counts(lines: DataFrame) -> DataFrame:
    """Running counts of lines mentioning ERROR or INFO, by their fifth hyphen field."""
    return log_level_counts(lines)


def errors_per_minute(lines: DataFrame, interval: str = "1 minute", ts: str = TS) -> DataFrame:
    """Per window of arrival time: number of lines and of lines whose level is ERROR."""
    level = F.trim(log_field("value", 4))
    counts = lines.groupBy(F.window(ts, interval)).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(level == "ERROR").alias("errors")
    )
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "lines", "errors")
