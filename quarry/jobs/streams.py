"""Runnable stream jobs replaying the log table as a stream.

The table file is read as a file stream (one micro-batch per new file), the
query runs until everything available is processed, and the result is read
back from its sink. Checkpoints and sinks are new folders under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_path
from quarry.sources.tables import table_path
from quarry.streaming import jobs, memory
from quarry.streaming.jobs import StreamPaths
from quarry.streaming.source import read_line_stream, single_file_glob

REPLAY = {"availableNow": True}


def _paths(spark: SparkSession, folder: str, name: str) -> StreamPaths:
    base = fresh_path(spark, name)
    return StreamPaths(single_file_glob(table_path(folder, "log_lines")), f"{base}/checkpoint", f"{base}/sink")


def stream_batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_batch_word_counts(spark, _paths(spark, folder, "batch-word-counts"), trigger=REPLAY)


def stream_running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_running_word_counts(spark, _paths(spark, folder, "running-word-counts"), trigger=REPLAY)


def stream_sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_sliding_word_counts(spark, _paths(spark, folder, "sliding-word-counts"), trigger=REPLAY)


def stream_window_element_count(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_window_element_count(spark, _paths(spark, folder, "window-elements"), trigger=REPLAY)


def stream_word_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_word_counts_with_watermark(spark, _paths(spark, folder, "watermark-word-counts"),
                                                  trigger=REPLAY)


def stream_log_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_log_level_counts(spark, _paths(spark, folder, "log-level-counts"), trigger=REPLAY)


def stream_errors_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_errors_per_minute(spark, _paths(spark, folder, "errors-per-minute"), trigger=REPLAY)


def stream_words_to_folder(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_words_to_folder(spark, _paths(spark, folder, "words-folder"), trigger=REPLAY)


def stream_error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, folder, "error-incidents")
    return memory.error_incidents(spark, read_line_stream(spark, paths.source), paths.sink, paths.checkpoint, trigger=REPLAY)


def stream_errors_after_warnings(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, folder, "errors-after-warnings")
    return memory.errors_after_warnings(spark, read_line_stream(spark, paths.source), paths.sink, paths.checkpoint, trigger=REPLAY)
