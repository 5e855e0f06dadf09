"""Stream jobs over the log-line source, from source to checkpointed folder sink.

Each job reads the lines as a stream with the declared schema, applies one
transformation from ``quarry.streaming.words`` or ``quarry.streaming.logs``,
runs with checkpointed progress and returns the current result read back
from its sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.streaming import logs, runner, words
from quarry.streaming.source import read_line_stream


@dataclass
class StreamPaths:
    """Where a stream job reads from, keeps its progress and writes its result."""

    source: str
    checkpoint: str
    sink: str
    max_files_per_trigger: int | None = None


def _lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_line_stream(spark, paths.source, max_files_per_trigger=paths.max_files_per_trigger)


def _run(stream: DataFrame, paths: StreamPaths, mode: str, trigger: dict | None, show_rows: int, view=None, stored_by=()):
    """Run ``stream`` into the sink; returns its schema for reading the sink back."""
    runner.run_to_folder(stream, paths.sink, paths.checkpoint, mode, trigger, show_rows, view=view, stored_by=stored_by)
    return stream.schema


def stream_batch_word_counts(spark: SparkSession, paths: StreamPaths, interval: str = "40 seconds",
                             trigger: dict | None = None, show_rows: int = 10) -> DataFrame:
    """Word counts per tumbling window of arrival time; each batch writes the windows it changed."""
    lines = _lines(spark, paths)
    schema = _run(words.batch_word_counts(lines, interval), paths, "update", trigger, show_rows)
    return runner.read_latest(spark, paths.sink, ["window_start", "window_end", "word"], schema)


def stream_running_word_counts(spark: SparkSession, paths: StreamPaths, trigger: dict | None = None,
                               show_rows: int = 10) -> DataFrame:
    """Running counts; after every batch the whole table of words seen so far is written."""
    lines = _lines(spark, paths)
    schema = _run(words.running_word_counts(lines), paths, "complete", trigger, show_rows)
    return runner.read_last_batch(spark, paths.sink, schema)


def stream_sliding_word_counts(spark: SparkSession, paths: StreamPaths, length: str = "30 seconds",
                               slide: str = "10 seconds", trigger: dict | None = None,
                               show_rows: int = 10) -> DataFrame:
    """Word counts over windows of ``length`` every ``slide``; each batch writes the windows it changed."""
    lines = _lines(spark, paths)
    schema = _run(words.sliding_word_counts(lines, length, slide), paths, "update", trigger, show_rows)
    return runner.read_latest(spark, paths.sink, ["window_start", "window_end", "word"], schema)


def stream_window_element_count(spark: SparkSession, paths: StreamPaths, batch: str = "10 seconds",
                                length: str = "30 seconds", slide: str = "10 seconds",
                                trigger: dict | None = None, show_rows: int = 10) -> DataFrame:
    """Each batch writes the (batch window, word) elements it changed and prints the counts of the windows it
    touched; windows count every element once."""
    lines = _lines(spark, paths)

    def view(new: DataFrame, elements: DataFrame) -> DataFrame:
        return words.touched_window_counts(new, elements, length, slide)

    schema = _run(words.window_elements(lines, batch), paths, "update", trigger, show_rows, view, ["day"])
    elements = runner.read_appended(spark, paths.sink, schema)
    return words.window_element_counts(elements, length, slide)


def stream_word_counts_with_watermark(spark: SparkSession, paths: StreamPaths, interval: str = "1 minute",
                                      delay: str = "10 minutes", trigger: dict | None = None,
                                      show_rows: int = 10) -> DataFrame:
    """Finished windows only: each is written once, when the watermark passes its end."""
    lines = _lines(spark, paths)
    schema = _run(words.word_counts_with_watermark(lines, interval, delay), paths, "append", trigger, show_rows)
    return runner.read_appended(spark, paths.sink, schema)


def stream_log_level_counts(spark: SparkSession, paths: StreamPaths, trigger: dict | None = None,
                            show_rows: int = 10) -> DataFrame:
    """Running counts of lines mentioning ERROR or INFO by their fifth hyphen-separated field."""
    lines = _lines(spark, paths)
    schema = _run(logs.running_log_level_counts(lines), paths, "update", trigger, show_rows)
    return runner.read_latest(spark, paths.sink, ["field"], schema)


def stream_errors_per_minute(spark: SparkSession, paths: StreamPaths, trigger: dict | None = None,
                             show_rows: int = 10) -> DataFrame:
    """Per minute of arrival time, the number of lines and of ERROR lines."""
    lines = _lines(spark, paths)
    schema = _run(logs.errors_per_minute(lines), paths, "update", trigger, show_rows)
    return runner.read_latest(spark, paths.sink, ["window_start", "window_end"], schema)


def stream_words_to_folder(spark: SparkSession, paths: StreamPaths, trigger: dict | None = None,
                           show_rows: int = 0) -> DataFrame:
    """Append every word of every batch, with its line's arrival time, to a Parquet folder."""
    lines = _lines(spark, paths)
    schema = _run(words.words(lines), paths, "append", trigger, show_rows)
    return runner.read_appended(spark, paths.sink, schema).select("received_at", "word")
