"""Runnable text and log jobs; jobs that save output write to new folders under the shared checkpoint folder.

Each takes a session and the folder holding the tables and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import logs, text
from quarry.session import fresh_path, shared_dir
from quarry.sources.files import read_lines, write_lines, write_pairs
from quarry.sources.tables import load_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "text_files")


def count_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.count_words(text.file_lines(_files(spark, folder)))


def comma_token_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count comma tokens over all lines and save them as ``(token,count)`` text lines."""
    shared_dir(spark)
    counts = text.comma_token_counts(text.file_lines(_files(spark, folder))).checkpoint()
    write_pairs(counts, out or fresh_path(spark, "comma-token-counts"), "token", "count", mode="error")
    return counts


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return text.clean_corpus(_files(spark, folder))


def inverted_index(spark: SparkSession, folder: str, view: str = "inverted_index") -> DataFrame:
    """Build the index and register it as a SQL view."""
    index = text.inverted_index(_files(spark, folder))
    index.createOrReplaceTempView(view)
    return spark.table(view)


def top_location_per_word(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_location_per_word(_files(spark, folder))


def posting_strings(spark: SparkSession, folder: str) -> DataFrame:
    return text.posting_strings(_files(spark, folder))


def most_frequent_word(spark: SparkSession, folder: str) -> DataFrame:
    return text.most_frequent_word(_files(spark, folder))


def log_level_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count lines mentioning ERROR or INFO by their fifth hyphen field and save them as text."""
    shared_dir(spark)
    counts = logs.log_level_counts(load_table(spark, folder, "log_lines")).checkpoint()
    write_pairs(counts, out or fresh_path(spark, "log-level-counts"), "field", "count", mode="error")
    return counts


def copy_text_dataset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy log lines to a plain text folder (failing if it exists) and read the copy back."""
    path = out or fresh_path(spark, "log-lines-copy")
    write_lines(load_table(spark, folder, "log_lines"), path, "value", mode="error")
    return read_lines(spark, path)


def log_records(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed records of all lines with the usual layout; the others go to a quarantine folder."""
    return logs.log_records(load_table(spark, folder, "log_lines"), quarantine or fresh_path(spark, "log-quarantine"))


def error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return logs.error_incidents(logs.log_records(load_table(spark, folder, "log_lines")))


def phrase_search(spark: SparkSession, folder: str, phrase: str = "in the", index: str | None = None) -> DataFrame:
    """Files that hold ``phrase``; the word positions are saved first, unless ``index`` names a folder that holds them."""
    if index is None:
        index = fresh_path(spark, "word-positions")
        text.write_position_index(_files(spark, folder), index)
    return text.phrase_search(spark.read.parquet(index), phrase)
