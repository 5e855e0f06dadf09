"""Streaming sources of text lines with an arrival timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas


def read_line_stream(spark: SparkSession, path: str, schema: T.StructType = schemas.LOG_LINES,
                     fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing under ``path`` (a folder or a glob) with a declared schema.

    Each new file is read once; with ``max_files_per_trigger`` a backlog is
    split over several micro-batches.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time as ``received_at``."""
    lines = (spark.readStream.format("socket").option("host", host).option("port", port)
             .option("includeTimestamp", True).load())
    return lines.select(F.col("timestamp").alias("received_at"), "value")


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, so a file stream can replay it."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"
