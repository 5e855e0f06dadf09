"""Hadoop key/value files (SequenceFiles and named output formats).

Spark has no DataFrame reader or writer for SequenceFiles, so these helpers
go through a pair RDD; the rows are still spread over the executors, never
gathered on the driver.
"""

from __future__ import annotations

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def pairs(df: DataFrame, key: str, value: str) -> RDD:
    """Two columns as a pair RDD, ready for the Hadoop writers."""
    return df.select(key, value).rdd.map(lambda r: (r[0], r[1]))


def write_sequence_file(df: DataFrame | RDD, path: str, key: str = "key", value: str = "value") -> None:
    """Save two text columns (or a pair RDD) as a SequenceFile folder of (Text, Text) records."""
    rdd = df if isinstance(df, RDD) else pairs(df, key, value)
    rdd.saveAsSequenceFile(path)


def write_hadoop(df: DataFrame | RDD, path: str, key: str = "key", value: str = "value",
                 output_format: str = SEQUENCE_OUTPUT, key_class: str = TEXT, value_class: str = TEXT) -> None:
    """Save two columns (or a pair RDD) as pairs through a named Hadoop (new API) output format."""
    rdd = df if isinstance(df, RDD) else pairs(df, key, value)
    rdd.saveAsNewAPIHadoopFile(path, output_format, keyClass=key_class, valueClass=value_class)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value",
                       key_class: str = TEXT, value_class: str = TEXT) -> DataFrame:
    """Read a SequenceFile folder of text pairs as a two-column DataFrame."""
    rdd = spark.sparkContext.sequenceFile(path, key_class, value_class)
    return spark.createDataFrame(rdd, f"{key} string, {value} string")
