"""Apply new and changed rows to a stored, partitioned table by rewriting only the partitions that they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import shared_dir


def create_stored(rows: DataFrame, path: str, part: str) -> None:
    """Store ``rows`` as Parquet under ``path``, one folder for each value of ``part``; fails if the folder exists."""
    rows.repartition(part).write.partitionBy(part).parquet(path)


def read_stored(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows of a stored table. A partition whose last row has moved away keeps a row without a key."""
    return spark.read.parquet(path).where(F.col(key).isNotNull())


def upsert(batch: DataFrame, path: str, key: str, part: str) -> None:
    """Replace the stored rows that share a ``key`` with ``batch``, and add its other rows.

    Touched are the partitions that the batch's rows belong to and those that hold the rows they replace; the files
    of all others stay as they are. Rows of the batch may be repeated; a key has one row otherwise. The new
    contents are saved in the shared folder before any file is replaced, and applying a batch again changes no row.
    """
    spark = batch.sparkSession
    shared_dir(spark)
    batch = batch.distinct().checkpoint()
    stored = read_stored(spark, path, key)
    replaced = stored.join(batch, key, "left_semi").select(part)
    touched = batch.select(part).union(replaced).distinct().checkpoint()
    # Partition values are a folder listing; only the touched folders are read.
    kept = stored.where(F.col(part).isin([r[0] for r in touched.collect()])).join(batch, key, "left_anti")
    rows = kept.unionByName(batch.select(kept.columns)).checkpoint()
    emptied = touched.join(rows, part, "left_anti")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != part]
    whole = rows.unionByName(emptied.select(part, *rest))
    whole.repartition(part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
