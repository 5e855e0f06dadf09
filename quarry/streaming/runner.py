"""Running stream jobs with checkpointed progress and an exactly-once folder sink.

Each micro-batch result is handed whole to a writer (``foreachBatch``) that
prints its first rows and saves it under ``<sink>/batch_id=<n>``, replacing
that folder. A batch replayed after a failure or restart therefore rewrites
the same folder, and the checkpoint makes the restarted query continue from
the first unfinished batch: no batch is lost or counted twice.

Readers turn the batch folders back into the current result: all rows for
append mode, the latest row per key for update mode, the last batch for
complete mode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


# State of stream aggregations lives in RocksDB (off the JVM heap, spilling to
# local disk, checkpointed with the query) unless the session names another
# provider: the state of unbounded counts outgrows executor memory at scale.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def folder_writer(sink: str, show_rows: int = 10, view: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                  stored_by: Sequence[str] = ()):
    """A ``foreachBatch`` function: save the batch to its own folder, then print its first rows.

    The batch is computed once, by the write; the printed rows are read back
    from the saved folder. With ``view`` the printed rows are those of
    ``view(batch, all batches so far)``. Columns in ``stored_by`` become folders
    within the batch's own, so that a view reads only those it filters for.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{sink}/{BATCH}={batch_id}"
        batch.write.mode("overwrite").partitionBy(*stored_by).parquet(path)
        if show_rows:
            # A batch without rows may leave no file that tells the columns.
            read = batch.sparkSession.read.schema(batch.schema)
            saved = read.parquet(path)
            shown = view(saved, read.parquet(sink)) if view else saved
            shown.show(show_rows, truncate=False)

    return write


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a provider.

    Row-count tracking is turned off with it (it reads every key before each
    write only to report the number of state rows), and changelog
    checkpointing is turned on, so a batch commits only the state it changed
    rather than a snapshot of all of it.
    """
    current = spark.conf.get(PROVIDER_KEY, None)
    if current in (None, "", DEFAULT_PROVIDER):
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def run_to_folder(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "update",
                  trigger: dict | None = None, show_rows: int = 10, name: str | None = None,
                  view: Callable[[DataFrame, DataFrame], DataFrame] | None = None, stored_by: Sequence[str] = ()) -> StreamingQuery:
    """Start ``stream`` writing each micro-batch to ``sink`` with progress in ``checkpoint``.

    ``trigger`` defaults to a fixed processing-time interval; the call returns
    once the data available at start has been processed, and the query keeps
    running. Pass ``{"availableNow": True}`` to process what has arrived and
    stop (the call then waits for the query to finish).
    """
    trig = trigger or {"processingTime": "40 seconds"}
    use_rocksdb_state(stream.sparkSession)
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(folder_writer(sink, show_rows, view, stored_by)).trigger(**trig))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if trig.get("availableNow") or trig.get("once"):
        query.awaitTermination()
    else:
        query.processAllAvailable()
    return query


def _read_sink(spark: SparkSession, sink: str, schema: T.StructType | None) -> DataFrame:
    """The sink's rows with their batch id; empty when no batch has written yet."""
    try:
        return spark.read.parquet(sink)
    except AnalysisException as error:
        # A missing folder, or one without files; anything else is a fault of the sink.
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        empty = T.StructType(schema.fields + [T.StructField(BATCH, T.IntegerType())])
        return spark.createDataFrame([], empty)


def read_appended(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by an append-mode stream (``schema``: the stream's, for an empty sink)."""
    return _read_sink(spark, sink, schema).drop(BATCH)


def batch_ids(df: DataFrame) -> list[int]:
    """Batch ids present in a sink, from its file listing (no data is read)."""
    ids = set()
    for path in df.inputFiles():
        for part in path.split("/"):
            if part.startswith(f"{BATCH}="):
                ids.add(int(part.split("=", 1)[1]))
    return sorted(ids)


def read_latest(spark: SparkSession, sink: str, keys: Sequence[str],
                schema: T.StructType | None = None) -> DataFrame:
    """The current row per key of an update-mode stream: the one from the latest batch."""
    df = _read_sink(spark, sink, schema)
    values = [c for c in df.columns if c not in keys and c != BATCH]
    if len(batch_ids(df)) <= 1:
        return df.select(*keys, *values)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_last_batch(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """The table written by the latest batch of a complete-mode stream (other batches are pruned)."""
    df = _read_sink(spark, sink, schema)
    ids = batch_ids(df)
    return df.where(F.col(BATCH) == (ids[-1] if ids else -1)).drop(BATCH)


def to_console(stream: DataFrame, rows: int = 10, output_mode: str = "update", checkpoint: str | None = None,
               trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of each batch's result on the console."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", False) \
        .outputMode(output_mode).trigger(**(trigger or {"processingTime": "40 seconds"}))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
