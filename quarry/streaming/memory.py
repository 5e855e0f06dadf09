"""Stream jobs that remember rows from one batch to the next, and forget those that no later line can change.

Some questions need more than Spark's own stream state offers: a late line may join two groups that are
already reported, and a host whose clock runs ahead would move a watermark on the written time past the lines of all
others. Here each batch is a plain DataFrame job over the new lines and the remembered rows. It saves its results
and what is to be remembered in a folder of its own, which a replay after a failure replaces. So no line is lost
or counted twice, and every step has the batch engine's joins and its treatment of busy hosts.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.logs import joined_spans, log_records
from quarry.streaming.runner import BATCH, use_rocksdb_state

# Gets the new records, the remembered rows (None at first) and the time before which no later line was written;
# returns the batch's results and the rows to remember.
Step = Callable[[DataFrame, DataFrame | None, datetime.datetime], tuple[DataFrame, DataFrame]]


def _in_time(records: DataFrame, lateness: str) -> DataFrame:
    """Records that arrived at most ``lateness`` after they were written, or before."""
    return records.where(F.col("received_at") <= F.col("logged_at") + F.expr(f"interval {lateness}"))


def run_with_memory(lines: DataFrame, sink: str, checkpoint: str, step: Step, lateness: str, trigger: dict | None = None) -> None:
    """Run ``step`` on the records of every batch of ``lines``; lines must arrive in the order of ``received_at``.

    Results go to ``<sink>/results/batch_id=<n>`` and remembered rows to ``<sink>/memory/batch_id=<n>``.
    """

    def batch_step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch without lines says nothing about later ones, so it makes nothing forgotten.
        latest = batch.agg(F.max("received_at") - F.expr(f"interval {lateness}")).first()[0] or datetime.datetime(1900, 1, 1)
        before = f"{sink}/memory/{BATCH}={batch_id - 1}"
        known = spark.read.parquet(before) if batch_id else None
        records = _in_time(log_records(batch), lateness).persist()
        results, kept = step(records, known, latest)
        kept.write.mode("overwrite").parquet(f"{sink}/memory/{BATCH}={batch_id}")
        results.write.mode("overwrite").parquet(f"{sink}/results/{BATCH}={batch_id}")
        records.unpersist()

    use_rocksdb_state(lines.sparkSession)
    query = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_step).trigger(
        **(trigger or {"processingTime": "40 seconds"})).start()
    if trigger and trigger.get("availableNow"):
        query.awaitTermination()
    else:
        query.processAllAvailable()


def _saved(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches under ``path`` with their batch id; none if the stream has had no line yet."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found):
        return spark.createDataFrame([], f"{schema}, {BATCH} int")
    return spark.read.schema(T.StructType.fromDDL(f"{schema}, {BATCH} int")).parquet(path)


INCIDENT = "host string, started_at timestamp, ended_at timestamp, errors bigint, components array<string>"


def incident_step(gap: str) -> Step:
    """Join new ERROR lines with the incidents still open; an incident is over once no later line can reach it."""

    def step(records: DataFrame, known: DataFrame | None, latest: datetime.datetime) -> tuple[DataFrame, DataFrame]:
        errors = records.where(F.col("level") == "ERROR").groupBy("host", "logged_at").agg(
            F.count(F.lit(1)).alias("errors"), F.collect_set("component").alias("components"))
        new = errors.select("host", F.date_trunc("hour", "logged_at").alias("hour"), F.col("logged_at").alias("started_at"),
                            F.col("logged_at").alias("ended_at"), "errors", "components")
        # A busy host's lines are joined hour by hour, then its few spans.
        spans = joined_spans(new, ["host", "hour"], gap).drop("hour")
        spans = spans if known is None else spans.unionByName(known)
        incidents = joined_spans(spans, ["host"], gap)
        over = F.col("ended_at") + F.expr(f"interval {gap}") < F.lit(latest)
        return incidents.where(over), incidents.where(~over)

    return step


def error_incidents(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str, gap: str = "10 minutes",
                    lateness: str = "1 hour", trigger: dict | None = None) -> DataFrame:
    """Each host's ERROR lines as incidents: a line more than ``gap`` after the one before begins a new one.

    Lines that arrive more than ``lateness`` after they were written don't count. The result holds the incidents that
    are over and, as they stand, those still open.
    """
    run_with_memory(lines, sink, checkpoint, incident_step(gap), lateness, trigger)
    over = _saved(spark, f"{sink}/results", INCIDENT)
    still_open = _saved(spark, f"{sink}/memory", INCIDENT)
    last = still_open.inputFiles()
    newest = max((int(p.split(f"{BATCH}=")[1].split("/")[0]) for p in last), default=-1)
    return over.union(still_open.where(F.col(BATCH) == newest)).drop(BATCH)


PAIR = ("host string, warned_at timestamp, failed_at timestamp, warning_component string, warning string, "
        "error_component string, error string")
_LINE = ["host", "level", "logged_at", "component", "message"]


def _errors_after(warnings: DataFrame, errors: DataFrame, within: str) -> DataFrame:
    """Pairs of a warning and an error of one host that was written at most ``within`` later.

    Time is cut into slots of ``within``, and a warning looks for errors in its own slot and the next. So a busy
    host's lines are spread over its slots, and no pair is found twice.
    """
    width = F.expr(f"unix_micros(timestamp_micros(0) + interval {within})")
    slot = F.floor(F.unix_micros("logged_at") / F.greatest(width, F.lit(1)))
    w = warnings.select("host", F.explode(F.array(slot, slot + 1)).alias("slot"), F.col("logged_at").alias("warned_at"),
                        F.col("component").alias("warning_component"), F.col("message").alias("warning"))
    e = errors.select("host", slot.alias("slot"), F.col("logged_at").alias("failed_at"),
                      F.col("component").alias("error_component"), F.col("message").alias("error"))
    near = F.col("failed_at").between(F.col("warned_at"), F.col("warned_at") + F.expr(f"interval {within}"))
    return w.join(e, ["host", "slot"]).where(near).select(*(c.split()[0] for c in PAIR.split(", ")))


def warning_step(within: str) -> Step:
    """Pair new lines with new and remembered ones; a line is remembered while a later one can still be its partner."""

    def kind(lines: DataFrame, level: str) -> DataFrame:
        return lines.where(F.col("level") == level)

    def step(records: DataFrame, known: DataFrame | None, latest: datetime.datetime) -> tuple[DataFrame, DataFrame]:
        new = records.where(F.col("level").isin("WARN", "ERROR")).select(_LINE)
        lines = new if known is None else new.unionByName(known)
        pairs = _errors_after(kind(new, "WARN"), kind(lines, "ERROR"), within)
        if known is not None:
            pairs = pairs.union(_errors_after(kind(known, "WARN"), kind(new, "ERROR"), within))
        until: Column = F.when(F.col("level") == "WARN", F.col("logged_at") + F.expr(f"interval {within}")).otherwise(F.col("logged_at"))
        return pairs, lines.where(until >= F.lit(latest))

    return step


def errors_after_warnings(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str, within: str = "30 minutes",
                          lateness: str = "1 hour", trigger: dict | None = None) -> DataFrame:
    """Every ERROR line with each WARN line that its host wrote at most ``within`` before it, whichever arrived first.

    Lines that arrive more than ``lateness`` after they were written don't count.
    """
    run_with_memory(lines, sink, checkpoint, warning_step(within), lateness, trigger)
    return _saved(spark, f"{sink}/results", PAIR).drop(BATCH)
