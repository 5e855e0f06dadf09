"""Word counts over a stream of lines: per window, running, sliding, with a watermark.

Every function here is a plain DataFrame transformation, so it runs the same
on a streaming DataFrame (incrementally, with state in the state store) and
on a batch DataFrame (used to check a stream against the whole table).
Windows are ``[start, end)`` on the arrival time and aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import jvm_split

TS = "received_at"


def words(lines: DataFrame, ts: str = TS) -> DataFrame:
    """One row per word of each line (split at single spaces), with the line's timestamp."""
    return lines.select(F.col(ts), F.explode(jvm_split("value", " ")).alias("word"))


def _flat_window(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *cols)


def batch_word_counts(lines: DataFrame, interval: str = "40 seconds", ts: str = TS) -> DataFrame:
    """Word counts per tumbling window of ``interval``, each window on its own."""
    w = words(lines, ts)
    counts = w.groupBy(F.window(ts, interval), "word").agg(F.count(F.lit(1)).alias("count"))
    return _flat_window(counts)


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts since the stream started."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sliding_word_counts(lines: DataFrame, length: str = "30 seconds", slide: str = "10 seconds",
                        ts: str = TS) -> DataFrame:
    """Word counts over windows of ``length`` starting every ``slide``."""
    w = words(lines, ts)
    counts = w.groupBy(F.window(ts, length, slide), "word").agg(F.count(F.lit(1)).alias("count"))
    return _flat_window(counts)


def window_elements(lines: DataFrame, batch: str = "10 seconds", ts: str = TS) -> DataFrame:
    """(batch window, word, count, day): the elements of a per-batch word count, and the day their window starts on.

    A common word is summed within each task first. On a stream in update mode
    an element comes again whenever its count changes.
    """
    counts = words(lines, ts).groupBy(F.window(ts, batch).alias("bw"), "word").agg(F.count(F.lit(1)).alias("count"))
    start = F.col("bw.start")
    return counts.select(start.alias("batch_start"), F.col("bw.end").alias("batch_end"), "word", "count", F.to_date(start).alias("day"))


def window_element_counts(elements: DataFrame, length: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Per sliding window, the number of elements whose batch window lies wholly inside it."""
    win = F.window("batch_start", length, slide)
    distinct = elements.select("batch_start", "batch_end", "word").distinct()
    placed = distinct.select(win.alias("window"), "batch_end").where(F.col("window.end") >= F.col("batch_end"))
    return _flat_window(placed.groupBy("window").agg(F.count(F.lit(1)).alias("elements")))


def touched_window_counts(batch: DataFrame, elements: DataFrame, length: str = "30 seconds",
                          slide: str = "10 seconds") -> DataFrame:
    """The counts over all ``elements`` for those sliding windows in which ``batch`` has an element.

    Of ``elements``, only the days that these windows reach are read if they are stored by ``day``.
    """
    touched = window_element_counts(batch, length, slide).select("window_start")
    reach = F.expr(f"sequence(to_date(batch_start - interval {length}), to_date(batch_start + interval {length}))")
    days = [r["day"] for r in batch.select(F.explode(reach).alias("day")).distinct().collect()]
    near = elements.where(F.col("day").isin(days))
    return window_element_counts(near, length, slide).join(touched, "window_start", "left_semi").orderBy("window_start")


def event_time(value_col: str = "value", fallback: str = TS):
    """The timestamp that opens a log line (``YYYY-MM-DD HH:MM:SS,mmm``), else the arrival time."""
    stamp = F.try_to_timestamp(F.substring(value_col, 1, 23), F.lit("yyyy-MM-dd HH:mm:ss,SSS"))
    return F.coalesce(stamp, F.col(fallback))


def word_counts_with_watermark(lines: DataFrame, interval: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Word counts per tumbling window of event time, dropping rows later than ``delay``.

    Event time is the timestamp written in the line (the arrival time for
    lines without one). In append mode a window is emitted once the
    watermark passes its end, and its state is then dropped.
    """
    timed = lines.select(event_time().alias("event_time"), "value").withWatermark("event_time", delay)
    w = timed.select("event_time", F.explode(jvm_split("value", " ")).alias("word"))
    counts = w.groupBy(F.window("event_time", interval), "word").agg(F.count(F.lit(1)).alias("count"))
    return _flat_window(counts)
