"""Stream jobs: replay in several batches, restart from the checkpoint, compare with batch results."""

import datetime

from helpers import as_set
from quarry.streaming import jobs, words
from quarry.streaming.jobs import StreamPaths

LINES = "received_at timestamp, value string"
T0 = datetime.datetime(2026, 3, 2, 0, 0, 0)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/{name}")


def _paths(base):
    return StreamPaths(f"{base}/src/*", f"{base}/chk", f"{base}/sink")


def test_running_counts_survive_restart(spark, scratch):
    paths = _paths(scratch)
    _write(spark, f"{scratch}/src", "b1", [(T0, "a b")])
    once = {"availableNow": True}
    first = jobs.stream_running_word_counts(spark, paths, trigger=once, show_rows=0)
    assert as_set(first.collect()) == [("a", 1), ("b", 1)]
    _write(spark, f"{scratch}/src", "b2", [(T0 + datetime.timedelta(seconds=50), "a")])
    again = jobs.stream_running_word_counts(spark, paths, trigger=once, show_rows=0)
    assert as_set(again.collect()) == [("a", 2), ("b", 1)]


def test_batch_and_sliding_windows(spark, scratch):
    rows = [(T0 + datetime.timedelta(seconds=25), "w"), (T0 + datetime.timedelta(seconds=45), "w x"),
            (T0 + datetime.timedelta(seconds=5), "")]
    _write(spark, f"{scratch}/src", "b1", rows[:1])
    _write(spark, f"{scratch}/src", "b2", rows[1:])
    once = {"availableNow": True}
    paths = StreamPaths(f"{scratch}/src/*", f"{scratch}/chk1", f"{scratch}/sink1", max_files_per_trigger=1)
    sliding = jobs.stream_sliding_word_counts(spark, paths, trigger=once, show_rows=0)
    got = {(r["window_start"].second + 60 * r["window_start"].minute, r["word"]): r["count"]
           for r in sliding.collect() if r["word"] == "w"}
    assert got == {(0, "w"): 1, (10, "w"): 1, (20, "w"): 2, (30, "w"): 1, (40, "w"): 1}
    batch = spark.createDataFrame(rows, LINES)
    assert as_set(sliding.collect()) == as_set(words.sliding_word_counts(batch).collect())
    from quarry.streaming.runner import batch_ids

    assert len(batch_ids(spark.read.parquet(f"{scratch}/sink1"))) == 2
    paths = StreamPaths(f"{scratch}/src/*", f"{scratch}/chk2", f"{scratch}/sink2", max_files_per_trigger=1)
    tumbling = jobs.stream_batch_word_counts(spark, paths, trigger=once, show_rows=0)
    assert as_set(tumbling.collect()) == as_set(words.batch_word_counts(batch).collect())
    paths = StreamPaths(f"{scratch}/src/*", f"{scratch}/chk3", f"{scratch}/sink3")
    elements = jobs.stream_window_element_count(spark, paths, trigger=once, show_rows=0)
    want = words.window_element_counts(words.window_elements(batch))
    assert as_set(elements.collect()) == as_set(want.collect())


def test_words_to_folder_exactly_once(spark, scratch):
    paths = _paths(scratch)
    _write(spark, f"{scratch}/src", "b1", [(T0, "a b"), (T0, "a b")])
    once = {"availableNow": True}
    jobs.stream_words_to_folder(spark, paths, trigger=once)
    jobs.stream_words_to_folder(spark, paths, trigger=once)
    _write(spark, f"{scratch}/src", "b2", [(T0, "c")])
    out = jobs.stream_words_to_folder(spark, paths, trigger=once)
    assert sorted(r["word"] for r in out.collect()) == ["a", "a", "b", "b", "c"]


def stamp(t):
    """A made-up log line whose event time is written at its start."""
    return t.strftime("%Y-%m-%d %H:%M:%S,000") + " - h - INFO - c: m"


def test_watermark_drops_late_rows(spark, scratch):
    # Late rows are judged against the watermark of the previous batch, so the
    # early line comes in the third batch, after the watermark has moved twice.
    early = T0
    late = T0 + datetime.timedelta(hours=1)
    later = T0 + datetime.timedelta(hours=2)
    _write(spark, f"{scratch}/src", "b1", [(late, stamp(late))])
    _write(spark, f"{scratch}/src", "b2", [(later, stamp(later))])
    _write(spark, f"{scratch}/src", "b3", [(later, stamp(early)), (later, stamp(later + datetime.timedelta(hours=1)))])
    paths = StreamPaths(f"{scratch}/src/*", f"{scratch}/chk", f"{scratch}/sink", max_files_per_trigger=1)
    out = jobs.stream_word_counts_with_watermark(spark, paths, trigger={"availableNow": True}, show_rows=0)
    starts = {r["window_start"] for r in out.collect()}
    assert early not in starts
    assert {late, later} <= starts


def test_processing_time_trigger_keeps_running(spark, scratch):
    _write(spark, f"{scratch}/src", "b1", [(T0, "a b a")])
    paths = _paths(scratch)
    out = jobs.stream_running_word_counts(spark, paths, trigger={"processingTime": "1 second"}, show_rows=0)
    assert as_set(out.collect()) == [("a", 2), ("b", 1)]
    active = [q for q in spark.streams.active if q.isActive]
    assert active
    for q in active:
        q.stop()


def test_empty_source_gives_empty_results(spark, scratch):
    import os

    os.makedirs(f"{scratch}/src", exist_ok=True)
    once = {"availableNow": True}
    assert jobs.stream_running_word_counts(spark, _paths(scratch), trigger=once, show_rows=0).count() == 0
    paths = StreamPaths(f"{scratch}/src/*", f"{scratch}/chk2", f"{scratch}/sink2")
    out = jobs.stream_sliding_word_counts(spark, paths, trigger=once, show_rows=0)
    assert out.count() == 0 and out.columns == ["window_start", "window_end", "word", "count"]


def test_a_late_batch_reads_only_the_days_of_its_windows(spark, scratch):
    at = lambda days, seconds=0: T0 + datetime.timedelta(days=days, seconds=seconds)
    rows = [(at(0, -5), "a"), (at(0, 5), "b c"), (at(5), "a"), (at(9), "a")]
    store = lambda batch, n: words.window_elements(spark.createDataFrame(batch, LINES)).write.partitionBy("day").parquet(f"{scratch}/batch_id={n}")
    store(rows, 0)
    late = [(at(0, 7), "b d"), (at(9, 1), "e")]
    store(late, 1)
    new = words.window_elements(spark.createDataFrame(late, LINES))
    # Made for the test: a damaged file on a day between those of the batch, which fails whoever reads it.
    with open(f"{scratch.removeprefix('file:')}/batch_id=0/day=2026-03-07/part-damaged.parquet", "w") as file:
        file.write("not a table")
    got = words.touched_window_counts(new, spark.read.schema(new.schema).parquet(scratch)).collect()
    everything = words.window_elements(spark.createDataFrame(rows + late, LINES))
    touched = {r["window_start"] for r in words.window_element_counts(new).collect()}
    assert as_set(got) == as_set(r for r in words.window_element_counts(everything).collect() if r["window_start"] in touched)


def test_batches_without_words_can_be_shown(spark, scratch):
    _write(spark, f"{scratch}/src", "b1", [(T0, None)])
    got = jobs.stream_window_element_count(spark, _paths(scratch), trigger={"availableNow": True})
    assert got.collect() == []
