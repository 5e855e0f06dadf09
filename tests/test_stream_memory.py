"""Stream jobs that remember rows between batches: late lines, restarts and forgetting, against the batch results."""

import datetime

import pytest

from helpers import as_set
from quarry.plans import logs
from quarry.streaming import memory
from quarry.streaming.source import read_line_stream

T0 = datetime.datetime(2026, 3, 2)
NOW = {"availableNow": True}
# (minute of arrival, minute written, host, level): lines invented for the test. The line of minute 10 arrives late and
# joins two incidents; minutes 20 and 30 are exactly one gap apart; minute 5 arrives more than an hour late.
BATCHES = [
    [(0, 0, "a", "ERROR"), (0, 0, "a", "ERROR"), (0, 0, "b", "WARN"), (20, 20, "a", "ERROR"), (20, 300, "b", "ERROR")],
    [(25, 10, "a", "ERROR"), (30, 30, "a", "ERROR"), (30, 30, "b", "ERROR"), (31, 0, "a", "WARN"), (40, 25, "b", "WARN")],
    [(90, 5, "a", "ERROR"), (90, 41, "a", "ERROR"), (90, 30, "b", "WARN"), (299, 299, "b", "WARN"), (299, 299, "b", "INFO")],
    [(600, 600, "a", "ERROR"), (600, 600, "c", "WARN")],
]


def _line(arrived, written, host, level):
    stamp = (T0 + datetime.timedelta(minutes=written)).strftime("%Y-%m-%d %H:%M:%S,000")
    return T0 + datetime.timedelta(minutes=arrived), f"{stamp} - {host} - {level} - part{written % 7}: at {written}"


def _replay(spark, scratch, run):
    """One batch for each file, the stream stopped and started again before each."""
    for i, batch in enumerate(BATCHES):
        rows = [_line(*r) for r in batch] + [(_line(*batch[-1])[0], "no log line")]
        spark.createDataFrame(rows, "received_at timestamp, value string").coalesce(1).write.parquet(f"{scratch}/src/b{i}")
        found = run(spark, read_line_stream(spark, f"{scratch}/src/*"), f"{scratch}/sink", f"{scratch}/chk", trigger=NOW)
    lines = spark.createDataFrame([_line(*r) for b in BATCHES for r in b if r[0] - r[1] <= 60], "received_at timestamp, value string")
    return found, logs.log_records(lines)


def test_incidents_join_when_a_late_line_closes_the_gap(spark, scratch):
    found, records = _replay(spark, scratch, memory.error_incidents)
    got = as_set(found.collect())
    assert got == as_set(logs.error_incidents(records).collect())
    assert [r[3] for r in got if r[0] == "a"] == [5, 1, 1]
    # The last batch remembers only what later lines can still change: the clock of host b was hours ahead.
    assert {r["host"] for r in spark.read.parquet(f"{scratch}/sink/memory/batch_id=3").collect()} == {"a"}


def test_pairs_do_not_depend_on_arrival(spark, scratch):
    found, records = _replay(spark, scratch, memory.errors_after_warnings)
    rows = records.collect()
    want = [(w["host"], w["logged_at"], e["logged_at"], w["component"], w["message"], e["component"], e["message"])
            for w in rows for e in rows if w["host"] == e["host"] and (w["level"], e["level"]) == ("WARN", "ERROR")
            and datetime.timedelta(0) <= e["logged_at"] - w["logged_at"] <= datetime.timedelta(minutes=30)]
    assert as_set(found.collect()) == as_set(want) and len(want) >= 6
    assert {r["host"] for r in spark.read.parquet(f"{scratch}/sink/memory/batch_id=3").collect()} == {"a", "c"}


@pytest.mark.parametrize("run", [memory.error_incidents, memory.errors_after_warnings])
def test_no_lines(spark, scratch, run):
    spark.createDataFrame([], "received_at timestamp, value string").write.parquet(f"{scratch}/src/empty")
    assert run(spark, read_line_stream(spark, f"{scratch}/src/*"), f"{scratch}/sink", f"{scratch}/chk", trigger=NOW).collect() == []
