"""The command-line jobs over raw files."""

import pytest

from quarry import cli


def test_stream_word_counts_command(spark, scratch, capsys):
    import datetime

    spark.createDataFrame([(datetime.datetime(2026, 3, 2), "a b a")], "received_at timestamp, value string") \
        .write.parquet(f"{scratch}/landing/f1")
    cli.main(["stream-word-counts", "running", f"{scratch}/landing/*", f"{scratch}/chk", f"{scratch}/sink",
              "--available-now"], spark)
    printed = capsys.readouterr().out
    assert "word" in printed and "count" in printed
    rows = spark.read.parquet(f"{scratch}/sink").drop("batch_id").collect()
    assert sorted(tuple(r) for r in rows) == [("a", 2), ("b", 1)]
