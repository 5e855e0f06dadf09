"""Generic helpers: parsing, casts, labels, key/value splits, projections."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import (binarize_labels, cast_columns, filter_tokens, normalize,
                                      register_binarize_function, split_key_value)
from quarry.operators import relational


def test_labels_and_sql_function(spark):
    df = spark.createDataFrame([(2,), (4,), (3,)], "c int")
    assert [r[0] for r in df.select(binarize_labels("c")).collect()] == [0, 1, None]
    with pytest.raises(Exception):
        df.select(binarize_labels("c", strict=True)).collect()
    register_binarize_function(spark)
    assert spark.sql("SELECT binarize(2), binarize(4)").collect()[0] == (0, 1)
    with pytest.raises(Exception):
        spark.sql("SELECT binarize(3)").collect()


def test_casts_and_strings(spark):
    df = spark.createDataFrame([("1", " A b ", "k=v=w", ["the", "cat", "a", "the", "wolf"])],
                               "n string, s string, kv string, toks array<string>")
    out = cast_columns(df, {"n": "int"})
    assert out.schema["n"].dataType == T.IntegerType()
    row = df.select(normalize("s"), normalize("s", "upper"), split_key_value("kv", "="),
                    filter_tokens("toks", 2, ["the"])).collect()[0]
    assert row[0] == "a b" and row[1] == "A B"
    assert (row[2]["key"], row[2]["value"]) == ("k", "v=w")
    assert row[3] == ["cat", "wolf"]


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    assert relational.union_all(df, df).count() == 6
    assert relational.one_per_key(df, "k").count() == 2
    assert [r["k"] for r in relational.require_not_null(df, "v").collect()] == [1]


def test_group_operators(spark):
    from quarry.operators import groups

    df = spark.createDataFrame([(1, "b", 2.0), (1, "a", 2.0), (1, "c", None), (2, "d", 1.0)],
                               "k int, name string, price double")
    lists = {r["k"]: [tuple(e) for e in r["items"]] for r in groups.collect_by_key(df, "k", ["name", "price"]).collect()}
    assert lists == {1: [("a", 2.0), ("b", 2.0), ("c", None)], 2: [("d", 1.0)]}
    desc = groups.sorted_lists_per_group(df, "k", "price", "name", descending=True)
    flat = groups.flatten_groups(desc, "k", "items").orderBy("k", "pos").collect()
    assert [(r["k"], r["name"], r["pos"]) for r in flat] == [(1, "a", 1), (1, "b", 2), (2, "d", 1)]
    inter = {(r[0], r[1]): r[2] for r in groups.interaction_counts(df, "k", "price").collect()}
    assert inter == {(1, 2.0): 2, (1, None): 1, (2, 1.0): 1}
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "n int")
    assert {r[0]: r[1] for r in groups.parity_counts(ids, "n").collect()} == {"impair": 2, "pair": 1}
    assert {r[0]: r[1] for r in groups.parity_counts(ids, "n", distinct=False).collect()} == {"impair": 2, "pair": 2}
    nested = groups.nest_columns(df, ["k"], {"item": ["name", "price"]}).collect()[0]
    assert nested["item"]["name"] == "b"


def test_console_sink(spark, scratch):
    import datetime

    from quarry.streaming.runner import to_console
    from quarry.streaming.source import read_line_stream
    from quarry.streaming.words import running_word_counts

    spark.createDataFrame([(datetime.datetime(2026, 3, 2), "x y")], "received_at timestamp, value string") \
        .write.parquet(f"{scratch}/src/f1")
    stream = running_word_counts(read_line_stream(spark, f"{scratch}/src/*"))
    q = to_console(stream, rows=5, output_mode="complete", checkpoint=f"{scratch}/chk",
                   trigger={"availableNow": True})
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == 1
