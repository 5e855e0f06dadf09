"""Tokenizers, line splitting and the index jobs on small hand-built files."""

import pytest

from quarry.functions.text import jvm_split, jvm_trim, text_lines
from quarry.plans import logs, text


def _split(spark, values, pattern):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(jvm_split("v", pattern)).collect()]


def test_jvm_split_rule(spark):
    got = _split(spark, ["a,b,,", "", ",,,", ",a", "a", None, "a,,b"], ",")
    assert got == [["a", "b"], [""], [], ["", "a"], ["a"], None, ["a", "", "b"]]


def test_jvm_split_whitespace(spark):
    got = _split(spark, ["1 2 3 ", " 1 2", "5", "  ", "1\t2\n"], r"\s+")
    assert got == [["1", "2", "3"], ["", "1", "2"], ["5"], [], ["1", "2"]]


def test_jvm_trim_and_lines(spark):
    df = spark.createDataFrame([("\t a b \x01",), ("a\n\nb\n",), ("",), ("\n",), ("x\r\ny",)], "v string")
    rows = df.select(jvm_trim("v"), text_lines("v")).collect()
    assert rows[0][0] == "a b"
    assert [r[1] for r in rows] == [["\t a b \x01"], ["a", "", "b"], [], [""], ["x\r", "y"]]


def test_comma_tokens(spark):
    lines = spark.createDataFrame([("a, b,,a,,",)], "value string")
    got = {r["token"]: r["count"] for r in text.comma_token_counts(lines).collect()}
    assert got == {"a": 2, "b": 1, "": 1}


def test_count_words_keeps_punctuation_and_case(spark):
    lines = spark.createDataFrame([("The cat  cat. ",), ("",)], "value string")
    got = {r["word"]: r["count"] for r in text.count_words(lines).collect()}
    assert got == {"The": 1, "cat": 1, "": 2, "cat.": 1}


def test_log_field_counts(spark):
    lines = spark.createDataFrame(
        [("2024-01-01 - app - ERROR - x",), ("2024-01-01 - app - DEBUG - no INFO",), ("INFO only",),
         ("plain line",)], "value string")
    got = {r["field"]: r["count"] for r in logs.log_level_counts(lines).collect()}
    assert got == {" ERROR ": 1, " DEBUG ": 1, None: 1}


def test_inverted_index_case(spark):
    files = spark.createDataFrame([("d1/x", "The cat, the Cat"), ("d2/y", "cat café"), ("d3/e", "")],
                                  "path string, text string")
    rows = {r["word"]: r for r in text.inverted_index(files).collect()}
    assert set(rows) == {"cat", "caf"}
    assert (rows["cat"]["totalcount"], rows["cat"]["locations"], rows["cat"]["counts"]) == (3, ["x", "y"], [2, 1])
    assert (rows["caf"]["totalcount"], rows["caf"]["locations"], rows["caf"]["counts"]) == (1, ["y"], [1])


def test_inverted_index_merges_base_names(spark):
    files = spark.createDataFrame([("a/n.txt", "wolf"), ("b/n.txt", "wolf wolf"), ("c/m.txt", "wolf")],
                                  "path string, text string")
    row = text.inverted_index(files).collect()[0]
    assert (row["locations"], row["counts"]) == (["n.txt", "m.txt"], [3, 1])
    top = text.top_location_per_word(files, min_total=4).collect()
    assert [tuple(r) for r in top] == [("wolf", 4, "n.txt", 3)]


def test_posting_strings_and_most_frequent(spark):
    files = spark.createDataFrame([("x", "Wolf wolf cat"), ("y", "wolf wolf")], "path string, text string")
    got = {r["word"]: r["postings"] for r in text.posting_strings(files).collect()}
    assert got == {"Wolf": "(x,1)", "wolf": "(y,2),(x,1)"}
    assert [tuple(r) for r in text.most_frequent_word(files).collect()] == [(4, "wolf")]


def test_clean_corpus(spark):
    # Made-up text for the test, with a byte-order mark and a carriage return.
    files = spark.createDataFrame([("p", "\ufeffa\t(b), 'c'. \"d\"*\r\nÉé!?;\n")], "path string, text string")
    rows = text.clean_corpus(files).orderBy("line_no").collect()
    assert [(r["line_no"], r["value"]) for r in rows] == [(1, "a b c d"), (2, "Éé!?;")]


def test_file_lines_numbering(spark):
    files = spark.createDataFrame([("p", "a\n\nb"), ("q", "")], "path string, text string")
    rows = text.file_lines(files).orderBy("path", "line_no").collect()
    assert [(r.path, r.line_no, r.value) for r in rows] == [("p", 1, "a"), ("p", 2, ""), ("p", 3, "b")]


def test_jvm_split_long_runs_and_separator_check(spark):
    df = spark.createDataFrame([("a" + " " * 20000 + "b" + " " * 5000,)], "v string")
    assert df.select(jvm_split("v", r"\s+")).collect()[0][0] == ["a", "b"]
    for bad in ["ab", ".*", "(,)", ""]:
        with pytest.raises(ValueError):
            jvm_split("v", bad)
