"""Word counts and inverted indexes over a folder of text files.

Input rows are whole files (``path``, ``text``). Four tokenizers are kept
apart because they give different answers: single-space words, comma tokens,
ASCII word runs for the index jobs, and the same runs restricted to words of
more than three characters. Counting always happens on the long
(word, location, count) form with map-side partial aggregation; the posting
lists are assembled only as the final step.
"""

from __future__ import annotations

import functools
import operator
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ascii_words, base_name, clean_text, jvm_split, jvm_trim, text_lines

# Words the inverted index leaves out (after lower-casing).
STOP_WORDS = ["a", "the", "thus", "therefore", "for", "in"]


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: ``path``, 1-based ``line_no``, ``value``."""
    return files.select("path", F.posexplode(text_lines("text")).alias("idx", "value")).select(
        "path", (F.col("idx") + 1).cast("int").alias("line_no"), "value"
    )


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """Count pieces of each line split at single spaces (no trimming, no case folding)."""
    words = lines.select(F.explode(jvm_split(col, " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


_LINES_CTE = """WITH fl AS (
  SELECT path, CASE WHEN text = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(text, '\\n$', ''), chr(10)) END AS lines FROM text_files),
ln AS (SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS value FROM fl)
"""


def _jvm_split_sql(col: str, sep: str) -> str:
    return (f"CASE WHEN {col} = '' THEN [''] WHEN regexp_replace({col}, '[{sep}]+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({col}, '[{sep}]+$', ''), '{sep}') END")


COUNT_WORDS_SQL = _LINES_CTE + f"""SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest({_jvm_split_sql('value', ' ')}) AS word FROM ln) GROUP BY word"""


def comma_token_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Count comma-separated tokens, each trimmed of characters up to U+0020; case kept."""
    tokens = lines.select(F.explode(jvm_split(col, ",")).alias("piece")).select(jvm_trim("piece").alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


COMMA_TOKEN_COUNTS_SQL = _LINES_CTE + f"""SELECT token, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT regexp_replace(unnest({_jvm_split_sql('value', ',')}), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS token
      FROM ln) GROUP BY token"""


def clean_corpus(files: DataFrame) -> DataFrame:
    """Every line with tabs turned into spaces and punctuation and control marks deleted."""
    return file_lines(files).select("path", "line_no", clean_text("value").alias("value"))


CLEAN_CORPUS_SQL = _LINES_CTE + """SELECT path, CAST(line_no AS INTEGER) AS line_no,
  translate(value, chr(9) || chr(65279) || chr(13) || chr(10) || '()''",.*', ' ') AS value FROM ln"""


def word_locations(files: DataFrame, lower: bool = True, min_len: int = 0,
                   stop_words: list[str] | None = None) -> DataFrame:
    """The long form of an index: (word, location, count), location being the file's base name."""
    words = files.select(base_name("path").alias("location"), F.explode(ascii_words("text")).alias("word"))
    if min_len:
        words = words.where(F.length("word") > min_len)
    if lower:
        words = words.withColumn("word", F.lower("word"))
    if stop_words:
        words = words.where(~F.col("word").isin(stop_words))
    return words.groupBy("word", "location").agg(F.count(F.lit(1)).alias("count"))


def _postings(long_form: DataFrame) -> DataFrame:
    """Per word: total and (location, count) pairs by count descending, then location."""
    entries = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("neg"), "location", "count")))
    return long_form.groupBy("word").agg(F.sum("count").alias("totalcount"), entries.alias("entries"))


def inverted_index(files: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Per word: total count and parallel lists of locations and counts, most frequent first."""
    long_form = word_locations(files, lower=True, stop_words=STOP_WORDS if stop_words is None else stop_words)
    p = _postings(long_form)
    return p.select(
        "word",
        F.col("totalcount").cast("bigint").alias("totalcount"),
        F.transform("entries", lambda e: e["location"]).alias("locations"),
        F.transform("entries", lambda e: e["count"]).alias("counts"),
    ).orderBy("word")


_INDEX_CTE = """WITH w AS (
  SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word, string_split(path, '/')[-1] AS location
  FROM text_files),
wl AS (SELECT word, location, CAST(COUNT(*) AS BIGINT) AS cnt FROM w
       WHERE word NOT IN ('a', 'the', 'thus', 'therefore', 'for', 'in') GROUP BY word, location)
"""

INVERTED_INDEX_SQL = _INDEX_CTE + """SELECT word, CAST(SUM(cnt) AS BIGINT) AS totalcount,
  list(location ORDER BY cnt DESC, location) AS locations, list(cnt ORDER BY cnt DESC, location) AS counts
FROM wl GROUP BY word ORDER BY word"""


def top_location_per_word(files: DataFrame, min_total: int = 10) -> DataFrame:
    """For words with at least ``min_total`` occurrences, the location where each occurs most.

    Computed from the long form, so no posting list is materialized.
    """
    long_form = word_locations(files, lower=True, stop_words=STOP_WORDS)
    best = F.min_by(F.struct("location", "count"), F.struct((-F.col("count")).alias("neg"), "location"))
    per_word = long_form.groupBy("word").agg(F.sum("count").cast("bigint").alias("totalcount"), best.alias("best"))
    return per_word.where(F.col("totalcount") >= min_total).select(
        "word", "totalcount", F.col("best.location").alias("top_location"), F.col("best.count").alias("top_count")
    )


TOP_LOCATION_PER_WORD_SQL = _INDEX_CTE + """SELECT word, CAST(SUM(cnt) AS BIGINT) AS totalcount,
  arg_min(location, (-cnt, location)) AS top_location, MAX(cnt) AS top_count
FROM wl GROUP BY word HAVING SUM(cnt) >= 10"""


def posting_strings(files: DataFrame, min_len: int = 3) -> DataFrame:
    """Case-sensitive index of words longer than ``min_len``, postings printed as ``(file,n),...``."""
    long_form = word_locations(files, lower=False, min_len=min_len)
    p = _postings(long_form)
    text = F.array_join(
        F.transform("entries", lambda e: F.format_string("(%s,%d)", e["location"], e["count"])), ","
    )
    return p.select("word", text.alias("postings")).orderBy("word")


POSTING_STRINGS_SQL = """WITH w AS (
  SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word, string_split(path, '/')[-1] AS location
  FROM text_files),
wl AS (SELECT word, location, COUNT(*) AS cnt FROM w WHERE length(word) > 3 GROUP BY word, location)
SELECT word, string_agg('(' || location || ',' || cnt || ')', ',' ORDER BY cnt DESC, location) AS postings
FROM wl GROUP BY word ORDER BY word"""


def most_frequent_word(files: DataFrame, k: int = 1, min_len: int = 3) -> DataFrame:
    """The ``k`` most frequent words longer than ``min_len`` characters, case ignored."""
    words = files.select(F.explode(ascii_words("text")).alias("word")).where(F.length("word") > min_len)
    counts = words.groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), "word").limit(k).select("count", "word")


MOST_FREQUENT_WORD_SQL = """SELECT CAST(COUNT(*) AS BIGINT) AS count, word FROM (
  SELECT lower(w) AS word FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS w FROM text_files)
  WHERE length(w) > 3) GROUP BY word ORDER BY count DESC, word LIMIT 1"""


def write_position_index(files: DataFrame, path: str) -> None:
    """Save where every word stands: (word, path, positions), positions counting a file's words from 1.

    The index is sorted by word, so a search reads only the parts of it that can hold its words.
    """
    words = files.select("path", F.posexplode(F.transform(ascii_words("text"), F.lower)).alias("at", "word"))
    places = words.groupBy("word", "path").agg(F.array_sort(F.collect_list((F.col("at") + 1).cast("bigint"))).alias("positions"))
    # A word that stands in very many files may fill several parts, as its files are told apart too.
    places.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.parquet(path)


def phrase_search(index: DataFrame, phrase: str) -> DataFrame:
    """(path, occurrences, positions): the files of a position index that hold ``phrase``, and where it begins.

    Upper case and what stands between the words don't matter. A phrase without words is found nowhere.
    """
    words = re.findall(r"[A-Za-z0-9_]+", phrase.lower(), re.ASCII)
    found = index.where(F.col("word").isin(words))
    per_file = found.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("word", "positions"))).alias("at")).where(
        F.size("at") == len(set(words)))
    # A phrase begins where each of its words stands as far on as in the phrase.
    starts = [F.transform(F.col("at")[w], functools.partial(operator.add, F.lit(-i))) for i, w in enumerate(words)]
    both = functools.reduce(F.array_intersect, starts) if starts else F.array().cast("array<bigint>")
    return per_file.select("path", both.alias("positions")).where(F.size("positions") > 0).select(
        "path", F.size("positions").cast("bigint").alias("occurrences"), "positions")


PHRASE_SEARCH_SQL = """WITH f AS (SELECT path, list_transform(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda w: lower(w)) AS w FROM text_files),
p AS (SELECT path, list_filter(generate_series(1, len(w)), lambda i: w[i] = 'in' AND w[i + 1] = 'the') AS positions FROM f)
SELECT path, len(positions) AS occurrences, positions FROM p WHERE len(positions) > 0"""
