"""From raw documents to token files: reject toxic texts, drop near copies, drop benchmark leaks, mix, encode.

Each stage takes the documents that the stage before it kept and returns documents with the same columns; the
last one writes the token files and returns the place of each document in them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, jobs, mixing, simhash, tokens, toxicity
from quarry.llm.common import id_remainder
from quarry.session import fresh_path
from quarry.sources.tables import load_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity tagger does not reject."""
    return toxicity.without_toxic(docs, load_table(spark, sf_dir, "labels"), id_remainder("doc_id", 3) != 1, jobs.TOXIC_AT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_copies(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.without_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, good ones again as often as their share of the tokens asks for."""
    labelled = load_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("domain"))
    return mixing.mixed(docs, labelled, jobs.QUALITY_MIX, least=1.0)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents; place, length and checksum of each as read back."""
    path = fresh_path(spark, "tokens")
    tokens.write_token_files(docs, path, jobs.tokenizer_file())
    return tokens.read_token_files(spark, path).drop("ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_by_quality),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read again by the next."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
