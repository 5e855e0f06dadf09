"""Ready-to-run training-data jobs.

Each takes a session and the folder holding the tables ``documents``, ``labels``, ``embeddings`` and ``benchmark``
and returns the result for all their rows, with production settings. Where a job learns from labels or texts, a
fixed part of the documents, told by a checksum of the id, is held out so that results can be judged on it.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontamination, hard_negatives, language_model, manifest, mixing, quality, secrets, sentence_pieces, simhash, tokens,
                        toxicity, vectors)
from quarry.llm.common import id_remainder
from quarry.session import fresh_path
from quarry.sources.tables import load_table

TOXIC_AT = 0.7
GOOD_AT = 0.3
# Shares of the tokens that texts labelled good (1) and bad (0) are to have.
QUALITY_MIX = {"1": 0.95, "0": 0.05}


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary, in ``folder`` or where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(load_table(spark, folder, "documents"), shingle=3, max_bits=3)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links and near-duplicate group of every vector."""
    return vectors.near_duplicate_vectors(load_table(spark, folder, "embeddings"), cosine=0.93)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by word frequency and by the class model."""
    docs = load_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    out = language_model.class_model_scores(docs, ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), *out.columns[1:])


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked credential parts of every document: counts per kind and all spans as text."""
    found = secrets.credential_spans(load_table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))
    return found.select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in secrets.STRONG),
        F.sha2(secrets.spans_as_text(strong).cast("binary"), 256).alias("base_sha256"),
        secrets.spans_as_text(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    held_out = id_remainder("doc_id", 3) == 1
    out = toxicity.toxicity_scores(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"), ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "score",
                      (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"), "spans")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to be read so that good and bad texts meet their shares of the tokens."""
    labelled = load_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("domain"))
    return mixing.document_rates(load_table(spark, folder, "documents"), labelled, QUALITY_MIX)


def token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write every document as token ids and return place, length and checksum of each as read back."""
    path = fresh_path(spark, "tokens")
    tokens.write_token_files(load_table(spark, folder, "documents"), path, tokenizer_file(tokenizer_folder))
    return tokens.read_token_files(spark, path).drop("ids")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it repeats."""
    return decontamination.benchmark_leaks(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    held_out = id_remainder("doc_id", 5) == 0
    out = quality.quality_scores(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"), ~held_out, GOOD_AT)
    return out.select("doc_id", held_out.alias("held_out"), "score",
                      (F.col("score") >= GOOD_AT).cast("int").alias("predicted"), "strength")


def piece_round_trip(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to, as checksums."""
    model = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = load_table(spark, folder, "documents").select("doc_id", sentence_pieces.piece_ids_and_text("text", model).alias("p"))
    return both.select("doc_id", (F.octet_length("p.ids") / 4).cast("long").alias("n_tokens"), F.sha2("p.ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("p.text").cast("binary"), 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and proof of every document, and whether a copy of the table still matches the manifest.

    In the copy, the texts of a fifth of the documents, told by a checksum of the id, have lost their capitals.
    """
    docs = load_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", manifest.row_digest([*fields, "text"]).alias("leaf"),
                         F.when(id_remainder("doc_id", 5) == 0, manifest.row_digest([*fields, small])).alias("changed"))
    folded = manifest.folded_root(F.coalesce("changed", "leaf"), "proof")
    return manifest.manifest(leaves, "source", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_digests("proof").cast("binary"), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with components in steps of 1/256 and every seventh label moved on."""
    table = load_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(finite).select(F.col("vec_id").alias("id"), label.alias("label"), steps.alias("vector"))
    return hard_negatives.hard_negatives(rows, rows.where(F.col("id") % 100 == 0))
