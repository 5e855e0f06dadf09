"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

A fingerprint has 64 bits: a bit is set when it is set in over half of the hashes of the document's word
shingles. Two fingerprints link when they differ in at most ``max_bits`` bits. Links are found by walking
a binary trie of the fingerprints against itself: node pairs go down together, the bits in which they
differ add up, and a pair is dropped as soon as the sum passes the budget.

Two fingerprints within the budget agree in full on at least one of ``max_bits + 1`` equal blocks of bits.
So the trie is built once per block, with that block first, and every subtrie below a block value is one
independent piece of work for Spark to distribute.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved, spanning_forest, whole_groups
from quarry.llm.components import connected_components

BITS = 64
# Shingles hashed at a time, so that a very long text needs little memory.
HASH_ROWS = 1 << 15
# Node pairs walked at a time.
PAIR_ROWS = 1 << 20


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 for a null text or one without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n = len(words) - size + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, HASH_ROWS):
        part = words[at : min(at + HASH_ROWS, n) + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = b"".join([xxhash.xxh64_digest(s, 42) for s in joined])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fp"))


def trie_links(values: np.ndarray, top_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all pairs in sorted distinct ``values`` (uint64) that share the first ``top_bits`` bits
    and differ in at most ``max_bits`` of the others.

    A trie node is a range of the sorted values. A step splits the ranges of all node pairs at the next bit;
    two ranges of one value each are compared at once.
    """
    top = values >> np.uint64(BITS - top_bits)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    ends = np.r_[starts[1:], len(values)]
    alone = ends - starts > 1
    starts, ends = starts[alone], ends[alone]
    work = [(BITS - top_bits, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    found = []

    def middle(lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        first_set = ((values[lo] >> np.uint64(bit)) | np.uint64(1)) << np.uint64(bit)
        return np.clip(np.searchsorted(values, first_set), lo, hi)

    while work:
        left, l1, h1, l2, h2, spent = work.pop()
        if len(l1) > PAIR_ROWS:
            half = len(l1) // 2
            work += [(left, *(x[s] for x in (l1, h1, l2, h2, spent))) for s in (slice(half), slice(half, None))]
            continue
        single = (h1 - l1 == 1) & (h2 - l2 == 1)
        a, b = l1[single], l2[single]
        near = (a < b) & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
        found.append((a[near], b[near]))
        l1, h1, l2, h2, spent = (x[~single] for x in (l1, h1, l2, h2, spent))
        if not len(l1) or not left:
            continue
        m1, m2 = middle(l1, h1, left - 1), middle(l2, h2, left - 1)
        same = l1 == l2
        pairs = [(l1, m1, l2, m2, spent), (m1, h1, m2, h2, spent), (l1, m1, m2, h2, spent + 1)]
        pairs.append(tuple(x[~same] for x in (m1, h1, l2, m2, spent + 1)))
        new = [np.concatenate(x) for x in zip(*pairs)]
        keep = (new[0] < new[1]) & (new[2] < new[3]) & (new[4] <= max_bits)
        work.append((left - 1, *(x[keep] for x in new)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.array([], int),) * 2


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect exactly the values of ``distinct`` (column ``fp``) within ``max_bits`` bits, directly
    or through others. Each subtrie returns a spanning forest of its links, never more rows than values."""
    blocks = max_bits + 1
    width = BITS // blocks
    turned = F.expr(f"shiftleft(fp, block * {width}) | shiftrightunsigned(fp, {BITS} - block * {width})")
    tries = (distinct.select("fp", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
             .select("block", F.when(F.col("block") == 0, F.col("fp")).otherwise(turned).alias("value"))
             .withColumn("top", F.shiftrightunsigned("value", BITS - width)))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["block", "top"], 1 << 19):
            for block, part in frame.groupby("block"):
                values = np.sort(part["value"].to_numpy(np.int64).view(np.uint64))
                a, b = trie_links(values, width, max_bits)
                if len(a):
                    root = spanning_forest(len(values), a, b)
                    a = np.flatnonzero(root != np.arange(len(values)))
                    shift = np.uint64(block * width)
                    back = (values >> shift) | (values << (np.uint64(BITS) - shift)) if block else values
                    back = back.view(np.int64)
                    yield pd.DataFrame({"a": back[a], "b": back[root[a]]})

    return (tries.repartition("block", "top").sortWithinPartitions("block", "top")
            .mapInPandas(walk, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``component_id`` is the smallest doc_id that the document reaches over links, itself included. Texts that
    are null or hold no words have fingerprint 0 and link like any other. A row with a null doc_id gets its
    group's smallest id, null only when the whole group has none. Repeated rows give repeated results. An
    empty table gives an empty result.
    """
    marked = saved(fingerprints(docs, shingle))
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("low")))
    groups = connected_components(near_links(distinct, max_bits))
    placed = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    by_value = placed.join(lowest, "component").select("fp", "component_id")
    return marked.join(by_value, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are the first of their near-duplicate group.

    One row stays of a document that is repeated under one id. Rows without an id cannot stand for a group or
    be told apart, so they all stay.
    """
    kept = near_duplicate_groups(docs.where("doc_id is not null"), shingle, max_bits).where(
        "doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    first = docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id is null"))
