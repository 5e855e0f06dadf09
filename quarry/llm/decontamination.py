"""Benchmark items inside training texts, found by searching an index of the items with every passage.

The items are the indexed side: an inverted index with BM25 impacts, each divided by the score that the item
gives itself, so a passage that holds an item's words scores near 1 whatever the item's length. Every text is
cut into overlapping passages, and each passage is a query. Block-max WAND returns the items that score above
the threshold and skips those whose bounds show that they cannot. An item counts as leaked when the passage
also repeats the word sequences of its question and of its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import spans

POSTINGS_BLOCK = 64
K1, B = 1.2, 0.75
# Texts whose passages are bounded together.
TEXTS = 200
# Sums of passages by items held at a time.
DENSE = 1 << 21
# Where an item's answer begins: after its last question mark or an answer label.
ANSWER = re.compile(rb"^(.*(?:\?|\banswer\s*:))(.*)$", re.S | re.I)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def shingles(words: list[bytes], size: int) -> set[bytes]:
    """Sequences of ``size`` words; a shorter text is one sequence."""
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class ItemIndex:
    """An inverted index of some benchmark items, small enough to send to every worker."""

    def __init__(self, ids: list, texts: list[bytes], shingle: int):
        self.ids, self.shingle = ids, shingle
        split = [words_of(t) for t in texts]
        # A passage is twice the longest item, and passages start half their length apart: one of them holds any item whole.
        self.stride = max([32, *map(len, split)])
        self.parts = []
        for text in texts:
            found = ANSWER.match(text or b"")
            sides = [shingles(words_of(x), shingle) for x in (found.groups() if found else (text,))]
            self.parts.append([s for s in sides if s])
        self.terms: dict[bytes, int] = {}
        n, mean = len(split), max(1.0, float(np.mean([len(w) for w in split])) if split else 1.0)
        held: list[list[tuple[int, float]]] = []
        counts = []
        for words in split:
            own: dict[int, int] = {}
            for w in words:
                t = self.terms.setdefault(w, len(self.terms))
                own[t] = own.get(t, 0) + 1
            counts.append(own)
        df = np.bincount([t for own in counts for t in own], minlength=len(self.terms)) if self.terms else np.zeros(0)
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        held = [[] for _ in self.terms]
        for i, own in enumerate(counts):
            length = K1 * (1 - B + B * len(split[i]) / mean)
            impact = {t: idf[t] * tf * (K1 + 1) / (tf + length) for t, tf in own.items()}
            total = sum(impact.values())
            for t, x in impact.items():
                held[t].append((i, x / total))
        self.items = [[i for i, _ in p] for p in held]
        self.impacts = [[x for _, x in p] for p in held]
        self.block_max = [[max(p[at : at + POSTINGS_BLOCK]) for at in range(0, len(p), POSTINGS_BLOCK)] for p in self.impacts]
        self.bound = np.array([max(b) for b in self.block_max] or [0.0])
        # Lists of one block lie flat as well, for the bounds of many passages at a time.
        short = [i if len(i) <= POSTINGS_BLOCK else [] for i in self.items]
        self.short_size = np.array([len(i) for i in short], np.int64)
        self.short_start = np.cumsum(self.short_size) - self.short_size
        self.short_item = np.array([i for p in short for i in p], np.int64)
        self.short_impact = np.array([x for p, i in zip(self.impacts, short) if i for x in p])

    def promising(self, starts: np.ndarray, terms: np.ndarray, threshold: float) -> np.ndarray:
        """The passages in which some item can reach the threshold. ``terms`` are those of all passages, from ``starts`` on.

        An item's score is at most what it gets from lists of one block plus the bounds of the longer lists.
        """
        sizes = np.diff(np.r_[starts, len(terms)])
        long = np.add.reduceat(np.where(self.short_size[terms] == 0, self.bound[terms], 0.0), starts)
        passage = np.repeat(np.arange(len(starts)), sizes)
        n, found = len(self.ids), []
        step = max(1, DENSE // n)
        edges = np.r_[starts, len(terms)]
        for at in range(0, len(starts), step):
            end = min(at + step, len(starts))
            own = slice(edges[at], edges[end])
            k = self.short_size[terms[own]]
            entry = np.repeat(self.short_start[terms[own]], k) + spans(k)
            key = np.repeat(passage[own] - at, k) * n + self.short_item[entry]
            best = np.bincount(key, self.short_impact[entry], (end - at) * n).reshape(-1, n).max(axis=1)
            found.append(at + np.flatnonzero(best + long[at:end] >= threshold - 1e-9))
        return np.concatenate(found)

    def search(self, terms: list[int], threshold: float) -> list[int]:
        """Items that score ``threshold`` or more for a query of distinct terms (block-max WAND)."""
        found, at = [], {t: 0 for t in terms}
        items = self.items
        while True:
            live = sorted((items[t][at[t]], t) for t in at if at[t] < len(items[t]))
            total, pivot = 0.0, None
            for k, (item, t) in enumerate(live):
                total += self.bound[t]
                if total >= threshold - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                return found
            upto = [t for item, t in live if item <= pivot]
            blocks = {}
            for t in upto:
                place = bisect_left(items[t], pivot, at[t])
                if place < len(items[t]):
                    blocks[t] = place
            if sum(self.block_max[t][p // POSTINGS_BLOCK] for t, p in blocks.items()) < threshold - 1e-9:
                # No item up to the nearest block end, or to the next list's item, can reach the threshold.
                ends = [items[t][min(len(items[t]), (p // POSTINGS_BLOCK + 1) * POSTINGS_BLOCK) - 1] for t, p in blocks.items()]
                beyond = [item for item, _ in live if item > pivot]
                target = max(pivot + 1, min([*(e + 1 for e in ends), *beyond]))
            else:
                if sum(self.impacts[t][p] for t, p in blocks.items() if items[t][p] == pivot) >= threshold - 1e-9:
                    found.append(pivot)
                target = pivot + 1
            for t in upto:
                at[t] = bisect_left(items[t], target, at[t])

    def leaks(self, texts: list[bytes | None], threshold: float, overlap: float) -> list[list[dict]]:
        """Per text its leaked items, each with the passage's first word and the smallest overlap of its parts."""
        split = [words_of(t) for t in texts]
        found: list[dict] = [{} for _ in texts]
        if not self.terms:
            return [[] for _ in texts]
        ids = np.fromiter((self.terms.get(w, -1) for words in split for w in words), np.int64, sum(map(len, split)))
        sizes = np.array([len(w) for w in split], np.int64)
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.flatnonzero(ids >= 0)
        half = (place - start[place]) // self.stride
        text = np.repeat(np.arange(len(split)), sizes)[place]
        span = int(half.max(initial=0)) + 2
        # A word lies in the passage that starts in its own half and in the one before.
        passage = np.concatenate([text * span + half + 1, text * span + half])
        key = np.unique(passage * len(self.terms) + np.tile(ids[place], 2))
        passage, term = np.divmod(key, len(self.terms))
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]]) if len(passage) else np.zeros(0, np.int64)
        if len(starts):
            ends = np.r_[starts[1:], len(passage)]
            for k in self.promising(starts, term, threshold):
                hits = self.search(term[starts[k] : ends[k]].tolist(), threshold)
                if hits:
                    i, h = divmod(int(passage[starts[k]]), span)
                    first = max(0, (h - 1) * self.stride)
                    own = shingles(split[i][first : (h + 1) * self.stride], self.shingle)
                    for item in hits:
                        # A part shorter than a shingle is looked for as a run of words.
                        run = b" " + b" ".join(split[i][first : (h + 1) * self.stride]) + b" "
                        share = min(sum(s in own or (s.count(b" ") + 1 < self.shingle and b" " + s + b" " in run) for s in part)
                                    / len(part) for part in self.parts[item])
                        if share >= overlap and share > found[i].get(item, (0.0,))[0]:
                            found[i][item] = (share, first)
        return [[{"item_id": self.ids[item], "overlap": share, "first_word": first} for item, (share, first) in sorted(x.items())]
                for x in found]


def item_indexes(benchmark: DataFrame, shingle: int = 5, items_per_index: int = 20_000) -> Iterator[ItemIndex]:
    """Indexes over all rows of ``benchmark`` (item_id, text), each of ``items_per_index`` items at most.

    Items are streamed to the driver, one block at a time. Items without words can leak nowhere and are left out.
    """
    ids, texts = [], []
    for row in benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        if words_of(row[1]):
            ids.append(row[0])
            texts.append(bytes(row[1]))
        if len(ids) == items_per_index:
            yield ItemIndex(ids, texts, shingle)
            ids, texts = [], []
    if ids:
        yield ItemIndex(ids, texts, shingle)


def leaks_in(docs: DataFrame, text: Column, index: ItemIndex, threshold: float, overlap: float) -> Column:
    """The items of one index that a text column leaks, as an array of (item_id, overlap, first_word)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id:bigint,overlap:double,first_word:bigint>>")
    def of(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), TEXTS):
            out += shared.value.leaks(texts.iloc[at : at + TEXTS].tolist(), threshold, overlap)
        return pd.Series(out, dtype=object)

    return of(text.cast("binary"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """(doc_id, item_id, overlap, first_word): one row per document and benchmark item that it leaks.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. ``threshold`` is the
    share of its own BM25 score that an item must reach, ``overlap`` the share of its word sequences that the
    passage must repeat, of five words each. Null and empty texts leak nothing, repeated rows give repeated
    results, and an empty table on either side gives an empty result.
    """
    out = None
    for index in item_indexes(benchmark):
        rows = docs.select("doc_id", F.explode(leaks_in(docs, F.col("text"), index, threshold, overlap)).alias("l"))
        out = rows if out is None else out.union(rows)
    if out is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double, first_word long")
    return out.select("doc_id", "l.item_id", "l.overlap", "l.first_word")


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, that leak no benchmark item."""
    for index in item_indexes(benchmark):
        docs = docs.where(F.size(leaks_in(docs, F.col("text"), index, threshold, overlap)) == 0)
    return docs
