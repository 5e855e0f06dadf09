"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of the features of its text. The weights are learned from all pairs of
a document labelled good and one labelled bad, of which the good one is preferred: the chance of that preference is the
logistic function of the difference in strength. Documents are then accepted above a quantile of the strength.

The pairs are never listed. Documents of nearly equal strength are summed in the tasks, and the sums are paired.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import logistic_fit, saved

COMMON_MARKS = b".,;:'-"
OTHER_MARKS = b"!\"#$%&()*+/<=>?@[\\]^_`{|}~"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Ranges of strength, a thirty-second wide each.
LEVELS = 4096


def features(text: bytes | None) -> list[float]:
    """What tells prose from junk: word lengths, repetition, marks, capitals, lines. A null text counts as empty."""
    text = text or b""
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    share = lambda marks: (len(text) - len(text.translate(None, marks))) / size
    return [
        np.log1p(len(words)), np.log1p(size / n), np.log1p(len(counts)) / np.log1p(n), max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n, share(COMMON_MARKS), share(OTHER_MARKS), share(DIGITS), share(CAPITALS),
        len(lines) / n, len(set(lines)) / max(1, len(lines)), np.log1p(max(map(len, counts), default=0))]


def _sums(rows: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all ``rows`` (x, label) of what ``of`` gives for the features and labels of some: ``size`` numbers."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += of(np.stack(batch["x"]), batch["label"].to_numpy())
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "part": total[place]})

    found = rows.select("x", "label").mapInPandas(add, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    out = np.zeros(size)
    out[found["place"]] = found["part"]
    return out


def _level(strength: np.ndarray) -> np.ndarray:
    """The number of the narrow range of strength that a document is in; the first and the last are open."""
    return np.clip(np.floor(strength * 32) + LEVELS // 2, 0, LEVELS - 1).astype(np.int64)


def _by_level(rows: DataFrame, curved: Callable, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of documents and sum of their features, for each label and level of strength."""
    k = len(w)

    def of(x: np.ndarray, label: np.ndarray) -> np.ndarray:
        x = curved(x)
        cell = label * LEVELS + _level(x @ w)
        return np.stack([np.bincount(cell, c, 2 * LEVELS) for c in (np.ones(len(x)), *x.T)], axis=1).ravel()

    found = _sums(rows, of, 2 * LEVELS * (k + 1)).reshape(2, LEVELS, k + 1)
    return found[:, :, 0], found[:, :, 1:]


def preference_weights(rows: DataFrame, curved: Callable, k: int, pair_weight: float, l2: float = 1.0, steps: int = 30) -> np.ndarray:
    """Newton's method for the preferences of every document of label 1 over every one of label 0.

    ``rows`` holds x and label, ``curved`` turns x into ``k`` features, and each pair counts ``pair_weight`` times.
    """
    w = np.zeros(k)
    for _ in range(steps):
        n, x = _by_level(rows, curved, w)
        used = [np.flatnonzero(of_label) for of_label in n]
        (n0, n1), (x0, x1) = ([a[label][used[label]] for label in (0, 1)] for a in (n, x))
        p = 1 / (1 + np.exp(-np.clip((x1 @ w / n1)[:, None] - x0 @ w / n0, -30, 30)))
        q = p * (1 - p)
        gradient = pair_weight * (((1 - p) @ n0) @ x1 - (n1 @ (1 - p)) @ x0) - l2 * w
        # How much each document's own square counts, by label and level.
        own = np.zeros((2, LEVELS))
        own[0, used[0]], own[1, used[1]] = n1 @ q, q @ n0

        def squares(x: np.ndarray, label: np.ndarray, own: np.ndarray = own, w: np.ndarray = w) -> np.ndarray:
            x = curved(x)
            return ((x * own[label, _level(x @ w)][:, None]).T @ x).ravel()

        cross = x1.T @ q @ x0
        curve = pair_weight * (_sums(rows, squares, k * k).reshape(k, k) - cross - cross.T) + l2 * np.eye(k)
        step = np.linalg.solve(curve, gradient)
        w = w + step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return w


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, accept_at: float = 0.3, pairs_each: int = 8) -> DataFrame:
    """(doc_id, strength, score) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``learn`` selects the rows of ``labels`` (doc_id, quality) to learn from; all of them are used. Together their pairs
    weigh as much as ``pairs_each`` for every document of the more frequent label. ``score`` lies between 0 and 1; it reaches ``accept_at`` at the strength below which
    there lies the share of the bad among the labelled documents. Without documents of both labels there is no
    preference to learn, and every score is 0.5. Null and empty texts are scored like any other, repeated rows
    give repeated results, and an empty table gives an empty result.
    """

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    marked = saved(docs.select("doc_id", of(F.col("text").cast("binary")).alias("x")))
    chosen = labels.where(learn & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label")).dropDuplicates(["doc_id"])
    rows = saved(marked.join(chosen, "doc_id").select("x", "label"))
    found = dict(map(tuple, rows.groupBy("label").count().collect()))
    if len(found) < 2:
        return marked.select("doc_id", F.lit(0.0).alias("strength"), F.lit(0.5).alias("score"))
    n, k = sum(found.values()), len(features(b""))
    mean = _sums(rows, lambda x, _: x.sum(axis=0), k) / n
    scale = np.sqrt(_sums(rows, lambda x, _: ((x - mean) ** 2).sum(axis=0), k) / n) + 1e-9
    curved = lambda v: np.hstack([z := np.clip((v - mean) / scale, -6, 6), z * z])
    w = preference_weights(rows, curved, 2 * k, pairs_each * max(found.values()) / (found[0] * found[1]))

    @F.pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(curved(np.stack(x)) @ w if len(x) else np.zeros(0))

    # The strengths on both sides of the share of the bad.
    beside = [(found[0] - 0.5) / n, (found[0] + 0.5) / n]
    border = float(np.mean(rows.select(strength("x").alias("s")).agg(F.percentile_approx("s", beside, 100_000)).first()[0]))
    number, sums = _by_level(rows, curved, w)
    label, level = np.nonzero(number)
    times = number[label, level]
    slope = abs(logistic_fit(np.c_[sums[label, level] @ w / times - border, np.ones(len(times))], label, l2=1e-3, times=times)[0])
    lift = np.log(accept_at / (1 - accept_at))

    @F.pandas_udf("strength double, score double")
    def scored(x: pd.Series) -> pd.DataFrame:
        s = curved(np.stack(x)) @ w if len(x) else np.zeros(0)
        return pd.DataFrame({"strength": s, "score": 1 / (1 + np.exp(-np.clip(slope * (s - border) + lift, -30, 30)))})

    return marked.select("doc_id", scored("x").alias("s")).select("doc_id", "s.strength", "s.score")
