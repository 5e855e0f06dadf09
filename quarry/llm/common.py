"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def id_remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a split of the documents that never changes."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % modulus


def spanning_forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links (a, b): the smallest node that each node reaches."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        low = np.minimum(ra, rb)
        before = root.copy()
        np.minimum.at(root, ra, low)
        np.minimum.at(root, rb, low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        if np.array_equal(root, before):
            return root


def spans(lengths: np.ndarray) -> np.ndarray:
    """0..k-1 for each length k, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def whole_groups(batches: Iterator, key: list[str], rows: int) -> Iterator:
    """Regroup a stream of sorted pandas batches into frames of about ``rows`` rows that never split a key."""
    import pandas as pd

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        last = (frame[key] == frame[key].iloc[-1]).all(axis=1).to_numpy()
        cut = int((~last).sum())
        if cut:
            yield frame.iloc[:cut]
        held = [frame.iloc[cut:]]
        n = len(frame) - cut
    if n:
        yield pd.concat(held, ignore_index=True)


def labelled_sample(labels: DataFrame, value: str, wanted: Column, per_value: int) -> DataFrame:
    """(doc_id, label): for label 0 and label 1 at most ``per_value`` labelled rows each, the first in the order of a hash.

    ``wanted`` selects the rows that may be learned from. The result has at most ``2 * per_value`` rows.
    """
    rows = labels.where(wanted & F.col("doc_id").isNotNull()).select("doc_id", F.col(value).cast("int").alias("label"))
    parts = [rows.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value) for v in (0, 1)]
    return parts[0].union(parts[1]).dropDuplicates(["doc_id"])


def logistic_fit(x: np.ndarray, y: np.ndarray, l2: float = 1.0, steps: int = 30, times: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the caller adds a constant column if it wants one.

    A row counts as often as ``times`` says."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + l2 * np.eye(len(w)), x.T @ (times * (y - p)) - l2 * w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w
