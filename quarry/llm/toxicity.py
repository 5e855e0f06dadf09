"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Every word of a text is tagged as toxic or not. A tag depends on the word (itself and its
beginnings) and on the tag before it. Labels exist for documents only, so the tokens to learn from are labelled
first: in toxic documents, the words with a feature that is far more common there than elsewhere. The forward-backward
algorithm gives each word's probability; their sum and their maximum make the document's score.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import labelled_sample, logistic_fit

WORD = re.compile(r"[^\W\d_]+")
# Words per training window.
WINDOW = 32
# Log-likelihood ratio from which a word counts as typical of toxic documents.
TYPICAL = 14.0
KNOWN_WORDS = 300_000


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case."""
    return WORD.findall(_lower(text or ""))


def _lower(text: str) -> str:
    """Lower case with every character in its place; the dotted capital I alone would become two."""
    return text.replace("\u0130", "i").lower()


def parts(word: str) -> list[str]:
    """The features of a word."""
    return [*("^" + word[:k] for k in (4, 5, 6, 7) if len(word) > k), "=" + word]


class WordWeights(dict):
    """word -> weight of the toxic tag, worked out when a word is first met."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = self.bias + sum(self.weights.get(p, 0.0) for p in parts(word))
        return value


def marginals(u: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """P(toxic) of every word of all texts, laid one after the other. ``u``: weights of the words, ``first``: starts of
    texts, ``steps``: log weights of start, 0->1, 1->0 and 1->1.

    The long chain is cut into lanes that run side by side. A lane needs the state at the end of the one
    before; the lanes run again until those states no longer change.
    """
    n = len(u)
    if not n:
        return np.zeros(0)
    start, up, down, stay = np.exp(steps)
    depth = max(16, int(np.sqrt(n) / 4))
    lanes = -(-n // depth)
    grid = lambda x, fill: np.r_[x, np.full(lanes * depth - n, fill)].reshape(lanes, depth).T.copy()
    e, begins = grid(np.exp(np.clip(u, -30, 30)), 1.0), grid(first, True)
    ends = grid(np.r_[first[1:], True], True)
    ahead = np.roll(e.T.reshape(-1), -1).reshape(lanes, depth).T

    def run(order: range, weight: np.ndarray, reset: np.ndarray, fresh: float, backward: bool) -> np.ndarray:
        out, state = np.empty_like(e), np.full(lanes, fresh)
        while True:
            x = state
            for t in order:
                if backward:
                    y = weight[t] * x
                    x = np.where(reset[t], 1.0, (down + stay * y) / (1 + up * y))
                else:
                    x = weight[t] * np.where(reset[t], start, (up + stay * x) / (1 + down * x))
                out[t] = x
            new = np.r_[x[1:], fresh] if backward else np.r_[fresh, x[:-1]]
            if np.allclose(new, state, rtol=1e-9, atol=1e-12):
                return out
            state = new

    odds = run(range(depth), e, begins, 1.0, False) * run(range(depth - 1, -1, -1), ahead, ends, 1.0, True)
    return (odds / (1 + odds)).T.reshape(-1)[:n]


def _typical_parts(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features whose share of toxic documents is higher than chance explains, the clearest first.

    A toxic document stops counting once two of its words are explained. Otherwise every rare word of a toxic
    text that was copied many times would pass for toxic.
    """
    names: dict[str, int] = {}
    bad = [sorted(set(words)) for words, t in zip(texts, toxic) if t]
    # In a fixed order, beginnings before whole words: of features that are equally clear the first is taken.
    of_word = {w: [names.setdefault(p, len(names)) for p in parts(w)] for w in sorted({w for words in bad for w in words})}
    sizes = [len(of_word[w]) for words in bad for w in words]
    part = np.fromiter((p for words in bad for w in words for p in of_word[w]), np.int64, sum(sizes))
    word = np.repeat(np.arange(len(sizes)), sizes)
    doc_of_word = np.repeat(np.arange(len(bad)), [len(words) for words in bad])
    # One row per document and feature.
    docs, features = np.divmod(np.unique(doc_of_word[word] * len(names) + part), max(1, len(names)))
    inside = np.bincount(features, minlength=len(names)).astype(float)
    outside = np.zeros(len(names))
    for words, t in zip(texts, toxic):
        if not t:
            outside[list({names[p] for w in set(words) for p in parts(w) if p in names})] += 1
    share, chosen = toxic.mean(), []
    explained, active = np.zeros(len(sizes), bool), np.ones(len(bad), bool)
    while len(names):
        with np.errstate(divide="ignore", invalid="ignore"):
            p = inside / (inside + outside)
            gain = 2 * (inside * np.log(p / share) + np.where(outside > 0, outside * np.log((1 - p) / (1 - share)), 0.0))
        gain[~(p > (1 + share) / 2)] = 0
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] < TYPICAL:
            break
        chosen.append(best)
        explained[word[part == best]] = True
        done = active & (np.bincount(doc_of_word[explained], minlength=len(bad)) >= 2)
        inside -= np.bincount(features[done[docs]], minlength=len(names))
        active &= ~done
    order = list(names)
    return {order[i] for i in chosen}


class ToxicTagger:
    """The field's weights and the regression from marginals to a document score."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        split = [words_of(t) for t in texts]
        names = {p: i for i, p in enumerate(sorted(_typical_parts(split, toxic)))}
        self.weights, self.bias, self.steps = {}, -8.0, np.array([0.0, 0.0, 0.0, 0.0])
        if names:
            self._fit(split, toxic, names)
        self.words = WordWeights(self.weights, self.bias)
        self.final = np.zeros(3)
        self.final = logistic_fit(self._summary(split)[0], toxic.astype(float), l2=0.05)

    def _fit(self, split: list[list[str]], toxic: np.ndarray, names: dict[str, int]) -> None:
        """Maximum likelihood by adaptive gradient steps over the windows that hold a known feature, and as many others."""
        known: dict[str, list[int]] = {}
        rows, tags, plain = [], [], 0
        for words, t in zip(split, toxic):
            for at in range(0, len(words), WINDOW):
                part = words[at : at + WINDOW]
                ids = [known.get(w) if w in known else known.setdefault(w, [names[p] for p in parts(w) if p in names])
                       for w in part]
                if not any(ids):
                    plain += 1
                    if 2 * plain > len(rows) + 8:
                        continue
                rows.append(ids)
                tags.append([bool(t) and bool(i) for i in ids])
        n, k = len(rows), len(names)
        y, on = np.zeros((n, WINDOW)), np.zeros((n, WINDOW), bool)
        at, feature = [], []
        for i, (ids, own) in enumerate(zip(rows, tags)):
            y[i, : len(own)], on[i, : len(own)] = own, True
            for j, f in enumerate(ids):
                at += [i * WINDOW + j] * len(f)
                feature += f
        at, feature = np.array(at, np.int64), np.array(feature, np.int64)
        theta, moved = np.r_[np.zeros(k), -4.0, np.zeros(4)], np.full(k + 5, 1e-8)
        first = np.zeros((n, WINDOW), bool)
        first[:, 0] = True
        flat, counted = first[on], y[on]
        index = np.cumsum(on.reshape(-1)) - 1
        follows = np.flatnonzero(~flat)
        for _ in range(120):
            u = np.full(n * WINDOW, theta[k]) + np.bincount(at, theta[feature], n * WINDOW)
            u, steps = u[on.reshape(-1)], theta[k + 1 :]
            p = marginals(u, flat, steps)
            # P(both toxic) of neighbours, from the two marginals and the conditional step between them.
            a, b = p[follows - 1], p[follows]
            ratio = np.exp(steps[3] - steps[1] - steps[2])
            both = _both(a, b, ratio)
            gap = counted - p
            c, d = counted[follows - 1], counted[follows]
            grad = np.r_[np.bincount(feature, gap[index[at]], k), gap.sum(), gap[flat].sum(),
                         ((1 - c) * d).sum() - (b - both).sum(), (c * (1 - d)).sum() - (a - both).sum(),
                         (c * d).sum() - both.sum()] - 0.1 * np.r_[theta[:k], 0.0, theta[k + 1 :]]
            moved += grad * grad
            theta += 0.5 * grad / np.sqrt(moved)
        self.weights = {name: float(theta[i]) for name, i in names.items()}
        self.bias, self.steps = float(theta[k]), theta[k + 1 :]

    def _summary(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Per text a constant, the log of its expected number of toxic words and the highest marginal; all marginals."""
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        u = np.fromiter((self.words[w] for words in split for w in words), float, int(sizes.sum()))
        first = np.zeros(len(u) + 1, bool)
        starts = np.cumsum(sizes) - sizes
        first[starts] = True
        p = marginals(u, first[:-1], self.steps)
        # Below one in a hundred a word is taken as clean, so that a text's length alone adds nothing.
        strong = np.r_[np.where(p >= 0.01, p, 0.0), 0.0]
        expected, highest = np.add.reduceat(strong, starts), np.maximum.reduceat(strong, starts)
        expected[sizes == 0] = highest[sizes == 0] = 0.0
        return np.c_[np.ones(len(split)), np.log1p(expected), highest], p

    def score(self, texts: list[str | None], cut: float = 0.5) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Each text's score, and the (start, end) of its words with a marginal of ``cut`` or more."""
        split = [words_of(t) for t in texts]
        x, p = self._summary(split)
        ends = np.cumsum([len(words) for words in split]) if split else np.zeros(0, int)
        places = [[] for _ in split]
        hits = np.flatnonzero(p >= cut)
        owner = np.searchsorted(ends, hits, side="right")
        for i in np.unique(owner):
            own = set((hits[owner == i] - (ends[i] - len(split[i]))).tolist())
            places[i] = [m.span() for j, m in enumerate(WORD.finditer(_lower(texts[i]))) if j in own]
        return 1 / (1 + np.exp(-np.clip(x @ self.final, -30, 30))), places


def _both(a: np.ndarray, b: np.ndarray, ratio: float) -> np.ndarray:
    """P(x=1, y=1) of two binary variables with marginals ``a`` and ``b`` and odds ratio ``ratio``."""
    if abs(ratio - 1) < 1e-9:
        return a * b
    s = 1 + (a + b) * (ratio - 1)
    return (s - np.sqrt(np.maximum(0, s * s - 4 * ratio * (ratio - 1) * a * b))) / (2 * (ratio - 1))


def fit_tagger(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 2_000) -> ToxicTagger | None:
    """A tagger from at most ``per_label`` labelled documents of each label; None without documents of both labels."""
    chosen = F.broadcast(labelled_sample(labels, "toxic", learn, per_label))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").toPandas().sort_values(["doc_id", "text"])
    toxic = rows["label"].to_numpy() == 1
    return ToxicTagger(rows["text"].fillna("").tolist(), toxic) if 0 < toxic.sum() < len(toxic) else None


def toxicity_of(text: Column, tagger: ToxicTagger | None) -> Column:
    """A struct (score, spans) of a text column: the toxic words as (start, end) in code points. 0 without a tagger."""
    kind = "score double, spans array<struct<start:int,end:int>>"
    if tagger is None:
        return F.from_json(F.lit('{"score": 0.0, "spans": []}'), kind)

    @F.pandas_udf(kind)
    def of(texts: pd.Series) -> pd.DataFrame:
        scores, places = [], []
        for at in range(0, len(texts), 512):
            s, p = tagger.score(texts.iloc[at : at + 512].tolist())
            scores.append(s)
            places += [[{"start": a, "end": b} for a, b in one] for one in p]
        return pd.DataFrame({"score": np.concatenate(scores) if scores else np.zeros(0), "spans": places})

    return of(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 2_000) -> DataFrame:
    """(doc_id, score, spans) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``learn`` selects the rows of ``labels`` (doc_id, toxic) to learn from. Null and empty texts are scored as
    texts without toxic words, repeated rows give repeated results, and an empty table gives an empty result.
    Without labelled documents of both kinds every score is 0.
    """
    tagger = fit_tagger(docs, labels, learn, per_label)
    return docs.select("doc_id", toxicity_of(F.col("text"), tagger).alias("t")).select("doc_id", "t.score", "t.spans")


def without_toxic(docs: DataFrame, labels: DataFrame, learn: Column, reject_at: float = 0.7,
                  per_label: int = 2_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``reject_at``."""
    return docs.where(toxicity_of(F.col("text"), fit_tagger(docs, labels, learn, per_label))["score"] < reject_at)
