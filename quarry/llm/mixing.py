"""Mixing documents to target domain weights when their domains are known only in part.

A classifier learns from a labelled table how texts of each domain look and gives every document a probability
for every domain. Each document then gets a rate, the number of times it is to be read. The rates are the
solution of a least-squares problem: the expected tokens of the domains, summed over all documents with their
rates and probabilities, meet the targets. Projected gradient steps solve it; a rate never falls below its bound.

All of it is DataFrame functions. The classifier is naive Bayes over a few binned features of the text; its
tables are small and enter the plan as constants.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved

BINS = 20
# Domains the classifier may tell apart; more are an error.
MOST_DOMAINS = 50
OTHER_MARKS = "!\"#$%&()*+/<=>?@[\\]^_`{|}~"


def text_bins(text: Column) -> tuple[Column, Column]:
    """The number of words of a text, and its features as bins 0..BINS-1. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    inner = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.split(inner, r"[\x20\x09-\x0D]+")
    n = F.when(inner == "", 0).otherwise(F.size(words)).cast("long")
    many = F.greatest(n, F.lit(1))
    marks = F.length(text) - F.length(F.translate(text, OTHER_MARKS, ""))
    scaled = [
        F.log1p(n) / 12,
        F.length(text) / many / 25,
        # Marks other than those of ordinary prose, per word.
        marks / many,
        # Distinct words against the number that long texts of natural prose have.
        F.log1p(F.size(F.array_distinct(words))) / F.log1p(many),
    ]
    return n, F.array(*(F.least(F.lit(BINS - 1), F.greatest(F.lit(0), F.floor(x * BINS))).cast("int") for x in scaled))


@dataclass
class DomainModel:
    """Naive Bayes tables: log prior per domain, log chance per feature, bin and domain."""

    domains: list[str]
    prior: np.ndarray
    tables: np.ndarray

    def posterior(self, bins: Column) -> Column:
        """The probability of each domain."""
        logits = F.array(*(
            sum((F.get(F.lit(self.tables[f, :, d].tolist()), bins[f]) for f in range(len(self.tables))), F.lit(float(self.prior[d])))
            for d in range(len(self.domains))))
        odds = lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x)))
        total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, v: a + v)
        return F.transform(F.array(logits), lambda x: F.transform(odds(x), lambda v: v / total(odds(x))))[0]


def fit_domains(marked: DataFrame, labelled: DataFrame) -> DomainModel:
    """Learn from ``labelled`` (doc_id, domain) how the bins of ``marked`` (doc_id, bins) differ by domain."""
    rows = marked.join(labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain"), "doc_id")
    counts = (rows.select(F.col("domain").cast("string").alias("domain"), F.posexplode("bins").alias("feature", "bin"))
              .groupBy("domain", "feature", "bin").count().limit(MOST_DOMAINS * BINS * 10).collect())
    domains = sorted({r["domain"] for r in counts})
    if len(domains) > MOST_DOMAINS:
        raise ValueError(f"more than {MOST_DOMAINS} domains")
    features = 1 + max((r["feature"] for r in counts), default=0)
    seen = np.full((features, BINS, len(domains)), 0.5)
    for r in counts:
        seen[r["feature"], r["bin"], domains.index(r["domain"])] += r["count"]
    size = seen[0].sum(axis=0) if domains else np.zeros(0)
    return DomainModel(domains, np.log(size / size.sum()), np.log(seen / seen.sum(axis=1, keepdims=True)))


def rate_after(steps: list[list[float]], posterior: Column, least: float) -> Column:
    """A document's rate after the given gradient steps, each projected onto the allowed rates."""
    if not steps:
        return F.lit(max(1.0, least))
    moved = lambda r, q: F.greatest(F.lit(least), r - F.aggregate(
        F.zip_with(posterior, q, lambda p, x: p * x), F.lit(0.0), lambda a, v: a + v))
    return F.aggregate(F.lit(steps), F.lit(max(1.0, least)), moved)


def fit_rates(alike: DataFrame, weights: list[float], least: float, rounds: int = 40, within: float = 1e-3) -> list[list[float]]:
    """Gradient steps that bring the domains' expected tokens to their targets.

    ``alike`` has rows of ``posterior`` and ``tokens``. The targets are the ``weights``
    of the present total, or of as much more as it takes to reach them while every rate stays at or above
    ``least``.
    """
    d = len(weights)
    outer = [F.sum(F.col("tokens") * F.col("posterior")[i] * F.col("posterior")[j]) for i in range(d) for j in range(d)]
    first = alike.agg(F.sum("tokens"), *(F.sum(F.col("tokens") * F.col("posterior")[i]) for i in range(d)), *outer).first()
    if not first[0]:
        return []
    start, gram = np.array(first[1 : d + 1], float), np.array(first[d + 1 :], float).reshape(d, d)
    share = np.array(weights, float) / sum(weights)
    budget = max([float(first[0]), *(least * start[share > 0] / share[share > 0])])
    target, scale = share * budget, 1 / np.linalg.eigvalsh(gram).max()
    steps, now, ahead = [], start * max(1.0, least), np.zeros(d)
    for _ in range(rounds):
        gap = now - target
        if np.abs(gap).max() <= within * budget:
            break
        # The gradient, scaled by how the domains overlap; a plain step where that cannot be inverted.
        ahead = np.linalg.lstsq(gram, gap, rcond=1e-6)[0] if np.linalg.cond(gram) < 1e6 else scale * gap
        steps.append([float(x) for x in ahead])
        rate = rate_after(steps, F.col("posterior"), least)
        now = np.array(alike.select("tokens", "posterior", rate.alias("r")).agg(
            *(F.sum(F.col("tokens") * F.col("posterior")[i] * F.col("r")) for i in range(d))).first(), float)
    return steps


def _copies(doc_id: Column, rate: Column) -> Column:
    """The rate as a whole number, up or down by a hash of the id, so that the sum over many documents is kept."""
    return F.floor(rate + F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)).cast("int")


def rates_by_look(marked: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float) -> tuple[DataFrame, list[str]]:
    """(bins, posterior, rate) for every combination of bins in ``marked`` (doc_id, n_tokens, bins); the domains' names.

    There are at most BINS ** 4 combinations, however many documents, so the result may be broadcast.
    """
    model = fit_domains(marked, labelled)
    unknown = set(weights) - set(model.domains)
    if model.domains and unknown:
        raise ValueError(f"no labelled document of the domains {sorted(unknown)}")
    posterior = model.posterior(F.col("bins")) if model.domains else F.array().cast("array<double>")
    alike = saved(marked.groupBy("bins").agg(F.sum("n_tokens").alias("tokens")).withColumn("posterior", posterior))
    steps = fit_rates(alike, [weights.get(d, 0.0) for d in model.domains], least) if model.domains else []
    return alike.select("bins", "posterior", rate_after(steps, F.col("posterior"), least).alias("rate")), model.domains


def _marked(docs: DataFrame) -> DataFrame:
    n, bins = text_bins(F.col("text"))
    return saved(docs.select("doc_id", n.alias("n_tokens"), bins.alias("bins")))


def document_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0) -> DataFrame:
    """(doc_id, n_tokens, domains, rate, copies) for every row of ``docs`` (doc_id, text; other columns are ignored).

    ``labelled`` has doc_id and domain, ``weights`` the wanted share of each domain's tokens. ``domains`` maps each
    domain to its probability, ``copies`` is the rate as a whole number. Null and empty texts have no tokens and
    take the rate of their looks. Repeated rows give repeated results, an empty table gives an empty result. With
    no labelled document every rate is 1.
    """
    marked = _marked(docs)
    rates, domains = rates_by_look(marked, labelled, weights, least)
    names = F.lit(domains) if domains else F.array().cast("array<string>")
    return marked.join(F.broadcast(rates), "bins").select(
        "doc_id", "n_tokens", F.map_from_arrays(names, F.col("posterior")).alias("domains"), "rate",
        _copies(F.col("doc_id"), F.col("rate")).alias("copies"))


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as many times as its rate asks for."""
    rates, _ = rates_by_look(_marked(docs), labelled, weights, least)
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_bins(F.col("text"))[1].alias("bins"))
    times = rows.join(F.broadcast(rates), "bins").withColumn("times", _copies(F.col("row.doc_id"), F.col("rate")))
    return times.select("row", F.explode(F.expr("array_repeat(0, times)"))).select("row.*")
