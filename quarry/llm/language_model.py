"""Text scores from a Brown class-based bigram model.

Every token belongs to a class. A text's probability is the product of the chances of each token's class after
the class before it, and of the token within its class. Exchange clustering finds the classes from the most
frequent words: they move one by one to the class that raises the likelihood of the training text most, until none
moves. Every other word that occurs often enough then goes to the class that its neighbours speak for, however many
such words there are. Rare and unseen words share the class of their last two bytes, so every word has one.

Word counts cover the whole corpus. Texts are cut into words twice, once to count them and once to store them as
numbers; all later steps read the numbers. The counts of rare words reach the texts by a join, for which each token of
a text is cut down to its class.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.session import fresh_path

# The end of a text as a token; no word holds a line feed.
END = b"\n"


def words_of(text: bytes | None) -> list[bytes]:
    """A-Z in lower case, cut at ASCII white space."""
    return (text or b"").lower().split()


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, c) over all rows of ``texts`` (binary column ``text``), one end token per row included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()

        def frame() -> pd.DataFrame:
            return pd.DataFrame({"token": list(found), "c": list(found.values())})

        for batch in batches:
            for text in batch["text"]:
                found.update(words_of(text))
                found[END] += 1
                if len(found) > 400_000:
                    yield frame()
                    found.clear()
        yield frame()

    return texts.mapInPandas(count, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c"))


def _size_limit(sizes: list, most: int, often: int = 1) -> int:
    """The smallest size that ``most`` words at most reach, and no smaller than that of a word seen ``often`` times."""
    kept = [r["size"] for r, n in zip(sizes, np.cumsum([r["count"] for r in sizes])) if n <= most]
    return max(min(kept, default=1 << 20), int(8 * np.log2(often)))


class Numbers(dict):
    """token -> number: its place among the words sent to the tasks, else -1 less the place of its ending."""

    def __init__(self, words: list[bytes], endings: list[bytes]):
        super().__init__({w: i for i, w in enumerate(words)})
        self.endings = {e: i for i, e in enumerate(endings)}

    def ending(self, token: bytes) -> int:
        """The last place stands for all endings that no rare word has."""
        return self.endings.get(token[-2:], len(self.endings))

    def __missing__(self, token: bytes) -> int:
        return -1 - self.ending(token)


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of each item, from the matrix of how often item j follows item i."""
    n = len(pairs)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    own = np.empty(n, np.int64)
    own[order] = np.arange(n) % classes
    member = np.eye(classes)[own]
    to, back = pairs @ member, pairs.T @ member
    table = member.T @ to
    f = lambda x: x * np.log(np.maximum(x, 1e-12))
    for _ in range(rounds):
        moved = 0
        for i in order:
            here, a, b, self_pair = own[i], to[i], back[i], pairs[i, i]
            if not a.sum() + b.sum():
                continue
            table[here] -= a
            table[:, here] -= b
            table[here, here] += self_pair
            a, b = a.copy(), b.copy()
            a[here] -= self_pair
            b[here] -= self_pair
            # Sums of whole rows and columns hold the item's neighbours wherever the item itself goes.
            rows, columns = table.sum(axis=1) + b, table.sum(axis=0) + a
            # Gain of putting the item into each class: changed cells, less the changed row and column sums.
            gain = (f(table + a) - f(table)).sum(axis=1) + (f(table + b[:, None]) - f(table)).sum(axis=0)
            cross = np.diag(table)
            gain += f(cross + a + b + self_pair) + f(cross) - f(cross + a) - f(cross + b)
            gain -= f(rows + a.sum() + self_pair) - f(rows) + f(columns + b.sum() + self_pair) - f(columns)
            best = int(gain.argmax())
            if gain[best] <= gain[here] + 1e-7:
                best = int(here)
            a[best] += self_pair
            b[best] += self_pair
            table[best] += a
            table[:, best] += b
            table[best, best] -= self_pair
            if best != here:
                moved += 1
                own[i] = best
                to[:, here] -= pairs[:, i]
                to[:, best] += pairs[:, i]
                back[:, here] -= pairs[i]
                back[:, best] += pairs[i]
        if not moved:
            break
    return own


def _neighbours(batches: Iterator[pd.DataFrame], rows: int = 500, kind: type = np.int32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All items of some texts and the item before each. Every text ends with the same item, which also stands before the first."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            items = _unmarked(np.frombuffer(b"".join(batch["items"].iloc[at : at + rows]), kind))
            yield np.roll(items, 1), items


def _unmarked(items: np.ndarray) -> np.ndarray:
    """Items of rare words, whose counts the tasks do not hold, are marked by the complement."""
    return np.maximum(items, ~items)


def _group_pairs(coded: DataFrame, group: np.ndarray, groups: int, kind: type = np.int32) -> np.ndarray:
    """How often an item of each group follows one of each other group. At most ``groups`` squared sums reach the driver."""
    shared = coded.sparkSession.sparkContext.broadcast(group)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, total = shared.value, np.zeros(groups**2, np.int64)
        for before, items in _neighbours(batches, kind=kind):
            np.add.at(total, group[before] * groups + group[items], 1)
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair, "n": total[pair]})

    rows = coded.select("items").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(rows["pair"], rows["n"], groups**2).reshape(groups, groups)


def _neighbour_fit(between: np.ndarray) -> np.ndarray:
    """How well classes go together, from how often each follows each other one.

    There is a row for each class before an item, then one for each class after it, and a column for each class it may take.
    """
    smooth = between + 0.5
    fit = np.log(smooth * smooth.sum() / smooth.sum(axis=1, keepdims=True) / smooth.sum(axis=0))
    return np.vstack([fit, fit.T])


def _placed_by_neighbours(coded: DataFrame, group: np.ndarray, fit: np.ndarray, fixed: int, parts: int = 2000) -> np.ndarray:
    """``group`` with every item from number ``fixed`` on in the class that fits the classes beside it best.

    The tasks count the classes before and after every item; the counts of an item then meet in one task, which decides.
    They travel packed, every ``parts``-th item in one row: as rows of their own they would take several times the room.
    """
    classes, size = fit.shape[1], len(group)
    shared = coded.sparkSession.sparkContext.broadcast(group)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, total = shared.value, np.zeros((size, 2 * classes), np.int32)
        for before, items in _neighbours(batches):
            np.add.at(total.reshape(-1), items * np.int64(2 * classes) + group[before], 1)
            np.add.at(total.reshape(-1), before * np.int64(2 * classes) + classes + group[items], 1)
        total[:fixed] = 0
        rows = []
        for part in range(min(parts, size)):
            n = total[part::parts].ravel()
            cell = np.flatnonzero(n)
            rows.append((part, zlib.compress(np.r_[np.diff(cell, prepend=0), n[cell]].astype(np.int32).tobytes(), 1)))
        yield pd.DataFrame(rows, columns=["part", "counts"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, 2 * classes), np.int64)
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                gaps, n = np.frombuffer(zlib.decompress(counts), np.int32).reshape(2, -1)
                cell = np.cumsum(gaps)
                total[part + parts * (cell // (2 * classes)), cell % (2 * classes)] += n
        item = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"item": item, "best": (total[item] @ fit).argmax(axis=1)})

    counted = coded.select("items").mapInPandas(count, "part int, counts binary")
    found = counted.repartition("part").mapInPandas(place, "item int, best int").toPandas()
    placed = group.copy()
    placed[found["item"]] = found["best"]
    return placed


def _words_by_neighbours(coded: DataFrame, words: DataFrame, group: np.ndarray, fit: np.ndarray) -> DataFrame:
    """(token, c, class) of every row of ``words`` (token, c), by the same rule as for items.

    The words stay in Spark, so their number is not bounded by what a task or the driver holds.
    """
    classes = fit.shape[1]
    shared = coded.sparkSession.sparkContext.broadcast(group)

    def beside(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
        group = shared.value
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start : start + rows]
                items = np.frombuffer(b"".join(part["items"]), np.int32)
                near = group[_unmarked(items)]
                near = np.roll(near, 1) * classes + np.roll(near, -1)
                yield pd.DataFrame({"token": np.fromiter(chain.from_iterable(part["rare"]), object), "near": near[items < 0]})

    @F.pandas_udf("int")
    def best(cells: pd.Series, times: pd.Series) -> pd.Series:
        total = np.zeros((len(cells), 2 * classes), np.int64)
        for row, cell, n in zip(total, cells, times):
            row[cell] = n
        return pd.Series((total @ fit).argmax(axis=1))

    seen = coded.where(F.size("rare") > 0).select("items", "rare").mapInPandas(beside, "token binary, near int")
    sides = F.array(F.floor(F.col("near") / classes).cast("int"), F.col("near") % classes + classes)
    cells = seen.join(words, "token").select("token", "c", F.explode(sides).alias("cell")).groupBy("token", "c", "cell").count()
    listed = cells.groupBy("token", "c").agg(F.collect_list(F.struct("cell", "count")).alias("near"))
    return listed.select("token", "c", best("near.cell", "near.count").alias("class"))


def _class_steps(model: Broadcast, classes: int, kind: type):
    """Two functions that turn the items of texts into classes, before and after the classes of rare words have joined them.

    ``model`` holds the class of each item and what it adds to a score. The first function returns the
    classes, still marked where a word is rare, the items of these words, and what the others add. The second one takes
    the first two and ``found``: the place of a word among the text's rare words, times ``classes``, plus its own class.
    Rare words without one keep the class of their item.
    """

    @F.pandas_udf("items binary, endings binary, added double")
    def classed(items: pd.Series) -> pd.DataFrame:
        (group, in_item), out = model.value, []
        for item in items:
            item = np.frombuffer(item, np.int32)
            own, rare = group[_unmarked(item)], item < 0
            out.append((np.where(rare, ~own, own).astype(kind).tobytes(), (~item[rare]).tobytes(), float(in_item[item[~rare]].sum())))
        return pd.DataFrame(out, columns=["items", "endings", "added"])

    @F.pandas_udf("items binary, added double")
    def settled(items: pd.Series, endings: pd.Series, found: pd.Series) -> pd.DataFrame:
        (_, in_item), out = model.value, []
        for item, ending, pairs in zip(items, endings, found):
            item, ending = np.frombuffer(item, kind), np.frombuffer(ending, np.int32)
            own = _unmarked(item)
            if pairs is not None and len(pairs):
                new = np.full(len(ending), -1)
                new[pairs // classes] = pairs % classes
                own[np.flatnonzero(item < 0)[new >= 0]] = new[new >= 0]
                ending = ending[new < 0]
            out.append((own.tobytes(), float(in_item[ending].sum())))
        return pd.DataFrame(out, columns=["items", "added"])

    return classed, settled


def class_model_scores(docs: DataFrame, learn: Column, classes: int = 40, frequent: int = 500, endings: int = 500,
                       placed: int = 100_000, often: int = 5, sent_words: int = 200_000) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text; other columns are ignored), learned from the rows ``learn`` selects.

    Returns doc_id, n_tokens and n_known (tokens of the text, and those that the training texts hold), train_tokens,
    base_score (log10 probability by smoothed word frequency alone), score (log10 probability by the class model) and
    perplexity. The end of a text counts as a token. A null text counts as empty, repeated rows give repeated
    results, and an empty table gives an empty result. With nothing to learn from, every token is unknown.

    Exchange clustering moves the ``frequent`` most frequent words and the ``endings`` most frequent endings of rare
    words. Every word seen ``often`` times or more then gets a class of its own; the others share that of their ending.
    ``placed`` bounds the words whose neighbours the tasks count in memory and ``sent_words`` those whose counts they
    hold; the rest go through joins, with the same results.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = saved(token_counts(source.where("learn").select("text")))
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    # The size of a count, in steps of an eighth of a doubling. The driver gets the number of words of each size, and
    # then nothing but the words taken.
    size = F.floor(8 * F.log2("c"))
    sizes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    own_size, often_size = _size_limit(sizes, placed, often), int(8 * np.log2(often))
    sent = (size >= own_size) | (size < often_size) & (size >= _size_limit(sizes, sent_words))
    top = counts.where(sent | (F.col("token") == F.lit(END))).select("token", "c", (size >= own_size).alias("own")).toPandas()
    # Words that get a class of their own too, but are too many for the tasks to hold.
    more_words = any(often_size <= r["size"] < own_size for r in sizes)
    top["token"] = top["token"].map(bytes)
    if END not in set(top["token"]):
        top.loc[len(top)] = [END, 0, True]
    # The end comes first, as item 0, then the words with a class of their own, the most frequent ones first.
    top["own"] = top["own"].astype(bool) | (top["token"] == END)
    top = top.assign(end=top["token"] == END).sort_values(["end", "own", "c", "token"], ascending=[False, False, False, True], ignore_index=True)
    own = int(top["own"].sum())
    # Rare words by ending: their occurrences and their number.
    tails = (counts.where((size < often_size) & (F.col("token") != F.lit(END)))
             .groupBy(F.expr("substring(token, greatest(length(token) - 1, 1), 2)").alias("tail"))
             .agg(F.sum("c").alias("c"), F.count("*").alias("v")).orderBy(F.desc("c"), "tail").toPandas())
    tails["tail"] = tails["tail"].map(bytes)
    numbers = Numbers(top["token"].tolist(), tails["tail"].tolist())
    n_endings = len(numbers.endings) + 1
    ending_of = np.array([numbers.ending(t) for t in top["token"]], np.int32)
    item_of = np.where(top["own"], np.arange(len(top)), own + ending_of).astype(np.int32)
    # Occurrences of each item. Within an ending, one more place is kept for all words never seen.
    in_ending = np.r_[tails["c"].to_numpy(float), 0]
    seen = np.r_[top["c"].to_numpy(float)[:own], in_ending]
    room = np.log10(in_ending + np.r_[tails["v"].to_numpy(float), 0] + 1)
    shared = docs.sparkSession.sparkContext.broadcast((numbers, item_of, np.log10(top["c"].to_numpy(float) + 1)))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, item_of, logs = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.iloc[at : at + 500], []
                for text in part["text"]:
                    tokens = [*words_of(text), END]
                    number = np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
                    rare = number < 0
                    sent = np.maximum(number, 0)
                    items = np.where(rare, own - 1 - number, item_of[sent])
                    log = np.where(rare, 0.0, logs[sent])
                    rows.append((len(tokens), int((~rare & (log > 0)).sum()), float(log.sum()), float(log[items >= own].sum()),
                                 np.where(rare, ~items, items).astype(np.int32).tobytes(), [tokens[i] for i in np.flatnonzero(rare)]))
                out = pd.DataFrame(rows, columns=["n_tokens", "known", "base", "within", "items", "rare"])
                out.insert(0, "doc_id", part["doc_id"].astype("Int64").array)
                yield out.assign(learn=part["learn"].array)

    # Kept as compressed files: a checkpoint would take several times the room for these lists.
    spark = docs.sparkSession
    path = fresh_path(spark, "coded-texts")
    coded = (source.mapInPandas(code, "doc_id long, n_tokens long, known long, base double, within double, items binary, "
                                           "rare array<binary>, learn boolean"))
    coded.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/words", compression="zstd")
    coded = spark.read.parquet(f"{path}/words")
    training = coded.where("learn")
    # For the exchange, all but the most frequent words are told by their endings.
    moved, last = min(own, frequent + 1), min(n_endings - 1, endings)
    coarse = np.r_[np.arange(moved), moved + np.minimum(np.r_[ending_of[moved:own], np.arange(n_endings)], last)].astype(np.int64)
    pairs = _group_pairs(training, coarse, moved + last + 1)
    first = exchange_classes(pairs, classes)
    member = np.eye(classes)[first]
    fit = _neighbour_fit(member.T @ pairs @ member)
    group = _placed_by_neighbours(training, first[coarse], fit, moved)
    in_class = np.bincount(group, seen + 1, classes)
    in_item = np.log10(seen + 1) - np.r_[np.zeros(own), room]
    known = counts.withColumn("class", F.lit(None).cast("int"))
    if more_words:
        more = counts.where((size >= often_size) & (size < own_size) & (F.col("token") != F.lit(END)))
        words = saved(_words_by_neighbours(training, more, first[coarse], fit))
        known = counts.join(words.select("token", "class"), "token", "left")
        for r in words.groupBy("class").agg(F.sum(F.col("c") + 1).alias("n")).collect():
            in_class[r["class"]] += r["n"]

    # The counts of a text's rarer words join it, and their classes with them. What a word's own count adds to a score is
    # part of ``more``.
    rare = coded.select("row", F.posexplode("rare").alias("k", "token"))
    joined = rare.join(known, "token").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("c") + 1)).alias("more"),
        F.collect_list(F.col("k") * F.lit(classes).cast("long") + F.col("class")).alias("found"))
    kind = np.min_scalar_type(-classes)
    classed, settled = _class_steps(spark.sparkContext.broadcast((group, in_item)), classes, kind)
    texts = coded.select("row", "doc_id", "learn", "n_tokens", "known", "base", "within", classed("items").alias("own"))
    more = F.coalesce("more", F.lit(0.0))
    texts.join(joined, "row", "left").withColumn("all", settled("own.items", "own.endings", "found")).select(
        "doc_id", "learn", "n_tokens", "all.items", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + more).alias("base"), (F.col("within") + more + F.col("own.added") + F.col("all.added")).alias("within"),
    ).write.parquet(f"{path}/classes", compression="zstd")
    coded = spark.read.parquet(f"{path}/classes")
    between = _group_pairs(coded.where("learn"), np.arange(classes), classes, kind)
    # Class after class, smoothed with the share of the class itself.
    share = np.maximum(in_class, 1) / np.maximum(in_class, 1).sum()
    step = np.log10((between + 5 * share) / (between.sum(axis=1, keepdims=True) + 5)) - np.log10(np.maximum(in_class, 1))

    @F.pandas_udf("double")
    def by_class(items: pd.Series) -> pd.Series:
        return pd.Series([float(step[pair].sum()) for pair in _neighbours([pd.DataFrame({"items": items})], 1, kind)], dtype=float)

    score = F.col("within") + F.col("by_class")
    return coded.withColumn("by_class", by_class("items")).select(
        "doc_id", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))
