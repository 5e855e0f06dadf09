"""Training-data operators on small tables: brute force, exact round trips, held-out accuracy, and odd rows."""

import datetime
import itertools
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import decontamination, language_model, mixing, quality, secrets, simhash, tokens, toxicity, url_lists, vectors
from quarry.llm.common import logistic_fit, spanning_forest
from quarry.llm.components import connected_components
from quarry.llm.jobs import QUALITY_MIX, tokenizer_file
from quarry.llm.pieces import encode_texts
from quarry.session import shared_dir

DOCS = "doc_id long, text string, row string, bins int, score double, key string"


def every():
    """All rows may be learned from."""
    return F.lit(True)


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with nulls, empty and long texts, repeated rows, and columns named like the operators' own."""
    rows = [(1, "a quick brown fox"), (1, "a quick brown fox"), (2, "A quick brown FOX"), (3, None), (4, ""), (5, " \n\t"),
            (None, "no id here"), (None, None), (6, "word " * 30_000), (7, "é ü 漢字 😀 end"), (8, "x")]
    return spark.createDataFrame([(*r, "r", 1, 0.5, "k") for r in rows], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1), (6, 0, 0), (8, 1, 1)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "a quick brown fox"), (2, None), (3, ""), (None, "zz yy xx ww vv uu")], "item_id long, text string")


OPERATORS = {
    "simhash": lambda d, l, b: simhash.near_duplicate_groups(d),
    "language_model": lambda d, l, b: language_model.class_model_scores(d, every(), classes=3),
    "secrets": lambda d, l, b: secrets.credential_spans(d),
    "toxicity": lambda d, l, b: toxicity.toxicity_scores(d, l, every()),
    "quality": lambda d, l, b: quality.quality_scores(d, l, every()),
    "mixing": lambda d, l, b: mixing.document_rates(d, l.select("doc_id", F.col("quality").alias("domain")), {}) if l.isEmpty()
    else mixing.document_rates(d, l.select("doc_id", F.col("quality").alias("domain")), {"1": 0.5, "0": 0.5}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row_whatever_the_row(spark, odd, labels, items, name):
    run = OPERATORS[name]
    want = sorted(str(r[0]) for r in odd.select("doc_id").collect())
    assert sorted(str(r["doc_id"]) for r in run(odd, labels, items).collect()) == want
    assert run(odd.limit(0), labels, items).count() == 0
    assert run(odd, labels.limit(0), items).count() == len(want)


@pytest.mark.parametrize("keep", [
    lambda d, l, b: simhash.without_near_copies(d), lambda d, l, b: toxicity.without_toxic(d, l.limit(0), every()),
    lambda d, l, b: decontamination.without_leaks(d, b.where("item_id = 2")),
    lambda d, l, b: mixing.mixed(d, l.select("doc_id", F.col("quality").alias("domain")), {"1": 0.5, "0": 0.5}, least=1.0)])
def test_filters_keep_columns_and_clean_documents(odd, labels, items, keep):
    out = keep(odd, labels, items)
    assert out.columns == odd.columns
    assert {7, 8} <= {r["doc_id"] for r in out.collect()}
    assert keep(odd.limit(0), labels, items).count() == 0


def test_one_document_stays_of_each_group(odd):
    ids = [r["doc_id"] for r in simhash.without_near_copies(odd).collect()]
    assert sorted(i for i in ids if i is not None) == [1, 3, 6, 7, 8] and ids.count(None) == 2


def test_trie_finds_all_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 3), dtype=np.uint64), axis=1)
    values = np.unique(np.r_[centres, rng.choice(centres, 3000) ^ flips, rng.integers(0, 2**63, 500, dtype=np.uint64)])
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= 3, 1))
    want = spanning_forest(len(values), a, b)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    links = simhash.near_links(df, 3).collect()
    got = spanning_forest(len(values), *np.array([(place[r[0]], place[r[1]]) for r in links]).T)
    assert (got == want).all()


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 80)] + [(5, 5), (7, 6)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {got[i] for i in range(61)} == {0} and {got[1000 + i] for i in range(80)} == {1000}


@pytest.mark.parametrize("shard", [8192, 150])
def test_vectors_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(vectors, "SHARD", shard)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 16))
    x[300:600] = x[rng.integers(0, 40, 300)] + rng.normal(scale=0.08, size=(300, 16))
    x[600:] = x[0]
    label = np.arange(700) % 2
    rows = [(i, [float(v) for v in np.float32(x[i])], int(label[i])) for i in range(700)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, rows[0][1], None)]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:700]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    want, found = near.sum(axis=1) - 1, np.array([got[i]["n_links"] for i in range(700)])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))
    assert all(got[i]["exact_links"] in (None, want[i]) for i in range(700))
    if shard > 700:
        assert (found == want).all()


def test_no_link_is_lost_in_a_large_group_of_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 150)
    rng = np.random.default_rng(5)
    x = rng.normal(size=64) + rng.normal(scale=0.26, size=(1000, 64))
    x[800:] = rng.normal(size=(200, 64))
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()}
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.93
    group = spanning_forest(1000, *np.nonzero(near))
    assert 0.2 < near[:800, :800].mean() < 0.98
    assert [got[i]["n_links"] for i in range(1000)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(1000)] == group.tolist()


def test_vectors_of_one_direction_are_split(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 100)
    rows = [(i, [float(i + 1), 2.0 * (i + 1)], 0) for i in range(400)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == 400 and {r["component_id"] for r in got} == {0}


def test_weak_credentials_need_their_complement(spark):
    # Invented credentials, made up for this test.
    access, key = "AKIA" + "ABCD1234EFGH5678", "q" * 20 + "Z/+9" * 5
    texts = [f"id {access} key {key} at https://db.invalid/x", f"key {key} at https://db.invalid/x",
             f"id {access} " + "- " * 500 + key, "😀 token = abcdefghijklmnop", "token: short", "password='0123456789abcdef0'"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]]
           for r in secrets.credential_spans(rows).collect()}
    assert got[0] == [("access", access), ("key", key), ("endpoint", "https://db.invalid/x")]
    assert got[1] == [] and got[2] == [("access", access)] and got[4] == []
    assert got[3] == [("assign", "token = abcdefghijklmnop")]
    assert got[5] == [("assign", "password='0123456789abcdef0"), ("hex", "0123456789abcdef0")]


def test_an_account_and_a_bare_key_are_a_login(spark):
    # Invented credentials, made up for this test.
    text = "username=alice\naws_secret_access_key = " + "Z/+9" * 10 + "\npostgres://db.invalid/x"
    got = secrets.credential_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [s["kind"] for s in got["spans"]] == ["account", "key", "endpoint"]


def test_parts_beside_a_long_match_are_linked(spark):
    # Invented credentials, made up for this test.
    secret, url = "token=" + "x1" * 500, "db://h.invalid/" + "y" * 2000
    texts = [f"{secret} username=bob", f"username=bob {secret}", f"{url} username=bob {secret}", f"{secret} username=bob {url}",
             f"{secret} {'- ' * 201}username=bob"]
    got = secrets.credential_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[s["kind"] for s in r["spans"]] for r in sorted(got)] == [
        ["assign", "account"], ["account", "assign"], ["endpoint", "account", "assign"], ["assign", "account", "endpoint"], ["assign"]]


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    sizes, steps = [1, 4, 7, 2], np.array([0.3, -0.7, 0.4, 0.9])
    u = rng.normal(size=sum(sizes))
    want, at = [], 0
    for n in sizes:
        total, on = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            w = tags[0] * steps[0] + sum(t * x for t, x in zip(tags, u[at : at + n]))
            w += sum({(0, 0): 0, (0, 1): steps[1], (1, 0): steps[2], (1, 1): steps[3]}[p] for p in zip(tags, tags[1:]))
            total += np.exp(w)
            on += np.exp(w) * np.array(tags)
        want += (on / total).tolist()
        at += n
    first = np.zeros(sum(sizes), bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    assert np.allclose(toxicity.marginals(u, first, steps), want)


def test_toxic_words_keep_their_places():
    # Invented words; the dotted capital I has two characters in lower case.
    texts = ["vile zork here"] * 30 + ["mild words here"] * 30
    tagger = toxicity.ToxicTagger(texts, np.arange(60) < 30)
    text = "\u0130\u0130 mild ZORK here"
    assert "ZORK" in [text[a:b] for a, b in tagger.score([text], 0.3)[1][0]] or "vile" in [
        "\u0130 vile"[a:b] for a, b in tagger.score(["\u0130 vile"], 0.3)[1][0]]


def test_words_are_counted_between_white_space(spark):
    texts = [("", 0), (None, 0), (" \n\t", 0), ("\none two\r\n", 2), (" one ", 1)]
    rows = spark.createDataFrame(texts, "text string, n long").select("n", mixing.text_bins(F.col("text"))[0].alias("found"))
    assert all(r["n"] == r["found"] for r in rows.collect())


def _scored(spark, sf, scores, label, held_out, cut):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    out = scores(docs, labels, ~held_out).join(labels, "doc_id").where(held_out)
    rows = out.select("score", label).collect()
    return np.mean([(r[0] >= cut) == (r[1] == 1) for r in rows])


def test_held_out_accuracy(spark, sf):
    third, fifth = F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    assert _scored(spark, sf, toxicity.toxicity_scores, "toxic", third, 0.7) >= 0.95
    assert _scored(spark, sf, quality.quality_scores, "quality", fifth, 0.3) >= 0.97


def test_quality_is_learned_from_all_pairs(spark):
    """The weights are those of a plain fit over every pair, and the tasks' sums leave out no document."""
    rng = np.random.default_rng(0)
    label = (np.arange(300) % 5 > 0).astype(int)
    x = rng.normal(size=(300, 3)) + 0.7 * label[:, None] * [1, 0, -1]
    rows = spark.createDataFrame([(v.tolist(), int(y)) for v, y in zip(x, label)], "x array<double>, label int").repartition(3)
    got = quality.preference_weights(rows, lambda v: v, 3, 0.1)
    won = (x[label == 1][:, None] - x[label == 0]).reshape(-1, 3)
    assert np.allclose(got, logistic_fit(won, np.ones(len(won)), times=np.full(len(won), 0.1)), atol=1e-3)


def test_language_model_counts_and_gain(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    learn = F.col("doc_id") % 4 != 0
    # A small shared vocabulary, so that many words take the joined path.
    got = {r["doc_id"]: r for r in language_model.class_model_scores(docs, learn, placed=1_000, sent_words=2_000).collect()}
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b"\n"] for r in docs.collect()}
    seen = Counter(w for i, t in texts.items() if i % 4 for w in t)
    room = np.log10(sum(seen.values()) + len(seen) + 1)
    for i, t in texts.items():
        assert np.isclose(got[i]["base_score"], sum(np.log10(seen[w] + 1) - room for w in t))
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(t), sum(w in seen for w in t))
    held = [got[i] for i in texts if i % 4 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_do_not_depend_on_the_words_sent(spark):
    """Three long texts, in which an end is rarer than most words."""
    rng = np.random.default_rng(0)
    texts = [(i, " ".join(f"w{min(n, 900)}" for n in rng.geometric(0.01, 6_000))) for i in range(3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    none, few, many = ({r["doc_id"]: r["score"] for r in language_model.class_model_scores(
        docs, every(), classes=4, frequent=50, placed=100, sent_words=n).collect()} for n in (1, 150, 10_000))
    assert none.keys() == few.keys() == many.keys()
    assert all(np.allclose([none[i], few[i]], many[i], rtol=0, atol=1e-6) for i in few)


@pytest.mark.parametrize("classes", [2, 3])
def test_exchange_ends_where_no_move_helps(classes):
    def likelihood(pairs, group):
        member = np.eye(classes)[list(group)]
        table = member.T @ pairs @ member
        log = lambda x: (x * np.log(np.maximum(x, 1e-12))).sum()
        return log(table) - log(table.sum(axis=0)) - log(table.sum(axis=1))

    for seed in range(20):
        rng = np.random.default_rng(seed)
        kind = rng.integers(0, classes, 7)
        pairs = rng.poisson(np.where(kind[:, None] == kind, 2, 40)).astype(float)
        found = language_model.exchange_classes(pairs, classes)
        reached = likelihood(pairs, found)
        assert all(likelihood(pairs, [*found[:i], c, *found[i + 1 :]]) <= reached + 1e-6 for i in range(7) for c in range(classes))


def test_neighbours_decide_the_class_of_rarer_words(spark):
    """Names and verbs take turns. Half of each are too rare for the exchange, and all words end alike.

    It makes no difference how many words the tasks hold."""
    rng = np.random.default_rng(1)
    word = lambda kind: f"{kind}{min(rng.geometric(0.08), 40)}xx"
    texts = [" ".join(word("nv"[i % 2]) for i in range(40)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, "n30xx v30xx n30xx v30xx"), (-2, "n30xx n30xx v30xx v30xx")], "doc_id long, text string")
    scores = {placed: {r["doc_id"]: r["score"] for r in language_model.class_model_scores(
        docs, F.col("doc_id") >= 0, classes=3, frequent=10, placed=placed).collect()} for placed in (12, 1_000)}
    gain = {placed: found[-1] - found[-2] for placed, found in scores.items()}
    assert gain[1_000] > 1 and gain[12] > 1
    assert all(np.isclose(scores[12][i], scores[1_000][i], rtol=0, atol=1e-6) for i in scores[12])


def test_texts_meet_their_rare_words_as_classes(spark):
    """Each token of a stored text takes less than a byte then, however many words there are. The texts are made up."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 3_000, 400)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.glob("coded-texts-*"))
    language_model.class_model_scores(docs, every(), classes=10, frequent=100, placed=1_000)
    (made,) = set(folder.glob("coded-texts-*")) - before
    assert sum(f.stat().st_size for f in made.glob("classes/*.parquet")) < 300 * 401


def test_placed_items_do_not_depend_on_how_counts_are_packed(spark):
    rng = np.random.default_rng(4)
    texts = [(np.r_[rng.integers(1, 60, 50), 0].astype(np.int32).tobytes(),) for _ in range(100)]
    coded = spark.createDataFrame(texts, "items binary").repartition(3)
    group, fit = rng.integers(0, 4, 60), rng.normal(size=(8, 4))
    counts = np.zeros((60, 8))
    for items in (np.frombuffer(t[0], np.int32) for t in texts):
        np.add.at(counts, (items, group[np.r_[0, items[:-1]]]), 1)
        np.add.at(counts, (np.r_[0, items[:-1]], 4 + group[items]), 1)
    best = np.r_[group[:5], (counts @ fit).argmax(axis=1)[5:]]
    for parts in (1, 7, 2_000):
        assert (language_model._placed_by_neighbours(coded, group, fit, 5, parts) == best).all()


def test_every_ending_has_its_own_place(spark):
    """Rare words of two kinds, told by their endings alone, take turns; only one ending takes part in the exchange."""
    kinds = [("ka", "ke", "ki"), ("to", "tu", "ty")]
    rng = np.random.default_rng(2)
    texts = [" ".join(f"{j}x{i}{rng.choice(kinds[j % 2])}" for j in range(20)) for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, "ake ato aki atu"), (-2, "ake aki ato atu")], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.class_model_scores(
        docs, F.col("doc_id") >= 0, classes=3, frequent=10, endings=1).collect()}
    assert got[-1] - got[-2] > 1


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for n, top in itertools.product((1, 127, 128, 1000), (1, 2, 50_000, 2**32 - 1)):
        values = rng.integers(0, top, n).astype(np.uint32)
        values[:: 17] = 2**32 - 1
        assert (tokens.unpack(n, **tokens.pack(values)) == values).all()


def test_pieces_give_the_ids_of_whole_texts():
    encoder, rng = tokens.PieceEncoder(tokenizer_file()), np.random.default_rng(0)
    parts = [" ", " ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "a", "the", "\u00e9", "1", "\u00b2", ".", "(", "'s", "<|endoftext|>"]
    for last in (len(parts), len(parts) - 1) * 20:
        texts = ["".join(parts[i] for i in rng.integers(0, last, rng.integers(0, 14))) for _ in range(200)]
        ids, sizes = encode_texts(pa.array(texts), tokens.piece_starts, encoder)
        for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
            assert got.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_round_trip(spark, odd, scratch):
    from tokenizers import Tokenizer

    more = spark.createDataFrame([(20, "a  b\n\n c <|endoftext|> d "), (21, " x\ny\n")], "doc_id long, text string")
    docs = odd.select("doc_id", "text").union(more).union(more.where("doc_id = 20").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(2500)))).drop("n"))
    tokens.write_token_files(docs, scratch, tokenizer_file())
    got = tokens.read_token_files(spark, scratch).orderBy("start").collect()
    whole = Tokenizer.from_file(tokenizer_file())
    want = sorted((r["doc_id"] or -1, whole.encode(r["text"] or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    at = 0
    for r in got:
        assert r["start"] == at and zlib.crc32(bytes(r["ids"])) == r["ids_crc32"]
        at += r["n_tokens"]
    assert sorted((r["doc_id"] or -1, np.frombuffer(bytes(r["ids"]), "<u4").tolist()) for r in got) == want
    assert [r["doc_id"] or -1 for r in got] == [i for i, _ in want]


def test_search_matches_brute_force():
    rng = np.random.default_rng(0)
    words = [f"w{i}".encode() for i in range(60)]
    texts = [b" ".join(rng.choice(words, rng.integers(5, 15))) for _ in range(300)]
    index = decontamination.ItemIndex(list(range(300)), texts, 5)
    for _ in range(60):
        query = np.unique(rng.integers(0, len(index.terms), 15)).tolist()
        score = np.zeros(300)
        for t in query:
            score[index.items[t]] += index.impacts[t]
        for threshold in (0.2, 0.5, 0.8):
            assert index.search(query, threshold) == np.flatnonzero(score >= threshold - 1e-9).tolist()


def test_leaks(spark, odd, items):
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(odd, items).collect()}
    assert got == {(1, 1), (2, 1)}
    # An item whose question alone is repeated is no leak.
    qa = spark.createDataFrame([(9, "what is the name of the old bridge ? it is called tarn")], "item_id long, text string")
    texts = spark.createDataFrame([(1, "so what is the name of the old bridge ? nobody knows"),
                                   (2, "x " * 500 + "What is the name of the old bridge ? It is called tarn")], "doc_id long, text string")
    assert [r["doc_id"] for r in decontamination.benchmark_leaks(texts, qa).collect()] == [2]
    assert decontamination.benchmark_leaks(odd, items.limit(0)).count() == 0


def test_rates_meet_the_targets(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    rows = mixing.document_rates(docs, labels.select("doc_id", F.col("quality").alias("domain")), {"1": 0.95, "0": 0.05}).collect()
    total = sum(r["rate"] * r["n_tokens"] for r in rows)
    assert abs(sum(r["rate"] * r["n_tokens"] * r["domains"]["1"] for r in rows) / total - 0.95) < 0.01
    assert all(r["rate"] >= 0 and r["copies"] in (int(r["rate"]), int(r["rate"]) + 1) for r in rows)


def test_the_pipeline_mixes_to_the_production_shares(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    labelled = labels.select("doc_id", F.col("quality").alias("domain"))
    looks = mixing.document_rates(docs, labelled, QUALITY_MIX).select("doc_id", "n_tokens", F.col("domains")["1"].alias("good"))
    rows = corpus_pipeline.mix_by_quality(spark, docs, sf).select("doc_id").join(looks, "doc_id")
    share = rows.agg(F.sum(F.col("n_tokens") * F.col("good")) / F.sum("n_tokens")).first()[0]
    assert abs(share - QUALITY_MIX["1"]) < 0.02


def test_lists_in_force_at_the_fetch(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    # Invented list lines and captures.
    entries = spark.createDataFrame(
        [("bad.example", "block", "add", day(5)), ("bad.example", "block", "remove", day(10)), ("ok.bad.example", "allow", "add", day(1)),
         ("site.example/x", "block", "add", day(1)), (None, "block", "add", day(1))],
        "entry string, verdict string, action string, changed_at timestamp")
    captures = [("http://WWW.bad.example/a", 4, None), ("http://www.bad.example:80/a", 5, "block"), ("http://www.bad.example", 10, None),
                ("//ok.bad.example/", 7, "allow"), ("https://u@site.example/x/?q", 3, "block"), ("https://site.example/y", 3, None),
                (None, 7, None), ("", 7, None), ("http://notbad.example", 7, None)]
    rows = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(captures)], "page_id long, url string, fetched_at timestamp")
    got = {r["page_id"]: r["verdict"] for r in url_lists.captures_by_lists(rows, entries).collect()}
    assert got == {i: v for i, (_, _, v) in enumerate(captures)}


def test_spans_match_a_plain_scan(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "hex"] for r in secrets.credential_spans(docs).collect()}
    for r in docs.collect():
        assert got[r["doc_id"]] == [m.span() for m in re.finditer("[0-9a-f]{16,}", r["text"] or "")]


def test_the_tokenizer_folder_is_known():
    assert os.path.exists(tokenizer_file())
