"""SentencePiece ids and texts against the library on whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import sentence_pieces

PARTS = [" ", " ", " ", "\n", "a", "the", ".", "▁", "<s>", "1", "é", "\xa0", "漢", "\U0001f600", "\x00", "it's"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_words_give_the_ids_of_whole_texts(path):
    model, rng = sentence_pieces.PieceModel(path), np.random.default_rng(0)
    assert model.words_apart
    texts = ["".join(PARTS[i] for i in rng.integers(0, len(PARTS), rng.integers(0, 12))) for _ in range(4_000)]
    ids, sizes = model.encode(pa.array(texts))
    for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert got.tolist() == model.model.encode(text), repr(text)


def test_models_whose_words_are_not_apart_take_whole_texts(path):
    model = sentence_pieces.PieceModel(path)
    model.words_apart = False
    ids, sizes = model.encode(pa.array(["a b", "", "b"]))
    assert ids.tolist() == model.model.encode("a b") + model.model.encode("b") and sizes[1] == 0


def test_columns_on_odd_rows(spark, path):
    rows = [(1, "a  b ", "x"), (1, "a  b ", "x"), (2, None, "x"), (3, "", "x"), (None, "w " * 40_000, "x"), (4, "y" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    both = sentence_pieces.piece_ids_and_text("text", path)
    got = docs.select("doc_id", "text", both.alias("p"), sentence_pieces.piece_ids("text", path).alias("i")).select(
        "*", sentence_pieces.piece_text("i", path).alias("t")).collect()
    model = sentence_pieces.PieceModel(path).model
    assert len(got) == len(rows)
    for r in got:
        ids = np.frombuffer(bytes(r["i"]), "<u4").tolist()
        assert ids == model.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert r["p"]["ids"] == r["i"] and r["p"]["text"] == r["t"] == (r["text"] or "")
    assert docs.limit(0).select(both).collect() == []
    assert spark.range(1).select(sentence_pieces.piece_text(F.lit(None).cast("binary"), path)).first()[0] is None
