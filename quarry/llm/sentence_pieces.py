"""SentencePiece ids of texts, and texts of ids, with each distinct marked word segmented once.

SentencePiece writes every space as a marker, which starts the word that follows it. Most models hold no piece
that goes on from a word into the next marker. With such a model a text's ids are those of its marked words, one
after the other. Each task then keeps a table of the distinct marked words of some megabytes of text, segments
those, and joins the ids back by position. One table for all words of a corpus would send every word of every
text through a shuffle, many times the texts themselves, to save work that is already small.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.pieces import encode_texts, give_back_memory, text_slices

MARK = "▁"
_MARK_BYTES = MARK.encode()


def marked_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every space that follows neither a space nor a marker that is part of the text."""
    marks = data == 32
    marks[1:] &= data[:-1] != 32
    after_mark = np.ones(max(0, len(data) - 3), bool)
    for i, byte in enumerate(_MARK_BYTES):
        after_mark &= data[i : len(data) - 3 + i] == byte
    marks[3:] &= ~after_mark
    return marks


class PieceModel:
    """A SentencePiece model of this worker process."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        crossing = any(MARK in self.model.id_to_piece(i).lstrip(MARK) for i in range(self.model.get_piece_size()))
        # The model must also take texts as they are: "fi" as one letter, two spaces, and one at the end.
        probe = "ﬁ  x "
        self.words_apart = not crossing and self.model.normalize(probe) == MARK + probe.replace(" ", MARK)

    def _segment(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        # The model puts a marker before what it encodes, so each word leaves its own; a bare marker has nothing else.
        found = self.model.encode(pc.utf8_slice_codeunits(words, 1).to_pylist(), num_threads=1)
        bare = pc.equal(words, " ").to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(bare):
            found[i] = [self.model.piece_to_id(MARK)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and the number of ids of each, without begin and end."""
        if self.words_apart:
            marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            return encode_texts(marked, marked_word_starts, self._segment)
        found = [np.array(self.model.encode(t), np.uint32) for t in texts.to_pylist()]
        return np.concatenate([*found, np.zeros(0, np.uint32)]), np.fromiter(map(len, found), np.int64, len(found))


@lru_cache(maxsize=1)
def model_of(path: str) -> PieceModel:
    return PieceModel(path)


def _encoded(texts: pa.Array, model: str) -> pa.Array:
    words = model_of(model)
    begin, end = words.model.bos_id(), words.model.eos_id()
    out = [pa.array([], pa.binary())]
    for some in text_slices(texts):
        ids, sizes = words.encode(some)
        ends = np.cumsum(sizes)
        whole = np.insert(ids, np.stack([ends - sizes, ends], 1).reshape(-1), np.tile([begin, end], len(sizes)))
        edges = np.r_[0, ends + 2 * np.arange(1, len(ends) + 1)] * 4
        out.append(pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(whole.astype("<u4"))]))
    give_back_memory()
    return pa.concat_arrays(out)


def _decoded(ids: pa.Array, model: str) -> pa.Array:
    decode = model_of(model).model.decode
    return pa.array((decode(np.frombuffer(i.as_buffer(), "<u4").tolist()) if i.is_valid else None for i in ids), pa.string())


def piece_ids(text: str | Column, model: str) -> Column:
    """The ids of ``text`` between a begin and an end id, as 32-bit little-endian integers in a binary value.

    ``model`` is the path of a SentencePiece model that every executor can read. The ids are those that the model
    gives the whole text. A null text counts as an empty one, which has just the begin and the end id.
    """
    return F.arrow_udf(lambda texts: _encoded(texts, model), "binary")(text)


def piece_text(ids: str | Column, model: str) -> Column:
    """The text that the model decodes ``ids`` to, in the form of ``piece_ids``; null for null."""
    return F.arrow_udf(lambda column: _decoded(column, model), "string")(ids)


def piece_ids_and_text(text: str | Column, model: str) -> Column:
    """A struct of ``ids``, as ``piece_ids`` gives them, and the ``text`` that they decode to, for each text encoded once."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, model)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["ids", "text"])

    return F.arrow_udf(both, "ids binary, text string")(text)
