"""Texts cut into pieces, so that a tokenizer sees each distinct piece of a batch of texts once.

Most words of a corpus are repeats. A tokenizer that never joins text across certain places gives a text the
same ids as its pieces between those places, one after the other. ``encode_texts`` cuts a batch there, encodes
the distinct pieces, and puts their ids back by position. The table of distinct pieces lives only as long as
its batch, which is bounded in bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text whose distinct pieces are held at a time.
TABLE_BYTES = 6_000_000


def text_slices(texts: pa.Array, size: int = TABLE_BYTES) -> Iterator[pa.StringArray]:
    """``texts`` in order, nulls as empty texts, in slices of at most ``size`` bytes or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield pc.fill_null(texts.slice(at, end - at).cast(pa.string()), "")
        at = end


def give_back_memory() -> None:
    """Return freed memory to the system, as Python workers outlive their tasks and share the executor's memory.

    Tables of pieces are many small strings, whose pages the C library would otherwise keep.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def bytes_and_ends(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and the place of 0 and of each text's end among them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The strings between neighbouring ``offsets`` of ``data``, which is not copied."""
    return pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def encode_texts(
    texts: pa.StringArray,
    starts: Callable[[np.ndarray, np.ndarray], np.ndarray],
    encode: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` one after the other, and the number of ids of each text.

    ``starts`` gets the bytes of all texts and their offsets, and marks the bytes at which a new piece begins; the
    first byte of a text always does. ``encode`` gets the distinct pieces and returns the ids of all of them and
    the number of ids of each.
    """
    data, offsets = bytes_and_ends(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    marks = starts(data, offsets)
    marks[offsets[:-1][offsets[:-1] < len(data)]] = True
    cuts = np.r_[np.flatnonzero(marks), len(data)]
    table = strings(data, cuts).dictionary_encode()
    ids, sizes = encode(table.dictionary)
    at = table.indices.to_numpy()
    lengths = sizes[at]
    total = np.r_[0, np.cumsum(lengths)]
    # Where each id lies in the table: as far from its piece's first id as here.
    source = np.repeat((np.cumsum(sizes) - sizes)[at] - total[:-1], lengths)
    source += np.arange(len(source))
    return ids[source], np.diff(total[np.searchsorted(cuts, offsets)])
