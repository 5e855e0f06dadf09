"""Token files: documents as token ids in patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK`` values. A block stores its smallest value, and every value's distance
from it in the same number of bits. That width is chosen so that most distances fit; the others, the
exceptions, keep their low bits in place and their position and high bits in a list beside the block. An
index holds where each block's bits and exceptions start, so a reader can decode any block alone.

The files are Parquet with one row per frame. A frame holds whole documents in ascending id order, with their
lengths, and the blocks of their ids. A document that follows itself, as in a mix that reads good texts several
times, is stored once with its number of copies, and readers repeat it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.common import spans
from quarry.llm.pieces import bytes_and_ends, encode_texts, give_back_memory, strings, text_slices

END = 0
BLOCK = 128
# Share of a block's values that fit its width.
PERCENTILE = 0.9
# A frame is closed at the first document end after so many ids.
FRAME_IDS = 1 << 18
FRAME = ("part long, frame long, doc_ids array<bigint>, lengths array<bigint>, copies array<bigint>, n_ids long, n_read long, low binary, width binary, "
         "bits_at binary, exceptions_at binary, bits binary, exception_place binary, exception_high binary")

# Kinds of ASCII characters; other bytes are 0, as are digits.
_CONTROL, _SPACE, _SIGN, _LETTER, _APOSTROPHE = 1, 2, 3, 4, 5
_KIND = np.zeros(256, np.uint8)
_KIND[9:14], _KIND[32], _KIND[33:127], _KIND[39] = _CONTROL, _SPACE, _SIGN, _APOSTROPHE
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 0, _LETTER, _LETTER
# First bytes of characters outside ASCII, without those that white space also has.
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[0xC3:0xF5] = True
_WORD_BYTE[[0xE1, 0xE2, 0xE3]] = False
_WORD_BYTE |= (_KIND >= _SIGN) | np.isin(np.arange(256), np.arange(48, 58))
# Every special token of the vocabulary starts like this.
SPECIAL = "<|"


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places that no token of the byte-level tokenizer spans, whatever surrounds them.

    These are a space before a visible character, and the borders between letters and signs, but for a letter
    after an apostrophe. A text that may hold special tokens is left whole.
    """
    kind = _KIND[data]
    before = np.r_[np.uint8(0), kind[:-1]]
    visible = np.r_[_WORD_BYTE[data[1:]], False]
    visible[offsets[1:][offsets[1:] > 0] - 1] = False
    marks = (kind == _SPACE) & visible
    marks |= (before == _LETTER) & (kind != _LETTER) & (kind != _SPACE) & (kind != 0)
    marks |= (before == _SIGN) & (kind == _LETTER)
    for i in np.flatnonzero(pc.match_substring(strings(data, offsets), SPECIAL).to_numpy(zero_copy_only=False)):
        marks[offsets[i] : offsets[i + 1]] = False
    return marks


class PieceEncoder:
    """Encodes distinct pieces of texts with a byte-level BPE tokenizer."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level token is written with one character for each of its bytes.
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes_of[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = bytes_and_ends(pieces)
        lengths = np.diff(offsets)
        first, second = data[offsets[:-1]], np.r_[data, np.uint8(0)][offsets[:-1] + 1]
        # Pieces that start with a space and a visible character also stay apart in one long text, which is faster.
        apart = (lengths > 1) & (first == 32) & _WORD_BYTE[second]
        apart &= ~pc.match_substring(pieces, SPECIAL).to_numpy(zero_copy_only=False)
        joined, ends = bytes_and_ends(pieces.filter(pa.array(apart)))
        ids = self._ids([joined.tobytes().decode()])[0]
        sizes = np.zeros(len(pieces), np.int64)
        sizes[apart] = np.diff(np.searchsorted(np.cumsum(self.bytes_of[ids]), ends, "right"))
        alone = self._ids(pieces.filter(pa.array(~apart)).to_pylist())
        sizes[~apart] = np.fromiter(map(len, alone), np.int64, len(alone))
        # The ids of the joined pieces and of the others, each in its piece's place.
        out = np.empty(int(sizes.sum()), np.uint32)
        own = np.repeat(apart, sizes)
        out[own] = ids
        out[~own] = np.concatenate([*alone, np.zeros(0, np.uint32)])
        return out, sizes


@lru_cache(maxsize=1)
def encoder_of(path: str) -> PieceEncoder:
    """The tokenizer of this worker process, loaded once. It keeps nothing of the texts it encodes."""
    return PieceEncoder(path)


def pack(values: np.ndarray) -> dict[str, bytes]:
    """The blocks of ``values`` (uint32)."""
    n = -(-len(values) // BLOCK)
    full = np.full(n * BLOCK, values[-1] if len(values) else 0, np.uint32)
    full[: len(values)] = values
    full = full.reshape(n, BLOCK)
    low = full.min(axis=1)
    rest = full - low[:, None]
    fits = np.partition(rest, int(BLOCK * PERCENTILE) - 1, axis=1)[:, int(BLOCK * PERCENTILE) - 1]
    width = np.frexp(fits.astype(np.float64))[1].astype(np.uint8)
    high = rest >> np.minimum(width, 31)[:, None]
    high[width == 32] = 0
    block, place = np.nonzero(high)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    bits = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        wide = np.unpackbits(rest[rows].astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2)[:, :, 32 - w :]
        bits[starts[rows][:, None] + np.arange(int(w) * BLOCK // 8)] = np.packbits(wide.reshape(len(rows), -1), axis=1)
    return {
        "low": low.astype("<u4").tobytes(), "width": width.tobytes(), "bits_at": starts.astype("<u4").tobytes(),
        "exceptions_at": np.searchsorted(block, np.arange(n)).astype("<u4").tobytes(), "bits": bits.tobytes(),
        "exception_place": place.astype(np.uint8).tobytes(), "exception_high": high[block, place].astype("<u4").tobytes()}


def unpack(n_ids: int, low: bytes, width: bytes, bits_at: bytes, exceptions_at: bytes, bits: bytes,
           exception_place: bytes, exception_high: bytes) -> np.ndarray:
    """The values of which ``pack`` made the blocks."""
    low, width = np.frombuffer(low, "<u4"), np.frombuffer(width, np.uint8)
    starts, data = np.frombuffer(bits_at, "<u4").astype(np.int64), np.frombuffer(bits, np.uint8)
    out = np.zeros((len(low), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        packed = data[starts[rows][:, None] + np.arange(int(w) * BLOCK // 8)]
        wide = np.zeros((len(rows), BLOCK, 32), np.uint8)
        wide[:, :, 32 - w :] = np.unpackbits(packed, axis=1).reshape(len(rows), BLOCK, w)
        out[rows] = np.packbits(wide, axis=2).view(">u4")[:, :, 0]
    place, high = np.frombuffer(exception_place, np.uint8), np.frombuffer(exception_high, "<u4")
    first = np.frombuffer(exceptions_at, "<u4")
    block = np.repeat(np.arange(len(low)), np.diff(np.r_[first, len(place)].astype(np.int64)))
    out[block, place] |= high << width[block]
    return (out + low[:, None]).reshape(-1)[:n_ids]


def _without_copies(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """The first of every run of equal rows, and the length of each run."""
    before, after = batch.slice(0, len(batch) - 1), batch.slice(1)
    same = pc.and_(pc.equal(before["doc_id"], after["doc_id"]), pc.equal(before["text"], after["text"]))
    first = np.r_[True, ~pc.fill_null(same, False).to_numpy(zero_copy_only=False)]
    return batch.filter(pa.array(first)), np.diff(np.r_[np.flatnonzero(first), len(batch)])


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text of ``docs`` (doc_id, text; other columns are ignored), add an end id, and write the files.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. Documents are spread over
    the files by ranges of doc_id and lie in ascending order. A null text is written as an empty one, null ids
    come first, repeated rows are written each, and an empty table gives files without frames.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        held, n, made = [], 0, 0

        def close(part: int) -> pa.RecordBatch:
            doc_ids, lengths, copies, ids = zip(*held)
            lengths, copies, ids = map(np.concatenate, (lengths, copies, ids))
            row = {"part": part, "frame": made, "doc_ids": pa.concat_arrays(doc_ids).to_pylist(), "lengths": lengths, "copies": copies,
                   "n_ids": len(ids), "n_read": int(lengths @ copies), **pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in filter(len, batches):
            batch, copies = _without_copies(batch)
            at = 0
            for texts in text_slices(batch["text"]):
                ids, sizes = encode_texts(texts, piece_starts, encoder)
                doc_ids, times = batch["doc_id"].slice(at, len(texts)), copies[at : at + len(texts)]
                at += len(texts)
                ends = np.cumsum(sizes)
                ids, ends = np.insert(ids, ends, END), ends + np.arange(1, len(ends) + 1)
                done = 0
                while done < len(texts):
                    # Up to the first document end that fills the frame.
                    start = ends[done - 1] if done else 0
                    upto = min(len(texts), int(np.searchsorted(ends, start + FRAME_IDS - n)) + 1)
                    held.append((doc_ids.slice(done, upto - done), sizes[done:upto] + 1, times[done:upto], ids[start : ends[upto - 1]]))
                    n += int(ends[upto - 1] - start)
                    done = upto
                    if n >= FRAME_IDS:
                        yield close(batch["part"][0].as_py())
                        held, n, made = [], 0, made + 1
            part = batch["part"][0].as_py()
            give_back_memory()
        if n:
            yield close(part)

    schema = to_arrow_schema(StructType.fromDDL(FRAME))
    laid = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parted = laid.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text")
    parted.mapInArrow(frames, FRAME).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files; ``start`` is the number of ids before it."""
    files = spark.read.schema(FRAME).parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for f in batch.itertuples(index=False):
                ids = unpack(f.n_ids, f.low, f.width, f.bits_at, f.exceptions_at, f.bits, f.exception_place, f.exception_high)
                lengths = np.asarray(f.lengths, np.int64)
                ends = np.cumsum(lengths)
                own = [ids[e - k : e].astype("<u4").tobytes() for e, k in zip(ends, lengths)]
                stored = pd.DataFrame({"part": f.part, "frame": f.frame, "doc_id": pd.array(f.doc_ids, "Int64"),
                                       "n_tokens": lengths, "ids_crc32": [zlib.crc32(x) for x in own], "ids": own})
                # Copies are given out some at a time, as a document may have very many.
                sources = np.repeat(np.arange(len(lengths)), f.copies)
                within = np.cumsum(lengths[sources]) - lengths[sources]
                for at in range(0, len(sources), 1000):
                    yield stored.iloc[sources[at : at + 1000]].assign(within=within[at : at + 1000])

    # One row per frame, which holds a quarter of a million ids or more; their sums are taken per file first.
    sizes = files.groupBy("part").agg(F.sum("n_read").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "frame", F.coalesce(F.sum("n_read").over(in_part), F.lit(0)).alias("frame_start")).join(
        parts, "part").select("part", "frame", (F.col("part_start") + F.col("frame_start")).alias("frame_start"))
    rows = files.mapInPandas(
        documents, "part long, frame long, doc_id long, within long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(starts, ["part", "frame"]).select(
        "doc_id", (F.col("frame_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids")
