"""Words, word hashes and shingles of Arrow text columns, computed a whole batch at a time.

A null text counts as an empty one. Batches are cut into pieces of bounded size
before any array is made, so a batch of very long texts needs no more memory
than one piece (or one text, where a single text is longer than a piece).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text worked on at a time.
PIECE_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """For each byte the byte it counts as, 0 for separators; A-Z are folded to a-z if ``lower``.

    A zero byte that is no separator counts as byte 255, which UTF-8 never holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    folded = table.copy()
    folded[0] = 0
    table[np.isin(folded, list(separators))] = 0
    return table


ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SPACED = byte_table(ASCII_SPACE, lower=False)
SPACED_LOWER = byte_table(ASCII_SPACE, lower=True)


class Words(NamedTuple):
    """``first[d]:first[d + 1]`` are the words of text ``d``; begin and end are positions in ``data``.

    ``data`` holds the texts' bytes as the byte table folds them, ``raw`` as they were.
    """

    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray
    raw: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of a common 64-bit generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts, from 0) and bytes of a text column, nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = texts.cast(pa.large_binary())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1] if len(wide) else np.zeros(1, np.int64)
    data = wide.buffers()[2] if len(wide) else None
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def split(texts: pa.Array, table: np.ndarray = SPACED) -> Words:
    """The words of each text: runs of bytes that ``table`` doesn't map to 0."""
    offsets, raw = utf8(texts)
    data = table[raw]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 0, out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    both = cut[inside[cut] & inside[cut + 1]]  # a word may not run on into the next text
    starts[both] = ends[both] = True
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(np.searchsorted(begin, offsets), begin, end, data, raw)


def hashes(words: Words, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each word, taken eight bytes at a time."""
    lengths = words.end - words.begin
    out = mix(lengths.astype(np.uint64) + np.uint64(seed * int(_MULTIPLIER) % (1 << 64)))
    padded = np.concatenate((words.data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(words.data) + 1, np.dtype("<u8"), padded, strides=(1,))
    left, at, row = lengths, words.begin, slice(None)
    while len(left):
        value = eights[at] << (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        out[row] = mix((out[row] ^ value) * _MULTIPLIER)
        more = left > 8
        row = np.flatnonzero(more) if isinstance(row, slice) else row[more]
        left, at = left[more] - 8, at[more] + 8
    return out


def shingles(word_hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The hash of each run of ``n`` words, by its first word; runs that cross into the next text are included."""
    if len(word_hashes) < n:
        return np.zeros(0, np.uint64)
    base = np.uint64(int(mix(np.array([seed + 77], np.uint64))[0]) | 1)
    m = len(word_hashes) - n + 1
    out = word_hashes[:m].copy()
    for k in range(1, n):
        out *= base
        out += word_hashes[k : k + m]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that ``column`` holds at most ``most`` bytes in each (or a single row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(total):
            before = int(total[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, column: str = "text") -> DataFrame:
    """``mapInArrow`` over pieces of bounded size; ``work`` returns a batch or nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, column):
            out = work(piece)
            if out is not None and out.num_rows:
                yield out
        piece = out = None
        pa.default_memory_pool().release_unused()  # workers wait for their next task, maybe beside others

    return df.mapInArrow(run, schema)


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column of consecutive runs of ``values``."""
    ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
