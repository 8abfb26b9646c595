"""Vectorised views of the texts in an Arrow batch: words, lines and their hashes.

Tasks that read whole texts work on blocks of documents.  A block keeps the
UTF-8 bytes of its texts side by side and finds words, word hashes and n-gram
hashes with array operations, so no Python object is made for a word.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D).  Word
hashes are 64-bit polynomial hashes over random byte values; equal words have
equal hashes in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_HASH_SPAN = 1 << 18
_U = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on all input bits."""
    with np.errstate(over="ignore"):
        z = values + _U(0x9E3779B97F4A7C15)
        z = (z ^ (z >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> _U(27))) * _U(0x94D049BB133111EB)
        return z ^ (z >> _U(31))


def _powers(base: int, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[_U(1)], np.full(count, base, _U)]), dtype=_U)


_BASE = 0x5851F42D4C957F2D
_UNBASE = pow(_BASE, -1, 1 << 64)
_POWERS = _powers(_BASE, _HASH_SPAN)
_UNPOWERS = _powers(_UNBASE, _HASH_SPAN)
_BYTE_VALUES = mix(np.arange(256, dtype=_U))
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWERED]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte span; spans are sorted and do not overlap."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    out = np.zeros(len(starts), _U)
    first = 0
    with np.errstate(over="ignore"):
        while first < len(starts):
            base = starts[first]
            last = max(int(np.searchsorted(ends, base + _HASH_SPAN, side="right")), first)
            if last == first:  # one span longer than the tables of powers: hash it in parts
                total, at = _U(0), int(base)
                while at < ends[first]:
                    part = data[at : min(at + _HASH_SPAN, int(ends[first]))]
                    total = mix(np.array([total + (values[part] * _POWERS[: len(part)]).sum(dtype=_U)], _U))[0]
                    at += len(part)
                out[first] = total
                first += 1
                continue
            part = data[base : ends[last - 1]]
            sums = np.concatenate([[_U(0)], np.cumsum(values[part] * _POWERS[: len(part)], dtype=_U)])
            at = starts[first:last] - base
            out[first:last] = (sums[ends[first:last] - base] - sums[at]) * _UNPOWERS[at]
            first = last
        return mix(out + (ends - starts).astype(_U))


@dataclass
class Block:
    """Some documents: their bytes, and where each document begins and ends."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, split at document ends too."""
        inside = ~_SPACE[self.data]
        before = np.concatenate([[False], inside[:-1]])
        cuts = self.offsets[1:-1]
        cuts = cuts[cuts < len(self.data)]
        begins = inside & ~before
        begins[cuts] = inside[cuts]
        starts = np.flatnonzero(begins)
        stops = np.empty(len(inside), bool)
        if len(inside):
            stops[:-1] = inside[:-1] & (~inside[1:] | begins[1:])
            stops[-1] = inside[-1]
        return starts, np.flatnonzero(stops) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each document's first word, and the number of words at the end."""
        return np.searchsorted(self.word_spans[0], self.offsets)

    @cached_property
    def word_docs(self) -> np.ndarray:
        """Position in the block of each word's document."""
        return np.repeat(np.arange(self.size), np.diff(self.word_offsets))

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return span_hashes(self.data, *self.word_spans, lower=lower)

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Cut a text column into blocks of about block_bytes; gives (first row, end row, block).

    Nulls are empty texts.  A longer document is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, end, Block(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on; positions need n values after them."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, _U)
    out, out_width, part, width = None, 0, hashes, 1
    with np.errstate(over="ignore"):
        while True:  # grams of 1, 2, 4, ... values; those in n are put side by side
            if n & width:
                out = part if out is None else part[: len(out) - width] * _POWERS[out_width] + out[width:]
                out_width += width
            if out_width == n:
                return mix(out[:count])
            part = part[:-width] * _POWERS[width] + part[width:]
            width *= 2


def whole_grams(offsets: np.ndarray, n: int) -> np.ndarray:
    """For positions of gram_hashes: whether all n words lie in one document."""
    count = max(0, int(offsets[-1]) - n + 1)
    inside = np.ones(count, bool)
    for back in range(1, n):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < count)]] = False
    return inside


def covered(marks: np.ndarray, total: int, n: int) -> np.ndarray:
    """Which of total positions lie within n positions from a marked one on."""
    change = np.zeros(total + 1, np.int32)
    at = np.flatnonzero(marks)
    np.add.at(change, at, 1)
    np.add.at(change, np.minimum(at + n, total), -1)
    return np.cumsum(change[:-1]) > 0


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start .. start + length - 1 of every range, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
