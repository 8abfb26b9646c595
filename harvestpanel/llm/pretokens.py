"""Tokens of whole texts, with each distinct pre-token tokenised once.

A pre-token here is a run of white space with the word after it.  No merge of
the tokenizers used crosses from a word into the white space behind it, so a
text's tokens are those of its pre-tokens, one after another.  Texts for which
that does not hold, by rare characters, are tokenised whole.

A worker remembers the pre-tokens it has met, up to a fixed number; beyond it,
each block of documents tokenises its own remaining ones once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from harvestpanel.llm.text_blocks import Block, mix, ragged_ranges, span_hashes

REMEMBERED = 1_000_000

#: UTF-8 forms of white space beyond ASCII.
_WIDE_SPACES = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: UTF-8 form of the character that stands for a space inside piece vocabularies.
_SPACE_MARK = re.compile(rb"\xe2\x96\x81")


class Pretokens:
    """Finds the tokens of each pre-token; subclasses say how texts are cut and encoded."""

    unsafe: re.Pattern

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def begins(self, data: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where a pre-token begins, given each byte and the one before it."""
        raise NotImplementedError

    def encode(self, parts: list[bytes], leading: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the parts, one after another, and their number in each; leading parts begin a text."""
        raise NotImplementedError

    def encode_whole(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def tokens(self, block: Block, with_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and all ids one after another."""
        data, offsets = block.data, block.offsets
        begins = np.zeros(len(data), bool)
        if len(data):
            begins[1:] = self.begins(data[1:], data[:-1])
        filled = np.flatnonzero(np.diff(offsets))
        begins[offsets[filled]] = True
        whole = self._unsafe_rows(block)
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        if len(whole):
            usual = ~np.isin(rows, whole)
            starts, ends, rows = starts[usual], ends[usual], rows[usual]
        leading = np.isin(starts, offsets)
        hashes = span_hashes(data, starts, ends)
        hashes[leading] = mix(hashes[leading])
        at, lengths, ids = self._find(data, hashes, starts, ends, leading)
        counts = np.bincount(rows, weights=lengths, minlength=block.size).astype(np.int64)
        out = ids[ragged_ranges(at, lengths)] if with_ids else ids[:0]
        for row in whole:
            own = self.encode_whole(block.text(row).decode())
            place = int(counts[:row].sum())
            counts[row] = len(own)
            out = np.concatenate([out[:place], own, out[place:]]) if with_ids else out
        return counts, out

    def _unsafe_rows(self, block: Block) -> np.ndarray:
        if not (block.data >= 0xE1).any() and not (block.data == 0xC2).any():
            return np.zeros(0, np.int64)
        at = np.array([m.start() for m in self.unsafe.finditer(block.data)], np.int64)
        return np.unique(np.searchsorted(block.offsets, at, side="right") - 1)

    def _find(self, data, hashes, starts, ends, leading) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place and number of each pre-token's ids, and the ids."""
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        new = first[~known]
        raw = data.tobytes()
        ids, counts = self.encode([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)], leading[new])
        new_starts = len(self.ids) + np.cumsum(counts) - counts
        place, lengths = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        place[known], lengths[known] = self.starts[at[known]], self.lengths[at[known]]
        place[~known], lengths[~known] = new_starts, counts
        ids = np.concatenate([self.ids, ids])
        if len(self.hashes) + len(new) <= REMEMBERED:
            self.ids = ids
            self.hashes = np.insert(self.hashes, at[~known], distinct[~known])
            self.starts = np.insert(self.starts, at[~known], new_starts)
            self.lengths = np.insert(self.lengths, at[~known], counts)
        return place[back], lengths[back], ids


class BytePretokens(Pretokens):
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library."""

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    unsafe = _WIDE_SPACES

    def __init__(self, path: str) -> None:
        import tiktoken

        super().__init__()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        # Vocabularies of this form write each byte as one character: printable ones as themselves, the rest from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in set(plain))}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self.widths[i] = len(token)

    def begins(self, data, before):
        return _blank(data) & ~_blank(before)

    def encode_whole(self, text):
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def encode(self, parts, leading):
        """Parts that begin with white space and end with a word are encoded side by side, the others one by one."""
        blank = b" \t\n\v\f\r"
        joined = np.array([x[0] in blank and x[-1] not in blank for x in parts], bool)
        counts, found = np.zeros(len(parts), np.int64), [np.zeros(0, np.int32)] * len(parts)
        for i in np.flatnonzero(~joined):
            found[i] = self.encode_whole(parts[i].decode())
            counts[i] = len(found[i])
        side = np.flatnonzero(joined)
        for i in range(0, len(side), 20_000):
            own = side[i : i + 20_000]
            ids = self.encode_whole(b"".join([parts[k] for k in own]).decode())
            ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(parts[k]) for k in own])) + 1
            counts[own] = np.diff(ends, prepend=0)
            for k, a, b in zip(own.tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                found[k] = ids[a:b]
        return (np.concatenate(found) if found else np.zeros(0, np.int32)), counts


class PieceCounts(Pretokens):
    """Piece counts under a sentencepiece model whose pieces hold no line end and no space behind a letter.

    Only numbers of pieces are kept, no ids.
    """

    unsafe = _SPACE_MARK

    def __init__(self, path: str) -> None:
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any("\n" in x or "▁" in x.lstrip("▁") for x in pieces):
            raise ValueError("pieces of this model can reach across words, so words can't be counted one by one")

    def begins(self, data, before):
        return (data == 0x0A) | (data == 0x20) & (before != 0x20)

    def encode_whole(self, text):
        return np.zeros(len(self.model.encode(text, num_threads=1)), np.int32)

    def encode(self, parts, leading):
        """A line end before each part keeps the model from adding a space; both of its pieces are taken off again."""
        texts = [("\n " if first else "\n") + x.decode() for x, first in zip(parts, leading.tolist(), strict=True)]
        counts = np.array([len(x) - 2 for x in self.model.encode(texts, num_threads=1)], np.int64) if texts else np.zeros(0, np.int64)
        return np.zeros(0, np.int32), counts


def _blank(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


@lru_cache(maxsize=2)
def pretokens(kind: Callable[[str], Pretokens], path: str) -> Pretokens:
    """The worker's own finder for a vocabulary file."""
    return kind(path)
