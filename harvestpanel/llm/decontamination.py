"""Benchmark items that leaked into documents, whole or edited.

Short n-grams of the items are seeds, and so are two runs of n - 1 words around one
changed, missing or added word.  With n = 4, items of 25 or more words are found with up to
a quarter of their words changed or missing, one by one, or with a new word after every third.
A document that holds a seed gives the passage around it, which is aligned with the item, word by word, by the method of
Smith and Waterman.  The score is the best local alignment over the item's length:
1 for a whole copy, less for each edit.

Every seed counts, however frequent it is in the corpus.  Runs of everyday words
bring up passages that have little else of the item; where these hold too few of
its words to reach the least score, the alignment is spared.

Words are compared in lower case (A-Z).  Null or empty texts on either side match
nothing.  Repeated items are compared once, and items shorter than a seed never
match.  Scores of rows without a doc_id, or that share one, are put together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.storage import numbered, settled
from harvestpanel.llm.text_blocks import blocks, gram_hashes, mix, ragged_ranges, whole_grams

_FILTER_BITS = 24
_NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class LeakRules:
    """seed_words: length of seeds, at least 2.  slack: words beside the place of a copy that may belong to it."""

    seed_words: int = 4
    min_score: float = 0.5
    slack: int = 10


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values))


def _seeds(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all seeds, in order of place.

    Two runs have one hash with and without a word between them, so a word may be missing on either side.
    """
    plain = whole_grams(offsets, n)
    places, hashes = [np.flatnonzero(plain)], [gram_hashes(words, n)[plain]]
    runs = gram_hashes(words, n - 1)
    for gap in (0, 1):
        width = 2 * (n - 1) + gap
        at = np.flatnonzero(whole_grams(offsets, width))
        places.append(at)
        hashes.append(mix(mix(runs[at]) + runs[at + width - (n - 1)]))
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(places)[order], np.concatenate(hashes)[order]


def _items(benchmark: DataFrame, n: int) -> DataFrame:
    """item (a key), item_id, hashes of the words, and the seeds with their places."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(batch.column("text")):
                words, lengths = block.word_hashes(lower=True), np.diff(block.word_offsets)
                places, seeds = _seeds(words, block.word_offsets, n)
                rows = block.word_docs[places]
                counts = np.bincount(rows, minlength=block.size)
                columns = [batch.column(x).slice(first, end - first) for x in ("item", "item_id")]
                lists = [_lists(words.view(np.int64), lengths), _lists(seeds.view(np.int64), counts), _lists(places - block.word_offsets[rows], counts)]
                yield pa.RecordBatch.from_arrays([*columns, *lists], ["item", "item_id", "words", "seeds", "places"])

    keyed = benchmark.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("long"), "text").distinct()
    return keyed.mapInArrow(hashed, "item long, item_id long, words array<long>, seeds array<long>, places array<long>")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each seed; it only spares most other n-grams the join."""
    bit = F.col("seed").bitwiseAND((1 << _FILTER_BITS) - 1)
    cells = seeds.select(F.shiftright(bit, 5).alias("cell"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(31).cast("int")).alias("bits"))
    cells = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    bitmap[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).astype(np.uint32)
    return bitmap


def _passages(docs: DataFrame, bitmap: np.ndarray, n: int, reach: int) -> DataFrame:
    """Passages around possible seeds: doc_id, start, words, and the seeds with their places in the document."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, block in blocks(batch.column("text")):
                words, offsets = block.word_hashes(lower=True), block.word_offsets
                hits, seeds = _seeds(words, offsets, n)
                low = seeds & np.uint64((1 << _FILTER_BITS) - 1)
                possible = ((bits[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32)) & np.uint32(1)).astype(bool)
                hits, seeds = hits[possible], seeds[possible]
                rows = block.word_docs[hits]
                new = np.append(True, (rows[1:] != rows[:-1]) | (np.diff(hits) > reach))[: len(hits)]
                firsts = np.flatnonzero(new)
                counts = np.diff(np.append(firsts, len(hits)))
                own = rows[firsts]
                starts = np.maximum(hits[firsts] - reach, offsets[own])
                ends = np.minimum(hits[firsts + counts - 1] + n + reach, offsets[own + 1])
                around = words[ragged_ranges(starts, ends - starts)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + own]), pa.array(starts - offsets[own]), _lists(around, ends - starts), _lists(seeds.view(np.int64), counts), _lists(hits - offsets[rows], counts)],
                    ["doc_id", "start", "words", "seeds", "places"],
                )

    return docs.mapInArrow(find, "doc_id long, start long, words array<long>, seeds array<long>, places array<long>")


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of items with the same row of passages: score, and place behind its last word.

    A match counts 1, a changed, missing or added word -1.  Rows are filled up with 0 in items and 1 in passages.
    """
    slope = np.arange(passages.shape[1] + 1, dtype=np.int32)
    scores = np.zeros((len(items), len(slope)), np.int32)
    best, ends = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        word = items[:, i : i + 1]
        met = np.maximum(scores[:, :-1] + np.where(passages == word, 1, -1), np.maximum(scores[:, 1:] - 1, 0))
        scores = np.concatenate([np.zeros((len(items), 1), np.int32), met], axis=1)
        scores = np.maximum.accumulate(scores + slope, axis=1) - slope  # words added to the passage
        at = scores.argmax(axis=1)
        value = scores[np.arange(len(items)), at]
        ends = np.where((value > best) & (word[:, 0] != 0), at, ends)
        best = np.where(word[:, 0] != 0, np.maximum(best, value), best)
    return best, ends


def _padded(rows: list[np.ndarray], filler: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), filler, np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _aligned(pairs: DataFrame, slack: int, min_score: float) -> DataFrame:
    """Scores of pairs of an item and the part of a passage that it may cover; 0 where min_score is out of reach."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, passages = ([x.values.to_numpy() for x in batch.column(name)] for name in ("item_words", "words"))
            start, low, high = (batch.column(x).to_numpy() for x in ("start", "low", "high"))
            begin = np.maximum(low - start - slack, 0)
            parts = [p[b : max(0, h - s) + len(i) + slack] for p, b, h, s, i in zip(passages, begin.tolist(), high.tolist(), start.tolist(), items, strict=True)]
            scores, ends = np.zeros(len(items)), np.zeros(len(items), np.int64)
            sizes = np.array([max(len(i), len(p)) for i, p in zip(items, parts, strict=True)], np.int64)
            within_reach = np.array([np.isin(i, p).sum() / len(i) >= min_score for i, p in zip(items, parts, strict=True)], bool)
            order = np.flatnonzero(within_reach)
            order = order[np.argsort(sizes[order])]
            at = 0
            while at < len(order):  # rows of about one length at a time
                end = max(at + 1, int(np.searchsorted(sizes[order], sizes[order[at]] * 1.5 + 8)))
                own = order[at : min(end, at + max(1, (1 << 20) // int(sizes[order[end - 1]] + 1)))]
                best, stop = align(_padded([items[k] for k in own], 0), _padded([parts[k] for k in own], 1))
                scores[own], ends[own] = best / np.array([len(items[k]) for k in own]), stop
                at += len(own)
            columns = [batch.column("doc_id"), batch.column("item_id"), pa.array(scores), pa.array(start + begin + ends)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "end_word"])

    return pairs.mapInArrow(score, "doc_id long, item_id long, score double, end_word long")


def leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """doc_id, item_id, score and end_word (where the copy ends) of every item found in a document."""
    items = settled(_items(benchmark, rules.seed_words))
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    seeds = items.select("item", F.explode(F.arrays_zip("seeds", "places")).alias("seed")).select("item", F.col("seed.places").alias("item_place"), F.col("seed.seeds").alias("seed"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    found = settled(_passages(keyed, _seed_filter(seeds), rules.seed_words, longest + rules.slack))
    hits = found.select("doc_id", "start", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("doc_id", "start", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    shift = F.col("place") - F.col("item_place")
    pairs = hits.join(seeds, "seed").groupBy("doc_id", "start", "item").agg(F.min(shift).alias("low"), F.max(shift).alias("high"))
    pairs = pairs.join(found.select("doc_id", "start", "words"), ["doc_id", "start"]).join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
    scored = _aligned(pairs, rules.slack, rules.min_score).where(F.col("score") >= rules.min_score)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best"))
    return best.select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "item_id", "best.score", "best.end_word")


def without_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """The documents in which no benchmark item was found; each row is judged by its own text, whatever its doc_id."""
    rows = numbered(docs)
    found = leaks(rows.select(F.col("row_key").alias("doc_id"), "doc.text"), benchmark, rules).select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(found, "row_key", "left_anti").select("doc.*")
