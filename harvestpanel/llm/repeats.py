"""Removal of passages that occur earlier in the corpus, by seed and extend.

A window of so many words is a repeat if the same words start earlier: in a
document with a smaller doc_id, or further up in the same one.  Words inside
repeats are removed.

Documents meet on anchors.  The anchor of a window is its five-word gram of
least hash, so equal windows have equal anchors at the same place.  Neighbouring
windows mostly share an anchor; such a run, with all words around the anchor, is
what an anchor extends to on both sides.  Runs that are equal as a whole repeat
the first of them.  Where an anchor has different runs, as at the ends of a copied
passage, the windows of each run's first occurrence are compared one by one.

Null texts have no words.  Rows without a doc_id come after all others and are told apart
by their texts; those with equal texts don't repeat each other, like rows that are equal
as a whole.  Other rows must not share a doc_id.  Ids stay below 2 ** 62.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel.llm.storage import settled
from harvestpanel.llm.text_blocks import Block, blocks, covered, gram_hashes, mix, ragged_ranges, whole_grams

ANCHOR_WORDS = 5
_TOP, _TOP_SPAN = (1 << 63) - 1, 1 << 62  # ids of rows without one lie this close to the greatest number
_RUN_BITS = 16  # a run's place is its first word and, in the lowest bits, its number of windows


def window_runs(block: Block, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first word in the document, number of windows, anchor hash, hash of all words."""
    hashes, offsets = block.word_hashes(), block.word_offsets
    grams, windows = gram_hashes(hashes, ANCHOR_WORDS), gram_hashes(hashes, window)
    if not len(windows):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    least, at, width, wanted = grams, np.arange(len(grams)), 1, window - ANCHOR_WORDS + 1
    while width < wanted:  # the least of 2, 4, ... neighbours; the last step may overlap
        step = min(width, wanted - width)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    whole = whole_grams(offsets, window)
    begins = whole.copy()
    begins[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    firsts = np.flatnonzero(begins)
    stops = np.flatnonzero(whole & np.append(begins[1:] | ~whole[1:], True))
    counts = stops - firsts + 1
    with np.errstate(over="ignore"):
        words = mix(windows[firsts] + mix(windows[stops] + mix((counts + ((at[firsts] - firsts) << 16)).astype(np.uint64))))
    rows = block.word_docs[firsts]
    return rows, firsts - offsets[rows], counts, grams[at[firsts]], words


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _runs(docs: DataFrame, window: int, distinct: bool) -> DataFrame:
    """Runs as (anchor, run, doc_id, place, copies).  Distinct ones: the first of equal runs in each block, and their number."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, block in blocks(batch.column("text")):
                rows, starts, counts, anchors, words = window_runs(block, window)
                doc_ids, places = ids[first + rows], (starts << _RUN_BITS) + counts
                if not distinct:
                    yield pa.RecordBatch.from_arrays([_signed(words), pa.array(doc_ids), pa.array(places)], ["run", "doc_id", "place"])
                    continue
                order = np.lexsort((places, doc_ids, words))
                new = np.flatnonzero(np.append(True, words[order][1:] != words[order][:-1])[: len(order)])
                own = order[new]
                copies = np.diff(np.append(new, len(order)))
                yield pa.RecordBatch.from_arrays(
                    [_signed(anchors[own]), _signed(words[own]), pa.array(doc_ids[own]), pa.array(places[own]), pa.array(copies)],
                    ["anchor", "run", "doc_id", "place", "copies"],
                )

    schema = "anchor long, run long, doc_id long, place long, copies long" if distinct else "run long, doc_id long, place long"
    return docs.mapInArrow(find, schema)


def _repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """doc_id and place of runs that repeat an earlier one (settled), or may do so in part."""
    by_anchor = Window.partitionBy("anchor")
    by_run = Window.partitionBy("anchor", "run").orderBy("doc_id", "place")
    seen = _runs(docs, window, distinct=True).repartition("anchor")
    seen = seen.withColumn("nth", F.row_number().over(by_run))
    seen = seen.withColumn("total", F.sum("copies").over(by_anchor)).withColumn("runs", F.sum((F.col("nth") == 1).cast("int")).over(by_anchor))
    firsts = seen.where("nth = 1 and total > 1").select("run", F.col("doc_id").alias("first_id"), F.col("place").alias("first_place"), (F.col("runs") > 1).alias("varied"))
    met = _runs(docs, window, distinct=False).join(firsts, "run")
    is_first = (F.col("doc_id") == F.col("first_id")) & (F.col("place") == F.col("first_place"))
    return met.where(~is_first | F.col("varied")).select("doc_id", "place", (~is_first).alias("repeats"))


def _compressed(docs: DataFrame) -> DataFrame:
    """doc_id and the text as compressed bytes, for joins that move all texts."""

    def squeeze(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [compressor.compress(x or b"") for x in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return docs.mapInArrow(squeeze, "doc_id long, text binary")


def _texts(batch: pa.RecordBatch) -> pa.Array:
    expander = zstandard.ZstdDecompressor()
    return pa.array([expander.decompress(x) for x in batch.column("text").to_pylist()], pa.large_binary())


def _partly_repeated(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """doc_id and place of single windows in the runs that occur earlier in another of the runs."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("doc_id").to_numpy(), batch.column("places")
            for first, end, block in blocks(_texts(batch)):
                own = lists.slice(first, end - first)
                places = own.flatten().to_numpy()
                rows = np.repeat(np.arange(block.size), own.value_lengths().to_numpy())
                starts, counts = places >> _RUN_BITS, places & ((1 << _RUN_BITS) - 1)
                at = ragged_ranges(starts, counts)
                rows = np.repeat(rows, counts)
                inside = at + window <= np.diff(block.word_offsets)[rows]  # rows that share an id may differ in length
                at, rows = at[inside], rows[inside]
                hashes = gram_hashes(block.word_hashes(), window)[block.word_offsets[rows] + at]
                yield pa.RecordBatch.from_arrays([_signed(hashes), pa.array(ids[first + rows]), pa.array((at << _RUN_BITS) + 1)], ["words", "doc_id", "place"])

    lists = runs.where("not repeats").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    found = settled(docs.join(lists, "doc_id").select("doc_id", "text", "places").mapInArrow(windows, "words long, doc_id long, place long"))
    firsts = found.groupBy("words").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1").select("words", "first")
    return found.join(firsts, "words").where(F.struct("doc_id", "place") != F.col("first")).select("doc_id", "place")


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text, its words joined by one space, for every document."""
    own = F.lit(_TOP) - F.xxhash64("text").bitwiseAND(F.lit(_TOP_SPAN - 1))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), own).alias("doc_id"), "text")
    runs = settled(_repeated_runs(keyed, window))
    packed = _compressed(keyed)
    single = _partly_repeated(packed, runs, window)
    places = runs.where("repeats").select("doc_id", "place").union(single).groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places")
            for first, end, block in blocks(_texts(batch)):
                n_words = np.diff(block.word_offsets)
                own = lists.slice(first, end - first)
                places = own.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                rows = np.repeat(np.arange(block.size), own.value_lengths().fill_null(0).to_numpy())
                starts, counts = places >> _RUN_BITS, places & ((1 << _RUN_BITS) - 1)
                at, rows = ragged_ranges(starts, counts), np.repeat(rows, counts)
                inside = at + window <= n_words[rows]
                marks = np.zeros(int(block.word_offsets[-1]), bool)
                marks[block.word_offsets[rows[inside]] + at[inside]] = True
                gone = covered(marks, len(marks), window)
                removed = np.bincount(block.word_docs[gone], minlength=block.size)
                kept = [b" ".join(_kept_words(block, row, gone) if removed[row] else block.text(row).split()) for row in range(block.size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(n_words), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    joined = packed.join(places, "doc_id", "left").select("doc_id", "text", "places")
    cleaned = joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") <= _TOP - _TOP_SPAN, F.col("doc_id")))


def _kept_words(block: Block, row: int, gone: np.ndarray) -> list[bytes]:
    first, end = block.word_offsets[row], block.word_offsets[row + 1]
    return [word for word, out in zip(block.text(row).split(), gone[first:end].tolist(), strict=True) if not out]
