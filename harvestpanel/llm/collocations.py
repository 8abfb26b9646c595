"""Phrases whose words occur together far more often than apart, mined in shards.

Texts are read in lower case (A-Z) and cut into pieces at punctuation and line ends;
phrases lie within a piece.  Each shard, a few megabytes of text, is mined completely:
it reports every phrase whose count there reaches the shard's share of the support.  A
phrase that reaches the support in the corpus does so in some shard, so the union of the
reports misses none.  A report also bounds what the silent shards can hold, which settles
most of the union at once.  Then all texts are read again to count what is left exactly.

The union lives in ranges of 64-bit phrase hashes, one task to a range, and leaves as one
bit for each hash slot.  The set of bits has a fixed size, so tasks can share it however
large the corpus; phrases that get through by chance are counted like others and drop out
at the support.

Everything is per language; a null language is ``und``.  Null and empty texts hold no
words.  Repeated rows count each time.  An empty table gives no phrases.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel.llm.storage import stored
from harvestpanel.llm.text_blocks import Block, blocks, gram_hashes, mix, ragged_ranges

SLOT_BITS = 26  # 2 ** 26 slots are 8 MB
RANGE_BYTES = 4 << 20  # text to one range of hashes; a task holds the reports of one range
COUNT_BYTES = 1 << 20  # text counted at once: phrases that may reach the support are copied out of it

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[ord(x) for x in ".,;:!?"]] = 0x0A


def _folded(block: Block) -> Block:
    """The block in lower case, with punctuation turned into line ends."""
    return Block(_FOLDED[block.data], block.offsets)


def _phrases(block: Block, languages: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and first word of each phrase in a folded block: those of one word first, then those of two, and so on."""
    breaks = np.flatnonzero((block.data >= 0x0A) & (block.data <= 0x0D))
    pieces = np.searchsorted(breaks, block.word_spans[0]) + block.word_docs
    words, own = block.word_hashes(), languages[block.word_docs]
    for n in range(1, longest + 1):
        grams = gram_hashes(words, n)
        at = np.flatnonzero(pieces[: len(grams)] == pieces[n - 1 :]) if len(grams) else np.zeros(0, np.int64)
        yield mix(grams[at] ^ own[at]), at


def _report(block: Block, languages: np.ndarray, longest: int, least: int, range_bits: int) -> pa.RecordBatch:
    """By range of hashes, the phrases with at least so many uses in the block, and the most that others can have."""
    keys = np.concatenate([x for x, _ in _phrases(_folded(block), languages, longest)])
    keys.sort()
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    uses = np.diff(starts, append=len(keys)).astype("<u4")
    keys, uses = keys[starts[uses >= least]].astype("<u8", copy=False), uses[uses >= least]
    firsts = np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(63 - range_bits) << np.uint64(1)
    cuts = np.append(np.searchsorted(keys, firsts), len(keys))
    # Fewer shards than the support ask for more than one use; only these report where they found nothing.
    told = np.flatnonzero((np.diff(cuts) > 0) | (least > 1))
    ends = np.append(cuts[told], len(keys))
    lists = [pa.Array.from_buffers(pa.binary(), len(told), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(x)]) for x in (keys, uses)]
    return pa.RecordBatch.from_arrays([pa.array(told), pa.array(np.full(len(told), least - 1)), *lists], ["range", "silent", "keys", "uses"])


def _possible(texts: DataFrame, total: int, support: int, longest: int) -> np.ndarray:
    """Packed bits of the hash slots whose phrases may reach the support."""
    range_bits = min(SLOT_BITS - 3, max(0, math.ceil(math.log2(total / RANGE_BYTES))))
    slots = 1 << (SLOT_BITS - range_bits)

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(batch.column("text")):
                languages = batch.column("language_key").slice(first, end - first).to_numpy().view(np.uint64)
                report = _report(block, languages, longest, max(1, math.ceil(support * len(block.data) / total)), range_bits)
                step = max(1, len(report) // 8)  # sent in parts, so that no side holds a whole report twice
                yield from (report.slice(at, step) for at in range(0, len(report), step))

    def unite(reports: pa.Table) -> pa.Table:
        keys, uses = ([np.frombuffer(x.as_buffer(), kind) for x in reports[name]] for name, kind in (("keys", "<u8"), ("uses", "<u4")))
        silent = reports["silent"].to_numpy()
        most = np.concatenate(uses) - np.repeat(silent, [len(x) for x in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        bound = np.add.reduceat(most[order], starts) + silent.sum() if len(keys) else most
        found = keys[starts][bound >= support] >> np.uint64(64 - SLOT_BITS)
        bits = np.zeros(slots, bool)
        bits[(found & np.uint64(slots - 1)).astype(np.int64)] = True
        return pa.table({"range": reports["range"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    reports = texts.mapInArrow(mine, "range long, silent long, keys binary, uses binary")
    united = reports.groupBy("range").applyInArrow(unite, "range long, bits binary").toArrow()
    packed = np.zeros((1 << range_bits, slots // 8), np.uint8)
    for place, bits in zip(united["range"].to_pylist(), united["bits"].to_pylist()):
        packed[place] = np.frombuffer(bits, np.uint8)
    return packed.ravel()


def phrase_counts(docs: DataFrame, support: int = 30, longest: int = 4) -> DataFrame:
    """lang, phrase (words joined by a space), words and uses of every phrase with at least support uses in its language.

    Each language also has an empty phrase, whose uses are the number of its words.
    """
    language = F.coalesce("lang", F.lit("und"))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("language_key"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    possible = docs.sparkSession.sparkContext.broadcast(_possible(texts, total, support, longest))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = possible.value
        for batch in batches:
            for first, end, block in blocks(batch.column("text"), COUNT_BYTES):
                keys = batch.column("language_key").slice(first, end - first).to_numpy().view(np.uint64)
                block, parts = _folded(block), []
                for n, (phrases, at) in enumerate(_phrases(block, keys, longest), 1):
                    slots = (phrases >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                    likely = np.flatnonzero(packed[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1)
                    _, chosen, uses = np.unique(phrases[likely], return_index=True, return_counts=True)
                    parts.append((at[likely[chosen]], np.full(len(chosen), n), uses))
                at, sizes, uses = (np.concatenate(x) for x in zip(*parts))
                # Each word with one space behind it: a phrase is then one run of bytes.
                starts, ends = block.word_spans
                lengths = ends - starts + 1
                spaced = np.append(block.data, np.uint8(0x20))[ragged_ranges(starts, lengths)]
                offsets = np.append(0, np.cumsum(lengths))
                spaced[offsets[1:] - 1] = 0x20
                widths = offsets[at + sizes] - 1 - offsets[at]
                held = pa.py_buffer(spaced[ragged_ranges(offsets[at], widths)])
                text = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(0, np.cumsum(widths))), held])
                _, rows, own = np.unique(keys, return_index=True, return_inverse=True)
                n_words = np.bincount(own, weights=np.diff(block.word_offsets), minlength=len(rows)).astype(np.int64)
                owners = batch.column("lang").take(pa.array(first + np.append(block.word_docs[at], rows)))
                text = pa.concat_arrays([text.cast(pa.binary()), pa.array([b""] * len(rows), pa.binary())]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([owners, text, pa.array(np.append(sizes, np.zeros(len(rows), np.int64)).astype(np.int32)), pa.array(np.append(uses, n_words))], ["lang", "phrase", "words", "uses"])

    found = texts.mapInArrow(count, "lang string, phrase string, words int, uses long")
    counts = found.groupBy("lang", "phrase").agg(F.max("words").alias("words"), F.sum("uses").alias("uses"))
    return counts.where((F.col("uses") >= support) | (F.col("words") == 0))


def _exact(column: str) -> Column:
    """A count as a number whose products can pass 64 bits."""
    return F.col(column).cast("decimal(18,0)")


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, most: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The first phrases of each language by how firmly their words hold together.

    lang, rank, phrase, a (uses of the phrase), l and r (uses of its two parts at the weakest cut),
    n (words of the language) and score, which is 2,000,000 a / (l + r) rounded down.  Phrases
    that mostly occur inside one longer phrase (inside_percent of their uses) are left out.
    """
    counts = stored(phrase_counts(docs, support, longest))
    phrases = counts.where("words >= 2").select("lang", "phrase", "words", F.col("uses").alias("a"), F.split("phrase", " ").alias("parts"))

    def joined(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", start, length), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("uses").alias(name)), ["lang", side])
    score = F.expr("(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(18,0))) DIV (CAST(l AS DECIMAL(18,0)) + CAST(r AS DECIMAL(18,0)))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    spans = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: joined(i, n)))))
    inner = phrases.where("words >= 3").select("lang", "a", spans.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * inside_percent))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    first = whole.withColumn("rank", rank).where(F.col("rank") <= most)
    totals = counts.where("words = 0").select("lang", F.col("uses").alias("n"))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
