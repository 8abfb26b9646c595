"""Quality rules by distribution: how far a document's make-up lies from its language.

Every document gives two histograms: of character classes, and of the common
words of its language.  Their sums over all documents of a language are that
language's references.  A document whose Jensen-Shannon distance from either
reference exceeds a limit is rejected, unless it is too short for that
histogram to mean anything.  Plain repetition and length rules come first.

Null texts are empty, and empty texts fail the length rule.  Documents in a
language without a word list, or without one named, are judged by the plain
rules alone.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.text_blocks import Block, blocks, covered, gram_hashes, mix, span_hashes, whole_grams

#: Frequent function words by language, counted in the common-word histogram.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er aus",
    "en": "the of and to in a is that it for on was be with as this by at are from an or have not but",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il",
}

#: Classes of UTF-8 bytes: one bin each for lower case, upper case, digits,
#: white space, sentence marks, other ASCII, and characters beyond ASCII.
_LOWER, _UPPER, _DIGIT, _BLANK, _MARK, _OTHER, _WIDE = range(7)
_CLASSES = 7
_CONTINUED = 7  # later bytes of a character, not counted


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER)
    classes[0x61:0x7B], classes[0x41:0x5B], classes[0x30:0x3A] = _LOWER, _UPPER, _DIGIT
    classes[[0x20, *range(0x09, 0x0E)]] = _BLANK
    classes[list(b".,;:'\"()-?!")] = _MARK
    classes[0x80:0xC0], classes[0xC0:] = _CONTINUED, _WIDE
    return classes


_BYTE_CLASSES = _byte_classes()
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; distances are Jensen-Shannon distances between 0 and 1."""

    min_words: int = 10
    max_repeated_percent: int = 20
    repeat_window: int = 5
    max_class_distance: float = 0.3
    class_min_words: int = 60
    max_word_distance: float = 0.28
    word_min_words: int = 100
    common_words: dict[str, str] = field(default_factory=lambda: COMMON_WORDS)


def _group_sums(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(groups, weights=values, minlength=size).astype(np.int64)


def _class_counts(block: Block) -> np.ndarray:
    """Characters of each class by document."""
    docs = np.repeat(np.arange(block.size, dtype=np.int32), np.diff(block.offsets))
    bins = docs * np.int32(_CLASSES + 1) + _BYTE_CLASSES[block.data].astype(np.int32)
    return np.bincount(bins, minlength=block.size * (_CLASSES + 1)).reshape(block.size, -1)[:, :_CLASSES]


class _WordBins:
    """Finds the bin of each word in the common-word histogram of its document's language."""

    def __init__(self, lists: dict[str, str]):
        self.languages = sorted(lists)
        self.size = 1 + max((len(x.split()) for x in lists.values()), default=0)
        self.tables = []
        for language in self.languages:
            words = [w.encode() for w in lists[language].split()]
            ends = np.cumsum([len(w) for w in words])
            hashes = span_hashes(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends, lower=True)
            order = np.argsort(hashes)
            self.tables.append((hashes[order], order + 1))

    def language_codes(self, languages: pa.Array) -> np.ndarray:
        codes = {x: i for i, x in enumerate(self.languages)}
        return np.array([codes.get(x, -1) for x in languages.to_pylist()], np.int64)

    def counts(self, block: Block, codes: np.ndarray) -> np.ndarray:
        """Common words by document; bin 0 holds all other words."""
        hashes, word_codes = block.word_hashes(lower=True), codes[block.word_docs]
        bins = np.zeros(len(hashes), np.int64)
        for code, (table, places) in enumerate(self.tables):
            own = np.flatnonzero(word_codes == code)
            at = np.minimum(np.searchsorted(table, hashes[own]), len(table) - 1)
            bins[own] = np.where(table[at] == hashes[own], places[at], 0)
        flat = np.bincount(block.word_docs * self.size + bins, minlength=block.size * self.size)
        return flat.reshape(block.size, self.size)


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Character-class and common-word counts of each listed language, summed over all its documents.

    The sums have one row for each listed language, whatever the size of the corpus.
    """

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordBins(rules.common_words)
        totals = np.zeros((len(words.languages), _CLASSES + words.size), np.int64)
        for batch in batches:
            codes = words.language_codes(batch.column("lang"))
            for first, end, block in blocks(batch.column("text")):
                own = codes[first:end]
                both = np.hstack([_class_counts(block), words.counts(block, own)])
                np.add.at(totals, own[own >= 0], both[own >= 0])
        rows, bins = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(bins), pa.array(totals[rows, bins])], ["language", "bin", "total"])

    names = sorted(rules.common_words)
    listed = docs.select("lang", "text").where(F.col("lang").isin(names))
    summed = listed.mapInArrow(sums, "language long, bin long, total long").groupBy("language", "bin").agg(F.sum("total").alias("total"))
    out = {x: (np.zeros(_CLASSES), np.zeros(_WordBins(rules.common_words).size)) for x in names}
    for row in summed.collect():
        classes, words = out[names[row.language]]
        if row.bin < _CLASSES:
            classes[row.bin] = row.total
        else:
            words[row.bin - _CLASSES] = row.total
    return out


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance, 0 to 1, of each row of counts from the reference; 0 where either is empty."""
    totals = counts.sum(axis=1, keepdims=True)
    if not reference.sum():
        return np.zeros(len(counts))
    p, q = counts / np.maximum(totals, 1), np.broadcast_to(reference / reference.sum(), counts.shape)
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(a > 0, middle, 1)), 0).sum(axis=1)

    return np.where(totals[:, 0] > 0, np.sqrt(np.maximum(0, divergence(p) + divergence(q)) / 2), 0)


def _repeated_lines(block: Block) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same document."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    starts = starts[starts < len(block.data)]
    docs = np.searchsorted(block.offsets, starts, side="right") - 1
    ends = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, starts)], block.offsets[docs + 1])
    words = np.searchsorted(block.word_spans[0], ends) > np.searchsorted(block.word_spans[0], starts)
    starts, ends, docs = starts[words], ends[words], docs[words]
    keys = mix(span_hashes(block.data, starts, ends) ^ mix(docs.astype(np.uint64)))
    first = np.unique(keys, return_index=True)[1]
    return np.bincount(docs, minlength=block.size) - np.bincount(docs[first], minlength=block.size)


def _repeated_words(block: Block, window: int) -> np.ndarray:
    """Words inside windows that occur at least twice in their document."""
    total = int(block.word_offsets[-1])
    whole = np.flatnonzero(whole_grams(block.word_offsets, window))
    keys = mix(gram_hashes(block.word_hashes(), window)[whole] ^ mix(block.word_docs[whole].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(total, bool)
    marks[whole[order[1:][same]]] = True
    marks[whole[order[:-1][same]]] = True
    return _group_sums(block.word_docs, covered(marks, total, window), block.size)


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double, base_failed boolean, kept boolean"


def judge(texts: pa.Array, languages: pa.Array, references: dict, rules: QualityRules) -> list[pa.Array]:
    """The columns of MEASURES for a batch of documents."""
    finder, parts = _WordBins(rules.common_words), []
    codes = finder.language_codes(languages)
    for first, end, block in blocks(texts):
        own = codes[first:end]
        classes, words = _class_counts(block), finder.counts(block, own)
        n_words = np.diff(block.word_offsets)
        docs = np.repeat(np.arange(block.size), np.diff(block.offsets))
        symbols = np.bincount(docs[_SYMBOLS[block.data]], minlength=block.size)
        repeated = _repeated_words(block, rules.repeat_window)
        far = np.zeros((2, block.size))
        for code, language in enumerate(finder.languages):
            rows = own == code
            far[0, rows] = jensen_shannon(classes[rows], references[language][0])
            far[1, rows] = jensen_shannon(words[rows], references[language][1])
        failed = (n_words < rules.min_words) | (100 * repeated > rules.max_repeated_percent * n_words)
        kept = ~failed
        kept &= ~((n_words >= rules.class_min_words) & (far[0] > rules.max_class_distance))
        kept &= ~((n_words >= rules.word_min_words) & (far[1] > rules.max_word_distance))
        parts.append([n_words, classes.sum(axis=1) - classes[:, _BLANK], symbols, _repeated_lines(block), repeated, *far, failed, kept])
    if not parts:
        return [pa.array([], t) for t in [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2]
    return [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: doc_id, the measures, and whether it is kept."""
    references = language_references(docs, rules)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = judge(batch.column("text"), batch.column("lang"), references, rules)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *measures], names)

    schema = f"doc_id long, {MEASURES}"
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(report, schema)


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    references = language_references(docs, rules)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(judge(batch.column("text"), batch.column("lang"), references, rules)[-1])

    return docs.mapInArrow(keep, docs.schema)
