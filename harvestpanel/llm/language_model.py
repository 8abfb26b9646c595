"""Scores of whole documents under a recurrent language model trained on the corpus.

Training goes in rounds.  Each task trains the same starting model on its own
documents, and Spark averages the results, weighted by tokens, as the next round's
start.  Every training document is used in one round.

Frequent words are learned one by one; their number grows with the corpus.  Rare and
unseen ones fall into classes by their form (accents, symbols and the like); the network learns the class, and within
it, words have shares by their count in the training documents.  Counts of the most
frequent words go to all tasks, up to a fixed number; those of other words are joined.

Words are runs without ASCII white space, A-Z in lower case, and each document ends
with an end token.  Null and empty texts are that token alone.  Rows without a doc_id
are training documents.  Repeated rows are scored alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.gru import RecurrentModel
from harvestpanel.llm.storage import settled
from harvestpanel.llm.text_blocks import Block, blocks

END = -1  # stands for the end token among word hashes
FORMS = 12
_BLOCK_BYTES = 12 << 20
_SLICE = 1 << 14  # weights that travel together


@dataclass(frozen=True)
class ModelSize:
    """per_root times the square root of the corpus's tokens are learned one by one, from fewest to most words; counts of shared words go to all tasks.

    With most, tasks share a model of some 200 MB.
    """

    per_root: float = 4.0
    fewest: int = 512
    most: int = 1 << 20
    hidden: int = 12
    shared: int = 1 << 18
    rounds: int = 2

    def classes_and_width(self, tokens: float, distinct: float) -> tuple[int, int]:
        """Classes of about as many words as there are classes, which makes the softmax cheapest."""
        learned = max(1, min(int(distinct), self.most, max(self.fewest, math.ceil(self.per_root * math.sqrt(tokens)))))
        width = math.ceil(math.sqrt(learned))
        return math.ceil(learned / width), width


def _form_values() -> np.ndarray:
    """A word's form is the highest value of its bytes: plain 0, marks 1, accents 2 to 9, symbols 10 and 11."""
    values = np.zeros(256, np.int64)
    for byte in range(0x21, 0x7F):
        if not chr(byte).isalnum():
            values[byte] = 1 if chr(byte) in ".,;:'\"()-?!" else 10 + byte % 2
    values[0x80:0xC0] = 2 + (np.arange(64) >> 1) % 8
    return values


_FORM_VALUES = _form_values()


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and form of each token, end tokens included, and the number in each document."""
    starts, ends = block.word_spans
    words = block.word_hashes(lower=True).view(np.int64)
    forms = np.maximum.reduceat(_FORM_VALUES[block.data], starts) if len(starts) else np.zeros(0, np.int64)
    at = block.word_offsets[1:]
    return np.insert(words, at, END), np.insert(forms, at, 0), np.diff(block.word_offsets) + 1


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def word_counts(docs: DataFrame) -> DataFrame:
    """word (hash), form and uses of every word of the documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in blocks(batch.column("text"), _BLOCK_BYTES):
                words, forms, _ = _tokens(block)
                own, first, uses = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(forms[first]), pa.array(uses)], ["word", "form", "uses"])

    return docs.select("text").mapInArrow(count, "word long, form long, uses long").groupBy("word").agg(F.max("form").alias("form"), F.sum("uses").alias("uses"))


class Vocabulary:
    """The most frequent words with their counts, and the model's ids."""

    def __init__(self, words: np.ndarray, uses: np.ndarray, classes: int, width: int, form_uses: np.ndarray, form_words: np.ndarray):
        """words are in order of frequency; form_uses and form_words cover all words of the corpus by form."""
        self.classes, self.width, self.learned = classes, width, classes * width
        self.total, self.distinct = int(form_uses.sum()), int(form_words.sum())
        order = np.argsort(words)
        self.words, self.uses = words[order], uses[order]
        self.ids = np.where(order < self.learned, order, -1)
        self._form_uses, self._form_words = form_uses, form_words

    def set_shares(self, learned_forms: np.ndarray, learned_uses: np.ndarray) -> None:
        """Each form holds its words that aren't learned one by one, and one unseen word."""
        self.form_uses = self._form_uses - np.bincount(learned_forms, weights=learned_uses, minlength=FORMS)
        self.form_totals = self.form_uses + self._form_words - np.bincount(learned_forms, minlength=FORMS) + 1

    def look_up(self, words: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's id of each token, and its count, or -1 where that isn't shared."""
        if not len(self.words):
            return self.learned + forms, np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        ids = np.where(found, self.ids[at], -1)
        return np.where(ids >= 0, ids, self.learned + forms), np.where(found, self.uses[at], -1)


def _vocabulary(counts: DataFrame, size: ModelSize) -> tuple[Vocabulary, np.ndarray]:
    """The shared vocabulary, and how often each of the model's ids occurs."""
    form_uses, form_words = np.zeros(FORMS), np.zeros(FORMS)
    for row in counts.groupBy("form").agg(F.sum("uses").alias("uses"), F.count("*").alias("words")).collect():
        form_uses[row.form], form_words[row.form] = row.uses, row.words
    classes, width = size.classes_and_width(form_uses.sum(), form_words.sum())
    top = counts.orderBy(F.desc("uses"), "word").limit(max(size.shared, classes * width)).toArrow().sort_by([("uses", "descending"), ("word", "ascending")])
    found, forms, uses = (top[x].to_numpy() for x in ("word", "form", "uses"))
    words = Vocabulary(found, uses, classes, width, form_uses, form_words)
    words.set_shares(forms[: words.learned], uses[: words.learned])
    id_uses = np.zeros(words.learned)
    id_uses[: len(uses)] = uses[: words.learned]
    return words, np.concatenate([id_uses, words.form_uses])


def _average(parts: pa.Table) -> pa.Table:
    """Changes of one slice of the weights, averaged over the parts that trained each of them."""
    total, weight = np.zeros(_SLICE), np.zeros(_SLICE)
    for used, changes, tokens in zip(*(parts[x].to_pylist() for x in ("used", "changes", "tokens"))):
        own = np.unpackbits(np.frombuffer(used, np.uint8)).astype(bool)
        total[own] += np.frombuffer(changes, "<f2") * np.frombuffer(tokens, "<f4")
        weight[own] += np.frombuffer(tokens, "<f4")
    own = weight > 0
    columns = [np.packbits(own), (total[own] / weight[own]).astype("<f2"), weight[own].astype("<f4")]
    return pa.table({"slice": parts["slice"][:1], "team": parts["team"][:1]} | {k: pa.array([x.tobytes()], pa.binary()) for k, x in zip(("used", "changes", "tokens"), columns)})


def _train(docs: DataFrame, model: RecurrentModel, words: Vocabulary) -> None:
    """Train the model: each task on its documents, from the same start.

    What changed travels in slices, in half precision, and only for weights that a task trained.  Tasks are
    averaged in teams, and then the teams; team k has 2 k + 1 tasks, so teams and their number grow alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, words))

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = shared.value
        first, tokens = model.packed(), 0
        model.forget_use()
        for batch in batches:
            for _, _, block in blocks(batch.column("text"), _BLOCK_BYTES):
                found, forms, lengths = _tokens(block)
                model.run(words.look_up(found, forms)[0], lengths, train=True)
                tokens += len(found)
        changes, used = (model.packed() - first).astype("<f2"), model.packed_use()
        model.unpack(first)  # the worker may hold this object for its next task
        for at in range(0, len(changes) if tokens else 0, _SLICE):
            own = np.pad(used[at : at + _SLICE], (0, max(0, at + _SLICE - len(used))))
            if own.any():
                kept = changes[at : at + _SLICE][own[: len(changes) - at]]
                parts = [np.packbits(own), kept, np.full(len(kept), tokens, "<f4")]
                place = [pa.array([x], pa.int64()) for x in (at // _SLICE, math.isqrt(TaskContext.get().partitionId()))]
                yield pa.RecordBatch.from_arrays([*place, *(pa.array([x.tobytes()], pa.binary()) for x in parts)], ["slice", "team", "used", "changes", "tokens"])

    schema = "slice long, team long, used binary, changes binary, tokens binary"
    teams = docs.select("text").mapInArrow(train, schema).groupBy("slice", "team").applyInArrow(_average, schema)
    weights = model.packed()
    for row in teams.groupBy("slice").applyInArrow(_average, schema).toArrow().to_pylist():
        own = np.flatnonzero(np.unpackbits(np.frombuffer(row["used"], np.uint8)))
        weights[row["slice"] * _SLICE + own] += np.frombuffer(row["changes"], "<f2")
    model.unpack(weights)
    shared.unpersist()


def _scored(docs: DataFrame, model: RecurrentModel, words: Vocabulary) -> DataFrame:
    """Scores of each document without what the counts of its rare words add; these words are listed."""
    shared = docs.sparkSession.sparkContext.broadcast((model, words))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = shared.value
        base_total = np.log10(words.total + words.distinct + 1)
        for batch in batches:
            for first, end, block in blocks(batch.column("text"), _BLOCK_BYTES):
                found, forms, lengths = _tokens(block)
                ids, uses = words.look_up(found, forms)
                own = model.run(ids, lengths) / np.log(10)
                rows = np.repeat(np.arange(block.size), lengths)
                logs = np.log10(np.maximum(uses, 0) + 1)
                base = np.bincount(rows, weights=logs, minlength=block.size) - lengths * base_total
                inner = np.where(ids >= words.learned, logs - np.log10(words.form_totals)[forms], 0)
                own += np.bincount(rows, weights=inner, minlength=block.size)
                rare = uses < 0
                n_rare = np.bincount(rows[rare], minlength=block.size)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)).astype(np.int32)), pa.array(found[rare]))
                ids_out = [batch.column(x).slice(first, end - first) for x in ("doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays([*ids_out, pa.array(lengths), pa.array(lengths - n_rare), pa.array(base), pa.array(own), lists], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    return docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>")


def document_scores(docs: DataFrame, size: ModelSize = ModelSize()) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    base_score is that of single words by their add-one smoothed frequency.  Both are log10 probabilities.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), is_held_out(F.col("doc_id")).alias("held_out"), "text")
    training = keyed.where("not held_out")
    counts = settled(word_counts(training))
    words, id_uses = _vocabulary(counts, size)
    model = RecurrentModel(words.classes, words.width, FORMS, id_uses, size.hidden)
    for turn in range(size.rounds):
        part = F.pmod(F.xxhash64("doc_id"), F.lit(size.rounds)) == turn
        _train(training.where(part), model, words)
    scored = settled(_scored(keyed, model, words)).withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "uses"), "word")
    added = rare.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("uses") + 1)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("score") + logs).alias("score"),
    )
