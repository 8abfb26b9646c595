"""Near copies of documents: a join on the Jaccard similarity of five-word shingles.

The join follows chosen paths.  Each document has a sketch: for each of many
random orders of all shingles, its first one.  A run sends a document down a tree
where nodes look at an order or two, and documents go on together while they share
the first shingle.  Documents that meet in a small bucket are compared.  In a bucket
too large for that, parts of it are compared; documents that a neighbour stands for
leave it, and the rest are split again.  A node has 1 / s branches on average, for
the least similarity s of a link.  So less similar documents thin out from level to
level, while links don't.  Runs are repeated until the chance to miss a link within
some levels is below the target.

Comparing sketches finds clusters that may hold links.  Whole shingle sets are
then compared within clusters, in blocks, so links are exact, and each pair meets
once.  Documents with equal words in equal order are compared as one.

Null and empty texts have no shingles and link to nothing.  Texts of one to four
words are one shingle.  Rows without a doc_id, or with the same one, are one
document in the counts of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.components import components
from harvestpanel.llm.storage import joined, numbered, settled
from harvestpanel.llm.text_blocks import Block, blocks, gram_hashes, mix, whole_grams

SHINGLE_WORDS = 5
ORDERS = 128
_NO_ID = (1 << 63) - 1
_U = np.uint64
_MULTIPLIERS = (mix(np.arange(ORDERS, dtype=_U)) | _U(1)).astype(np.uint32)
_SHIFTS = mix(np.arange(ORDERS, 2 * ORDERS, dtype=_U)).astype(np.uint32)


@dataclass(frozen=True)
class JoinRules:
    """similarity: least Jaccard similarity of a link.  max_missed: chance to miss a pair at that similarity."""

    similarity: float = 0.8
    max_missed: float = 1e-4
    levels: int = 3
    bucket: int = 2048
    near: float = 0.5  # estimated similarity that puts documents into one cluster
    alike: float = 0.8  # estimated similarity at which one document stands for another
    block_documents: int = 1024
    block_words: int = 1_000_000

    @property
    def runs(self) -> int:
        """Runs until the target; each starts with two orders, and later nodes have one, and maybe another."""
        s, met = self.similarity, 1.0
        for _ in range(self.levels):
            met = 1 - (1 - s * met) * (1 - (1 / s - 1) * s * met)
        return math.ceil(math.log(self.max_missed) / (2 * math.log(1 - s * met)))


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, their rows, and one hash for the word sequence of each row."""
    words, rows = block.word_hashes(), block.word_docs
    lengths = np.diff(block.word_offsets)
    with np.errstate(over="ignore"):
        placed = mix(words + mix((np.arange(len(words)) - block.word_offsets[rows]).astype(_U)))
        sums = np.concatenate([[_U(0)], np.cumsum(placed, dtype=_U)])
        whole = mix(sums[block.word_offsets[1:]] - sums[block.word_offsets[:-1]] + lengths.astype(_U))
    complete = whole_grams(block.word_offsets, SHINGLE_WORDS)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    hashes = np.concatenate([gram_hashes(words, SHINGLE_WORDS)[complete], whole[short]])
    owners = np.concatenate([rows[: len(complete)][complete], short])
    if len(short):
        order = np.argsort(owners, kind="stable")
        hashes, owners = hashes[order], owners[order]
    return hashes, owners, whole


def _sketches(docs: DataFrame, runs: int) -> DataFrame:
    """doc_id, text_key, n_words, sketch (a byte for each order), and the first node of each path."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(batch.column("text")):
                hashes, owners, whole = shingles(block)
                starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])[: len(owners)])
                filled, low = owners[starts], hashes.astype(np.uint32)
                values = np.zeros((block.size, ORDERS), np.uint32)
                for i in range(ORDERS if len(starts) else 0):
                    values[filled, i] = np.minimum.reduceat(low * _MULTIPLIERS[i] + _SHIFTS[i], starts)
                nodes = mix(values[:, : 2 * runs].astype(_U) + (np.arange(2 * runs, dtype=_U) << _U(32)))
                small = (values * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(whole.view(np.int64)),
                        pa.array(np.diff(block.word_offsets)),
                        pa.array([x.tobytes() for x in small], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(block.size + 1, dtype=np.int32) * 2 * runs), pa.array(nodes.view(np.int64).ravel())),
                    ],
                    ["doc_id", "text_key", "n_words", "sketch", "nodes"],
                )

    return docs.mapInArrow(sketch, "doc_id long, text_key long, n_words long, sketch binary, nodes array<long>")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of sorted rows that split no group of equal keys, and where their groups begin and end."""
    held: pa.Table | None = None

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[0] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if not table.num_rows:
            continue
        places = bounds(table)
        held = table.slice(places[-2])
        if len(places) > 2:
            yield table.slice(0, places[-2]), places[:-1]
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


class _Forest:
    """Ties rows together with as few edges as their groups need."""

    def __init__(self, size: int):
        self.group = np.arange(size)
        self.edges: list[tuple[int, int]] = []

    def tie(self, row: int, others: np.ndarray) -> None:
        apart = np.unique(self.group[others])
        apart = apart[apart != self.group[row]]
        if len(apart):
            self.edges += [(row, x) for x in apart.tolist()]
            self.group[np.isin(self.group, apart)] = self.group[row]


def _met(sketches: np.ndarray, rules: JoinRules) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Edges between similar rows, and which rows no earlier one stands for."""
    forest, open_rows = _Forest(len(sketches)), np.ones(len(sketches), bool)
    for i in range(len(sketches) - 1):
        if not open_rows[i]:
            continue
        rest = i + 1 + np.flatnonzero(open_rows[i + 1 :])
        same = (sketches[rest] == sketches[i]).mean(axis=1)
        near = (same - 1 / 256) / (1 - 1 / 256)
        forest.tie(i, rest[near >= rules.near])
        open_rows[rest[near >= rules.alike]] = False
    return forest.edges, open_rows


def _compare(bucketed: DataFrame, rules: JoinRules) -> DataFrame:
    """Edges (a, b) between documents that meet, and rows (a, node) of documents of large buckets that go on."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, places in whole_groups(batches, ["node", "part"]):
            ids, nodes = table.column("text_key").to_numpy(), table.column("node").to_numpy()
            large = table.column("parts").to_numpy() > 1
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, ORDERS)
            left, right, on = [], [], []
            for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True):
                pairs, open_rows = _met(sketches[a:b], rules)
                left += [a + x for x, _ in pairs]
                right += [a + y for _, y in pairs]
                if large[a]:
                    on += (a + np.flatnonzero(open_rows)).tolist()
            left, right, on = (np.array(x, np.int64) for x in (left, right, on))
            went, next_nodes = [], []
            for turn in (1, 2):  # the node chooses the next orders: one, and with the rest of the chance another
                with np.errstate(over="ignore"):
                    order = mix(nodes[on].view(_U) + _U(turn))
                taken = (order >> _U(11)) * 2.0**-53 < (1 if turn == 1 else 1 / rules.similarity - 1)
                shared = sketches[on, (order % _U(ORDERS)).astype(np.int64)]
                next_nodes.append(mix(order ^ (shared.astype(_U) << _U(32)))[taken].view(np.int64))
                went.append(ids[on[taken]])
            out, node = np.concatenate([ids[left], *went]), np.concatenate([np.zeros(len(left), np.int64), *next_nodes])
            is_edge = np.arange(len(out)) < len(left)
            other = np.concatenate([ids[right], np.zeros(len(out) - len(left), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(out), pa.array(other, mask=~is_edge), pa.array(node, mask=is_edge)], ["a", "b", "node"])

    return bucketed.mapInArrow(compare, "a long, b long, node long")


def _candidate_edges(sketches: DataFrame, rules: JoinRules) -> DataFrame:
    """Edges that tie together all documents that may be linked."""
    paths = sketches.select("text_key", F.explode("nodes").alias("node"))
    edges = None
    while True:
        sizes = paths.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        parts = F.ceil(F.col("size") / rules.bucket)
        shared = joined(paths, sizes, "node").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("text_key", "node"), F.col("parts")))
        rows = joined(shared, sketches.select("text_key", "sketch"), "text_key").select("node", "part", "parts", "text_key", "sketch")
        met = settled(_compare(rows.repartition("node", "part").sortWithinPartitions("node", "part", "text_key"), rules))
        found = met.where("b is not null").select("a", "b")
        edges = found if edges is None else edges.union(found)
        paths = met.where("node is not null").select(F.col("a").alias("text_key"), "node")
        if paths.isEmpty():
            return edges


def _bits(hashes: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set, and its shared members as bits."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]
    hashes, owners = hashes[new], owners[new]
    _, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = uses > 1
    numbers = np.cumsum(shared) - 1
    own = shared[column]
    bits = np.zeros((size, (int(shared.sum()) + 63) // 64), _U)
    at = numbers[column[own]]
    np.bitwise_or.at(bits, (owners[own], at >> 6), _U(1) << (at & 63).astype(_U))
    return np.bincount(owners, minlength=size), bits


def _exact_links(members: DataFrame, rules: JoinRules) -> DataFrame:
    """Rows (a, null, links): documents that a is linked to in a pair of blocks; and edges (a, b, 0) that tie linked texts together."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, places in whole_groups(batches, ["root", "low", "high"]):
            keys, copies, own_block, low, high = (table.column(x).to_numpy() for x in ("text_key", "copies", "block", "low", "high"))
            texts = table.column("text").combine_chunks()
            counted, edges = np.zeros(len(keys), np.int64), []
            for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True):
                parts = [(first, *shingles(block)) for first, _, block in blocks(texts.slice(a, b - a))]
                sizes, bits = _bits(np.concatenate([x[1] for x in parts]), np.concatenate([x[0] + x[2] for x in parts]), b - a)
                # Where rows share a doc_id, a text may have come with the key of another one, or twice.
                valid = np.concatenate([x[3] for x in parts]).view(np.int64) == keys[a:b]
                valid[1:] &= keys[a + 1 : b] != keys[a : b - 1]
                forest, links = _Forest(b - a), counted[a:b]
                within, second = low[a] == high[a], own_block[a:b] == high[a]
                for i in np.flatnonzero(valid & (within | ~second)).tolist():
                    others = np.flatnonzero(valid & second)
                    others = others[others > i] if within else others
                    both = np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
                    linked = others[both >= rules.similarity * (sizes[others] + sizes[i] - both) - 1e-9]
                    links[i] += copies[a + linked].sum()
                    links[linked] += copies[a + i]
                    forest.tie(i, linked)
                edges += [(a + x, a + y) for x, y in forest.edges]
            some = np.flatnonzero(counted)
            left, right = np.array(edges, np.int64).reshape(-1, 2).T
            partner = pa.array(np.concatenate([keys[right], keys[some]]), mask=np.arange(len(right) + len(some)) >= len(right))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([keys[left], keys[some]])), partner, pa.array(np.concatenate([np.zeros(len(left), np.int64), counted[some]]))], ["a", "b", "links"])

    return members.mapInArrow(link, "a long, b long, links long")


def near_copies(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    n_links counts the other documents of at least the similarity.  Documents that
    links tie together, over others too, are a class, named by its least doc_id.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    sketches = settled(_sketches(keyed, rules.runs))
    copies = settled(sketches.where("n_words > 0").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("n_words").alias("n_words")))
    distinct = sketches.where("n_words > 0").select("text_key", "sketch", "nodes").dropDuplicates(["text_key"])
    clusters = joined(components(_candidate_edges(distinct, rules)).withColumnRenamed("node", "text_key"), copies, "text_key")
    sizes = clusters.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / rules.block_documents), F.ceil(F.sum("n_words") / rules.block_words)).alias("blocks"))
    members = joined(clusters, sizes, "root").withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks"))).join(keyed, "doc_id")
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text_key", "block", "copies", "text")
    found = settled(_exact_links(members.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "text_key"), rules))
    links = found.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    roots = components(found.where("b is not null").select("a", "b")).select(F.col("node").alias("text_key"), F.col("root").alias("class_key"))
    texts = joined(joined(copies, links, "text_key", "left"), roots, "text_key", "left").withColumn("class_key", F.coalesce("class_key", "text_key"))
    names = texts.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    texts = joined(texts, names, "class_key").select("text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = sketches.select("doc_id", F.when(F.col("n_words") > 0, F.col("text_key")).alias("text_key"))
    out = joined(out, texts, "text_key", "left")
    class_id = F.nullif(F.coalesce("class_id", "doc_id"), F.lit(_NO_ID))
    return out.select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """One row of every class, with the least doc_id; rows without a doc_id come last, and rows that share one are told apart."""
    rows = numbered(docs)
    classes = near_copies(rows.select(F.col("row_key").alias("doc_id"), "doc.text"), rules).select(F.col("doc_id").alias("row_key"), "class_id")
    ids = rows.select("row_key", F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(_NO_ID)).alias("id"))
    first = classes.join(ids, "row_key").groupBy("class_id").agg(F.min(F.struct("id", "row_key")).alias("first"))
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").select("doc.*")
