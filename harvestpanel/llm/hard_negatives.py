"""Hard negatives: rows of another label that lie close to an anchor, but not as close as its positives.

Vectors are scaled to whole numbers and scored by exact inner products from subset sums.
For each group of eight dimensions, an anchor has a table with the sum of every subset of
its eight components.  Rows are kept as bit planes, one bit of eight dimensions to a byte,
so a byte looks up what its plane adds for the group; planes are then shifted and added.

Rows and anchors are dealt out in blocks of bounded size, and each task scores one block of
rows for one block of anchors.  A task passes on only the first few rows for each anchor.
The positives are found first, as their scores bound the negatives.

Rows with a null id, label or vector, or a null or non-finite component, take no part.  Of
rows that share an id, the one with the least label and vector counts.  Shorter vectors are
read as if they ended in zeros.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel.llm.storage import stored

ROWS = 1 << 14
ANCHORS = 1 << 12
_ROW_TILE, _ANCHOR_TILE = 1 << 11, 1 << 8


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bytes by (row, plane, group of eight dimensions) of whole numbers in two's complement."""
    return np.stack([np.packbits(values >> plane & 1, axis=1, bitorder="little") for plane in range(bits)], axis=1)


def numbers(planes: np.ndarray) -> np.ndarray:
    """The whole numbers by (row, dimension) that the planes hold."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", bits, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """By (group, byte, anchor): the sum of those of the group's eight components whose bits the byte has."""
    kind = np.int16 if np.abs(anchors).sum(axis=1).max(initial=0) < 1 << 15 else np.int64
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    tables = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + groups[:, bit, None]
    return tables


def inner_products(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact scores by (anchor, row)."""
    out = np.empty((len(anchors), len(planes)), np.int64)
    top = planes.shape[1] - 1
    for a in range(0, len(anchors), _ANCHOR_TILE):
        tables = subset_sums(anchors[a : a + _ANCHOR_TILE])
        for r in range(0, len(planes), _ROW_TILE):
            tile, total = planes[r : r + _ROW_TILE], 0
            for plane in range(top, -1, -1):
                added = tables[0].take(tile[:, plane, 0], axis=0)
                for group in range(1, len(tables)):
                    added += tables[group].take(tile[:, plane, group], axis=0)
                total = -added.astype(np.int64) if plane == top else (total << 1) + added
            out[a : a + _ANCHOR_TILE, r : r + _ROW_TILE] = total.T
    return out


def _packed(vectors: DataFrame, scale: int) -> tuple[DataFrame, int, tuple[int, int]]:
    """id, label and planes of the rows that take part, their number, and the numbers of planes and of groups."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = usable.select("id", "label", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    size = usable.agg(F.count("*"), F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    groups = -(-max(size[1] or 0, 1) // 8)
    bits = 1 + max(int(size[2] or 0).bit_length(), int(~size[3] if (size[3] or 0) < 0 else 0).bit_length())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            values = np.zeros((batch.num_rows, groups * 8), np.int64)
            values[np.arange(groups * 8) < lengths[:, None]] = batch.column("vector").flatten().to_numpy()
            planes = bit_planes(values, bits).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([x.tobytes() for x in planes], pa.binary())], ["id", "label", "planes"])

    return stored(one.mapInArrow(pack, "id long, label long, planes binary")), size[0], (bits, groups)


def _read(table: pa.Table, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and planes, in order of ids."""
    table = table.sort_by("id")
    planes = np.frombuffer(b"".join(table["planes"].to_pylist()), np.uint8).reshape(table.num_rows, *shape)
    return table["id"].to_numpy(), table["label"].to_numpy(), planes


def _first(order: list[Column], within: list[str], most: int, frame: DataFrame) -> DataFrame:
    return frame.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    vectors has id, label and vector; anchor says by id which rows are anchors.  An anchor's positives are its best
    rows of the same label.  For each, the best rows of other labels are given whose score is between least_percent
    and most_percent of the positive's.  Higher scores come first, then smaller ids.
    """
    rows, count, shape = _packed(vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector"), scale)
    anchors = rows.where(anchor)
    n_blocks, n_chunks = -(-count // ROWS) or 1, -(-anchors.count() // ANCHORS) or 1

    def met(wanted: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """What find gives for each block of rows with each block of anchors."""
        own_block, own_chunk = F.pmod(F.xxhash64("id"), F.lit(n_blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_chunks))
        left = rows.select("*", own_block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_chunks - 1).cast("long"))).alias("chunk"))
        right = wanted.select("*", own_chunk.alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))
        return left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(find, schema)

    def nearest(block: pa.Table, chunk: pa.Table) -> pa.Table:
        ids, labels, planes = _read(block, shape)
        anchor_ids, anchor_labels, anchor_planes = _read(chunk, shape)
        found = [np.zeros((0, 3), np.int64)]
        for label in np.intersect1d(labels, anchor_labels):
            own, asked = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
            for first in range(0, len(asked), _ANCHOR_TILE):
                part = asked[first : first + _ANCHOR_TILE]
                scores = inner_products(planes[own], numbers(anchor_planes[part]))
                # Scores with places behind them: no two are equal, and smaller ids come first.
                keys = scores * len(own) - np.arange(len(own))
                keys[anchor_ids[part][:, None] == ids[own]] = np.iinfo(np.int64).min + 1
                best = np.argpartition(-keys, min(positives, len(own) - 1), axis=1)[:, :positives]
                a, r = np.repeat(np.arange(len(part)), best.shape[1]), best.ravel()
                other = anchor_ids[part][a] != ids[own][r]
                found.append(np.stack([anchor_ids[part][a], ids[own][r], scores[a, r]], axis=1)[other])
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found).T)))

    def between(block: pa.Table, chunk: pa.Table) -> pa.Table:
        ids, labels, planes = _read(block, shape)
        anchor_ids, anchor_labels, anchor_planes = _read(chunk, shape)
        wanted = chunk.sort_by("id")["positives"].to_pylist()
        found = [np.zeros((0, 5), np.int64)]
        for label in np.unique(anchor_labels):
            own, asked = np.flatnonzero(labels != label), np.flatnonzero(anchor_labels == label)
            for first in range(0, len(asked) if len(own) else 0, _ANCHOR_TILE):
                part = asked[first : first + _ANCHOR_TILE]
                keys = inner_products(planes[own], numbers(anchor_planes[part])) * len(own) + np.arange(len(own))[::-1]
                keys.sort(axis=1)
                for at, line in zip(part, keys):
                    for positive in wanted[at]:
                        score = positive["positive_score"]
                        low, high = -(-least_percent * score // 100), most_percent * score // 100
                        end = np.searchsorted(line, (high + 1) * len(own))
                        start = max(np.searchsorted(line, low * len(own)), end - negatives)
                        if start < end:
                            near, place = np.divmod(line[start:end], len(own))
                            fixed = [np.full(end - start, x) for x in (anchor_ids[at], positive["positive_id"], score)]
                            found.append(np.stack([*fixed, ids[own][len(own) - 1 - place], near], axis=1))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), np.concatenate(found).T)))

    near = met(anchors, nearest, "anchor_id long, positive_id long, positive_score long")
    near = _first([F.desc("positive_score"), F.col("positive_id")], ["anchor_id"], positives, near)
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    wanted = stored(anchors.join(pairs.withColumnRenamed("anchor_id", "id"), "id"))
    far = met(wanted, between, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _first([F.desc("negative_score"), F.col("negative_id")], ["anchor_id", "positive_id"], negatives, far)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
