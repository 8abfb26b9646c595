"""Best-fit packing of tokenised documents into training sequences.

Documents longer than a sequence are cut; everything else stays whole.  Packing
goes in rounds of one length each, from long to short.  In a round, all pieces
of that length look for the smallest gap that holds them.  Pieces of one length
are alike, and so are gaps of one size, so a piece's rank among its equals
settles which gap it takes.  Gaps then shrink, and the next round begins.

Spark ranks the pieces and places them.  What the rounds need to know of the
corpus is one count for each length, at most as many as a sequence has tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from harvestpanel.llm.pretokens import BytePretokens, pretokens
from harvestpanel.llm.text_blocks import blocks, ragged_ranges

RANK_SLICES = 256


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian 32-bit numbers) of every document.

    A document is its tokens and end_id, so null and empty texts give one piece
    of one token.  Cut documents have full pieces after a first one with the rest.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = pretokens(BytePretokens, tokenizer_path)
        for batch in batches:
            for first, end, block in blocks(batch.column("text")):
                counts, ids = finder.tokens(block)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                totals = counts + 1
                pieces = -(-totals // capacity)
                rows = np.repeat(np.arange(block.size), pieces)
                number = ragged_ranges(np.zeros(block.size, np.int64), pieces)
                head = totals - (pieces - 1) * capacity
                starts = np.where(number > 0, head[rows] + (number - 1) * capacity, 0)
                lengths = np.where(number > 0, capacity, head[rows])
                ends = np.cumsum(lengths) * 4
                data = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(ids)])
                doc_ids = batch.column("doc_id").slice(first, end - first).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(number.astype(np.int32)), pa.array(starts), pa.array(lengths), data.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows are (length, first rank, first sequence, offset), in order: from that
    rank on, pieces of the length fill one sequence after another at the offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # runs of sequences (first, number) by gap
    filled = 0  # has a bit for each gap size that occurs
    rows, sequences = [], 0
    for length in range(capacity, 0, -1):
        left, rank = int(counts[length]), 0
        while left:
            if not filled >> length:
                run = -(-left // (capacity // length))
                gaps[capacity] = [(sequences, run)]
                filled |= 1 << capacity
                sequences += run
            fitting = filled >> length
            gap = length + (fitting & -fitting).bit_length() - 1
            first, run = gaps[gap].pop()
            taken = min(run, left)
            if taken < run:
                gaps[gap].append((first + taken, run - taken))
            elif not gaps[gap]:
                filled ^= 1 << gap
            rows.append((length, rank, first, capacity - gap))
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, taken))
                filled |= 1 << (gap - length)
            left, rank = left - taken, rank + taken
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def place(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """The pieces with sequence_id and offset; pieces (doc_id, piece, length, any others) is read more than once."""
    slices = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SLICES))
    sliced = pieces.withColumn("_slice", slices)
    sizes = sliced.groupBy("length", "_slice").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_slice", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("_base"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row.length] = row.pieces
    plan = best_fit(counts, capacity)
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "_rank"))
            at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            placed = {"sequence_id": pa.array(plan[at, 2] + rank - plan[at, 1]), "offset": pa.array(plan[at, 3])}
            yield pa.RecordBatch.from_arrays([placed[x] if x in placed else batch.column(x) for x in columns], columns)

    inside = F.row_number().over(Window.partitionBy("length", "_slice").orderBy("doc_id", "piece"))
    ranked = sliced.withColumn("_inside", inside).join(bases, ["length", "_slice"]).withColumn("_rank", F.col("_base") + F.col("_inside") - 1)
    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.select(*pieces.columns, "_rank").mapInArrow(settle, schema)
