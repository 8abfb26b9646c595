"""Corpora of token ids in files that give any token by its place.

Ids are kept as directly addressable codes.  An id is split into chunks of eight bits,
lowest first, and level k holds the k-th chunk of all ids that have one.  A bitmap beside
each level says which ids go on, and a directory counts those before every 512th bit.  The
rest of an id is then found at the rank of its bit on the next level, so a read touches
only the bytes of what it reads.

A file begins with MARK and the length of a JSON header, which gives type, place and count
of each array.  Documents lie in ascending order of their ids, those without one first.
Files are written by tasks under names of their own; the table of files lists those of
finished tasks only, so a task that runs again leaves nothing wrong.

Null and empty texts are the end id alone.  Repeated rows are stored each time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel.llm.pretokens import BytePretokens, pretokens
from harvestpanel.llm.storage import share_checkpoints, stored
from harvestpanel.llm.text_blocks import blocks

MARK = b"TOKENS01"
FILE_TOKENS = 1 << 24
READ_TOKENS = 1 << 20
_RANK_BITS = 512
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


def coded(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of all levels."""
    arrays, level, rest = {}, 0, ids.astype(np.uint32)
    while level == 0 or len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(_ONES[bits], np.arange(0, len(bits), _RANK_BITS // 8)) if len(bits) else np.zeros(0, np.int64)
        arrays |= {f"chunks{level}": rest.astype(np.uint8), f"more{level}": bits, f"ranks{level}": np.append(0, np.cumsum(counts)).astype(np.int64)}
        rest, level = rest[more] >> 8, level + 1
    return arrays


def to_bytes(arrays: dict[str, np.ndarray]) -> Iterator[bytes]:
    """The parts of a file, each at a multiple of eight bytes."""
    places, at = {}, 0
    for name, values in arrays.items():
        places[name] = [values.dtype.str, at, len(values)]
        at += -(-values.nbytes // 8) * 8
    header = json.dumps(places).encode()
    header += b" " * (-len(header) % 8)
    yield MARK + len(header).to_bytes(8, "little") + header
    for values in arrays.values():
        yield values.tobytes() + bytes(-values.nbytes % 8)


class TokenFile:
    """Reads tokens from a file's bytes, which may be a memory map."""

    def __init__(self, data: bytes | memoryview | pa.Buffer):
        if bytes(memoryview(data)[:8]) != MARK:
            raise ValueError("not a token file")
        first = 16 + int.from_bytes(memoryview(data)[8:16], "little")
        places = json.loads(bytes(memoryview(data)[16:first]))
        self.arrays = {name: np.frombuffer(data, kind, count, first + at) for name, (kind, at, count) in places.items()}
        self.starts = self.arrays["starts"]

    def _rank(self, level: int, place: int) -> int:
        """How many ids before the place on this level go on to the next."""
        bits, word = self.arrays[f"more{level}"], place // _RANK_BITS
        near = bits[word * _RANK_BITS // 8 : place // 8]
        last = int(bits[place // 8]) & ((1 << place % 8) - 1) if place % 8 else 0
        return int(self.arrays[f"ranks{level}"][word]) + int(_ONES[near].sum()) + last.bit_count()

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from start to end - 1."""
        out, own, level = self.arrays["chunks0"][start:end].astype(np.uint32), np.arange(end - start), 0
        while len(own) and f"chunks{level + 1}" in self.arrays:
            bits = np.unpackbits(self.arrays[f"more{level}"][start // 8 : -(-end // 8)], bitorder="little")
            own = own[bits[start % 8 :][: end - start].astype(bool)]
            start, end, level = self._rank(level, start), self._rank(level, end), level + 1
            out[own] |= self.arrays[f"chunks{level}"][start:end].astype(np.uint32) << np.uint32(8 * level)
        return out


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the tokens of all documents, each with end_id behind it; gives the table of files.

    file, start (ids in the files before it), documents and tokens.  The folder is a path or
    address that all executors reach, by default a new one in the shared folder.
    """
    share_checkpoints(docs.sparkSession)
    folder = folder or f"{docs.sparkSession.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = pretokens(BytePretokens, tokenizer_path)
        system, path = pa.fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        held, written = [], 0

        def save() -> pa.RecordBatch:
            nonlocal held, written
            names, counts, ids = (np.concatenate(x) for x in zip(*[(n.to_numpy(zero_copy_only=False), c, i) for n, c, i in held]))
            known = np.concatenate([n.is_valid().to_numpy(zero_copy_only=False) for n, _, _ in held])
            arrays = {"doc_ids": np.where(known, names, 0).astype(np.int64), "known": known.astype(np.uint8), "starts": np.append(0, np.cumsum(counts)).astype(np.int64)}
            name = f"{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{path}/{name}") as file:
                for part in to_bytes(arrays | coded(ids)):
                    file.write(part)
            row = [[TaskContext.get().partitionId()], [written], [f"{folder}/{name}"], [len(counts)], [len(ids)]]
            held, written = [], written + 1
            return pa.RecordBatch.from_arrays([pa.array(row[2]) if i == 2 else pa.array(x, pa.int64()) for i, x in enumerate(row)], ["part", "number", "file", "documents", "tokens"])

        for batch in batches:
            for first, end, block in blocks(batch.column("text")):
                counts, ids = finder.tokens(block)
                held.append((batch.column("doc_id").slice(first, end - first), counts + 1, np.insert(ids, np.cumsum(counts), end_id)))
                if sum(len(x[2]) for x in held) >= FILE_TOKENS:
                    yield save()
        if held:
            yield save()

    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    files = stored(ordered.mapInArrow(write, "part long, number long, file string, documents long, tokens long"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row stands for a whole file
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "documents", "tokens")


def read_tokens(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian 32-bit numbers) of every document in the files."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, base in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                system, path = pa.fs.FileSystem.from_uri(address)
                with system.open_input_file(path) as file:
                    tokens = TokenFile(file.read_buffer())
                names = pa.array(tokens.arrays["doc_ids"], mask=tokens.arrays["known"] == 0)
                row = 0
                while row < len(names):
                    end = max(row + 1, int(np.searchsorted(tokens.starts, tokens.starts[row] + READ_TOKENS, side="right")) - 1)
                    starts = tokens.starts[row : end + 1]
                    data = pa.py_buffer(tokens.ids(int(starts[0]), int(starts[-1])).astype("<u4"))
                    ids = pa.Array.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer((starts - starts[0]) * 4), data])
                    yield pa.RecordBatch.from_arrays([names[row:end], pa.array(starts[:-1] + base), pa.array(np.diff(starts)), ids.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    row = end

    slots = files.sparkSession.sparkContext.defaultParallelism
    return files.select("file", "start").repartition(max(slots, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
