"""Token counts of documents without materialising token ids.

Pieces are counted once for each distinct pre-token of a block of documents.
Joined to how often each document holds the pre-token, they add up to the
document's count.  Null and empty texts have no tokens; repeated rows give
repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.pretokens import PieceCounts, pretokens
from harvestpanel.llm.text_blocks import blocks


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than limit tokens) for every document.

    Every executor reads the sentencepiece model at model_path.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = pretokens(PieceCounts, model_path)
        for batch in batches:
            parts = [(np.diff(block.offsets), finder.tokens(block, with_ids=False)[0]) for _, _, block in blocks(batch.column("text"))]
            n_bytes, n_tokens = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*parts, strict=True) if parts else ((), ())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
