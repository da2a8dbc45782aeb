"""Documents dealt into chunks that a task works on as flat arrays.

A chunk is a fixed function of the document id, so several steps of one query see the same
chunks, and Spark shuffles the texts to them once and reuses that shuffle. Chunks exchange
what they found as packed rows: chunk -> bucket (a range of fingerprints) -> chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.tables import shuffle_width

CHUNK = "chunk"
FIRST_ID = np.iinfo(np.int64).min


def deal(docs: DataFrame, carry: list[str] | None = None, per_task: int = 1) -> DataFrame:
    """Columns chunk, doc_id and text, then those that ``carry`` names as carry0, carry1, ...

    With ``per_task`` above 1 a shuffle partition is worked on as that many smaller chunks, one
    after the other, which takes less memory.
    """
    parts = shuffle_width(docs.sparkSession) * per_task
    columns = [F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias(CHUNK), "doc_id", "text"]
    columns += [F.col(f"`{c}`").alias(f"carry{i}") for i, c in enumerate(carry or [])]
    return docs.select(*columns)


def in_order(chunk: pa.Table) -> pa.Table:
    """Rows of a chunk by document id, null first; rows that repeat an id by text."""
    keys = pa.table({"id": chunk["doc_id"], "size": pc.binary_length(chunk["text"]), "text": chunk["text"]})
    ids = chunk["doc_id"]
    repeated = len(ids) != pc.count_distinct(ids, mode="all").as_py()
    sort = [("id", "ascending"), ("size", "ascending"), ("text", "ascending")] if repeated else [("id", "ascending")]
    return chunk.take(pc.sort_indices(keys, sort_keys=sort, null_placement="at_start"))


def packed_rows(bucket: list[int], chunk: int, **payload: list[bytes]) -> pa.Table:
    columns = {"bucket": pa.array(bucket, pa.int32()), CHUNK: pa.array([chunk] * len(bucket), pa.int32())}
    return pa.table(columns | {k: pa.array(v, pa.binary()) for k, v in payload.items()})


def chunk_number(chunk: pa.Table) -> int:
    return chunk[CHUNK][0].as_py()
