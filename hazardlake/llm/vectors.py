"""Vector tables: which rows count, bounded samples, and packed blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for vectors with finite components that aren't all zero (never null)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_sizes(vectors: DataFrame, column: str) -> list[int]:
    """The numbers of components that occur; vectors compare only with those of the same number."""
    return sorted(r["n"] for r in vectors.select(F.size(column).alias("n")).distinct().collect())


def sample(vectors: DataFrame, column: str, most: int) -> np.ndarray:
    """At most ``most`` vectors, chosen by hash, as a matrix on the driver."""
    rows = vectors.select(column).orderBy(F.xxhash64(column)).limit(most).collect()
    return np.array([r[0] for r in rows], np.float64) if rows else np.zeros((0, 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(column), -1)


def joined(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of ``most`` rows; the last may be shorter."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        while rows + batch.num_rows >= most:
            cut = most - rows
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            batch, held, rows = batch.slice(cut), [], 0
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
