"""Token ids of a corpus in ORC files that readers can take stripe by stripe.

Documents are laid out in ascending id order. ORC stores the id lists with its integer
run-length encoding; its row indexes hold the smallest and largest document id of each
row group and a Bloom filter of the ids, so a reader of some documents skips all other
stripes, and many readers can share one file by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.llm.arrays import as_text, slices, text_bytes
from hazardlake.llm.tables import Workspace
from hazardlake.llm.tokenizing import encode_texts

STRIPE_BYTES = 64 << 20
_BATCH_TEXT = 16 << 20
# Larger parts repeat more of their words, which are encoded once.
ENCODE_BYTES = 32 << 20


def text_slices(batch: pa.RecordBatch, column: str, most: int = _BATCH_TEXT) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch so that each part holds at most ``most`` bytes of text (or one text)."""
    texts = as_text(batch.column(column))
    _, offsets = text_bytes(texts)
    for i, j in slices(offsets, most):
        yield batch.slice(i, j - i), texts.slice(i, j - i)


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole, "text", ENCODE_BYTES):
                ids, first = encode_texts(texts, path)
                ids = np.insert(ids.astype(np.int32), first[1:], end_id)
                first = first + np.arange(len(first))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return run


def write_token_files(
    docs: DataFrame, out: str, tokenizer_path: str, end_id: int, stripe_bytes: int = STRIPE_BYTES
) -> str:
    """Encode every whole text, add ``end_id``, and write ORC files in document order.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A null or
    empty text gives just the end id. Null ids come first; rows that repeat an id are all
    written, next to each other. The texts are sorted before they are encoded, since they
    are smaller than their ids. ``out`` must not exist yet.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.mapInArrow(_encode(tokenizer_path, end_id), "doc_id long, ids array<int>")
    (
        tokens.write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.stripe.size", str(stripe_bytes))
        .option("compression", "zstd")
        .orc(out)
    )
    return out


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of token files; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        first = lists.offsets.to_numpy()
        data = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(data[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        arrays = [batch.column("doc_id"), batch.column("file"), pa.array(np.diff(first), pa.int64()), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "file", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of each document in written token files.

    ``start`` counts the ids of all documents before it. It is a running sum inside each
    file plus the totals of earlier files, so no task sees more than one file's rows.
    """
    tokens = read_token_files(spark, path).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))
    rows = tokens.mapInArrow(_checksums, "doc_id long, file string, n_tokens long, ids_crc32 long")
    rows = Workspace(spark, "token_index").save(rows, "rows")
    inside = Window.partitionBy("file").orderBy("doc_id", "ids_crc32", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    # File names don't sort by number once there are more than 100,000 files.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("lowest"))
    earlier = Window.orderBy(F.asc_nulls_first("lowest"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return rows.join(files, "file").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
