"""Sum-of-squares packing of documents into token sequences of fixed length.

Each document goes to an open sequence chosen so that the squared counts of open
sequences per remaining gap stay smallest. That keeps gaps of every size in supply, so
later documents find one that fits and few sequences end with room to spare.

Which documents share a sequence depends only on their lengths. Documents are dealt into
groups of a bounded size, and each group is packed in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.tables import Workspace
from hazardlake.llm.token_files import ENCODE_BYTES, text_slices
from hazardlake.llm.tokenizing import encode_texts

SEQUENCE_TOKENS = 2048
# Pieces packed together in one task; each group leaves only a few sequences part full.
GROUP_PIECES = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(path: str, end_id: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole, "text", ENCODE_BYTES):
                ids, first = encode_texts(texts, path)
                ids = np.insert(ids, first[1:], np.uint32(end_id)).astype("<u4", copy=False)
                first = first + np.arange(len(first))
                length = np.diff(first)
                pieces = -(-length // size)
                doc = np.repeat(np.arange(len(length)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # The first piece takes the remainder, so every later one is full.
                head = length - (pieces - 1) * size
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * size)
                taken = np.where(piece == 0, head[doc], size)
                at = first[:-1][doc] + start
                sums = np.array([zlib.crc32(ids[a : a + n]) for a, n in zip(at, taken, strict=True)], np.int64)
                arrays = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32())]
                arrays += [pa.array(x.astype(np.int64)) for x in (start, taken, sums)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item; longer items are placed first.

    An item of length s that goes to a sequence with gap g turns one gap g into g - s, so
    the sum of squared counts changes by 2 * (count[g - s] - count[g]) + 2; a filled
    sequence is no longer open, which changes it by 1 - 2 * count[g]. Ties go to the
    smallest gap. A new sequence is started only when no open one has room.
    """
    counts = np.zeros(size + 1, np.int64)  # open sequences by gap
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        s = int(lengths[item])
        now, then = counts[s:], counts[: size + 1 - s]
        change = 2 * (then - now) + 2
        change[0] = 1 - 2 * now[0]
        change[now == 0] = np.iinfo(np.int64).max
        left = int(np.argmin(change))
        if now[left]:
            counts[s + left] -= 1
            where = waiting[s + left].pop()
        else:
            left, where, used = size - s, used, used + 1
        sequence[item], offset[item] = where, size - s - left
        if left:
            counts[left] += 1
            waiting[left].append(where)
    return sequence, offset


def _pack_group(size: int):
    def run(group: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(group.column("length").to_numpy(), size)
        number = (group.column("pack_group")[0].as_py() << 32) + sequence
        group = group.drop_columns("pack_group")
        return group.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    size: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Encode whole texts, add ``end_id`` to each, and pack them into sequences of ``size``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A null or
    empty text is its end id alone. Only documents over ``size`` tokens are cut; the first
    piece takes the remainder. Every row is packed, also when rows repeat an id. Returns a
    row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    space = Workspace(docs.sparkSession, "packing")
    pieces = space.save(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_path, end_id, size), PIECES), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    # Dealt by place in the written table, so repeated rows spread as well.
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(_pack_group(size), PIECES + ", sequence_id long, offset long")
