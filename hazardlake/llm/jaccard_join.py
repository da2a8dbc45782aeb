"""Near-copy classes of documents by a grouped prefix join over word shingles.

Two sets that are similar enough must share one of their first few shingles in any common
order. The order puts frequent shingles last. Documents with equal sets become one class;
classes with the same first shingles and size become one group. Groups that share a first
shingle meet at the smallest of them, and there the members' full sets are compared, in
blocks of bounded size. Only links that join something new leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.arrays import as_text, join_hash, mix, pack, unpack, words
from hazardlake.llm.components import components
from hazardlake.llm.tables import Workspace
from hazardlake.llm.token_files import text_slices

SHINGLE_WORDS = 3
PERCENT = 90
# Counters of shingle frequency; shingles share them by fingerprint. Their number changes
# how many pairs are compared, never the result.
_COUNTERS = 1 << 22
_COUNTER_BLOCKS = 16
# Shingles in one block of sets that are compared in one task. Each set counts as so many
# more, which bounds the number of sets in a block.
BLOCK_SHINGLES = 200_000
_SET_COST = 200
_SLICE_BYTES = 6 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of each text, flat, with offsets.

    A text with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    text = words(texts, lower=True)
    count = np.diff(text.first)
    n = len(text.hash)
    code = text.hash
    for k in range(1, size):
        follow = np.zeros(n, np.uint64)
        follow[: max(n - k, 0)] = text.hash[k:]
        inside = np.arange(n) + k < text.first[1:][text.text_of]
        code = np.where(inside, join_hash(code, follow, k), code)
    whole = np.arange(n) + size <= text.first[1:][text.text_of]
    short = np.flatnonzero((count > 0) & (count < size))
    whole[text.first[short]] = True
    first = np.concatenate(([0], np.cumsum(whole)))[text.first]
    code = code[whole]
    sets = [np.unique(code[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), first


def _count(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.uint32)
        for whole in batches:
            for _, texts in text_slices(whole, "text", _SLICE_BYTES):
                codes, _ = shingle_sets(texts, size)
                counts += np.bincount(codes & np.uint64(_COUNTERS - 1), minlength=_COUNTERS).astype(np.uint32)
        parts = [pack(x) for x in np.split(counts, _COUNTER_BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["block", "counts"])

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            total[block] = total.get(block, 0) + unpack(counts).astype(np.uint64)
    for block, counts in total.items():
        # Four classes for each doubling: close counts need no exact order.
        classes = np.ceil(4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([classes.tobytes()])], ["block", "classes"])


def shingle_frequency(docs: DataFrame, size: int) -> np.ndarray:
    """Frequency class of each counter over all documents (an array of fixed size)."""
    parts = docs.select("text").mapInArrow(_count(size), "block int, counts binary")
    total = parts.repartition(_COUNTER_BLOCKS, "block").mapInArrow(_add_counts, "block int, classes binary")
    rows = sorted(total.collect())
    return np.frombuffer(b"".join(bytes(r["classes"]) for r in rows), np.uint8)


def _set_ids(codes: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """128-bit fingerprint of each set; None for an empty one."""
    full = np.flatnonzero(np.diff(first))
    out: list[bytes | None] = [None] * (len(first) - 1)
    if len(full):
        at = first[:-1][full]
        both = np.stack([np.add.reduceat(mix(codes + np.uint64(k)), at) for k in (11, 12)], axis=1)
        both[:, 0] += np.diff(first)[full].astype(np.uint64)
        raw = both.astype("<u8").tobytes()
        for k, i in enumerate(full.tolist()):
            out[i] = raw[16 * k : 16 * k + 16]
    return out


SIGNATURE = "doc_id long, n_shingles long, set_id binary, prefix_group long, prefix array<long>, outline binary"
# Bins of a set's outline: how many of its shingles have each value of their low bits.
_BINS = 64


def _sign(size: int, percent: int, frequency):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = frequency.value
        for whole in batches:
            for batch, texts in text_slices(whole, "text", _SLICE_BYTES):
                codes, first = shingle_sets(texts, size)
                rank = (classes[codes & np.uint64(_COUNTERS - 1)].astype(np.uint64) << np.uint64(56)) | (codes >> np.uint64(8))
                prefixes, groups = [], []
                for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                    keep = (b - a) - -(-percent * (b - a) // 100) + 1 if b > a else 0
                    prefix = codes[a:b][np.argsort(rank[a:b], kind="stable")[:keep]]
                    prefixes.append(prefix)
                    groups.append(xxhash.xxh64_intdigest(prefix.tobytes(), seed=b - a) - (1 << 63) if keep else None)
                edges = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
                flat = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, np.int64)
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                bins = np.bincount(owner * _BINS + (codes % np.uint64(_BINS)).astype(np.int64), minlength=(len(first) - 1) * _BINS)
                outlines = [row.tobytes() for row in bins.astype(np.int32).reshape(-1, _BINS)]
                arrays = [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(_set_ids(codes, first), pa.binary())]
                arrays += [pa.array(groups, pa.int64()), pa.ListArray.from_arrays(pa.array(edges), pa.array(flat)), pa.array(outlines, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "set_id", "prefix_group", "prefix", "outline"])

    return run


def _possible(percent: int):
    """Leave out the sets of a block that can't be linked with any other there.

    Outlines differ by at most as much as their sets do, and linked sets of sizes a and b
    differ by at most (100 - percent) / (100 + percent) * (a + b).
    """

    def run(block: pa.Table) -> pa.Table:
        outlines = np.array([np.frombuffer(x, np.int32) for x in block["outline"].to_pylist()])
        size = outlines.sum(axis=1)
        kept = np.zeros(len(size), bool)
        for i in range(len(size) - 1):
            apart = np.abs(outlines[i + 1 :] - outlines[i]).sum(axis=1)
            near = apart * (100 + percent) <= (100 - percent) * (size[i + 1 :] + size[i])
            kept[i] |= near.any()
            kept[i + 1 :] |= near
        return block.drop_columns("outline").filter(pa.array(kept))

    return run


def _bring_sets(size: int):
    """Full shingle sets, once for each block where they are to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_slices(whole, "text", _SLICE_BYTES):
                codes, first = shingle_sets(texts, size)
                rows = []
                for i, (own, meetings) in enumerate(zip(_set_ids(codes, first), batch["meetings"].to_pylist(), strict=True)):
                    part = codes[first[i] : first[i + 1]].tobytes()
                    rows += [m | {"codes": part} for m in meetings if m["set_id"] == own]
                yield pa.RecordBatch.from_pylist(rows, _BROUGHT)

    return run


_BROUGHT = pa.schema({"at": pa.int64(), "x": pa.int32(), "y": pa.int32(), "set_id": pa.binary(), "codes": pa.binary()})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of a block's sets."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    codes = np.concatenate(sets)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    new = np.append(True, codes[1:] != codes[:-1])
    shared = ~new | np.append(~new[1:], False)
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    total = np.zeros((m, m), np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((m, width), np.float32)
        part[owner[a:b], column[a:b] - begin] = 1
        total += part @ part.T
    return total.astype(np.int64)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link for each member of a connected part, to the part's first member."""
    left, right = [], []
    unseen = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not unseen[root]:
            continue
        unseen[root] = False
        edge = np.array([root])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & unseen)
            unseen[edge] = False
            left += [root] * len(edge)
            right += edge.tolist()
    return np.array(left, np.int64), np.array(right, np.int64)


def _verify(percent: int):
    def run(block: pa.Table) -> pa.Table:
        ids = block["set_id"].combine_chunks()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["codes"].combine_chunks()]
        size = np.array([len(s) for s in sets])
        both = overlaps(sets)
        linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
        a, b = spanning_links(linked)
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    return run


def _marked(step: Column) -> Column:
    return F.transform("prefix", lambda x: x.bitwiseXOR(F.shiftleft(step, 44)))


def _meetings(signed: DataFrame, percent: int) -> DataFrame:
    """Where sets are to be compared: meeting place ``at`` and blocks ``x`` and ``y`` of it.

    There is one row for each set and each block that its own block meets.
    """
    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("prefix_group").alias("g"), F.first("outline").alias("outline")
    )
    groups = signed.where("n_shingles > 0").groupBy("prefix_group").agg(F.first("prefix").alias("prefix"), F.first("n_shingles").alias("n"))
    # Similar sets have similar sizes: at most one step apart on a scale of such steps. Each
    # group joins its own step and the next, so two that are close enough share one.
    step = F.floor(F.log("n") / (1.0001 * math.log(100 / percent))).cast("long") if percent < 100 else F.col("n")
    at_steps = [_marked(step), _marked(step + 1)]
    shingles = groups.select(F.col("prefix_group").alias("g"), F.explode(F.concat(*at_steps)).alias("shingle"))
    # One shuffle serves the aggregate and the join, as both read it with the same filter.
    shingles = shingles.where("shingle is not null and g is not null").repartition("shingle")
    meeting = shingles.groupBy("shingle").agg(F.min("g").alias("at"), F.max("g").alias("last")).where("at < last")
    met = shingles.join(meeting.select("shingle", "at"), "shingle").select("at", "g")
    inside = classes.groupBy("g").agg(F.count("*").alias("m")).where("m > 1").select(F.col("g").alias("at"), "g")
    members = met.union(inside).distinct().join(classes, "g").select("at", "set_id", "doc_id", "n", "outline")
    places = members.groupBy("at").agg(F.count("*").alias("m"), F.sum(F.col("n") + _SET_COST).alias("total")).where("m > 1")
    places = places.select("at", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Sets of a crowded meeting place are dealt into blocks, and each two blocks meet once.
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    members = members.join(places, "at").withColumn("own", own)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("at", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "set_id", "doc_id", "outline")
    kept = "at long, x int, y int, set_id binary, doc_id long"
    return members.groupBy("at", "x", "y").applyInArrow(_possible(percent), kept)


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Connect documents whose shingle sets have at least ``percent`` % in common.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    separated by ASCII white space, with A-Z lower-cased; a set holds the distinct runs of
    ``size`` words, or the whole sequence if there are fewer. Texts without words are
    linked with nothing. Sets are compared as 64-bit fingerprints of their shingles.

    Returns a row per row: doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links. Rows that repeat an id are judged by their own texts.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select("doc_id", "text")
    space = Workspace(spark, "near_copies")
    frequency = spark.sparkContext.broadcast(shingle_frequency(docs, size))
    signed = space.save(docs.mapInArrow(_sign(size, percent, frequency), SIGNATURE), "signed")
    members = space.save(_meetings(signed, percent), "members")
    # The list of these documents grows with the corpus, so it is never broadcast.
    meetings = members.groupBy("doc_id").agg(F.collect_list(F.struct("at", "x", "y", "set_id")).alias("meetings"))
    wanted = docs.hint("merge").join(meetings, "doc_id").select("text", "meetings")
    blocks = wanted.mapInArrow(_bring_sets(size), "at long, x int, y int, set_id binary, codes binary").groupBy("at", "x", "y")
    links = blocks.applyInArrow(_verify(percent), "a binary, b binary")
    linked = components(links, space)
    # Classes of one document without links are their own component.
    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("m"))
    classes = classes.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").where("m > 1 or component is not null")
    classes = classes.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    least = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(least, "component").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
