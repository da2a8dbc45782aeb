"""Language-model scores of documents by prediction by partial matching.

A document is read byte by byte, from its first word to its end, with one separator between
words. A byte is coded in its longest known context (at most MAX_ORDER bytes before it,
across words); if it never followed there, an escape is coded (its share is estimated from
the number of different next bytes) and the next shorter context is tried, without the bytes
that the longer one has already ruled out.

A byte with the MAX_ORDER bytes before it is a gram, and its probability depends on nothing
else. Counts of all grams are kept in a written table, in buckets by the two bytes before the
coded one: contexts of two and more bytes lie in one bucket whole. Shorter contexts have at
most 65,536 entries in any corpus, and every bucket gets them all. Each chunk of documents
asks the buckets for its own grams' probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.arrays import (
    WHITE, Words, as_text, bucket_edges, mix, pack, pack_sorted, sums, unpack, unpack_sorted, words,
)
from hazardlake.llm.chunks import CHUNK, chunk_number, deal
from hazardlake.llm.tables import Workspace, shuffle_width

MAX_ORDER = 5
# Coded between words and after each text; neither can be part of a word.
SEPARATOR, TEXT_END = 0x20, 0x0A
# Bytes, and texts, whose grams are sorted at a time, which bounds memory.
_STEP_BYTES, _TEXT_BITS = 1 << 22, 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_U = np.uint64


def _spelled(text: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, each after MAX_ORDER text ends, and their offsets."""
    after = np.concatenate(([0], np.cumsum(text.end - text.start + 1))).astype(np.int64)
    begin = after[text.first[:-1]]
    size = np.maximum(after[text.first[1:]] - begin, 1) + MAX_ORDER
    first = np.concatenate(([0], np.cumsum(size))).astype(np.int64)
    out = np.full(first[-1], SEPARATOR, np.uint8)
    inner = np.ones(len(out), bool)
    inner[after[1:] - 1 + (first[:-1] + MAX_ORDER - begin)[text.text_of]] = False
    for ends in (first[1:] - 1, *(first[:-1] + k for k in range(MAX_ORDER))):
        out[ends] = TEXT_END
        inner[ends] = False
    out[inner] = _LOWER[text.data[~WHITE[text.data]]]
    return out, first


def _grams(spelled: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct grams of some bytes at a time, sorted; where each begins; the text of each byte.

    A gram holds the byte before the coded one first, then older ones, and the coded one last.
    """
    i = 0
    while i < len(spelled):
        a = int(np.searchsorted(first, i, "right")) - 1
        j = min(i + _STEP_BYTES, int(first[min(a + (1 << _TEXT_BITS), len(first) - 1)]))
        b = int(np.searchsorted(first, j))
        size = np.diff(np.clip(first[a : b + 1], i, j))
        at = np.arange(i, j)
        coded = at - np.repeat(first[a:b], size) >= MAX_ORDER
        at = at[coded]
        gram = np.zeros(len(at), np.uint64)
        for back in (*range(1, MAX_ORDER + 1), 0):
            gram = (gram << _U(8)) | spelled[at - back]
        gram = (gram << _U(_TEXT_BITS)) | np.repeat(np.arange(b - a, dtype=np.uint64), size)[coded]
        gram.sort()
        owner = (gram & _U((1 << _TEXT_BITS) - 1)).astype(np.int64) + a
        gram >>= _U(_TEXT_BITS)
        begin = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])) if len(gram) else np.zeros(0, np.int64)
        if len(begin):
            yield gram[begin], begin, owner
        i = j


def _total(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, weights, len(keys)).astype(np.uint64)


def _gram_counts(spelled: np.ndarray, first: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct grams, and how often each occurs in the training texts."""
    parts = [(gram, np.add.reduceat(train[owner].astype(np.int64), begin)) for gram, begin, owner in _grams(spelled, first)]
    return _total(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def _by_bucket(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings the grams of each bucket together, still sorted, and the buckets' edges."""
    bucket = (mix(np.arange(1 << 16, dtype=np.uint64)) % _U(buckets)).astype(np.int32)[grams >> _U(32)]
    return np.argsort(bucket, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))


def _train_flags(chunk: pa.Table) -> np.ndarray:
    return chunk["carry0"].to_numpy().astype(bool)


COUNTS = f"kind string, bucket int, {CHUNK} int, keys binary, counts binary, n_texts long, pairs array<int>, pair_counts array<long>"


def _count(buckets: int):
    def run(chunk: pa.Table) -> pa.Table:
        text, train = words(as_text(chunk["text"]), lower=True), _train_flags(chunk)
        known, at = np.unique(text.hash, return_inverse=True)
        counts = np.bincount(at, train[text.text_of], len(known)).astype(np.uint64)
        grams, seen = _gram_counts(*_spelled(text), train)
        pairs = np.bincount((((grams >> _U(40)) << _U(8)) | (grams & _U(255))).astype(np.int64), seen, 1 << 16).astype(np.int64)
        order, gram_edges = _by_bucket(grams, buckets)
        parts = {"words": (known, counts, bucket_edges(known, buckets)), "grams": (grams[order], seen[order], gram_edges)}
        rows: list[tuple] = []
        for kind, (key, count, edges) in parts.items():
            for b in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[b], edges[b + 1])
                rows.append((kind, b, chunk_number(chunk), pack_sorted(key[part]), pack(count[part]), 0, None, None))
        met = np.flatnonzero(pairs)
        rows.append(("texts", 0, chunk_number(chunk), None, None, int(train.sum()), met, pairs[met]))
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        names = ["kind", "bucket", CHUNK, "keys", "counts", "n_texts", "pairs", "pair_counts"]
        return pa.table([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def _add_words(bucket: pa.Table) -> pa.Table:
    """Corpus counts of each chunk's words, in the order of their fingerprints."""
    parts = [unpack_sorted(x) for x in bucket["keys"].to_pylist()]
    own = np.concatenate([unpack(x) for x in bucket["counts"].to_pylist()])
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(at, own, len(keys)).astype(np.uint64)
    first = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    replies = [pack(total[at[a:b]]) for a, b in zip(first[:-1], first[1:], strict=True)]
    none = [0] * (len(replies) - 1)
    return pa.table({
        CHUNK: bucket[CHUNK], "bucket": bucket["bucket"], "reply": pa.array(replies, pa.binary()),
        "n_tokens": pa.array([int(total.sum()), *none], pa.int64()), "n_words": pa.array([int((total > 0).sum()), *none], pa.int64()),
    })


def _shorter(entries: np.ndarray) -> np.ndarray:
    """The same next bytes after contexts without their oldest byte."""
    return ((entries >> _U(16)) << _U(8)) | (entries & _U(255))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def gram_log10(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log probability of the last byte of each gram after the others.

    ``grams`` are sorted and hold all that were counted with the same two bytes before the
    coded one; ``pairs`` counts each byte (column) after each one before it (row).
    """
    if not pairs.any():
        return np.full(len(grams), -math.log10(256))
    # Entries of each order from the highest: a context and a next byte, with their count.
    levels = [(grams[counts > 0], counts[counts > 0])]
    for _ in range(MAX_ORDER - 2):
        levels.append(_total(_shorter(levels[-1][0]), levels[-1][1]))
    for table in (pairs.ravel(), pairs.sum(axis=0)):
        met = np.flatnonzero(table)
        levels.append((met.astype(np.uint64), table[met]))
    out, left = np.zeros(len(grams)), np.arange(len(grams))
    # Different bytes that the last context has ruled out, and their count one order lower.
    ruled_kinds, ruled_total = np.zeros(len(grams)), np.zeros(len(grams))
    for k, (entries, count) in enumerate(levels):
        if not len(entries):
            continue
        nodes, begin = np.unique(entries >> _U(8), return_index=True)
        kinds, total = np.diff(np.append(begin, len(entries))), np.add.reduceat(count, begin).astype(np.float64)
        context = grams[left] >> _U(8 * (k + 1))
        node, known = _find(nodes, context)
        use, node, context = left[known], node[known], context[known]
        entry, hit = _find(entries, (context << _U(8)) | (grams[use] & _U(255)))
        rest = kinds[node] - ruled_kinds[use]
        share = np.where(hit, count[entry] - 0.5, rest / 2)
        coded = hit | (rest > 0)
        out[use[coded]] += np.log10(share[coded] / (total[node] - ruled_total[use])[coded])
        ruled_kinds[use] = kinds[node]
        if k < MAX_ORDER:
            below, _ = _find(levels[k + 1][0], _shorter(entries))
            ruled_total[use] = np.add.reduceat(levels[k + 1][1][below], begin)[node]
        done = np.zeros(len(grams), bool)
        done[use[hit]] = True
        left = left[~done[left]]
    out[left] -= np.log10(256 - ruled_kinds[left])
    return out


def _add_grams(pairs):
    def run(bucket: pa.Table) -> pa.Table:
        """Log probabilities of each chunk's grams, in their order."""
        parts = [unpack_sorted(x) for x in bucket["keys"].to_pylist()]
        grams, counts = _total(np.concatenate(parts), np.concatenate([unpack(x) for x in bucket["counts"].to_pylist()]))
        found = gram_log10(grams, counts, pairs.value).view(np.uint64)
        replies = [pack(found[np.searchsorted(grams, p)]) for p in parts]
        return pa.table({CHUNK: bucket[CHUNK], "bucket": bucket["bucket"], "reply": pa.array(replies, pa.binary())})

    return run


def _score(buckets: int, n_tokens: int, n_words: int, n_texts: int):
    def run(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        text, train = words(as_text(chunk["text"]), lower=True), _train_flags(chunk)
        spelled, first = _spelled(text)
        known, at = np.unique(text.hash, return_inverse=True)
        grams, _ = _gram_counts(spelled, first, train)
        order, gram_edges = _by_bucket(grams, buckets)
        edges = {"words": bucket_edges(known, buckets), "grams": gram_edges}
        counts, by_gram = np.zeros(len(known)), np.zeros(len(grams))
        for kind, bucket, reply in zip(*(replies[c].to_pylist() for c in ("kind", "bucket", "reply")), strict=True):
            part = slice(edges[kind][bucket], edges[kind][bucket + 1])
            if kind == "words":
                counts[part] = unpack(reply)
            else:
                by_gram[order[part]] = unpack(reply).view(np.float64)
        score = np.zeros(len(train))
        for gram, begin, owner in _grams(spelled, first):
            each = np.repeat(by_gram[np.searchsorted(grams, gram)], np.diff(np.append(begin, len(owner))))
            low = owner.min()
            part = np.bincount(owner - low, each)
            score[low : low + len(part)] += part
        tokens = np.diff(text.first) + 1
        base = sums(np.log10(counts + 1)[at], text.first) + math.log10(n_texts + 1)
        out = {
            "doc_id": chunk["doc_id"], "held_out": pa.array(~train), "n_tokens": pa.array(tokens),
            "n_known": pa.array(sums((counts > 0)[at], text.first) + (n_texts > 0)),
            "train_tokens": pa.array(np.full(len(tokens), n_tokens)),
            "base_score": pa.array(base - tokens * math.log10(n_tokens + n_words + 1)),
            "score": pa.array(score),
        }
        return pa.table(out)

    return run


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score whole texts with a model learned from the documents that aren't held out.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. ``held_out``
    is a condition on them; null counts as false. A text is its words (separated by ASCII
    white space, A-Z lower-cased) and one end, so a null or empty text is one token.

    Returns a row per row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-one counts of whole words) and
    score (log10 probability under the byte model).
    """
    spark = docs.sparkSession
    space = Workspace(spark, "ppm_scoring")
    buckets = max(1, shuffle_width(spark) // 2)
    flagged = docs.select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("train"))
    chunks = deal(flagged, ["train"]).groupBy(CHUNK)
    counts = space.save(chunks.applyInArrow(_count(buckets), COUNTS), "counts")
    n_texts = counts.agg(F.sum("n_texts")).first()[0] or 0
    pair = counts.where("kind = 'texts'").select(F.explode(F.arrays_zip("pairs", "pair_counts")).alias("p"))
    pairs = np.zeros(1 << 16, np.uint64)
    for place, seen in pair.groupBy("p.pairs").agg(F.sum("p.pair_counts")).collect():  # at most 65,536 rows
        pairs[place] = seen
    asked = {kind: counts.where(F.col("kind") == kind).select("bucket", CHUNK, "keys", "counts").groupBy("bucket") for kind in ("words", "grams")}
    reply = f"{CHUNK} int, bucket int, reply binary"
    by_word = space.save(asked["words"].applyInArrow(_add_words, f"{reply}, n_tokens long, n_words long"), "word_counts")
    n_tokens, n_words = by_word.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    by_gram = asked["grams"].applyInArrow(_add_grams(spark.sparkContext.broadcast(pairs.reshape(256, 256))), reply)
    replies = by_word.select(F.lit("words").alias("kind"), CHUNK, "bucket", "reply").union(
        by_gram.select(F.lit("grams").alias("kind"), CHUNK, "bucket", "reply")
    )
    score = _score(buckets, (n_tokens or 0) + n_texts, (n_words or 0) + (n_texts > 0), n_texts)
    return chunks.cogroup(replies.groupBy(CHUNK)).applyInArrow(score, SCORES)
