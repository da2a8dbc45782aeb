"""Removal of word passages that occurred before, found by recompression.

Each text is read as a sequence of words and shortened in rounds: first a run of one word
becomes one symbol, then neighbouring symbols become one wherever a fair coin drawn from
their names says so. A symbol is named by the fingerprint of its parts, so every task gives
equal stretches of text the same names, except near their ends. With each symbol goes the
stretch of words that decided it.

Round one shares the symbols' names. A name that occurs once proves that no window around
its stretch occurs twice, which rules out most of the text. Round two shares fingerprints
of the windows that are left and finds where each occurred first.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.arrays import (
    Words, as_text, bucket_edges, join_hash, mix, pack, pack_sorted, sums, unpack, unpack_sorted, windows, words,
)
from hazardlake.llm.chunks import CHUNK, FIRST_ID, chunk_number, deal, in_order, packed_rows
from hazardlake.llm.tables import shuffle_width

WINDOW_WORDS = 20
ROUNDS = 3
# Bits of a symbol's name that are shared; a chance match only costs a window's check.
_NAME_BITS = 48


def recompress(text: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after ``rounds``: name, and the words [low, high) that decided the symbol.

    ``low`` and ``high`` reach outside the text where its edge took part in the decision.
    """
    n = len(text.hash)
    owner = text.text_of
    joined = np.zeros(n, bool)
    joined[1:] = (text.hash[1:] == text.hash[:-1]) & (owner[1:] == owner[:-1])
    begin = np.flatnonzero(~joined)
    length = np.diff(np.append(begin, n))
    name = np.where(length > 1, join_hash(text.hash[begin], length.astype(np.uint64)), text.hash[begin])
    low, high, owner = begin - 1, begin + length + 1, owner[begin]
    for number in range(rounds):
        left = (mix(name + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        near = owner[1:] == owner[:-1]
        pair = np.append(left[:-1] & ~left[1:] & near, False)
        second = np.append(False, pair[:-1])
        # A symbol that stays alone was decided by the neighbour it might have joined.
        next_high = np.append(np.where(near, high[1:], high[:-1]), high[-1:])
        last_low = np.append(low[:1], np.where(near, low[:-1], low[1:]))
        high = np.where(left, np.maximum(high, next_high), high)
        low = np.where(left, low, np.minimum(low, last_low))
        at = np.flatnonzero(~second)
        with_next = pair[at]
        follow = np.minimum(at + 1, len(name) - 1)
        name = np.where(with_next, join_hash(name[at], name[follow], number + 1), name[at])
        low = np.where(with_next, np.minimum(low[at], low[follow]), low[at])
        high = np.where(with_next, np.maximum(high[at], high[follow]), high[at])
        owner = owner[at]
    return name >> np.uint64(64 - _NAME_BITS), low, high


def _share_names(buckets: int):
    def run(chunk: pa.Table) -> pa.Table:
        text = words(as_text(chunk["text"]))
        names = np.unique(recompress(text)[0]) if len(text.hash) else np.zeros(0, np.uint64)
        edges = bucket_edges(names << np.uint64(64 - _NAME_BITS), buckets)
        full = np.flatnonzero(np.diff(edges)).tolist()
        return packed_rows(full, chunk_number(chunk), names=[pack_sorted(names[edges[b] : edges[b + 1]]) for b in full])

    return run


def _group(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    size = [len(a) for a in arrays]
    return np.concatenate(arrays), np.concatenate(([0], np.cumsum(size))).astype(np.int64)


def _match_names(bucket: pa.Table) -> pa.Table:
    """For each chunk, one bit per name: does another chunk have it too?"""
    names, first = _group([unpack_sorted(x.as_py()) for x in bucket["names"]])
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    twice = np.zeros(len(names), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    bits = [np.packbits(twice[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.table({"bucket": bucket["bucket"], CHUNK: bucket[CHUNK], "bits": pa.array(bits, pa.binary())})


def _candidates(text: Words, size: int, buckets: int, replies: pa.Table) -> np.ndarray:
    """Starts of the windows that may occur twice."""
    ends = text.first[1:][text.text_of]
    alive = np.arange(len(ends)) + size <= ends
    name, low, high = recompress(text)
    names, at, count = np.unique(name, return_inverse=True, return_counts=True)
    edges = bucket_edges(names << np.uint64(64 - _NAME_BITS), buckets)
    repeated = count > 1
    for bucket, bits in zip(replies["bucket"].to_pylist(), replies["bits"].to_pylist(), strict=True):
        a, b = edges[bucket], edges[bucket + 1]
        repeated[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=int(b - a)).astype(bool)
    once = ~repeated[at] & (high - size <= low)
    n = len(ends)
    change = np.bincount(np.maximum(high[once] - size, 0), minlength=n + 2)
    change = change - np.bincount(np.clip(low[once] + 1, 0, n), minlength=n + 2)
    return np.flatnonzero(alive & (np.cumsum(change)[:n] == 0))


def _share_windows(size: int, buckets: int):
    def run(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(chunk):
            return packed_rows([], 0, windows=[], docs=[], again=[])
        chunk = in_order(chunk)
        text = words(as_text(chunk["text"]))
        start = _candidates(text, size, buckets, replies) if len(text.hash) >= size else np.zeros(0, np.int64)
        prints = windows(text.hash, size)[start]
        prints, at, count = np.unique(prints, return_index=True, return_counts=True)
        ids = as_ids(chunk)[text.text_of[start[at]]].astype(np.uint64)
        edges = bucket_edges(prints, buckets)
        full = np.flatnonzero(np.diff(edges)).tolist()
        cut = [slice(edges[b], edges[b + 1]) for b in full]
        return packed_rows(
            full, chunk_number(chunk), windows=[pack_sorted(prints[c]) for c in cut], docs=[pack(ids[c]) for c in cut],
            again=[np.packbits(count[c] > 1).tobytes() for c in cut],
        )

    return run


def as_ids(chunk: pa.Table) -> np.ndarray:
    return chunk["doc_id"].fill_null(int(FIRST_ID)).to_numpy()


def _match_windows(bucket: pa.Table) -> pa.Table:
    """For each chunk: windows that start earlier in another chunk, and those that it
    holds first but more than once."""
    prints, first = _group([unpack_sorted(x.as_py()) for x in bucket["windows"]])
    docs = np.concatenate([unpack(x.as_py()) for x in bucket["docs"]]).view(np.int64)
    order = np.lexsort((docs, prints))
    group = np.append(True, prints[order][1:] != prints[order][:-1])
    later = np.zeros(len(prints), bool)
    later[order] = ~group
    seen, own = [], []
    for a, b, again in zip(first[:-1], first[1:], bucket["again"].to_pylist(), strict=True):
        part, late = prints[a:b], later[a:b]
        twice = np.unpackbits(np.frombuffer(again, np.uint8), count=int(b - a)).astype(bool)
        seen.append(pack_sorted(part[late]))
        own.append(pack_sorted(part[twice & ~late]))
    return pa.table({CHUNK: bucket[CHUNK], "seen": pa.array(seen, pa.binary()), "own": pa.array(own, pa.binary())})


def _find(values: np.ndarray, sorted_list: np.ndarray) -> np.ndarray:
    if not len(sorted_list) or not len(values):
        return np.zeros(len(values), bool)
    return sorted_list[np.minimum(np.searchsorted(sorted_list, values), len(sorted_list) - 1)] == values


def _listed(column: pa.ChunkedArray) -> np.ndarray:
    parts = [unpack_sorted(x) for x in column.to_pylist()]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _remove(size: int, columns: list[str]):
    def run(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = in_order(chunk)
        texts = as_text(chunk["text"])
        text = words(texts)
        prints = windows(text.hash, size)
        repeated = _find(prints, _listed(replies["seen"]))
        own = np.flatnonzero(_find(prints, _listed(replies["own"])))
        _, at = np.unique(prints[own], return_index=True)
        repeated[np.delete(own, at)] = True
        start = np.flatnonzero(repeated)
        start = start[start + size <= text.first[1:][text.text_of[start]]]
        n = len(text.hash)
        change = np.bincount(start, minlength=n + 1) - np.bincount(start + size, minlength=n + 1)
        gone = np.cumsum(change)[:n] > 0
        n_words, n_removed = np.diff(text.first), sums(gone, text.first)
        kept = []
        for i, value in enumerate(texts):
            own_words = value.as_py().encode().split()
            if n_removed[i]:
                own_words = compress(own_words, (~gone[text.first[i] : text.first[i + 1]]).tolist())
            kept.append(b" ".join(own_words))
        out = {c: chunk[c] for c in columns}
        out |= {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table(out | {"kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return run


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, keep_columns: bool = True) -> DataFrame:
    """Remove every word inside a window of ``size`` words that starts earlier elsewhere.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same one (a
    null id comes first; rows that repeat an id count as one document, shorter texts
    first). Windows are judged on the texts as given. Words are separated by ASCII white
    space and compared unchanged; windows are compared by 64-bit fingerprints. Null, empty
    and short texts lose nothing.

    Returns a row per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the
    words that stay, joined by single spaces). With ``keep_columns`` the other columns of
    ``docs``, text included, come along unless their names are among those.
    """
    buckets = max(1, shuffle_width(docs.sparkSession) // 2)
    added = {"doc_id", "n_words", "n_removed", "kept_text"}
    carry = [c for c in docs.columns if c not in added] if keep_columns else []
    rest = [c for c in carry if c != "text"]
    dealt = deal(docs, rest, per_task=3)
    chunks = dealt.groupBy(CHUNK)
    names = chunks.applyInArrow(_share_names(buckets), f"bucket int, {CHUNK} int, names binary")
    bits = names.groupBy("bucket").applyInArrow(_match_names, f"bucket int, {CHUNK} int, bits binary")
    shared = chunks.cogroup(bits.groupBy(CHUNK)).applyInArrow(
        _share_windows(size, buckets), f"bucket int, {CHUNK} int, windows binary, docs binary, again binary"
    )
    found = shared.groupBy("bucket").applyInArrow(_match_windows, f"{CHUNK} int, seen binary, own binary")
    columns = ["doc_id"] + ["text"] * ("text" in carry) + [f"carry{i}" for i in range(len(rest))]
    schema = ", ".join(f"{c} {dealt.schema[c].dataType.simpleString()}" for c in columns)
    out = chunks.cogroup(found.groupBy(CHUNK)).applyInArrow(
        _remove(size, columns), f"{schema}, n_words long, n_removed long, kept_text string"
    )
    kept = [F.col(f"carry{rest.index(c)}").alias(c) if c in rest else F.col(c) for c in docs.columns if c in ["doc_id", *carry]]
    return out.select(*kept, "n_words", "n_removed", "kept_text")
