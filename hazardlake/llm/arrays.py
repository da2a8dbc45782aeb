"""Array helpers shared by the text operators: words, fingerprints and packed arrays.

Operators hand Spark's Arrow batches to these functions and work on flat NumPy arrays,
so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

_U = np.uint64
_STEP_BYTES = 1 << 22
# The six ASCII white-space bytes that separate words.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over 64 output bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def join_hash(left: np.ndarray, right: np.ndarray, salt: int = 0) -> np.ndarray:
    """Order-sensitive fingerprint of two fingerprints."""
    return mix(left * _U(0x9E3779B97F4A7C15) + mix(right + _U(2 * salt + 1)))


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15)) | _U(1)


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1001, 1257, dtype=np.uint64) * _U(0xD1342543DE82EF95))
    if lower:
        values[65:91] = values[97:123]
    values[WHITE] = 0
    return values


def as_text(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One contiguous string array without nulls (a null text counts as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column.fill_null("") if column.null_count else column


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's offsets in them, without a copy."""
    wide = pa.types.is_large_string(texts.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of many texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hash: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(texts: pa.Array, lower: bool = False) -> Words:
    """White-space separated words with 64-bit fingerprints (A-Z folded with ``lower``)."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data)
    inside = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(_hash_spans(data, start, end, _byte_values(lower)), np.searchsorted(start, offsets), start, end, data)


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(start), np.uint64)
    if not len(start):
        return out
    longest = int((end - start).max())
    factors = np.append(_multipliers(longest), _U(0))
    i = 0
    while i < len(start):  # a few million bytes at a time bound the temporary arrays
        j = max(i + 1, int(np.searchsorted(end, start[i] + _STEP_BYTES, "right")))
        base = start[i]
        part = data[base : end[j - 1]]
        begins = start[i:j] - base
        place = np.arange(len(part)) - np.repeat(begins, np.diff(np.append(begins, len(part))))
        terms = values[part] * factors[np.minimum(place, longest)]
        out[i:j] = np.add.reduceat(terms, begins)
        i = j
    return mix(out + (end - start).astype(np.uint64))


def windows(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Fingerprint of every run of ``size`` neighbours (shorter input: none)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    done, power, level, out = 0, 1, hashes, None
    while True:
        if size & power:
            piece = level[done : done + n]
            out = mix(piece + _U(salt + 77)) if out is None else join_hash(out, piece, salt)
            done += power
        power *= 2
        if power > size:
            return out
        level = join_hash(level[: len(level) - power // 2], level[power // 2 :], salt)


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an unsigned array; equal-weight bytes lie together."""
    values = np.ascontiguousarray(values)
    width = values.dtype.itemsize
    planes = values.view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes) -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(f"u{width}")


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def bucket_edges(values: np.ndarray, buckets: int) -> np.ndarray:
    """Cut sorted fingerprints into ``buckets`` equal ranges of the 64-bit space."""
    cuts = [(i << 64) // buckets for i in range(1, buckets)]
    return np.concatenate(([0], np.searchsorted(values, np.array(cuts, np.uint64)), [len(values)])).astype(np.int64)


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items that together span at most ``most`` (or one item)."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each range ``first[i]:first[i + 1]``; empty ranges give 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    if values.dtype.kind != "f":
        return total[first[1:]] - total[first[:-1]]
    out = np.zeros(len(first) - 1)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full])
    return out
