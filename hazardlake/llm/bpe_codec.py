"""Byte-pair encoding by a pair occurrence index, and its decoding.

The distinct words of a batch are encoded together: every adjacent pair of symbols that
has a merge rule is filed under that rule's rank with all its places. Ranks are applied in
ascending order, each to all its places at once, and the pairs that a merge creates are
filed under their own ranks. Each document is then put together from its words.

The vocabulary file is one of the tokenizers library with lower-casing, a split into
letters, digits and punctuation, and a mark at the end of each word.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazardlake.llm.arrays import text_bytes
from hazardlake.llm.token_files import ENCODE_BYTES, text_slices
from hazardlake.llm.tokenizing import byte_letters, gather, load_tokenizer


class MergeRules:
    """Merge ranks, symbols and the word split of a vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Regex, pre_tokenizers

        tokenizer = load_tokenizer(path)
        self.normalize = tokenizer.normalizer.normalize_str
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        split = next(p for p in content["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"]
        self.pre_split = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True).pre_tokenize_str
        model = content["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_split = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.size = max(self.vocabulary.values()) + 1
        names = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        key = np.array([self.vocabulary[a] * self.size + self.vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(key, kind="stable")
        self.pairs, self.ranks = key[order], order
        self.merged = np.array([self.vocabulary[a + b] for a, b in merges], np.int64)
        letters = byte_letters()
        self.inner = np.array([self.vocabulary.get(letters[b], -1) for b in range(256)], np.int64)
        self.final = np.array([self.vocabulary.get(letters[b] + self.suffix, -1) for b in range(256)], np.int64)

    def split(self, text: str) -> list[str]:
        """Normalized pieces of a text, by the library's own Unicode tables."""
        return [piece for piece, _ in self.pre_split(self.normalize(text))] if text else []

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge rule, or -1."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], -1)


@lru_cache(maxsize=2)
def load_rules(path: str) -> MergeRules:
    return MergeRules(path)


class PairIndex:
    """Places of each mergeable pair, by rank; the lowest rank is taken first."""

    def __init__(self):
        self.places: dict[int, list[np.ndarray]] = {}
        self.heap: list[int] = []

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        known = ranks >= 0
        ranks, places = ranks[known], places[known]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        begin = [0, *cuts.tolist(), len(ranks)]
        for a, b in zip(begin[:-1], begin[1:], strict=True):
            rank = int(ranks[a])
            if rank in self.places:
                self.places[rank].append(places[a:b])
            else:
                self.places[rank] = [places[a:b]]
                heapq.heappush(self.heap, rank)

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.heap)
        places = self.places.pop(rank)
        return rank, places[0] if len(places) == 1 else np.unique(np.concatenate(places))


def _every_other(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row (as in "aaa"), keep the first, third and so on."""
    joined = np.zeros(len(places), bool)
    joined[1:] = after[places[:-1]] == places[1:]
    at = np.arange(len(places))
    head = np.maximum.accumulate(np.where(joined, 0, at))
    return places[(at - head) % 2 == 0]


def encode_pieces(pieces: pa.Array, rules: MergeRules) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each piece, flat, with offsets; no piece is empty."""
    data, first = text_bytes(pieces)
    symbol = rules.inner[data]
    symbol[first[1:] - 1] = rules.final[data[first[1:] - 1]]
    n = len(symbol)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[first[1:] - 1] = n  # n: no neighbour
    before[first[:-1]] = n
    symbol = np.append(symbol, -1)
    after, before = np.append(after, n), np.append(before, n)
    for k in np.flatnonzero(pc.is_in(pieces, pa.array(rules.special, pieces.type)).to_numpy(zero_copy_only=False)):
        begin, end = first[k], first[k + 1]
        symbol[begin:end], after[begin:end] = -2, n
        symbol[begin] = rules.special[pieces[k].as_py()]
    index = PairIndex()
    places = np.flatnonzero(after[:n] < n)
    index.add(rules.rank(symbol[places], symbol[after[places]]), places)
    pairs, ranks = rules.pairs, rules.ranks
    key_of = np.empty(len(pairs), np.int64)
    key_of[ranks] = pairs
    while index.heap:
        rank, places = index.pop()
        left, right = divmod(int(key_of[rank]), rules.size)
        places = places[(symbol[places] == left) & (symbol[after[places]] == right)]
        if left == right:
            places = _every_other(places, after)
        if not len(places):
            continue
        gone = after[places]
        beyond = after[gone]
        symbol[gone] = -2
        symbol[places] = rules.merged[rank]
        after[places] = beyond
        before[beyond] = places
        before[n] = n
        earlier = before[places]
        a, b = places[beyond < n], earlier[earlier < n]
        both = np.concatenate((a, b))
        both = np.unique(both) if len(a) and len(b) else both
        index.add(rules.rank(symbol[both], symbol[after[both]]), both)
    kept = symbol[:n] >= 0
    return symbol[:n][kept].astype(np.uint32), np.concatenate(([0], np.cumsum(kept)))[first]


def _cut(chunk: str, rules: MergeRules) -> str:
    """The pieces of one chunk, one a line; special tokens stay whole."""
    out, at = [], 0
    for found in rules.special_split.finditer(chunk) if "<" in chunk else ():
        out += rules.split(chunk[at : found.start()]) + [found.group()]
        at = found.end()
    return "\n".join(out + rules.split(chunk[at:]))


def split_chunks(chunks: pa.Array, rules: MergeRules) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all white-space separated chunks in a row, and each chunk's offsets in them.

    Arrow splits plain ASCII; the library's normalizer and split take the other chunks.
    """
    lines = pc.replace_substring_regex(pc.ascii_lower(chunks), f"({rules.pattern})", "\\1\n")
    odd = pc.or_(pc.invert(pc.string_is_ascii(chunks)), pc.match_substring(chunks, "<"))
    lines = pc.replace_with_mask(lines, odd, pa.array([_cut(c, rules) for c in chunks.filter(odd).to_pylist()], lines.type))
    lists = pc.split_pattern(lines, "\n")
    pieces = lists.flatten()
    full = pc.not_equal(pieces, "")
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    return pieces.filter(full), before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def encode_texts(texts: pa.Array, rules: MergeRules) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, flat, and each text's offsets in them.

    Each distinct chunk is split once, and each distinct piece is encoded once.
    """
    lists = pc.split_pattern_regex(texts, r"[ \t\n\x0b\f\r]+")
    chunks = lists.flatten().dictionary_encode()
    pieces, cuts = split_chunks(chunks.dictionary, rules)
    pieces = pieces.dictionary_encode()
    if not len(pieces):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    ids, first = gather(*encode_pieces(pieces.dictionary, rules), pieces.indices.to_numpy())
    ids, first = gather(ids, first[cuts], chunks.indices.to_numpy())
    return ids, first[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def decode_ids(ids: np.ndarray, first: np.ndarray, rules: MergeRules) -> pa.Array:
    """The tokens of each text, joined by spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), rules.names.take(pa.array(ids))), " ")


def _codec(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = load_rules(path)
        for whole in batches:
            for batch, texts in text_slices(whole, "text", ENCODE_BYTES):
                ids, first = encode_texts(texts, rules)
                edges, data = pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4", copy=False))
                as_bytes = pa.Array.from_buffers(pa.binary(), len(texts), [None, edges, data])
                arrays = [batch.column("doc_id"), pa.array(np.diff(first)), as_bytes, decode_ids(ids, first, rules)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "ids", "decoded"])

    return run


def encode_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns a row
    per row: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded (the
    tokens' text joined by spaces, as the vocabulary names no decoder). A null or empty
    text has no ids and decodes to the empty text. No special tokens are added, but those
    written out in a text are recognised.
    """
    schema = "doc_id long, n_tokens long, ids binary, decoded string"
    return docs.select("doc_id", "text").mapInArrow(_codec(tokenizer_path), schema)
