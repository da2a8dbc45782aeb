"""How the tokens of two vocabularies line up in the same texts.

Both vocabularies encode each whole text. Where both have a token that starts with a space
at the same byte, the text splits: such anchors cut it into windows of a few tokens, about a
word each. Texts repeat their words, so a window is known by its token ids, each distinct
window is aligned once, and every place where it occurs takes the result.

Two tokens are linked where their bytes overlap. How many documents hold a link of two ids
is counted over the whole collection: each slice of texts counts its own distinct pairs,
Spark adds them up, and the totals of its pairs go back to each slice.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.arrays import sums, text_bytes
from hazardlake.llm.tables import Workspace
from hazardlake.llm.token_files import text_slices
from hazardlake.llm.tokenizing import byte_letters, encode_texts, gather, load_tokenizer

# Text aligned at a time, which bounds memory.
_STEP_TEXT = 6 << 20
_SPACE = 0x20


@dataclass
class Vocabulary:
    """The bytes of every token: id i has ``data[first[i] : first[i + 1]]``."""

    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in tokens]))))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def spaced(self) -> np.ndarray:
        """Which tokens start with a space."""
        return (self.lengths > 0) & (np.append(self.data, 0)[self.first[:-1]] == _SPACE)


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> Vocabulary:
    """The tokens of a byte-level vocabulary file of the tokenizers library."""
    code = {letter: byte for byte, letter in byte_letters().items()}
    names = {i: t for t, i in load_tokenizer(path).get_vocab(with_added_tokens=True).items()}
    return Vocabulary.of([bytes(code[c] for c in names.get(i, "")) for i in range(max(names) + 1)])


@lru_cache(maxsize=2)
def load_pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """The tokens of a sentencepiece model; control tokens stand for no bytes."""
    model = load_pieces(path)

    def spelled(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()

    return Vocabulary.of([spelled(i) for i in range(model.get_piece_size())])


@lru_cache(maxsize=2)
def _plain_tokenizer(path: str):
    """The byte-level tokenizer that takes special tokens written out in a text as plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(load_tokenizer(path).to_str())
    tokenizer.encode_special_tokens = True
    return tokenizer


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    packed = pa.array(lists, pa.list_(pa.int64()))
    return packed.flatten().to_numpy(), packed.offsets.to_numpy().astype(np.int64)


def encode_spaced(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Byte-level ids of each text with a space before it, flat, with offsets.

    A letter that stands before that space is a token of its own, so it can be put there for
    the shared encoder, which takes texts that start with a word, and cut off again.
    """
    ids, first = encode_texts(pc.binary_join_element_wise("x ", texts, ""), path)
    kept = np.ones(len(ids), bool)
    kept[first[:-1]] = False
    ids, first = ids[kept].astype(np.int64), first - np.arange(len(first))
    special = [t.content for t in load_tokenizer(path).get_added_tokens_decoder().values()]
    written = np.zeros(len(texts), bool)
    for token in special:
        written |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
    if written.any():
        plain = [" " + t for t in texts.filter(pa.array(written)).to_pylist()]
        own, own_first = _flat([e.ids for e in _plain_tokenizer(path).encode_batch_fast(plain, add_special_tokens=False)])
        order = np.arange(len(texts))
        order[written] = len(texts) + np.arange(len(plain))
        ids, first = gather(np.concatenate((ids, own)), np.concatenate((first, own_first[1:] + len(ids))), order)
    return ids, first


@lru_cache(maxsize=2)
def _crosses_words(path: str) -> bool:
    """Whether some token of the model holds a space after another character."""
    model = load_pieces(path)
    return any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))


def encode_pieces(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Sentencepiece ids of each text, flat, with offsets.

    Where no token of the model reaches across words, a text is the row of its words, each of
    which is encoded once. Texts with spaces at either end or next to each other are encoded whole.
    """
    model = load_pieces(path)
    whole = pc.match_substring_regex(texts, "" if _crosses_words(path) else "^ |  | $|^$")
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    coded = lists.flatten().dictionary_encode()
    ids, first = _flat(model.encode(pa.concat_arrays([coded.dictionary, texts.filter(whole)]).to_pylist(), num_threads=1))
    order = coded.indices.to_numpy().astype(np.int64)
    edges = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    # An emptied text has one word, the empty one, in whose place its own ids go.
    order[edges[:-1][whole.to_numpy(zero_copy_only=False)]] = np.arange(len(coded.dictionary), len(first) - 1)
    ids, first = gather(ids, first, order)
    return ids, first[edges]


def _spells(ids: np.ndarray, first: np.ndarray, vocabulary: Vocabulary, texts: pa.Array) -> np.ndarray:
    """Which texts their tokens spell byte for byte."""
    data, cuts = gather(vocabulary.data, vocabulary.first, ids)
    size = np.diff(cuts[first])
    raw, at = text_bytes(texts)
    same = size == np.diff(at)
    differs = data[np.repeat(same, size)] != raw[np.repeat(same, np.diff(at))]
    same[same] = sums(differs, np.concatenate(([0], np.cumsum(size[same])))) == 0
    return same


@dataclass
class Aligned:
    """Links and groups of distinct windows: window i has the links ``link_first[i]`` to
    ``link_first[i + 1]``, each a pair of ids (left << 32 | right)."""

    links: np.ndarray
    link_first: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array


def _listed(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Each range of ids as decimals joined by commas."""
    first = pa.array(np.concatenate(([0], cuts)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(first, pa.array(ids).cast(pa.string())), ",")


def align_windows(ids: np.ndarray, first: np.ndarray, left: Vocabulary, right: Vocabulary) -> Aligned:
    """Align windows, each given as its left ids and then its right ids raised by the left vocabulary's size.

    All windows are laid end to end. The ends of both sides' tokens cut them into segments,
    and each segment is the overlap of one token of either side; ends that both sides share
    close a group.
    """
    split = len(left.lengths)
    is_left = ids < split
    left_ids, right_ids = ids[is_left], ids[~is_left] - split
    left_ends, right_ends = np.cumsum(left.lengths[left_ids]), np.cumsum(right.lengths[right_ids])
    window_ends = left_ends[np.cumsum(is_left)[first[1:] - 1] - 1] if len(first) > 1 else np.zeros(0, np.int64)
    ends = np.sort(np.concatenate((left_ends, right_ends)), kind="stable")
    both = np.append(ends[1:] == ends[:-1], False)
    shared, ends = ends[both], ends[~both]
    links = left_ids[np.searchsorted(left_ends, ends)] << 32 | right_ids[np.searchsorted(right_ends, ends)]
    parts = [_listed(left_ids, np.searchsorted(left_ends, shared, "right")), _listed(right_ids, np.searchsorted(right_ends, shared, "right"))]
    group_first = np.concatenate(([0], np.searchsorted(shared, window_ends, "right")))
    groups = pc.binary_join_element_wise(*parts, "|")
    return Aligned(
        links,
        np.concatenate(([0], np.searchsorted(ends, window_ends, "right"))),
        np.diff(group_first),
        pc.binary_join(pa.ListArray.from_arrays(pa.array(group_first, pa.int32()), groups), ";"),
    )


def _anchors(left_starts: np.ndarray, right_starts: np.ndarray, n_bytes: int) -> np.ndarray:
    """Bytes at which a spaced token of either side starts."""
    here = np.zeros(n_bytes, np.uint8)
    here[left_starts] = 1
    here[right_starts] |= 2
    return np.flatnonzero(here == 3)


def _windows(left_ids: np.ndarray, right_ids: np.ndarray, left: Vocabulary, right: Vocabulary) -> tuple[np.ndarray, pa.Array]:
    """First byte of every window, and the windows' ids as bytes, each distinct one coded once."""
    left_ends, right_ends = np.cumsum(left.lengths[left_ids]), np.cumsum(right.lengths[right_ids])
    left_starts, right_starts = left_ends - left.lengths[left_ids], right_ends - right.lengths[right_ids]
    begins = _anchors(left_starts[left.spaced[left_ids]], right_starts[right.spaced[right_ids]], int(left_ends[-1]))
    from_left = np.append(np.searchsorted(left_starts, begins), len(left_ids))
    from_right = np.append(np.searchsorted(right_starts, begins), len(right_ids))
    merged = np.empty(len(left_ids) + len(right_ids), np.uint32)
    merged[np.arange(len(left_ids)) + np.repeat(from_right[:-1], np.diff(from_left))] = left_ids
    merged[np.arange(len(right_ids)) + np.repeat(from_left[1:], np.diff(from_right))] = right_ids + len(left.lengths)
    first = ((from_left + from_right) * 4).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(first), pa.py_buffer(merged)])
    return begins, coded.dictionary_encode()


def align_slice(texts: pa.Array, left_path: str, right_path: str) -> dict[str, pa.Array | np.ndarray]:
    """Token and link counts, groups and links of each text of a slice.

    ``links`` holds places in ``pairs``, the distinct pairs of linked ids in ascending order;
    ``holders`` says how many texts hold each pair.
    """
    left, right = byte_vocabulary(left_path), piece_vocabulary(right_path)
    n = len(texts)
    spaced = pc.binary_join_element_wise("", texts, " ")
    left_ids, left_first = encode_spaced(texts, left_path)
    right_ids, right_first = encode_pieces(texts, right_path)
    usable = np.diff(text_bytes(texts)[1]) > 0
    usable &= _spells(left_ids, left_first, left, spaced) & _spells(right_ids, right_first, right, spaced)
    chosen = np.flatnonzero(usable)
    left_ids, left_first = gather(left_ids, left_first, chosen)
    right_ids, right_first = gather(right_ids, right_first, chosen)

    def spread(values: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        out[chosen] = values
        return out

    if not len(chosen):
        none = np.zeros(0, np.int64)
        zeros = spread(none)
        return {"n_a": zeros, "n_b": zeros, "n_groups": zeros, "n_links": zeros, "groups": pa.array([""] * n, pa.string()),
                "links": none, "link_first": np.zeros(n + 1, np.int64), "pairs": none, "holders": none}
    begins, coded = _windows(left_ids, right_ids, left, right)
    which = coded.indices.to_numpy().astype(np.int64)
    names = coded.dictionary
    name_first = np.frombuffer(names.buffers()[1], np.int64)[: len(names) + 1] // 4
    aligned = align_windows(np.frombuffer(names.buffers()[2], np.uint32)[: name_first[-1]].astype(np.int64), name_first, left, right)

    text_ends = np.cumsum(np.diff(text_bytes(spaced.take(pa.array(chosen)))[1]))
    window_first = np.concatenate(([0], np.searchsorted(begins, text_ends)))
    pairs, numbered = np.unique(aligned.links, return_inverse=True)
    links, link_first = gather(numbered, aligned.link_first, which)
    link_first = link_first[window_first]
    owner = np.repeat(np.arange(len(chosen)), np.diff(link_first))
    held = np.sort(owner * len(pairs) + links)
    held = held[np.append(True, held[1:] != held[:-1])] % len(pairs)
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(window_first, pa.int32()), aligned.groups.take(coded.indices)), ";")
    place = np.full(n, -1)
    place[chosen] = np.arange(len(chosen))
    return {
        "n_a": spread(np.diff(left_first)),
        "n_b": spread(np.diff(right_first)),
        "n_groups": spread(sums(aligned.n_groups[which], window_first)),
        "n_links": spread(np.diff(link_first)),
        "groups": groups.take(pa.array(place, mask=place < 0)).fill_null(""),
        "links": links,
        "link_first": np.concatenate(([0], np.cumsum(spread(np.diff(link_first))))),
        "pairs": pairs,
        "holders": np.bincount(held, minlength=len(pairs)),
    }


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_SLICE_BITS = 28


def _align(left_path: str, right_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << _SLICE_BITS
        for whole in batches:
            for batch, texts in text_slices(whole, "text", _STEP_TEXT):
                found = align_slice(texts, left_path, right_path)
                n, size = len(texts), len(found["pairs"])
                # The first row of a slice carries the pairs of all its texts.
                once = pa.array([0] + [size] * n, pa.int32())
                edges, data = (found["link_first"] * 4).astype(np.int32), found["links"].astype("<u4")
                columns = {
                    "slice": pa.array(np.full(n, number)),
                    "doc_id": batch.column("doc_id"),
                    **{c: pa.array(found[c]) for c in _COUNTS},
                    "groups": found["groups"],
                    "links": pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(edges), pa.py_buffer(data)]),
                    "pairs": pa.ListArray.from_arrays(once, pa.array(found["pairs"])),
                    "holders": pa.ListArray.from_arrays(once, pa.array(found["holders"])),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
                number += 1

    return run


def _add_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Sums over each text's links, from the collection's totals of the slice's pairs."""
    totals = totals.sort_by("pair")
    links = texts["links"].combine_chunks()
    links = pa.concat_arrays(links.chunks) if isinstance(links, pa.ChunkedArray) else links
    _, offsets, data = links.buffers()
    first = np.frombuffer(offsets, np.int32)[links.offset : links.offset + len(links) + 1] // 4
    place = np.frombuffer(data, "<u4")[first[0] : first[-1]] if data is not None and first[-1] > first[0] else np.zeros(0, np.int64)
    first = (first - first[0]).astype(np.int64)
    count, best = totals["count"].to_numpy(), totals["best"].to_numpy().astype(np.int64)
    out = texts.drop_columns(["slice", "links"])
    return out.append_column("n_best", pa.array(sums(best[place], first))).append_column("count_sum", pa.array(sums(count[place], first)))


def align_tokens(
    docs: DataFrame, left_path: str, right_path: str, digest: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) with those of a sentencepiece model (B).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Both sides
    encode each whole text after one space. Returns a row per row, with counts as long:

    * doc_id, n_a and n_b (tokens), n_groups (stretches between ends that both sides share)
      and n_links (pairs of tokens whose bytes overlap);
    * groups: each group's A ids, a bar and its B ids, as in ``11,12|21;13|22,23``. These
      texts are several times longer than the documents; ``digest`` can replace them by a
      function of them, as text, before anything is written;
    * n_best and count_sum: with a pair's count being the number of texts that hold it linked,
      the links whose count is the highest of their A id, and the sum of all links' counts.

    Null and empty texts, and texts that the tokens of one side do not spell byte for byte,
    have zeros and empty groups (of which ``digest`` is not taken). Rows that repeat an id
    count as texts of their own.
    """
    schema = "slice long, doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
    schema += ", groups string, links binary, pairs array<long>, holders array<long>"
    aligned = docs.select("doc_id", "text").mapInArrow(_align(left_path, right_path), schema)
    if digest:
        aligned = aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(digest(F.col("groups")).cast("string")))
    aligned = Workspace(docs.sparkSession, "align_tokens").save(aligned, "aligned")
    held = aligned.where(F.size("pairs") > 0).select("slice", F.inline(F.arrays_zip("pairs", "holders")))
    totals = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("count"))
    # One id's partners are at most as many as the other vocabulary has tokens.
    of_left = Window.partitionBy(F.shiftright("pair", 32))
    totals = totals.withColumn("best", F.col("count") == F.max("count").over(of_left))
    answers = held.select("slice", F.col("pairs").alias("pair")).join(totals, "pair")
    answers = answers.select(F.col("slice").alias("of_slice"), "pair", "count", "best")
    texts = aligned.drop("pairs", "holders")
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", groups string, n_best long, count_sum long"
    return texts.groupBy("slice").cogroup(answers.groupBy("of_slice")).applyInArrow(_add_up, schema)
