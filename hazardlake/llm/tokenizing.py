"""Fast exact encoding of whole texts with a byte-level vocabulary of the tokenizers library.

A byte-level split never joins characters across a single space that stands between two
non-space characters, so such spaces cut a text into pieces that can be encoded on their
own. Each distinct piece of a batch is encoded once and its ids are copied to every place
where it occurs; texts repeat their words so often that this is several times faster.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?<=\S) (?=\S)")
# White space beside a space: there the library's split looks across the space.
_UNSAFE = r"(^|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]) | ([\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"
_JOINED = 1000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def _opens_with_space(path: str) -> np.ndarray:
    vocabulary = load_tokenizer(path).get_vocab(with_added_tokens=True)
    flags = np.zeros(max(vocabulary.values()) + 1, bool)
    flags[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
    return flags


def _flat(encodings) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.array(e.ids, np.uint32) for e in encodings]
    first = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int64)
    return np.concatenate(ids) if ids else np.zeros(0, np.uint32), first


# Letters, then ASCII punctuation: the split gives exactly these two parts.
_WORD = r"^(?P<core>\pL+)(?P<tail>[!-/:-@\[-`{-~]*)$"


@lru_cache(maxsize=4)
def _letters_only(path: str):
    """The same model behind a plain line split, for words already in byte-level letters."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer(Tokenizer.from_file(path).model)
    tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
    return tokenizer


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The byte-level alphabet: printable bytes stand for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def _encode_letters(path: str, cores: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all-letter words with a space before each; many words travel in one string.

    Only a word's first token starts with a space, which is how the ids are cut again.
    """
    if not len(cores):
        return np.zeros(0, np.uint32), np.zeros(1, np.int64)
    edges = pa.array([*range(0, len(cores), _JOINED), len(cores)], pa.int32())
    lines = pc.binary_join(pa.ListArray.from_arrays(edges, cores), "\n ").to_pylist()
    table = byte_letters() | {0x0A: "\n"}
    lines = [(" " + x).encode().decode("latin-1").translate(table) for x in lines]
    ids, _ = _flat(_letters_only(path).encode_batch_fast(lines, add_special_tokens=False))
    return ids, np.append(np.flatnonzero(_opens_with_space(path)[ids]), len(ids))


def _stack(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.concatenate([x for x, _ in parts])
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    return ids, np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def _encode_pieces(path: str, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every distinct piece with a space before it."""
    found = pc.extract_regex(pieces, _WORD)
    plain = found.is_valid().to_numpy(zero_copy_only=False)
    tokenizer = load_tokenizer(path)
    odd = [" " + x for x in pieces.filter(pa.array(~plain)).to_pylist()]
    found = found.filter(pa.array(plain))
    cores, tails = (found.field(i).dictionary_encode() for i in (0, 1))
    ids, first = _stack([
        _encode_letters(path, cores.dictionary),
        _flat(tokenizer.encode_batch_fast(tails.dictionary.to_pylist(), add_special_tokens=False)),
        _flat(tokenizer.encode_batch_fast(odd, add_special_tokens=False)),
    ])
    n_cores, n_tails = len(cores.dictionary), len(tails.dictionary)
    # Two parts for each piece: its letters and its punctuation; an odd piece has one, so none is added.
    none = len(first) - 1
    first = np.append(first, first[-1])
    parts = np.full((len(pieces), 2), none, np.int64)
    parts[plain, 0] = cores.indices.to_numpy(zero_copy_only=False)
    parts[plain, 1] = n_cores + tails.indices.to_numpy(zero_copy_only=False)
    parts[~plain, 0] = n_cores + n_tails + np.arange(len(odd))
    ids, first = gather(ids, first, parts.reshape(-1))
    return ids, first[::2]


def gather(ids: np.ndarray, first: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``first[k]:first[k + 1]`` of ``ids`` for each k in ``order``."""
    size = np.diff(first)[order]
    out = np.concatenate(([0], np.cumsum(size))).astype(np.int64)
    place = np.arange(out[-1])
    place -= np.repeat(out[:-1] - first[:-1][order], size)
    return ids[place], out


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, flat, and each text's offsets in them; no special tokens added."""
    if not len(texts):
        return np.zeros(0, np.uint32), np.zeros(1, np.int64)
    lists = pc.split_pattern(texts, " ")
    unsafe = np.flatnonzero(pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False))
    if len(unsafe):
        cut = {int(i): _CUT.split(texts[int(i)].as_py()) for i in unsafe}
        kept = np.ones(len(texts), bool)
        kept[unsafe] = False
        order = np.empty(len(texts), np.int64)
        order[kept], order[unsafe] = np.arange(kept.sum()), kept.sum() + np.arange(len(unsafe))
        lists = pa.concat_arrays([lists.filter(pa.array(kept)), pa.array(list(cut.values()), lists.type)]).take(pa.array(order))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.flatten().dictionary_encode()
    where = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    head = offsets[:-1] - offsets[0]
    # A text's first piece has no space before it, so it is encoded apart.
    names = words.dictionary
    heads, at = np.unique(where[head], return_inverse=True)
    ids, first = _encode_pieces(path, names)
    own, own_first = _flat(
        load_tokenizer(path).encode_batch_fast(names.take(pa.array(heads)).to_pylist(), add_special_tokens=False)
    )
    where[head] = len(names) + at
    all_ids, size = gather(np.concatenate((ids, own)), np.concatenate((first, own_first[1:] + len(ids))), where)
    return all_ids, size[np.append(head, len(where))]
