"""Language of documents by a linear-chain conditional random field over their words.

Every word gets a label, so text that switches language is read part by part. A word's
features are its affixes and inner byte n-grams and, for words of the training lexicon, the
word itself; learned transitions say how likely neighbours differ. The forward-backward
algorithm gives each word's label shares, and a document's language is the label with the
largest share over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.arrays import Words, mix, sums, words
from hazardlake.llm.token_files import text_slices

UNDETERMINED = "und"
# The model is fitted on at most this many whole texts of each language, and on at most
# SAMPLE_TEXTS_IN_ALL of all languages, of which each then gets an equal share.
SAMPLE_TEXTS = 250
SAMPLE_TEXTS_IN_ALL = 2500
# Words labelled together; a longer text is labelled in consecutive chains.
CHAIN_WORDS = 128
# Texts read, distinct words scored and chains labelled at a time, which bounds memory.
_STEP_TEXT, _STEP_WORDS, _STEP_CHAINS = 8 << 20, 1 << 15, 1 << 10
_ORDERS = (2, 3, 4)
_FEATURES = 1 << 18
_STEPS = 15


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(text: Words, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of some words, one array for each kind, with the words' offsets.

    N-grams that touch the mark before or after a word are its affixes.
    """
    start, size = text.start[chosen], (text.end - text.start)[chosen] + 2
    first = np.concatenate(([0], np.cumsum(size))).astype(np.int64)
    place = np.arange(first[-1]) - np.repeat(first[:-1], size)
    spelled = np.full(first[-1], 0x20, np.uint64)
    inner = (place > 0) & (place < np.repeat(size, size) - 1)
    spelled[inner] = text.data[(np.repeat(start, size) + place - 1)[inner]]
    gram = spelled
    for order in range(2, max(_ORDERS) + 1):
        gram = gram[:-1] * np.uint64(256) + spelled[order - 1 :]
        if order in _ORDERS:
            code = (mix(gram + np.uint64(order << 40)) % np.uint64(_FEATURES)).astype(np.int32)
            # An n-gram that runs into the next word counts as none.
            code = np.append(code, np.full(order - 1, _FEATURES, np.int32))
            code[place + order > np.repeat(size, size)] = _FEATURES
            yield code, first
    whole = (mix(text.hash[chosen]) % np.uint64(_FEATURES)).astype(np.int32)
    yield whole, np.arange(len(chosen) + 1)


def _emissions(text: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label scores of each distinct word, and each word's place among them."""
    _, chosen, at = np.unique(text.hash, return_index=True, return_inverse=True)
    total = np.zeros((len(chosen), weights.shape[1]), np.float32)
    for i in range(0, len(chosen), _STEP_WORDS):
        for code, first in _features(text, chosen[i : i + _STEP_WORDS]):
            total[i : i + _STEP_WORDS] += np.add.reduceat(weights[code], first[:-1], axis=0)
    return total, at


def _chains(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into chains: chain and place of each word."""
    count = np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], count)
    chains = -(-count // size)
    base = np.cumsum(chains) - chains
    return np.repeat(base, count) + place // size, place % size


def forward_backward(scores: np.ndarray, filled: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label shares of every place of many chains, and expected transitions.

    ``scores`` is chains x places x labels, ``filled`` tells which places hold a word.
    """
    factor = np.exp(scores - scores.max(axis=2, keepdims=True))
    factor[~filled] = 1
    move = np.exp(transitions)
    n, length, labels = factor.shape
    forward = np.empty_like(factor)
    state = np.full((n, labels), 1 / labels, np.float32)
    for t in range(length):
        state = (state @ move if t else state) * factor[:, t]
        state /= state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    state = np.ones((n, labels), np.float32)
    moves = np.zeros((labels, labels))
    shares = np.empty_like(factor)
    for t in range(length - 1, -1, -1):
        part = forward[:, t] * state
        shares[:, t] = part / part.sum(axis=1, keepdims=True)
        if t:
            ahead = factor[:, t] * state
            live = filled[:, t]
            weight = 1 / np.einsum("ni,ij,nj->n", forward[live, t - 1], move, ahead[live], optimize=True)
            moves += move * ((forward[live, t - 1] * weight[:, None]).T @ ahead[live])
            # Beyond a chain's end nothing is known.
            state = np.where(live[:, None], ahead @ move.T, 1).astype(np.float32)
            state /= state.sum(axis=1, keepdims=True)
    return shares, moves


def fit(texts: list[str], languages: list[str], seed: int = 7) -> Model:
    """Fit on texts of known language, spliced into chains that switch between languages."""
    labels = sorted(set(languages))
    if not labels:
        return Model([], np.zeros((0, 0)), np.zeros((0, 0)))
    text = words(pa.array(texts, pa.string()))
    owner = np.array([labels.index(x) for x in languages])
    # Runs of 32 words in random order: a chain of several runs may change its language.
    run, _ = _chains(text.first, 32)
    begin = np.flatnonzero(np.append(True, run[1:] != run[:-1])) if len(run) else np.zeros(0, np.int64)
    order = np.random.default_rng(seed).permutation(len(begin))
    size = np.diff(np.append(begin, len(run)))[order]
    take = np.repeat(begin[order] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    truth = owner[text.text_of][take]
    chain, place = _chains(np.array([0, len(take)]), CHAIN_WORDS)
    shape = (int(chain[-1]) + 1 if len(chain) else 0, CHAIN_WORDS)
    filled = np.zeros(shape, bool)
    filled[chain, place] = True
    _, chosen, at = np.unique(text.hash, return_index=True, return_inverse=True)
    at = at[take]
    features = list(_features(text, chosen))
    n = len(labels)
    weights, moves = np.zeros((_FEATURES + 1, n), np.float32), np.zeros((n, n), np.float32)
    slope, move_slope = np.full(weights.shape, 1e-3, np.float32), np.full((n, n), 1e-3)
    next_to = (np.diff(chain) == 0) if len(chain) else np.zeros(0, bool)
    seen = np.zeros((n, n))
    np.add.at(seen, (truth[:-1][next_to], truth[1:][next_to]), 1)
    for _ in range(_STEPS if len(chain) and n > 1 else 0):
        total = np.zeros((len(chosen), n), np.float32)
        for code, first in features:
            total += np.add.reduceat(weights[code], first[:-1], axis=0)
        scores = np.zeros((*shape, n), np.float32)
        scores[chain, place] = total[at]
        shares, expected = forward_backward(scores, filled, moves)
        error = shares[chain, place]
        error[np.arange(len(truth)), truth] -= 1
        by_word = np.stack([np.bincount(at, error[:, k], len(chosen)) for k in range(n)], axis=1)
        step = np.zeros_like(weights)
        for code, first in features:
            each = np.repeat(by_word, np.diff(first), axis=0)
            step += np.stack([np.bincount(code, each[:, k], _FEATURES + 1) for k in range(n)], axis=1).astype(np.float32)
        step = step / len(truth) + 1e-7 * weights
        slope += step**2 * 1e6
        weights -= 0.2 * step * 1e3 / np.sqrt(slope)
        weights[_FEATURES] = 0
        change = (expected - seen) / len(truth)
        move_slope += change**2
        moves -= (0.5 * change / np.sqrt(move_slope)).astype(np.float32)
    return Model(labels, weights, moves)


def label_texts(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """Language and share of each text; texts without a letter are undetermined."""
    text = words(texts)
    share = np.zeros((len(texts), len(model.labels)))
    if len(text.hash):
        total, at = _emissions(text, model.weights)
        chain, place = _chains(text.first, CHAIN_WORDS)
        owner = text.text_of
        edges = np.searchsorted(chain, np.arange(0, chain[-1] + 1 + _STEP_CHAINS, _STEP_CHAINS))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            spot = chain[a:b] - chain[a], place[a:b]
            filled = np.zeros((int(spot[0][-1]) + 1, int(spot[1].max()) + 1), bool)
            filled[spot] = True
            scores = np.zeros((*filled.shape, total.shape[1]), np.float32)
            scores[spot] = total[at[a:b]]
            shares = forward_backward(scores, filled, model.transitions)[0][spot]
            for k in range(shares.shape[1]):
                part = np.bincount(owner[a:b] - owner[a], shares[:, k])
                share[owner[a] : owner[a] + len(part), k] += part
        share /= np.maximum(np.diff(text.first), 1)[:, None]
    letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    best = share.argmax(axis=1)
    names = [model.labels[k] if known else UNDETERMINED for k, known in zip(best, letters, strict=True)]
    return names, np.where(letters, np.clip(share[np.arange(len(best)), best], 0, 1), 0.0)


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for whole in batches:
            for batch, texts in text_slices(whole, "text", _STEP_TEXT):
                if fitted.labels:
                    names, share = label_texts(texts, fitted)
                else:
                    names, share = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                arrays = [pa.array(names, pa.string()), pa.array(share)]
                arrays += [batch.column(c) for c in batch.schema.names if c not in ("lang_pred", "score")]
                kept = [c for c in batch.schema.names if c not in ("lang_pred", "score")]
                yield pa.RecordBatch.from_arrays(arrays, ["lang_pred", "score", *kept])

    return run


def fit_on_sample(docs: DataFrame, usable: Column) -> Model:
    """Fit on a sample of the labelled documents that meet ``usable``, chosen by hashed id."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("nth", nth).where(F.col("nth") <= SAMPLE_TEXTS)
    chosen = chosen.orderBy("nth", "lang").limit(SAMPLE_TEXTS_IN_ALL).select("doc_id").distinct()
    rows = labelled.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text")
    rows = rows.dropDuplicates(["doc_id", "lang"]).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``learn_from`` is a condition that
    names the documents whose language may be learned from. A prediction reads the text
    only. Null texts and texts without a letter are ``und`` with score 0, as is everything
    when nothing is labelled. Columns of ``docs`` named like the two new ones are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_on_sample(docs, learn_from))
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    schema = "lang_pred string, score double, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(_predict(model), schema).select(*[f"`{f.name}`" for f in kept], "lang_pred", "score")
