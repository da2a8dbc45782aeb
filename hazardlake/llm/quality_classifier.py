"""Quality of documents by regularised quadratic discriminant analysis of text statistics.

Each text becomes a short vector of statistics (lengths, shares of kinds of characters,
repetition), transformed so that its values spread evenly. Each class is a Gaussian whose
mean and covariance come from all labelled documents; the covariance is shrunk towards the
one that the classes share and towards its diagonal, so it can always be inverted. A score
compares the two log densities, whose Mahalanobis distances use Cholesky factors that are
computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.arrays import mix, sums, windows, words
from hazardlake.llm.tables import Workspace
from hazardlake.llm.token_files import text_slices

# Each statistic's typical value in prose. A text is judged as if _PRIOR_WORDS typical words
# stood before it, so that a few words are no evidence of a kind of text.
STATISTICS = {
    "word_length": 5.0,
    "capitals": 0.03, "digits": 0.002, "symbols": 0.001, "marks": 0.03, "non_ascii": 0.02,
    "short_words": 0.3, "sentence_ends": 0.1,
    "repeated_words": 0.1, "repeated_phrases": 0.002, "repeated_neighbours": 0.005,
}
_PRIOR_WORDS = 10
# Weights of the covariance that the classes share, and of the diagonal.
POOLED_SHARE = 0.1
DIAGONAL_SHARE = 0.05
_PHRASE_WORDS = 4
_STEP_TEXT = 8 << 20

# Kinds of bytes; everyday punctuation counts as marks, other ASCII signs as symbols.
_KINDS = {"capitals": 1, "digits": 2, "symbols": 3, "marks": 4, "non_ascii": 5}
_KIND = np.zeros(256, np.uint8)
_KIND[0x41:0x5B] = _KINDS["capitals"]
_KIND[0x30:0x3A] = _KINDS["digits"]
_KIND[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = _KINDS["symbols"]
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = _KINDS["marks"]
_KIND[0x80:] = _KINDS["non_ascii"]
_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def _distinct(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Distinct fingerprints of each of ``n`` texts."""
    _, place = np.unique(mix(text.astype(np.uint64)) ^ hashes, return_index=True)
    return np.bincount(text[place], minlength=n)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text, on log scales (shares: on a logit scale)."""
    n = len(texts)
    found = words(texts)
    count = np.diff(found.first)
    text = found.text_of
    length = sums(found.end - found.start, found.first)

    # Bytes between words are white space and belong to no kind.
    kinds = _KIND[found.data]
    edges = np.append(found.start, len(found.data))[found.first]
    phrases = windows(found.hash, _PHRASE_WORDS)
    owner = text[: len(phrases)]
    inside = owner == text[len(text) - len(phrases) :]
    phrases, owner = phrases[inside], owner[inside]
    n_phrases = np.bincount(owner, minlength=n)
    same = np.zeros(len(text), bool)
    same[1:] = (found.hash[1:] == found.hash[:-1]) & (text[1:] == text[:-1])

    shares = {
        **{kind: (sums(kinds == k, edges), length, STATISTICS["word_length"]) for kind, k in _KINDS.items()},
        "short_words": (sums(found.end - found.start <= 3, found.first), count, 1),
        "sentence_ends": (sums(_SENTENCE_END[found.data[found.end - 1]], found.first), count, 1),
        "repeated_words": (count - _distinct(found.hash, text, n), count, 1),
        "repeated_phrases": (n_phrases - _distinct(phrases, owner, n), n_phrases, 1),
        "repeated_neighbours": (sums(same, found.first), count, 1),
    }
    columns = [np.log((length + _PRIOR_WORDS * STATISTICS["word_length"]) / (count + _PRIOR_WORDS))]
    for name, (part, whole, per_word) in shares.items():
        prior, typical = _PRIOR_WORDS * per_word, STATISTICS[name]
        columns.append(np.log((part + prior * typical) / (whole - part + prior * (1 - typical))))
    return np.column_stack(columns)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch, texts in text_slices(whole, "text", _STEP_TEXT):
            rows = text_statistics(texts)
            columns = [pa.array(rows[:, k]) for k in range(rows.shape[1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("learn"), *columns], ["doc_id", "learn", *STATISTICS])


@dataclass
class Discriminant:
    """Class means and inverted Cholesky factors of the class covariances, in scaled statistics."""

    center: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        scaled = (rows - self.center) / self.scale
        density = [b - 0.5 * (((scaled - m) @ f.T) ** 2).sum(axis=1) for m, f, b in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame) -> Discriminant | float:
    """Fit on rows of statistics with a ``label`` of 0 or 1.

    Two aggregates over all of them: the overall mean and spread of each statistic, then
    the sums of products of the scaled values in each class. With one class only, there is
    nothing to compare and the result is its label; without any, it is 0.5.
    """
    overall = labelled.agg(*[f(c) for f in (F.avg, F.stddev_pop) for c in STATISTICS]).first()
    if overall[0] is None:
        return 0.5
    d = len(STATISTICS)
    center, scale = np.array(overall[:d], float), np.array(overall[d:], float)
    scale[scale < 1e-9] = 1
    scaled = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(STATISTICS, center, scale, strict=True)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    products = [F.sum(F.col(f"z{i}") * F.col(f"z{j}")) for i, j in pairs]
    rows = labelled.select("label", *[z.alias(f"z{i}") for i, z in enumerate(scaled)])
    classes = {r[0]: r for r in rows.groupBy("label").agg(F.count(F.lit(1)), *[F.sum(f"z{i}") for i in range(d)], *products).collect()}
    if len(classes) < 2:
        return float(next(iter(classes)))
    count = np.array([classes[k][1] for k in (0, 1)], float)
    means = np.array([classes[k][2 : 2 + d] for k in (0, 1)], float) / count[:, None]
    spread = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), total in zip(pairs, classes[k][2 + d :], strict=True):
            spread[k, i, j] = spread[k, j, i] = total / count[k] - means[k, i] * means[k, j]
    pooled = np.tensordot(count / count.sum(), spread, axes=1)
    factors, offsets = [], []
    for k in (0, 1):
        shrunk = (1 - POOLED_SHARE) * spread[k] + POOLED_SHARE * pooled
        shrunk = (1 - DIAGONAL_SHARE) * shrunk + DIAGONAL_SHARE * np.diag(np.diag(shrunk) + 0.1)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(count[k] / count.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(center, scale, means, np.array(factors), np.array(offsets))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for batch in batches:
            if isinstance(fitted, float):
                score = np.full(batch.num_rows, fitted)
            else:
                score = fitted.scores(np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in STATISTICS]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Probability (0 to 1) that each document is of class 1.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``labels`` needs ``doc_id`` and ``label``
    (0 or 1; other values and nulls teach nothing). ``learn_from`` is a condition on ``docs``
    that names the documents whose label may be learned from; a score reads the text only.
    Returns doc_id and score, a row per row of ``docs``. Null and empty texts have
    statistics like any other and get a score. An id that ``labels`` repeats with both labels
    teaches both; rows of ``docs`` that repeat an id each count. Without any label the score
    is 0.5, and with labels of one class only it is that label.

    The texts are read once: their statistics are written and then serve both the fit and the scores.
    """
    spark = docs.sparkSession
    chosen = docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learn"))
    schema = "doc_id long, learn boolean, " + ", ".join(f"{c} double" for c in STATISTICS)
    measured = Workspace(spark, "score_quality").save(chosen.mapInArrow(_measure, schema), "statistics")
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)").distinct()
    model = fit(measured.where("learn").join(known, "doc_id"))
    return measured.drop("learn").mapInArrow(_score(spark.sparkContext.broadcast(model)), "doc_id long, score double")
