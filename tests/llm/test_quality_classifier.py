"""The quality classifier: its arithmetic against plain formulas, and its accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazardlake.llm import quality_classifier as quality
from hazardlake.llm.tables import share_package


def _made_up_texts(n: int = 400) -> list[tuple[int, str, int]]:
    """Plain sentences (label 1) and texts spoilt by signs, capitals or repetition (label 0)."""
    rng = random.Random(4)
    known = ["water", "The", "of", "a", "river", "cold", "stone,", "went", "home.", "and"]
    rows = []
    for i in range(n):
        words = [rng.choice(known) for _ in range(rng.randint(15, 200))]
        if i % 4 == 0:
            kind = i // 4 % 3
            words = [w + "$#" for w in words] if kind == 0 else [w.upper() + "!!" for w in words] if kind == 1 else words[:1] * len(words)
        rows.append((i, " ".join(words), int(i % 4 > 0)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    share_package(spark)
    return spark.createDataFrame(_made_up_texts(), "doc_id long, text string, label int")


def test_held_out_accuracy(labelled):
    learn = F.col("doc_id") % 5 != 0
    docs = labelled.select("doc_id", "text", F.lit("x").alias("score"), F.lit("y").alias("learn"), F.lit("z").alias("capitals"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labelled, learn).collect()}
    held_out = [(label, scores[i]) for i, _, label in _made_up_texts() if i % 5 == 0]
    assert len(scores) == 400 and all(0 <= s <= 1 for s in scores.values())
    assert sum((score >= 0.3) == bool(label) for label, score in held_out) >= 0.97 * len(held_out)


def test_scores_follow_from_gaussian_densities(labelled):
    """The same score from means and covariances computed with NumPy, without Cholesky factors."""
    texts = _made_up_texts()
    rows = quality.text_statistics(pa.array([t for _, t, _ in texts]))
    label = np.array([x for *_, x in texts])
    scaled = (rows - rows.mean(axis=0)) / np.where(rows.std(axis=0) < 1e-9, 1, rows.std(axis=0))
    spread = [np.cov(scaled[label == k].T, bias=True) for k in (0, 1)]
    share = [np.mean(label == k) for k in (0, 1)]
    pooled = share[0] * spread[0] + share[1] * spread[1]
    density = []
    for k in (0, 1):
        full = (1 - quality.POOLED_SHARE) * spread[k] + quality.POOLED_SHARE * pooled
        full = (1 - quality.DIAGONAL_SHARE) * full + quality.DIAGONAL_SHARE * np.diag(np.diag(full) + 0.1)
        away = scaled - scaled[label == k].mean(axis=0)
        distance = np.einsum("ni,ij,nj->n", away, np.linalg.inv(full), away)
        density.append(np.log(share[k]) - 0.5 * np.linalg.slogdet(full)[1] - 0.5 * distance)
    expected = 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))
    got = quality.score_quality(labelled, labelled, F.lit(True)).orderBy("doc_id").toPandas()["score"].to_numpy()
    assert np.allclose(got, expected, atol=1e-6)


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["", "One two. One two. One two.", " \n", "CAPS!! 12 é", "a a a a a a", "x"]
    together = quality.text_statistics(pa.array(texts))
    alone = np.concatenate([quality.text_statistics(pa.array([t])) for t in texts])
    assert np.allclose(together, alone) and together.shape == (len(texts), len(quality.STATISTICS))


def test_odd_rows_and_labels(spark, labelled):
    odd = spark.createDataFrame([(1, None), (None, "a"), (1, "a b"), (2, ""), (3, "w " * 100_000)], "doc_id long, text string")
    scores = [r["score"] for r in quality.score_quality(odd, labelled, F.lit(None).cast("boolean")).collect()]
    assert scores == [0.5] * 5
    one_class = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0), (3, 7)], "doc_id long, label int")
    assert {r["score"] for r in quality.score_quality(odd, one_class, F.lit(True)).collect()} == {1.0}
    both = spark.createDataFrame([(1, 1), (1, 0), (2, 0)], "doc_id long, label int")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, both, F.lit(True)).collect())
    assert quality.score_quality(odd.where("false"), both, F.lit(True)).count() == 0
