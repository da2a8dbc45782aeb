"""Cases that are rare in ordinary tables: ties, mixed vector lengths, many files, clashing columns."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazardlake.llm import language_id, license_scan, queries
from hazardlake.llm.nearest_neighbours import best_of_block, nearest_vectors
from hazardlake.llm.tables import Workspace, share_package
from hazardlake.llm.token_files import token_index
from hazardlake.llm.vector_dedup import link_near_vectors

AFTER = " ".join(f"after{i}" for i in range(30))
VECTORS = "vec_id long, embedding array<double>, label int"


def test_equal_scores_go_to_the_smallest_ids(spark):
    share_package(spark)
    # Every vector has the inner product 1 with the first one.
    rows = [(i, [1.0, float(i % 7) * (i > 0), float(i % 11) * (i > 0)], 0) for i in range(200)]
    found = nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(1, 21)) and {r["score"] for r in found} == {1.0}


def test_best_of_block_equals_a_full_sort():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-2, 3, (30, 4)).astype(float), rng.integers(-2, 3, (300, 4)).astype(float)
    ids = rng.permutation(300)
    i, j, score = best_of_block(x, y, ids, 9)
    for k in range(len(x)):
        order = np.lexsort((ids, -(y @ x[k])))[:9]
        assert set(j[i == k]) == set(order) and np.allclose(np.sort(score[i == k]), np.sort((y @ x[k])[order]))


def test_vectors_of_every_length_count(spark):
    share_package(spark)
    rows = [(i, [1.0, i / 50, 0.5], 1) for i in range(30)] + [(100 + i, [2.0, i / 50], 1) for i in range(5)] + [(200, None, 1), (201, [3.0], 1)]
    vectors = spark.createDataFrame(rows, VECTORS)
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_near_vectors(vectors).collect()}
    assert [links[100 + i] for i in range(5)] == [(4, 100)] * 5 and links[200] == (0, 200) and links[201] == (0, 201)
    assert links[1][1] == 0
    found = nearest_vectors(vectors, F.col("vec_id") >= 100).collect()
    assert {r["vec_id"] for r in found if r["query_id"] == 100} == {101, 102, 103, 104}
    assert not [r for r in found if r["query_id"] in (200, 201)]


def test_token_files_are_counted_in_document_order(spark):
    """As with more than 100,000 files, the names do not sort like the ids."""
    share_package(spark)
    out = Workspace(spark, "test_file_order").path("tokens")
    for ids in ([5, 6], [1, 2], [3], [None]):
        part = spark.createDataFrame([(i, [7] * (i or 9)) for i in ids], "doc_id long, ids array<int>")
        part.coalesce(1).write.mode("append").orc(out)
    starts = {r["doc_id"]: r["start"] for r in token_index(spark, out).collect()}
    assert starts == {None: 0, 1: 9, 2: 10, 3: 12, 5: 15, 6: 20}


def test_word_rarity_counts_all_documents(spark):
    texts = ["to be or not to be", "go to sea", None, "the public license", "mit license to copy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = license_scan.word_rarity(license_scan.index_hits(docs))
    assert rarity["to"] == pytest.approx(math.log(10 / 3)) and rarity["license"] == pytest.approx(math.log(10 / 2))
    assert rarity["gnu"] == pytest.approx(math.log(10))
    scores = {r["doc_id"]: r["score"] for r in license_scan.scan_licenses(docs).collect()}
    assert scores[2] == 0 < scores[3] < 1 == scores[4]


def test_language_is_learned_from_whole_texts_within_the_bounds(spark, monkeypatch):
    share_package(spark)
    seen = []
    monkeypatch.setattr(language_id, "fit", lambda texts, languages: seen.append((texts, languages)))
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS", 3)
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS_IN_ALL", 10)
    rows = [(i, "word " * 2000, f"l{i % 5}") for i in range(50)] + [(50, "x", None), (51, None, "l0")]
    language_id.fit_on_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    (texts, languages), = seen
    assert set(texts) == {"word " * 2000} and sorted(languages) == sorted([f"l{i}" for i in range(5)] * 2)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents made up for the test, with columns named like those that the stages' operators add."""
    line = " ".join(f"w{i}" for i in range(40))
    texts = ["the cat went home and slept " * 3, "the cat went home and slept " * 3, f"one {line}", f"two words before {line} {AFTER}", None, "123", ""]
    rows = [(i, t, "en" if i else None, f"s{i}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("score", "lang_pred", "n_words", "n_removed", "kept_text", "text_print", "chunk", "component_id"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(str(path / "documents.parquet"))
    return str(path), docs


def test_pipeline_stages_keep_the_callers_columns(spark, corpus):
    folder, docs = corpus
    given = {r["doc_id"]: r.asDict() for r in docs.collect()}
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        rows = [r.asDict() for r in docs.collect()]
        assert all({**given[r["doc_id"]], **{c: r[c] for c in ("text", "lang", "n_chars")}} == r for r in rows)
        left.append({r["doc_id"]: r["text"] for r in rows})
    assert [set(x) for x in left] == [{0, 1, 2, 3}, {0, 2, 3}, {0, 2, 3}]
    assert left[-1][3] == f"two words before {AFTER}"
    assert {r["n_chars"] for r in docs.where("doc_id = 3").collect()} == {len(f"two words before {AFTER}")}


def test_pipeline_packs_what_is_left(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).collect()
    assert {r["doc_id"] for r in rows} == {0, 2, 3} and len({r["sequence_id"] for r in rows}) == 1


def test_quality_and_alignment_queries(spark, sf001):
    quality = queries.document_quality(spark, sf001)
    assert quality.columns == ["doc_id", "held_out", "score", "predicted"]
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert quality.where("predicted = cast(score >= 0.3 as int)").count() == n
    aligned = queries.token_alignment(spark, sf001)
    assert aligned.where("length(groups_sha256) = 64 or n_a = 0").count() == n
