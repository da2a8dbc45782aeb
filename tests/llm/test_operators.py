"""Each operator against a brute-force version on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazardlake.llm import license_scan
from hazardlake.llm.bpe_codec import encode_decode
from hazardlake.llm.jaccard_join import near_copies, shingle_sets
from hazardlake.llm.language_id import predict_language
from hazardlake.llm.nearest_neighbours import nearest_vectors
from hazardlake.llm.packing import pack_documents
from hazardlake.llm.ppm_scoring import score_documents
from hazardlake.llm.repeated_passages import remove_repeated_passages
from hazardlake.llm.tables import Workspace, share_package
from hazardlake.llm.token_files import read_token_files, token_index, write_token_files
from hazardlake.llm.tokenizing import load_tokenizer, tokenizer_file
from hazardlake.llm.vector_dedup import link_near_vectors

LOWER = {c: c + 32 for c in range(65, 91)}


def _split(text: str | None) -> list[str]:
    return [w for w in re.split("[\t-\r ]+", text or "") if w]


def _made_up_texts() -> list[tuple[int | None, str | None]]:
    """Texts invented for the tests: copies, near-copies, runs, white space, nulls."""
    random.seed(3)
    known = ["red", "blue", "Green", "tree", "sea", "of", "a", "é", "naïve", "x1", "🙂", "don't"]
    line = lambda n: " ".join(random.choice(known) for _ in range(n))
    shared, long = line(45), line(4000)
    rows = [(i, line(random.randint(1, 120))) for i in range(40)]
    rows += [(40 + i, f"{line(30)}\n{shared} {line(12)}") for i in range(8)]
    rows += [(60 + i, long.replace("tree sea", "sea tree", i)) for i in range(4)]
    rows += [(70, "a " * 90), (71, "a " * 50), (72, None), (73, ""), (74, " \t\n"), (75, "One"), (76, "one"), (77, "a b  c  d<|endoftext|> e")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    share_package(spark)
    frame = spark.createDataFrame(_made_up_texts(), "doc_id long, text string")
    # Further columns, some named like those that operators add, must do no harm.
    return frame.withColumn("chunk", F.lit("x")).withColumn("score", F.lit("y")).withColumn("n_words", F.lit(-1))


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_repeated_passages(docs, no_docs):
    seen, expected = set(), {}
    for i, text in sorted(_made_up_texts()):
        words, gone = _split(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = remove_repeated_passages(docs)
    assert {"text", "chunk", "score"} <= set(got.columns)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got.collect()} == expected
    assert remove_repeated_passages(no_docs).count() == 0


def test_near_copies(docs, no_docs):
    sets = {}
    for i, text in _made_up_texts():
        words = _split((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} - {()}
    least = {i: i for i in sets}
    for _ in sets:  # links are few, so plain repetition reaches every component's smallest id
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in least):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}
    assert least[76] == 75 and near_copies(no_docs).count() == 0


def test_shingles_of_texts_shorter_than_one():
    for text in ("one", "one two", "one two three", "one two three four"):
        codes, first = shingle_sets(pa.array([text]), 5)
        assert len(codes) == 1 and first.tolist() == [0, 1]


def test_token_files_round_trip(spark, docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    out = write_token_files(docs, Workspace(spark, "test_tokens").path("t"), path, end_id=2)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in _made_up_texts()}
    assert {r["doc_id"]: r["ids"] for r in read_token_files(spark, out).collect()} == expected
    start = 0
    for row in sorted(token_index(spark, out).collect()):
        ids = expected[row["doc_id"]]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = write_token_files(no_docs, Workspace(spark, "test_tokens").path("t"), path, end_id=2)
    assert token_index(spark, empty).count() == 0


def test_packing_is_gapless_and_tight(docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = pack_documents(docs, path, size=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in _made_up_texts():
        ids = np.array(load_tokenizer(path).encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert sum(p["length"] for p in pieces) == len(ids) and all(p["length"] == 256 for p in pieces[1:])
        for p in pieces:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= math.ceil(sum(r["length"] for r in rows) / 256) + 2
    assert pack_documents(no_docs, path).count() == 0


def test_pair_index_codec_equals_the_library(docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = load_tokenizer(path)
    texts = dict(_made_up_texts())
    for row in encode_decode(docs, path).collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_decode(no_docs, path).count() == 0


def test_pair_index_codec_on_odd_characters(spark):
    """Made-up texts: white space of all kinds, marks, contractions, special tokens, rare letters."""
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = load_tokenizer(path)
    random.seed(5)
    parts = [*"abcsTdlmreLV'12 \n\t.,<|>é\u0301İßΣ中🙂\x1c\x0b\x85\u00a0\u1c89\u208f", "<|endoftext|>", "the ", "aaaa"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 60))) for _ in range(2000)]
    for row in encode_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect():
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def _partial_matching(train: list[tuple[list[str], int]], texts: list[list[str]]) -> list[float]:
    """Log10 probabilities by the plain rule, byte by byte; training texts count several times."""
    spell = lambda words: b"\n" * 5 + " ".join(words).encode() + b"\n"
    after: dict[bytes, Counter] = {}
    for words, times in train:
        line = spell(words)
        for i in range(5, len(line)):
            for order in range(6):
                after.setdefault(line[i - order : i], Counter())[line[i]] += times
    out = []
    for line in map(spell, texts):
        total = 0.0
        for i in range(5, len(line)):
            ruled: set[int] = set()
            for order in range(5, -1, -1):
                seen = after.get(line[i - order : i], {})
                rest = {b: n for b, n in seen.items() if b not in ruled}
                if line[i] in rest:
                    total += math.log10((rest[line[i]] - 0.5) / sum(rest.values()))
                    break
                if rest:
                    total += math.log10(len(rest) / 2 / sum(rest.values()))
                ruled |= set(seen)
            else:
                total -= math.log10(256 - len(ruled))
        out.append(total)
    return out


def test_document_scores_read_across_words(spark, docs):
    texts = {i: _split((t or "").translate(LOWER)) for i, t in _made_up_texts()}
    train = [(words, 1) for i, words in texts.items() if i % 5]
    expected = dict(zip(texts, _partial_matching(train, list(texts.values())), strict=True))
    got = {r["doc_id"]: r["score"] for r in score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    assert got == pytest.approx(expected)
    lines = [(i, "the sea is blue and the tree is green") for i in range(1, 9)]
    lines += [(-1, "the sea is blue"), (-2, "blue is sea the")]
    got = score_documents(spark.createDataFrame(lines, "doc_id long, text string"), F.col("doc_id") < 0).collect()
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[-1] > score[-2] + 1


def test_document_scores_keep_rare_contexts_of_large_inputs(spark):
    common = "the sea is blue and the tree is green " * 800
    large = spark.range(1, 301).select(F.col("id").alias("doc_id"), F.lit(common).alias("text"))  # 9 MB
    few = spark.createDataFrame([(0, "zyxwvu"), (-1, "zyxwvu"), (-2, "uvwxyz")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_documents(large.union(few), F.col("doc_id") < 0).where("doc_id < 0").collect()}
    once, never = _partial_matching([(common.split(), 300), (["zyxwvu"], 1)], [["zyxwvu"], ["uvwxyz"]])
    assert score[-1] > score[-2] + 3
    assert score == pytest.approx({-1: once, -2: never})


def test_document_scores(docs, no_docs):
    held_out = F.col("doc_id") % 5 == 0
    texts = {i: _split((t or "").translate(LOWER)) for i, t in _made_up_texts()}
    train = [w for i, w in texts.items() if i % 5]
    count = Counter(w for words in train for w in words)
    total, kinds = sum(count.values()) + len(train), len(count) + 1
    got = score_documents(docs, held_out).collect()
    for r in got:
        words = texts[r["doc_id"]]
        base = sum(math.log10(count[w] + 1) for w in words) + math.log10(len(train) + 1)
        assert r["n_tokens"] == len(words) + 1 and r["train_tokens"] == total and r["held_out"] == (r["doc_id"] % 5 == 0)
        assert r["base_score"] == pytest.approx(base - (len(words) + 1) * math.log10(total + kinds + 1))
        assert r["score"] < 0
    assert score_documents(no_docs, held_out).count() == 0


def test_license_scan(spark, no_docs):
    texts = [
        (1, "(c) MIT-License; CC-BY 4, mit licenses MIT  license"), (2, None), (3, ""), (4, "gnu ... general"), (5, "--- ---"),
        (6, "Permission is hereby granted, free of charge, to any person obtaining a copy"),
        (7, "This work is licensed under the GNU General Public License, version 3."),
    ]
    rows = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = {r["doc_id"]: tuple(r)[1:7] for r in rows}
    assert got[1] == (10, 3, 1, 8, "cc-by,mit", "cc-by,mit")
    assert got[2] == got[3] == got[5] == (0, 0, None, None, "", "")
    assert got[4] == (2, 0, None, None, "", "")
    assert got[6] == (13, 0, None, None, "", "mit-text")
    assert got[7] == (12, 1, 6, 6, "gpl", "gpl,gpl-3.0")
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_language_of_held_out_texts(spark, sf01):
    share_package(spark)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 !?", "fr")], docs.schema)
    rows = predict_language(docs.union(odd), F.col("doc_id") % 4 != 2).collect()
    held_out = [r for r in rows if r["doc_id"] >= 0 and r["doc_id"] % 4 == 2]
    assert sum(r["lang_pred"] == r["lang"] for r in held_out) > 0.97 * len(held_out)
    assert {(r["lang_pred"], r["score"]) for r in rows if r["doc_id"] < 0} == {("und", 0.0)}
    assert predict_language(docs.where("false"), F.lit(True)).count() == 0


def test_documents_of_unnamed_language_stay(spark):
    texts = [(1, "the sea is blue and the tree is green", "en"), (2, "das Meer ist blau und der Baum ist gruen", "de")]
    texts += [(3, "the tree and the sea", None), (4, "12 !?", None), (5, None, "en")]
    some = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    named = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, some, "").collect()}
    assert named == {1: "en", 2: "de", 3: "en"}
    none = some.withColumn("lang", F.lit(None).cast("string"))
    named = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, none, "").collect()}
    assert named == {1: None, 2: None, 3: None}


def _made_up_vectors(spark):
    random_rows = np.random.default_rng(1)
    rows = random_rows.normal(size=(300, 8))
    rows[50:60] = rows[40] + random_rows.normal(scale=0.05, size=(10, 8))
    rows[60:90] = rows[41]
    data = [(i, r.tolist(), i % 3 if i < 40 else 0) for i, r in enumerate(rows)]
    nan = float("nan")
    data += [(300, None, 0), (301, [0.0] * 8, 0), (302, [nan] * 8, 0), (303, [1.0, None] * 4, 0), (304, rows[41].tolist(), None)]
    share_package(spark)
    return rows, spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")


def test_vector_links(spark):
    rows, vectors = _made_up_vectors(spark)
    label = np.array([i % 3 if i < 40 else 0 for i in range(300)])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    least = np.arange(300)
    for _ in range(300):
        least = np.minimum(least, np.where(linked, least[None, :], 300).min(axis=1))
    got = {r["vec_id"]: tuple(r)[1:] for r in link_near_vectors(vectors).collect()}
    assert all(got[i] == (linked[i].sum(), least[i], least[i] == i) for i in range(300))
    assert all(got[i] == (0, i, True) for i in range(300, 305))
    assert link_near_vectors(vectors.where("false")).count() == 0


def test_nearest_vectors(spark):
    rows, vectors = _made_up_vectors(spark)
    rows = np.vstack((rows, np.zeros((4, 8)), rows[41]))
    found: dict[int, list] = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 300, 20):
        scores = np.round(rows @ rows[query], 9)
        order = [i for i in np.lexsort((np.arange(305), -scores)) if i != query and not 300 <= i < 304][:20]
        own = sorted(found[query])
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert all(s == pytest.approx(rows[i] @ rows[query]) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(order))
    assert hits >= 0.9 * 15 * 20
    assert nearest_vectors(vectors.where("false"), F.lit(True)).count() == 0
