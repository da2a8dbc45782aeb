"""Periodic runs against a brute-force search of every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlake.llm import periodic_runs
from hazardlake.llm.periodic_runs import collapse_runs, find_runs
from hazardlake.llm.tables import share_package


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), by start and then period."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            shorter = (stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and len(stretch) >= max(6, 4 * period) and not any(shorter):
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _made_up_words(rng: random.Random) -> list[int]:
    """Few different words, often with a periodic ending that one word may break."""
    words = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.7:
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        words[start:] = [words[start + i % period] if start + i % period < len(words) else 0 for i in range(len(words) - start)]
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = 9
    return words


def test_every_run_is_found_once():
    rng = random.Random(1)
    for _ in range(600):
        texts = [_made_up_words(rng) for _ in range(rng.randint(1, 4))]
        first = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        runs = find_runs(np.array(sum(texts, []), np.int64), first)
        expected = [(start + first[i], length, period) for i, t in enumerate(texts) for start, length, period in brute_force(t)]
        assert list(zip(runs.start, runs.length, runs.period, strict=True)) == expected


def test_documents(spark, monkeypatch):
    share_package(spark)
    rng = random.Random(2)
    texts = [" ".join("abcdefghij"[w] for w in _made_up_words(rng)) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "no " * 5, "no " * 6, "A a " * 9, "x y " * 8, "go on\n" * 5000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "tick tock " * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("x")).withColumn("n_words", F.lit(-1))
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    expected = []
    for i, text in rows:
        words = [w for w in re.split("[\t-\r ]+", text or "") if w]
        # The long text is one run; a brute-force search of it would take too long.
        runs = brute_force(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed_text"]) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert collapse_runs(docs.where("false")).count() == 0


def test_slices_do_not_change_the_result(monkeypatch):
    import pyarrow as pa

    texts = ["a b " * 20, None, "c " * 30, "d e f", "g h i " * 9]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(5)), "text": texts})
    whole = pa.Table.from_batches(periodic_runs._collapse(4, 6)(iter([batch])))
    monkeypatch.setattr(periodic_runs, "_STEP_TEXT", 10)
    cut = pa.Table.from_batches(periodic_runs._collapse(4, 6)(iter([batch])))
    assert len(cut.to_batches()) > 1 and cut.to_pylist() == whole.to_pylist()


def test_fewer_than_four_periods_are_refused(spark):
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), least_periods=3)
