"""Token alignment against a brute-force comparison of all pairs of token spans."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import token_alignment
from hazardlake.llm.tables import share_package
from hazardlake.llm.token_alignment import align_slice, align_tokens, byte_vocabulary, load_pieces, piece_vocabulary
from hazardlake.llm.tokenizing import tokenizer_file

LEFT, RIGHT = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


def _tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(LEFT)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _made_up_texts() -> list[str | None]:
    """Texts invented for the test: odd white space, characters outside both vocabularies, special tokens."""
    rng = random.Random(2)
    parts = [*"ab é1'.\n\t ▁🙂ﬁ<|>", "the ", "water ", "<|endoftext|>", "   "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "  a", "a ", "\x00a", "<s> </s>", "<0x41>", "x　y", "don't", "é"]
    return texts + ["The water was cold.\nNobody went in. " * 3] * 3


def _spans(ids, vocabulary):
    at = 0
    for i in ids:
        size = int(vocabulary.lengths[i])
        yield at, at + size, i
        at += size


def brute_force(text: str | None, tokenizer) -> tuple[tuple, Counter]:
    """Counts and groups of one text, and its linked id pairs."""
    nothing = (0, 0, 0, 0, ""), Counter()
    if not text:
        return nothing
    sides = []
    for ids, vocabulary in (
        (tokenizer.encode(" " + text, add_special_tokens=False).ids, byte_vocabulary(LEFT)),
        (load_pieces(RIGHT).encode(text), piece_vocabulary(RIGHT)),
    ):
        spelled = b"".join(vocabulary.data[vocabulary.first[i] : vocabulary.first[i + 1]].tobytes() for i in ids)
        if spelled != f" {text}".encode():
            return nothing
        sides.append(list(_spans(ids, vocabulary)))
    left, right = sides
    groups, begin = [], 0
    for end in sorted({e for _, e, _ in left} & {e for _, e, _ in right}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if begin <= s and e <= end) for side in sides))
        begin = end
    links = Counter((i, j) for s, e, i in left for t, f, j in right if s < f and t < e)
    return (len(left), len(right), len(groups), links.total(), ";".join(groups)), links


def test_alignment_and_counts(spark, monkeypatch):
    share_package(spark)
    tokenizer = _tokenizer()
    rows = [*enumerate(_made_up_texts()), (5, "the water"), (None, "the water")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs = docs.withColumn("slice", F.lit("x")).withColumn("groups", F.lit(1)).withColumn("n_a", F.lit(None))
    plain = [(i, *brute_force(text, tokenizer)) for i, text in rows]
    held = Counter(pair for _, _, links in plain for pair in links)
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    expected = [
        (i, *counts, sum(n for p, n in links.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in links.items()))
        for i, counts, links in plain
    ]
    got = align_tokens(docs, LEFT, RIGHT)
    assert sorted((tuple(r[c] for c in COLUMNS) for r in got.collect()), key=str) == sorted(expected, key=str)
    assert sum(row[1] > 0 for row in expected) > 100
    assert align_tokens(docs.where("false"), LEFT, RIGHT).count() == 0


def test_digest_leaves_texts_without_tokens_empty(spark):
    share_package(spark)
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "▁")], "doc_id long, text string")
    got = {r["doc_id"]: r["groups"] for r in align_tokens(docs, LEFT, RIGHT, digest=F.length).collect()}
    assert got[2] == got[3] == "" and int(got[1]) > 3


@pytest.mark.parametrize("step", [1, 100])
def test_slices_do_not_change_the_result(step):
    import pyarrow as pa

    texts = pa.array([t or "" for t in _made_up_texts()])
    whole = align_slice(texts, LEFT, RIGHT)
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [align_slice(part, LEFT, RIGHT) for _, part in token_alignment.text_slices(batch, "text", step)]
    assert sum((p["groups"].to_pylist() for p in parts), []) == whole["groups"].to_pylist()
    assert sum((p["n_links"].tolist() for p in parts), []) == whole["n_links"].tolist()
