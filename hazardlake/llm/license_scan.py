"""Licence notices in documents, found through a positional index of rare words.

Every licence text is filed under its words with their places in it. A document's words are
looked up there; where the licence's rarest words (by inverse document frequency over the
corpus) all point to one start, the licence's key phrase is verified at that start. All
work is done by built-in Spark functions on each row, so no text is shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.tables import Workspace

# Licences named by a short phrase; every place of the phrase counts.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
# Longer notices: label -> (notice, key phrase that must stand in it).
NOTICES = {
    "agpl": ("gnu affero general public license", "affero general public"),
    "apache-2.0": ("apache license version 2 0", "license version 2 0"),
    "bsd": ("redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    "cc-by-nc": ("cc by nc", "cc by nc"),
    "cc-by-sa": ("cc by sa", "cc by sa"),
    "gpl-3.0": ("gnu general public license version 3", "public license version 3"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose", "and or distribute"),
    "lgpl": ("gnu lesser general public license", "lesser general public"),
    "mit-text": ("permission is hereby granted free of charge to any person obtaining a copy", "free of charge"),
    "mpl": ("mozilla public license", "mozilla public license"),
    "unlicense": ("free and unencumbered software released into the public domain", "unencumbered software"),
}
# Rarest words of a notice that must agree on its start.
ANCHORS = 3
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LONGEST = max(len(p.split()) for p in [*PHRASES.values(), *(key for _, key in NOTICES.values())])
_INDEXED = sorted({w for p in [*PHRASES.values(), *(text for text, _ in NOTICES.values())] for w in p.split()})
# Every phrase and notice has one of these words; only documents with one are searched for places.
_RARE = ["gnu", "apache", "cc", "mit", "redistribution", "modify", "hereby", "mozilla", "unencumbered"]


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _all_words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(lower, _SEPARATORS)


def index_hits(docs: DataFrame) -> DataFrame:
    """Per document: number of words, the indexed words it holds, and each with its place and followers."""
    split = docs.select("doc_id", _all_words(F.col("text")).alias("w"))
    # A separator at either end leaves an empty word there.
    lead = (F.col("w")[0] == "").cast("int")
    tail = ((F.size("w") > 1) & (F.element_at("w", -1) == "")).cast("int")
    hits = F.filter(
        F.transform("w", lambda w, i: F.when(w.isin(_INDEXED), F.struct((i - lead).alias("at"), F.slice("w", i + 1, _LONGEST).alias("next")))),
        lambda hit: hit.isNotNull(),
    )
    found = F.when(F.arrays_overlap("w", _texts(_RARE)), hits)
    held = F.array_intersect(_texts(_INDEXED), "w")
    return split.select("doc_id", (F.size("w") - lead - tail).cast("long").alias("n_words"), held.alias("held"), found.alias("hits"))


def word_rarity(hits: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each indexed word over all documents."""
    rows = hits.select(F.explode("held").alias("word")).groupBy("word").count().collect()
    total = max(1, hits.count())
    return {w: math.log(2 * total) for w in _INDEXED} | {r["word"]: math.log(2 * total / r["count"]) for r in rows}


def _places(phrase: list[str], shift: int = 0) -> Column:
    """Starts of a phrase, moved back by ``shift`` words."""
    here = F.filter("hits", lambda h: F.slice(h["next"], 1, len(phrase)) == _texts(phrase))
    return F.transform(here, lambda h: h["at"] - shift)


def _notice_starts(text: str, key: str, rarity: dict[str, float]) -> tuple[Column, list[str]]:
    listed, phrase = text.split(), key.split()
    rarest = sorted(range(len(listed)), key=lambda i: (-rarity[listed[i]], i))[:ANCHORS]
    where = next(i for i in range(len(listed)) if listed[i : i + len(phrase)] == phrase)
    starts = _places(phrase, where)
    for i in rarest:
        starts = F.array_intersect(starts, _places([listed[i]], i))
    return starts, [listed[i] for i in rarest]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence phrases and notices in whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are separated
    by ASCII characters other than letters and digits, with A-Z lower-cased. Null and empty
    texts have no words.

    Returns a row per row: doc_id, n_words; n_base, first_word and last_word (number of
    places of the short phrases, and the first and last place, null if none); base_labels
    (short phrases) and labels (longer notices too), sorted and joined by commas; score:
    1 with a verified licence, else half the greatest share (by rarity) of a notice's
    rarest words that occur.
    """
    hits = Workspace(docs.sparkSession, "license_scan").save(index_hits(docs), "hits")
    rarity = word_rarity(hits)
    places = {label: _places(phrase.split()) for label, phrase in PHRASES.items()}
    base = F.flatten(F.array(*places.values()))
    named = [F.when(F.size(found) > 0, F.lit(label)) for label, found in places.items()]
    more, shares = [], []
    for label, (text, key) in NOTICES.items():
        starts, rarest = _notice_starts(text, key, rarity)
        more.append(F.when(F.size(starts) > 0, F.lit(label)))
        weight = sum(rarity[w] for w in rarest) or 1.0
        shares.append(sum((F.when(F.array_contains("held", w), rarity[w] / weight).otherwise(0.0) for w in rarest), F.lit(0.0)))
    share = F.least(F.greatest(*shares) / 2, F.lit(1.0))
    marked = hits.where("hits is not null").select(
        "doc_id", "n_words", base.alias("places"), F.array_sort(F.array_compact(F.array(*named))).alias("base"),
        F.array_sort(F.array_compact(F.array(*named, *more))).alias("all"), share.alias("share"),
    ).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("base", ",").alias("base_labels"),
        F.array_join("all", ",").alias("labels"), F.when(F.size("all") > 0, 1.0).otherwise(F.col("share")).alias("score"),
    )
    none = F.lit(None).cast("long")
    clean = hits.where("hits is null").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_base"), none.alias("first_word"), none.alias("last_word"),
        F.lit("").alias("base_labels"), F.lit("").alias("labels"), share.alias("score"),
    )
    return marked.unionByName(clean)
