"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the one before it kept. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.jaccard_join import near_copies
from hazardlake.llm.language_id import UNDETERMINED, predict_language
from hazardlake.llm.packing import pack_documents
from hazardlake.llm.repeated_passages import remove_repeated_passages
from hazardlake.llm.tables import Workspace, share_package
from hazardlake.llm.tokenizing import tokenizer_file
from hazardlake.sources.tables import read_table

# Documents that share this much of their five-word shingles are near-copies.
COPY_WORDS, COPY_PERCENT = 5, 80
VOCABULARY = "byte_bpe_50k.json"


# Columns that operators of the pipeline read; the others travel under names that no operator uses.
_READ = ("doc_id", "text", "lang", "n_chars")


def _set_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename the columns that no stage reads; also returns where each column is now."""
    names = {c: c if c in _READ else f"kept_apart_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the language of documents that lack one; drop null texts and texts without a letter.

    If no document names its language, none can be learned: all with a letter stay as they are.
    """
    share_package(spark)
    apart, names = _set_apart(docs)
    found = predict_language(apart, F.lit(True)).where(F.col("text").rlike(r"\p{L}"))
    named = F.coalesce("lang", F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred")))
    return found.select(*[(named if c == "lang" else F.col(now)).alias(c) for c, now in names.items()])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Equal rows count once. Rows that repeat an id with other texts go only if all of them
    are copies of earlier documents; rows without an id stay.
    """
    share_package(spark)
    first = F.max((F.col("component_id") == F.col("doc_id")).cast("int"))
    gone = near_copies(docs, COPY_WORDS, COPY_PERCENT).groupBy("doc_id").agg(first.alias("stays")).where("stays = 0")
    apart, names = _set_apart(docs)
    kept = apart.join(gone, "doc_id", "left_anti").withColumn("text_print", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "text_print"]).select(*[F.col(now).alias(c) for c, now in names.items()])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 or more words that an earlier document already has.

    Documents without an id come before all others. Null texts stay null, and a text of
    which nothing is left becomes empty; no row is dropped.
    """
    share_package(spark)
    apart, names = _set_apart(docs)
    out = remove_repeated_passages(apart)
    cut = F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in names:
        changed["n_chars"] = F.when(cut, F.char_length("kept_text").cast("long")).otherwise(F.col("n_chars"))
    return out.select(*[changed.get(c, F.col(now)).alias(c) for c, now in names.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens; null and empty texts take one token, the end."""
    share_package(spark)
    return pack_documents(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    space = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, data_dir), name)
    return docs
