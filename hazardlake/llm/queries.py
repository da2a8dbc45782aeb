"""The training-data operators applied to the tables of a data folder.

Each query takes a session and a folder holding ``<table>.parquet`` and returns a
DataFrame. Texts and id lists are summed up as checksums, so that results stay small.
Vocabulary files come from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.bpe_codec import encode_decode
from hazardlake.llm.jaccard_join import near_copies
from hazardlake.llm.language_id import predict_language
from hazardlake.llm.license_scan import scan_licenses
from hazardlake.llm.nearest_neighbours import nearest_vectors
from hazardlake.llm.packing import pack_documents
from hazardlake.llm.ppm_scoring import score_documents
from hazardlake.llm.quality_classifier import score_quality
from hazardlake.llm.repeated_passages import remove_repeated_passages
from hazardlake.llm.tables import Workspace, share_package
from hazardlake.llm.token_alignment import align_tokens
from hazardlake.llm.token_files import token_index, write_token_files
from hazardlake.llm.tokenizing import tokenizer_file
from hazardlake.llm.vector_dedup import link_near_vectors
from hazardlake.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# A document counts as good from this probability on.
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, data_dir, name)


def _fold(folds: int) -> Column:
    """The fold of a document, a fixed function of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector id."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document after removing passages of 20 words that came before."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    out = remove_repeated_passages(docs, keep_columns=False)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of each document in ORC token files, as read back from them."""
    docs = _table(spark, data_dir, "documents")
    out = Workspace(spark, "token_files").path("tokens")
    return token_index(spark, write_token_files(docs, out, tokenizer_file(BYTE_VOCABULARY), end_id=2))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a byte model of six sevenths of them."""
    return score_documents(_table(spark, data_dir, "documents"), _fold(7) == 2)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to."""
    out = encode_decode(_table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY))
    return out.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among vectors of one label (cosine of at least 0.93)."""
    return link_near_vectors(_table(spark, data_dir, "embeddings"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    out = predict_language(docs, ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by sharing 90% of their three-word shingles."""
    return near_copies(_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentencepiece model line up in each document."""
    docs = _table(spark, data_dir, "documents")
    out = align_tokens(
        docs, tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_VOCABULARY), digest=lambda g: F.sha2(g.cast("binary"), 256)
    )
    return out.withColumnRenamed("groups", "groups_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    out = score_quality(_table(spark, data_dir, "documents"), labels, ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))
