"""The corpus jobs by name: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import (
    bpe, exact_dedup, fill_in_middle, jaccard_join, packing, pitman_yor, quality_model, quality_rules, set_sketch, subwords, toxicity,
)
from skytrace.llm.token_files import read_token_files, write_token_files
from skytrace.session import fresh_folder
from skytrace.sources.tables import read_table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate groups of the documents, with the digest of every squeezed text."""
    docs = read_table(spark, tables_dir, "documents")
    groups = exact_dedup.exact_duplicates(docs).drop("content_sha256")
    digests = docs.select("doc_id", F.sha2(exact_dedup.squeezed(F.col("text")), 256).alias("text_sha256"))
    return groups.join(digests, "doc_id")


def quality_rules_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures and verdict of every document, its source taken as host."""
    return quality_rules.judged_documents(read_table(spark, tables_dir, "documents"))


def _outside_fold(modulus: int, fold: int) -> Column:
    """Ids whose labels may be learnt from: all but those of one fold by crc32."""
    return _fold(modulus) != fold


def _fold(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def _predicted(scores: DataFrame, modulus: int, fold: int) -> DataFrame:
    return scores.select(
        "doc_id", (_fold(modulus) == fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model that never saw a third of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    weights = quality_model.fit_quality_model(docs, labels, _outside_fold(3, 1))
    return _predicted(quality_model.quality_scores(docs, weights), 3, 1)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw a fifth of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels, _outside_fold(5, 0))
    return _predicted(toxicity.toxicity_scores(docs, model), 5, 0)


def bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again, as digests."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = bpe.parse_ranks(lines)
    return bpe.bpe_round_trip(read_table(spark, tables_dir, "documents"), ranks, subwords.CASED)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_sequences(packing.token_pieces(read_table(spark, tables_dir, "documents"), path))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 85 % or more."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"), like=jaccard_join.Likeness(words=4, percent=85))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as compressed token files and read back."""
    path, out = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, 2, out)
    return read_token_files(spark, out)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by a model that learnt from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scores = pitman_yor.text_log_probabilities(docs, _outside_fold(7, 2))
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, and put together again, as digests."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def sketched_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose five-word shingles overlap by 85 % or more, found by sketches."""
    return set_sketch.sketched_duplicates(read_table(spark, tables_dir, "documents"), like=jaccard_join.Likeness(words=5, percent=85))
