"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and drops more of them;
the last one packs what is left. Every stage's result is written to the shared
folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import exact_dedup, jaccard_join, packing, quality_model, quality_rules
from skytrace.llm.stored import stored
from skytrace.sources.tables import read_table


def keep_well_written(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier gives less than 0.5."""
    labels = read_table(spark, tables_dir, "labels")
    weights = quality_model.fit_quality_model(docs, labels, F.lit(True))
    return quality_model.keep_good_texts(docs, weights)


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules, or come from hosts that mostly do."""
    return quality_rules.keep_good_documents(docs)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the longest original of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_sequences(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_well_written),
    ("quality rules", keep_by_rules),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
