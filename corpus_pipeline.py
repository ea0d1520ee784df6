"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it leaves,
with the columns they came with; the last returns the packed sequences. Stages
are written and read again in between, so each starts from a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.llm import mixing, packing, quality, simhash, substrings
from loglens.llm.queries import DOMAIN_WEIGHTS, labelled_domains
from loglens.llm.store import Scratch
from loglens.sources.logs import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_quality(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of over 50 words that occur more than once; every document stays, if only with what is left."""
    cut = substrings.remove_repeats(docs, length=51, by_words=True)
    text = F.when(F.col("text").isNotNull(), F.col("removal.kept").cast("string"))
    changed = cut.withColumn("text", text).drop("removal")
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the domains get their wanted shares of the tokens."""
    return mixing.mix_documents(docs, labelled_domains(spark, data_dir), DOMAIN_WEIGHTS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in training sequences, with the text of every piece."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("domain mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"stage-{i}")
        if i:
            scratch.drop(f"stage-{i - 1}")
    return docs
