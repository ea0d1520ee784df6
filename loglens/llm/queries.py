"""Named jobs over a folder of corpus tables, each a function of (spark, data_dir).

`data_dir` holds `documents` (doc_id, text, lang), `labels` (doc_id, quality,
toxic) and `pages` (page_id, url, html) as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.llm import (
    archive, attribution, language_model, mixing, order_minhash, packing, quality, simhash, substrings,
    toxicity,
)
from loglens.sources.logs import read_table

#: Wanted shares of the tokens by domain: mostly good writing, some of low quality, none toxic.
DOMAIN_WEIGHTS = {"good": 0.97, "low": 0.03}


#: Most labelled documents to learn domains from, chosen by a hash of their ids.
LABELLED_ROWS = 20_000


def labelled_domains(spark: SparkSession, data_dir: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """Texts of at most `rows` labelled documents with their domain: toxic, low (quality) or good.

    Labels are chosen first, so only the chosen texts are moved.
    """
    labels = read_table(spark, data_dir, "labels")
    domain = (
        F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low")
        .when(F.col("quality") == 1, "good")
    )
    named = labels.select("doc_id", domain.alias("domain")).filter("domain is not null")
    chosen = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    hex_digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should appear for the domains to get their wanted shares."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.mixing_rates(documents, labelled_domains(spark, data_dir), DOMAIN_WEIGHTS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens laid out in training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = substrings.remove_repeats(documents, whole_characters=False)
    return cut.select(
        "doc_id", "removal.n_bytes", "removal.n_removed", "removal.n_spans",
        F.sha2("removal.kept", 256).alias("kept_sha256"),
        # Passages are cut by bytes, so what is left may have parts of characters.
        F.make_valid_utf8(F.col("removal.kept").cast("string")).alias("kept_text"),
    )


def edit_sensitive_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-MinHash fingerprints of every document, compared with an edited text and the next one."""
    return order_minhash.compare_with_next(read_table(spark, data_dir, "documents"))


def tokens_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the title and every body paragraph of every document."""
    return attribution.section_tokens(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model of the others; a seventh of them are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.train_and_score(read_table(spark, data_dir, "documents"), held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back through the capture index."""
    return archive.archive_and_read_back(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_on(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(documents["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
