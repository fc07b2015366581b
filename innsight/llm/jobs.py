"""Runnable text-preparation jobs: each takes the session and the folder that holds the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (
    decontamination,
    filter_audit,
    language_id,
    language_model,
    license_scan,
    mixing,
    near_duplicates,
    quality_ratio,
    shard_tree,
    token_counts,
    token_files,
    url_templates,
)
from innsight.sources.readers import table_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
SHARDS = 8
# The notices whose places are counted, as opposed to those that only add labels.
COUNTED_NOTICES = ["mit license", "apache license", "general public license"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or edited, with the item and the alignment's score."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's URL: by the longest fitting rule, else by its path template."""
    return url_templates.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and report each document's place, length and checksum as read back."""
    return token_files.token_output(_table(spark, data_dir, "documents"), default_tokenizer())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document is like the rest of the corpus, by an n-gram model with backoff."""
    return language_model.score_documents(_table(spark, data_dir, "documents"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard once there is one more."""
    trees = shard_tree.even_tree(SHARDS), shard_tree.even_tree(SHARDS + 1)
    return shard_tree.place_documents(_table(spark, data_dir, "documents"), *trees).withColumn("law", F.lit("key"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, counted from one encoding of the whole text."""
    return token_counts.tokens_by_section(_table(spark, data_dir, "documents"), default_tokenizer())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document, and whether it reads more like trusted texts than like junk."""
    documents = _table(spark, data_dir, "documents")
    trusted = _table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return quality_ratio.judge_quality(documents, quality_ratio.log_ratios(documents, trusted))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    documents = _table(spark, data_dir, "documents")
    found = language_id.identify(documents, language_id.train(documents.where(~language_id.is_held_out())))
    return found.withColumn("held_out", language_id.is_held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 by source takes from each document, repeats included."""
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mixing.mix_sources(_table(spark, data_dir, "documents")).withColumn("taken", taken)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document and the number of documents it is linked to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of three common licence notices in each document, all licences that it names, and how free they leave it."""
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    counted = F.filter("notices", lambda notice: notice["phrase"].isin(COUNTED_NOTICES))
    base_labels = F.array_distinct(counted["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate(counted["places"], F.lit(0).cast("long"), lambda total, places: total + places).alias("n_base"),
        F.array_min(counted["first_word"]).alias("first_word"),
        F.array_max(counted["last_word"]).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("labels", base_labels)), ",").alias("labels"),
        F.col("freedom").alias("score"),
        "expressions",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes at every step of all their orders, by language."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
