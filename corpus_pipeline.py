"""From raw documents to token-id files for training a language model.

Every stage takes the session, the documents that its predecessor kept and the
folder with the input tables. Its result is written as Parquet to the cluster's
shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.llm import decontamination, jobs, language_id, mixing, near_duplicates, token_files
from innsight.llm.tables import stored
from innsight.sources.readers import table_path


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents have."""
    return language_id.in_known_language(documents)


def keep_one_near_duplicate(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    return near_duplicates.one_of_each_group(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_benchmark(documents, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_by_source(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of the words."""
    return mixing.mixed(documents)


def write_token_ids(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token-id files and return each document's place in them."""
    return token_files.token_output(documents, jobs.default_tokenizer())


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("token-ID output", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` and return what the last one reports."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), name.lower().replace(" ", "-"))
    return documents
