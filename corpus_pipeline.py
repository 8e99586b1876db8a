"""From raw documents to token files: the stages that prepare a training corpus.

Every stage takes (spark, docs, path), where docs is what the stage before kept and path the
folder of the source tables. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import decontaminate, language, mixing, near_duplicates, queries, token_files
from ordermart.llm.tables import saved
from ordermart.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents without letters or in no learned language."""
    return language.in_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return decontaminate.without_benchmark_passages(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    mixed, _ = queries.mixed_sources(mixing.counted(packed).drop("text"))
    return mixing.repeated(mixed).select("document.*")


def tokens(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    folder = scratch_path(spark, "corpus")
    token_files.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens")


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark passages", unseen_benchmarks),
    ("source mix", weighted_sources),
    ("token files", tokens),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents, saving what each one keeps."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, path), "stage")
    return STAGES[-1][1](spark, docs, path)
