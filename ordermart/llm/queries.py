"""The corpus operations with their usual parameters, over the tables of a folder.

Each function takes a Spark session and the folder that holds ``<table>.parquet``, runs its
operation over the whole table and returns one row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import decontaminate, hosts, language, mixing, near_duplicates, pii, repeats, simhash, token_files
from ordermart.llm.tables import saved
from ordermart.session import scratch_path

ADDRESS_RULES = [
    hosts.Rule("allow", "org", "/"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
]
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MOST_COPIES = 2


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data of each document: strict forms counted and digested, and all spans listed."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.learn_judge(docs))
    strict = F.filter("personal_data", lambda x: x["strict"])
    kinds = F.transform(strict, lambda x: x["kind"])
    counts = {f"n_{kind}": F.size(kinds).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in pii.KINDS}
    return found.select(
        "doc_id",
        *(count.alias(name) for name, count in counts.items()),
        F.sha2(_listed(strict), 256).alias("base_sha256"),
        _listed(F.col("personal_data")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Whether each page may be used, by rules on its address or by the links of its host."""
    pages = _read(spark, path, "pages").select("page_id", "url", "html")
    return hosts.judge_pages(pages, ADDRESS_RULES).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Words of each document that repeat passages of earlier ones, and a digest of the others."""
    kept = repeats.remove_repeats(_read(spark, path, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixed_sources(docs: DataFrame, steady: str | None = None) -> tuple[DataFrame, dict[str | None, int]]:
    """Rows with their number of copies in a mix of MIX_SHARE times all words.

    steady: a column whose values should keep their shares of the words.
    """
    sizes = mixing.source_sizes(docs)
    targets = mixing.shared_targets(sizes, SOURCE_WEIGHTS, MIX_SHARE * sum(sizes.values()), MOST_COPIES)
    return mixing.mix(docs, targets, MOST_COPIES, steady), sizes


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words a mix of sources by weight, which keeps languages steady, takes from each document."""
    docs = mixing.counted(_read(spark, path, "documents").select("doc_id", "source", "lang", "text"))
    mixed, sizes = mixed_sources(saved(docs.drop("text"), "sizes"), steady="lang")
    known = spark.createDataFrame(list(sizes.items()), "known string, source_size long")
    joined = mixed.join(known, F.col("source").eqNullSafe(F.col("known")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_passages(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark passages inside each document."""
    docs = _read(spark, path, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(docs, _read(spark, path, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Write the corpus as token files, read them back and list each document's place in them."""
    folder = scratch_path(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_read(spark, path, "documents"), folder, vocabulary)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, path: str) -> DataFrame:
    """The group of near copies of each document."""
    return near_duplicates.near_duplicates(_read(spark, path, "documents")).select("doc_id", "class_id", "class_size")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _read(spark, path, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    told = language.identify(docs.select("doc_id", "text"), language.learn(docs.where(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, path: str) -> DataFrame:
    """The SimHash of each document, in hexadecimal digits, and its group of near copies."""
    found = simhash.near_copies(_read(spark, path, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
