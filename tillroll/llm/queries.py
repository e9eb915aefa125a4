"""The corpus operators applied to whole tables of a folder, with the settings used in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (alignment, decontaminate, exact_dedup, hidden_markov, main_text, mixing, repeats, sharding, simhash,
                          token_files, toxicity, url_filter)
from tillroll.session import fresh_path
from tillroll.sources.tables import read_table

#: Host and path of URL rules, with what a page under them gets.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SHARDS = [f"shard-{n:03d}" for n in range(64)]
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECES = "piece_bpe_32k.model"


def remainder(divisor: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def tokenizer_definition() -> str:
    """The tokenizer's JSON from the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a hidden Markov model of six sevenths of the documents."""
    return hidden_markov.score_documents(read_table(spark, tables_dir, "documents"), remainder(7) == 2)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with at most a tenth of it edited."""
    return decontaminate.find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, distance=4)


def labelled_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with their hash and toxicity label, without the fifth of the documents that is held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").dropna()
    texts = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return texts.join(labels, "doc_id").filter(remainder(5) != 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, labelled_fold(spark, tables_dir), hash_col="text_hash")
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and reads back where each stands, with a checksum of its ids."""
    return token_index(read_table(spark, tables_dir, "documents"))


def token_index(documents: DataFrame) -> DataFrame:
    """Position, length and checksum of each document in token files written for ``documents``."""
    path = fresh_path(documents.sparkSession, "llm", "token_files")
    token_files.write_token_files(documents, path, tokenizer_definition(), END_ID)
    return token_files.read_token_files(documents.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.apply_url_rules(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "judged.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS).select("doc_id", "shard")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stays without passages of 100 bytes that occur earlier, with a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every document."""
    model = Path(os.environ["TOKENIZER_DIR"], PIECES).read_bytes()
    return alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_definition(), model)
