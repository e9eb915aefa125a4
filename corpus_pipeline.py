"""From raw documents to token files for training, in five stages.

Each stage takes the documents that its predecessor kept and returns those that it
keeps, with the same columns. The last returns the index of the token files it wrote.
``run`` applies all stages to the ``documents`` of a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, mixing, simhash, toxicity
from tillroll.llm.queries import labelled_fold, token_index
from tillroll.llm.shared import stored
from tillroll.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    scored = toxicity.score_toxicity(docs, labelled_fold(spark, tables_dir), hash_col="text_hash")
    return scored.filter("toxicity < 0.5").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, words=4, distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mix = mixing.mix_sources(docs).filter("mix.copies > 0")
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The index of the token files of all documents."""
    return token_index(docs)


STAGES = [("toxicity", without_toxic), ("near_duplicates", without_near_copies), ("decontamination", without_benchmark),
          ("mixing", mixed), ("token_files", token_files)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage, each stage's documents being written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
