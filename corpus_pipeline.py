"""From raw documents to training tokens.

Each stage takes ``(spark, docs, data_dir)`` and its result is written before
the next one reads it, so a stage that fails is all that has to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.llm.common import word_count
from txscore.llm.decontaminate import benchmark_passages
from txscore.llm.jobs import keep_good_documents, token_index
from txscore.llm.mixing import mix_sources, mixed_documents
from txscore.llm.simhash import drop_near_duplicates
from txscore.session import run_folder
from txscore.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_bad_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(spark, docs.select(COLUMNS), data_dir)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle=3, radius=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage.

    Texts are searched under a hash of their own, so a missing or reused
    ``doc_id`` neither hides a passage nor takes a clean text along.
    """
    marked = docs.select(*COLUMNS, F.xxhash64("text").alias("_digest"))
    texts = marked.select(F.col("_digest").alias("doc_id"), "text")
    found = benchmark_passages(texts, read_table(spark, data_dir, "benchmark"))
    return marked.join(found.select(F.col("doc_id").alias("_digest")).distinct(), "_digest", "left_anti").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their source takes them, the last one perhaps in part."""
    sized = docs.select(*COLUMNS, word_count(F.col("text")).alias("size"))
    return mixed_documents(mix_sources(sized), COLUMNS)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in a compressed store, and where each document lies in it."""
    return token_index(spark, docs)


STAGES = [
    ("quality classifier", drop_bad_text),
    ("near-duplicate removal", drop_repeats),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("token output", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the index of the written tokens."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
