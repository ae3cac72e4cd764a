"""Named corpus jobs ``f(spark, data_dir) -> DataFrame`` over the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.llm.common import word_count
from txscore.llm.copies import find_copies
from txscore.llm.decontaminate import benchmark_passages
from txscore.llm.importance import draw_like_target
from txscore.llm.licenses import scan_licenses
from txscore.llm.mixing import mix_sources
from txscore.llm.quality import fit_quality, score_quality
from txscore.llm.repeats import remove_repeats
from txscore.llm.secrets import scan_secrets
from txscore.llm.simhash import near_duplicates
from txscore.llm.tokens import read_tokens, write_tokens
from txscore.llm.vectors import near_vectors
from txscore.llm.warc import read_warc, write_warc
from txscore.session import cut_lineage, run_folder
from txscore.sources.tables import read_table


def mix_corpus_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, with the
    size and the target of its source."""
    docs = read_table(spark, data_dir, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document of
    its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_index(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write ``docs`` as token ids below the shared work folder and list what
    the written files hold of each document.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = run_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the token ids of each document lie in the written token store, with their checksum."""
    return token_index(spark, read_table(spark, data_dir, "documents"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are more likely good than not."""
    model = fit_quality(docs, training_labels(spark, data_dir))
    return score_quality(docs, model, tuple(docs.columns), "_good").where("_good >= 0.5").select(*docs.columns)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels to learn from; a third, by checksum of the id, is held out."""
    return read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "quality")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good text, and the class it gets."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, fit_quality(docs, training_labels(spark, data_dir)))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat an item of the benchmark, with the best place of each."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives that hold equal payloads once, and
    list the records read back."""
    path = run_folder(spark, "warc")
    archive_id = write_warc(read_table(spark, data_dir, "pages"), path, least_bytes=1000)
    return read_warc(spark, path, archive_id).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and the places of likely secrets in each document."""
    found = scan_secrets(read_table(spark, data_dir, "documents"), run_folder(spark, "secret-ledger"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    rows = found.select("doc_id", *map(of_kind, ("assign", "access", "hex")), listed.alias("spans"))
    return rows.withColumn("base_sha256", F.sha2("spans", 256)).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of each embedding at a cosine of 0.95 or more,
    and whether it is the one that its group keeps."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.95)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that occur
    earlier in the corpus are removed."""
    left = remove_repeats(read_table(spark, data_dir, "documents"), least=100)
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("bigint")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and coverage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def draw_documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents of some length, drawn for their likeness to the benchmark's texts."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return draw_like_target(docs, target).drop("n_words")


def find_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return find_copies(read_table(spark, data_dir, "documents"))
