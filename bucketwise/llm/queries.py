"""Ready-to-run queries over a folder of tables.

Vocabulary files are read from the folder that TOKENIZER_DIR names, unless
another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketwise.llm import bpe, language, repetition, secret_scan, simhash, url_filter
from bucketwise.llm.centroid_clusters import cluster_vectors
from bucketwise.llm.circulant_minhash import minhash_groups
from bucketwise.llm.decontamination import contamination_report
from bucketwise.llm.license_scan import find_licenses
from bucketwise.llm.repeated_passages import without_repeated_passages
from bucketwise.llm.token_files import read_token_files, token_digests, write_token_files
from bucketwise.sources.tables import read_table
from bucketwise.storage import fresh_folder


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ordinary_words(folder: str | None = None) -> list[str]:
    """A frequency list of words, English ones first, then those of other languages."""
    files = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
    return [w for f in files for w in secret_scan.words_of_vocabulary(bpe.read_ranks(vocabulary(f, folder)))]


def secrets_query(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    return secret_scan.find_secrets(read_table(spark, tables, "documents"), ordinary_words())


def near_duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, tables, "documents"))


def token_files_query(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Write every document's token ids to ORC files, and check them as read back."""
    path = fresh_folder(spark, "tokens")
    write_token_files(read_table(spark, tables, "documents"), path, vocabulary("byte_bpe_50k.json", vocabularies))
    return token_digests(read_token_files(spark, path))


def licenses_query(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return find_licenses(read_table(spark, tables, "documents"))


def languages_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs, model, keep=("doc_id", "held_out"))


def repetition_query(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition and junk counts of every document, and whether it passes."""
    return repetition.repetition_report(read_table(spark, tables, "documents"))


def contamination_query(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return contamination_report(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def bpe_round_trip_query(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken", vocabularies)
    return bpe.round_trip_digests(read_table(spark, tables, "documents"), ranks)


def repeated_passages_query(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have, as a digest."""
    left = without_repeated_passages(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts_query(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to allow or block the address of every page."""
    classifier = url_filter.train_classifier(url_filter.example_addresses(spark))
    return url_filter.judge_urls(read_table(spark, tables, "pages"), classifier)


def shingle_groups_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of texts that share most of their five-word shingles."""
    return minhash_groups(read_table(spark, tables, "documents"))


def vector_clusters_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster, and how far it lies from the centre."""
    return cluster_vectors(read_table(spark, tables, "embeddings"))
