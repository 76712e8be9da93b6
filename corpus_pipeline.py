"""From raw documents to token ids in five stages.

Each stage takes the documents that the one before kept, is written as Parquet
and read again for the next. A stopped run leaves the finished stages in place.

Every stage reads whole texts of any length, keeps columns that it does not
know, and gives an empty table for an empty one. What it does with null and
empty texts and with repeated rows stands with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketwise.llm.bpe import encode_texts
from bucketwise.llm.decontamination import remove_contamination
from bucketwise.llm.queries import ordinary_words, vocabulary
from bucketwise.llm.repetition import drop_repetitive
from bucketwise.llm.secret_scan import redact_secrets
from bucketwise.llm.simhash import drop_near_duplicates
from bucketwise.llm.texts import saved
from bucketwise.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of each text in n_chars, as far as there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves; null and empty ones are too short."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; repeated rows and texts without words are such groups."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop texts that are little else. Null texts stay."""
    return _recounted(remove_contamination(docs, read_table(spark, sf_dir, "benchmark")))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of credentials; all rows stay."""
    return _recounted(redact_secrets(docs, ordinary_words()))


def byte_level_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, none for a null or empty text; the text itself ends here."""
    return encode_texts(docs, vocabulary("byte_bpe_multi_50k.tiktoken"), keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("byte-level BPE", byte_level_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
