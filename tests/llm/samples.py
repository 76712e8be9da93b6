"""Small document tables that the tests build."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """A documents table with these texts; ids count from 0 unless given."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls, empty and very long texts, repeated rows and ids, and columns named like results."""
    long = " ".join(f"word{i % 977} x{i}" for i in range(60_000))
    texts = [None, "", " \n\t ", "one", "one", long, "a  b\u00a0c\u2028d \U0001f389", "tie tie tie", "other text"]
    docs = documents(spark, texts, [0, 1, 2, 3, 3, 5, None, 7, 7])
    repeated = docs.unionByName(docs.where("doc_id in (3, 7)"))
    return repeated.selectExpr(
        "*", "1 as n_words", "'x' as spans", "2 as kept", "3 as fingerprint", "4 as component_id", "5 as row_number",
        "6 as simhash", "7 as scan", "8 as ids", "9 as repetition", "10 as redacted", "11 as whole_text",
    )


def random_words(seed: int, n: int, words: str = "ab cd ef gh") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) for _ in range(n))


def rows(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
