"""What the stages from documents to token ids leave of a small made-up corpus."""

from __future__ import annotations

import corpus_pipeline
from bucketwise.llm import bpe
from bucketwise.llm.queries import vocabulary
from tests.llm.samples import documents, rows


def _prose(seed: int, n: int = 60) -> str:
    return " ".join(f"w{(seed * 7919 + i * 104729) % 99991}" for i in range(n))


def test_documents_to_token_ids(spark, tmp_path):
    easy = "no" * 150 + "vember"  # made up for the test: long, but quick to guess
    capitals = "CHANGEME\u0130CHANGEME"  # made up for the test: as quick to guess as without the letter in the middle
    question = "which planet of the solar system has the shortest day of all eight"
    texts = {
        1: _prose(1), 2: _prose(1), 3: _prose(2), 4: "too short", 5: None, 6: "again and again " * 40,
        7: f"{_prose(3)} {question} {_prose(4)}", 8: f"{_prose(5)} password: x9Lq2vRt7k8Z {_prose(6)}",
        9: f"{_prose(7)} The secret is patience.", 10: f"{_prose(8)} pwd: {easy}",
        11: f"{_prose(9)} pwd: {capitals}",
    }
    documents(spark, list(texts.values()), list(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([("q1", question)], "item_id string, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    coder = bpe.BytePairEncoder(bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken")))
    found = {r["doc_id"]: coder.decode(r["ids"]).decode() for r in rows(corpus_pipeline.run(spark, str(tmp_path)))}
    assert {i: " ".join(t.split()) for i, t in found.items()} == {
        1: _prose(1), 3: _prose(2), 7: f"{_prose(3)} {_prose(4)}", 8: f"{_prose(5)} [SECRET] {_prose(6)}",
        9: f"{_prose(7)} The secret is patience.", 10: f"{_prose(8)} pwd: {easy}",
        11: f"{_prose(9)} pwd: {capitals}",
    }
