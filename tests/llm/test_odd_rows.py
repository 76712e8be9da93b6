"""Every operator and stage on odd rows and on an empty table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from bucketwise.llm import bpe, decontamination, language, license_scan, repeated_passages, repetition, secret_scan, simhash
from bucketwise.llm import token_files, url_filter
from bucketwise.llm.queries import vocabulary
from tests.llm.samples import documents, odd_documents


def _tokens(docs, scratch):
    token_files.write_token_files(docs, scratch, vocabulary("byte_bpe_50k.json"))
    return token_files.token_digests(token_files.read_token_files(docs.sparkSession, scratch))


def _benchmark(spark):
    return spark.createDataFrame([(1, "one two three"), (2, None), (None, "x"), (1, "one two three")], "item_id long, text string")


OPERATORS = {
    "secrets": lambda d, s: secret_scan.find_secrets(d),
    "near duplicates": lambda d, s: simhash.near_duplicate_groups(d),
    "token files": _tokens,
    "licences": lambda d, s: license_scan.find_licenses(d),
    "languages": lambda d, s: language.identify(d, language.train(d)),
    "repetition": lambda d, s: repetition.repetition_report(d),
    "contamination": lambda d, s: decontamination.contamination_report(d, _benchmark(d.sparkSession)),
    "round trip": lambda d, s: bpe.round_trip_digests(d, vocabulary("byte_bpe_multi_50k.tiktoken")),
    "passages": lambda d, s: repeated_passages.without_repeated_passages(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, scratch, name):
    docs = odd_documents(spark)
    found = OPERATORS[name](docs, scratch).toPandas()
    assert sorted(found["doc_id"].astype("float").fillna(-1)) == sorted(docs.select("doc_id").toPandas()["doc_id"].fillna(-1))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, scratch, name):
    assert OPERATORS[name](documents(spark, []), scratch).count() == 0


@pytest.fixture(scope="module")
def folder_with_benchmark(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    _benchmark(spark).write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, folder_with_benchmark, name, stage):
    docs = odd_documents(spark)
    out = stage(spark, docs, folder_with_benchmark)
    assert 0 < out.count() <= docs.count()
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in docs.schema]
    assert stage(spark, documents(spark, []), folder_with_benchmark).count() == 0


def test_urls_that_are_null_or_no_urls(spark):
    model = url_filter.train_classifier(url_filter.example_addresses(spark))
    pages = spark.createDataFrame([(1, None), (1, None), (None, ""), (3, "no address"), (4, "x://")], "page_id long, url string")
    found = url_filter.judge_urls(pages.selectExpr("*", "1 as host", "2 as features"), model).collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [("", "", None, "allow")] * 5
    assert url_filter.judge_urls(pages.limit(0), model).count() == 0
