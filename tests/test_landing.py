"""Landing CSV loads checked against a character-by-character Python reading."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.plans import queries as q
from bucketwise.sources import landing
from tests import landing_expected as ref

KINDS = ["customers", "addresses", "products", "inventory", "invoices", "orders", "birthdays"]


def _columns(kind):
    return [(f.name, f.dataType.simpleString()) for f in schemas.kind_schema(kind).fields]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, dt.datetime):
            v = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
            out.append(round(v.timestamp(), 6))
        elif isinstance(v, float):
            out.append(None if math.isnan(v) else round(v, 9))
        else:
            out.append(v)
    return tuple(out)


def _sorted(rows):
    return sorted((_norm(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("kind", KINDS)
def test_load_kind_matches_plain_python(spark, folder, kind):
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    mine = landing.load_kind(lines, kind).collect()
    raw = [
        (r.file_name, r.line_no, r.line)
        for r in lines.where(landing.kind_of(F.col("file_name")) == kind).collect()
    ]
    expected, _ = ref.load(raw, _columns(kind))
    assert _sorted(mine) == _sorted(expected)


def test_file_summary_matches_plain_python(spark, folder):
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    mine = {r.file_name: (r.kept, r.dropped, r.blank) for r in landing.file_summary(lines).collect()}
    expected = {}
    for kind in KINDS:
        raw = [
            (r.file_name, r.line_no, r.line)
            for r in lines.where(landing.kind_of(F.col("file_name")) == kind).collect()
        ]
        expected.update(ref.load(raw, _columns(kind))[1])
    assert mine == expected


def test_bind_schema_keeps_text_unchecked(spark, small):
    lines = spark.read.parquet(f"{small}/landing_lines.parquet")
    got = q.bind_schema_query(spark, small)
    assert got.columns == [f.name for f in schemas.INVOICES.fields]
    assert all(f.dataType.simpleString() == "string" for f in got.schema.fields)
    raw = [
        (r.file_name, r.line_no, r.line)
        for r in lines.where(landing.kind_of(F.col("file_name")) == "invoices").collect()
    ]
    expected, _ = ref.load(raw, [(f.name, "string") for f in schemas.INVOICES.fields])
    assert _sorted(got.collect()) == _sorted(expected)


def test_made_up_lines(spark):
    # Made-up landing lines covering each malformation rule.
    rows = [
        ("x/orders/a.csv", 1, "Quantity,InvoiceNo,ItemPrice,ProductID,CustomerID,InvoiceDate\r"),
        ("x/orders/a.csv", 2, '3,"i,1",2.5,p1,c1,2016-02-29 10:00:00\r'),
        ("x/orders/a.csv", 3, "4,i2,oops,p1,c1,2016-02-29 10:00:00"),
        ("x/orders/a.csv", 4, "4,i3,1.0,p1,c1,2016-02-30 10:00:00"),
        ("x/orders/a.csv", 5, ""),
        ("x/orders/a.csv", 6, '"5,i4,1.0,p1,c1,2016-02-01 10:00:00'),
        ("x/orders/a.csv", 7, "6,i5,1.0,p1,,Sun Jul 05 2015 18:22:30 GMT-0800 (Pacific Standard Time)"),
        ("x/orders/a.csv", 8, "7,i6,1.0,p1,c1,2017-01-22T04:00:17.000Z,extra"),
        ("x/orders/a.csv", 9, "2147483648,i7,1.0,p1,c1,2017-01-22T04:00:17.000Z"),
        ("x/orders/a.csv", 10, '8,"say ""hi""",1.0,p1,c1,2017-01-22T04:00:17.000Z'),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.InvoiceNo: r for r in landing.load_kind(lines, "orders").collect()}
    assert set(got) == {"i,1", "i5", 'say "hi"'}
    assert got["i,1"].Quantity == 3 and got["i,1"].ItemPrice == 2.5
    assert got["i5"].CustomerID is None
    assert got["i5"].InvoiceDate.astimezone(dt.timezone.utc) == dt.datetime(2015, 7, 6, 2, 22, 30, tzinfo=dt.timezone.utc)
    summary = landing.file_summary(lines).collect()[0]
    assert (summary.kept, summary.dropped, summary.blank) == (3, 5, 1)


def test_csv_files_load_like_landing_lines(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    target = f"{scratch}/files"
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(target)
    )
    for kind in ["customers", "orders", "birthdays"]:
        folder = f"{target}/file_name={kind}%2Fpart-000-00.csv"
        got = landing.load_csv_files(spark, folder, kind).collect()
        want = landing.load_kind(lines, kind).collect()
        assert _sorted(got) == _sorted(want)


def test_ingest_job_writes_each_kinds_kept_rows(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    from bucketwise.plans.jobs import retail_csv_ingest_job

    summary = {r.kind: (r.kept, r.dropped) for r in retail_csv_ingest_job(lines, scratch).collect()}
    assert set(summary) == set(schemas.RETAIL_KINDS)
    for kind in schemas.RETAIL_KINDS:
        raw = [
            (r.file_name, r.line_no, r.line)
            for r in lines.where(landing.kind_of(F.col("file_name")) == kind).collect()
        ]
        expected, counts = ref.load(raw, _columns(kind))
        assert summary[kind] == (sum(c[0] for c in counts.values()), sum(c[1] for c in counts.values()))
        written = spark.read.parquet(f"{scratch}/{schemas.KIND_TABLE[kind]}").collect()
        assert _sorted(written) == _sorted(expected)


def test_dirty_csv_file(spark, scratch):
    import os

    # Made-up dirty file: a short row, a long row, a non-number and an empty field.
    folder = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "dirty.csv"), "w") as fh:
        fh.write("k,zip,n\n1,01234,10\n2,22222,oops\n3,33333\n4,44444,40,extra\n5,55555,\n")
    schema = schemas.schema_of("k INT, zip STRING, n INT")
    df = landing.load_csv_files(spark, scratch, "dirty", schema)
    assert sorted(df.collect()) == [(1, "01234", 10), (5, "55555", None)]
    assert df.count() == 2 and sorted(r.k for r in df.select("k").collect()) == [1, 5]


def test_files_without_a_folder_are_passed_over(spark, small):
    lines = spark.read.parquet(f"{small}/landing_lines.parquet")
    stray = lines.limit(1).withColumn("file_name", F.lit("stray.csv"))
    for check in (landing.file_summary, landing.malformed_lines):
        assert sorted(check(lines.unionByName(stray)).collect(), key=str) == sorted(check(lines).collect(), key=str)
