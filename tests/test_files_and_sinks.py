"""Text, CSV and JSON sinks and readers: round trips and layout."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from bucketwise import schemas
from bucketwise.plans import jobs
from bucketwise.plans import queries as q
from bucketwise.sinks import (
    export_dataset,
    read_back_csv,
    read_back_json,
    sink_csv,
    sink_delimited_text,
    sink_json,
)
from bucketwise.sources.files import read_csv, scan_text_lines
from bucketwise.sources.landing import load_csv_files


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _data_files(path: str, suffix: str) -> list[str]:
    return [f for f in os.listdir(_local(path)) if f.startswith("part-") and f.endswith(suffix)]


def test_text_lines_split_on_every_line_end(spark, scratch):
    os.makedirs(_local(scratch), exist_ok=True)
    with open(os.path.join(_local(scratch), "sample.txt"), "w", newline="") as fh:
        fh.write("a\r\n\nb\rc")
    assert [r.value for r in scan_text_lines(spark, scratch).collect()] == ["a", "", "b", "c"]


def test_scan_text_lines_returns_every_landing_line(spark, odd):
    got = sorted(r.value for r in q.scan_text_lines_query(spark, odd).collect())
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet").collect()
    want = sorted(r.line[:-1] if r.line.endswith("\r") else r.line for r in lines)
    assert got == want


def test_delimited_text_writes_nulls_and_replaces(spark, scratch):
    first = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    sink_delimited_text(first, scratch)
    assert [r.value for r in scan_text_lines(spark, scratch).collect()] == ["a,null,b"]
    second = spark.createDataFrame([("c", "d", " e ")], "x string, y string, z string")
    sink_delimited_text(second, scratch)
    assert [r.value for r in scan_text_lines(spark, scratch).collect()] == ["c,d, e "]
    assert len(_data_files(scratch, ".txt")) == 1


def test_csv_round_trip_is_lossless(spark, scratch):
    # Made-up rows with the awkward cases a CSV round trip must keep.
    rows = [
        (" lead", "trail ", 'say "hi", then go', "Ünïcödé 東京", None),
        ("", None, "x" * 700, "a,b,c", '""'),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    sink_csv(df, scratch)
    back = read_back_csv(spark, scratch, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_customers_csv_round_trip(spark, odd):
    got = q.sink_csv_query(spark, odd).collect()
    want = spark.read.parquet(f"{odd}/customers.parquet").collect()
    assert sorted(got, key=str) == sorted(want, key=str)


def test_json_keeps_microseconds(spark, scratch):
    ts = dt.datetime(2015, 3, 4, 5, 6, 7, 123456)
    df = spark.createDataFrame(
        [("i1", 1.1, 2, ts, None, "Bank", "c1")], schemas.INVOICES
    )
    sink_json(df, scratch)
    back = read_back_json(spark, scratch, schemas.INVOICES).collect()
    assert back == df.collect()


def test_export_writes_empty_tables_with_header(spark, scratch):
    empty = spark.createDataFrame([], "k string, v int")
    full = spark.createDataFrame([("a", 1), ("a", 1)], "k string, v int")
    counts = {r.table: r.rows for r in export_dataset({"empty": empty, "full": full}, scratch).collect()}
    assert counts == {"empty": 0, "full": 2}
    files = _data_files(f"{scratch}/empty", ".csv")
    assert files
    with open(os.path.join(_local(f"{scratch}/empty"), files[0])) as fh:
        assert fh.read().strip() == "k,v"


def test_inferred_csv_types(spark, scratch):
    df = spark.createDataFrame(
        [("c1", "01234", 1.5), ("c2", "01234-0001", None)], "CustomerID string, ZipCode string, Latitude double"
    )
    sink_csv(df, scratch)
    back = read_csv(spark, scratch, infer=True)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "string", "double"]
    assert sorted(r.ZipCode for r in back.collect()) == ["01234", "01234-0001"]


def test_csv_keeps_line_breaks_inside_fields(spark, scratch):
    df = spark.createDataFrame([("a\nb", "x"), ("c\r\nd", None), ("e", "")], "k string, v string")
    sink_csv(df, scratch)
    back = read_back_csv(spark, scratch, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert export_dataset({"t": df}, f"{scratch}-all").first()["rows"] == 3


def test_inferred_types_are_numbers_times_or_text(spark, scratch):
    df = spark.createDataFrame(
        [("1", "5000000000", "2.5", "2020-01-02T03:04:05Z", "true", "99999999999999999999")],
        "i string, l string, d string, t string, b string, big string",
    )
    sink_csv(df, scratch)
    types = [f.dataType.simpleString() for f in read_csv(spark, scratch, infer=True).schema.fields]
    assert types == ["int", "bigint", "double", "timestamp", "string", "double"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_exported_lines_load_again_in_any_time_zone(spark, odd, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = spark.read.parquet(f"{odd}/order_lines.parquet")
        sink_csv(lines, scratch)
        got = load_csv_files(spark, scratch, "orders").select(*lines.columns)
        assert lines.count() == got.count()
        assert lines.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_orders_joined_from_csv_folders_equal_the_plain_join(spark, odd, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        tables = {k: spark.read.parquet(f"{odd}/{schemas.KIND_TABLE[k]}.parquet") for k in schemas.RETAIL_KINDS}
        export_dataset(tables, f"{scratch}/csv")
        for kind, loaded in jobs.load_retail_csv(spark, f"{scratch}/csv").items():
            assert Counter(loaded.collect()) == Counter(tables[kind].select(*loaded.columns).collect())
        got = jobs.csv_orders_join_job(spark, f"{scratch}/csv", f"{scratch}/bucketed")
        want = jobs.orders_unbucketed_join(tables["customers"], tables["addresses"], tables["invoices"])
        assert got.columns == want.columns
        assert Counter(got.collect()) == Counter(want.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_export_replaces_its_own_folder(spark, scratch):
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    second = spark.createDataFrame([("c", 3)], "k string, v int")
    export_dataset({"t": first}, scratch)
    counts = {r.table: r.rows for r in export_dataset({"t": second}, scratch).collect()}
    assert counts == {"t": 1}
