"""Landing files and instants that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from bucketwise.functions.time import utc_date
from bucketwise.plans.jobs import orders_unbucketed_join, retail_csv_ingest_job
from bucketwise.sources.landing import load_kind

LINES = "file_name string, line_no long, line string"
HEADER = "ProductID,ProductName,Quantity,Department"


def _loaded(spark, lines):
    return [r["ProductID"] for r in load_kind(spark.createDataFrame(lines, LINES), "inventory").collect()]


def test_a_header_without_a_declared_column_costs_only_its_own_file(spark):
    lines = [("d/inventory/a.csv", 1, "ProductID,ProductName,Quantity"), ("d/inventory/a.csv", 2, "x,n,1")]
    lines += [("d/inventory/b.csv", 1, HEADER), ("d/inventory/b.csv", 2, "y,n,1,dep")]
    assert _loaded(spark, lines) == ["y"]


def test_only_one_carriage_return_is_dropped(spark):
    header = "ProductID,ProductName,Department,Quantity"
    lines = [("d/inventory/a.csv", 1, header), ("d/inventory/a.csv", 2, "x,n,dep,5\r"), ("d/inventory/a.csv", 3, "y,n,dep,5\r\r")]
    assert _loaded(spark, lines) == ["x"]


def test_an_empty_drop_gives_a_row_for_each_kind(spark, scratch):
    summary = retail_csv_ingest_job(spark.createDataFrame([], LINES), scratch).collect()
    assert len(summary) == 6


@pytest.mark.parametrize("zone", ["Europe/Kaliningrad", "America/New_York", "UTC"])
def test_utc_dates_when_clocks_go_back(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instants = [1130630400000000, 1130630399999999, -1, 1131000000123456]  # the first is 2005-10-30 00:00 UTC
        df = spark.createDataFrame([(i, m) for i, m in enumerate(instants)], "i int, m long")
        found = df.select("i", utc_date(F.timestamp_micros("m")).cast("string").alias("d")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["d"] for r in found] == ["2005-10-30", "2005-10-29", "1969-12-31", "2005-11-03"]


def test_unbucketed_join_keeps_its_column_order(spark):
    customers = spark.createDataFrame([("a", "n")], "CustomerID string, Name string")
    addresses = spark.createDataFrame([("a", "s")], "CustomerID string, Street string")
    invoices = spark.createDataFrame([("1", "a"), ("2", None)], "InvoiceNo string, CustomerID string")
    joined = orders_unbucketed_join(customers, addresses, invoices)
    assert joined.columns == ["CustomerID", "Name", "Street", "InvoiceNo"]
    assert [tuple(r) for r in joined.collect()] == [("a", "n", "s", "1")]
