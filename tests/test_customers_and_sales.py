"""Hand-worked cases for customer master rows, scores, forecasts and rejected lines. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.plans.customers import customer_master, customer_rfm
from bucketwise.plans.histories import stock_run_down
from bucketwise.plans.sales import demand_forecast, product_pairs
from bucketwise.sources.landing import file_summary, malformed_lines
from bucketwise.sources.tables import read_table

UTC = dt.timezone.utc


def test_customer_versions_become_one_clean_row(spark):
    rows = [
        ("a", " Doe,\tJane ", "jd", "Jane@Example.org", "1-555-123-4567 x12", "", None),
        ("a", "Jane Doe", "jd", "jane@@example.org", "(555) 123-4567", " \n", "B  Co"),
        ("a", None, "jd2", None, "12", None, "A Co"),
        ("b", "Doe, Jane, Jr", None, "@x", "2-555-123-4567", None, None),
        ("c", ", Jane", None, "a@", "X5551234567", None, None),
    ]
    got = [tuple(r) for r in customer_master(spark.createDataFrame(rows, schemas.CUSTOMERS)).orderBy("CustomerID").collect()]
    assert got == [
        ("a", "Jane Doe", "jd", "jane@example.org", "5551234567", None, "A Co", 2),
        ("b", "Doe, Jane, Jr", None, None, None, None, None, 0),
        ("c", ", Jane", None, None, None, None, None, 0),
    ]


def test_equal_customers_score_alike(spark):
    day = lambda d: dt.datetime(2015, 1, d, tzinfo=UTC)
    # Five customers: amounts 1, 1, 1, 1 and 9; one invoice each; the last cancelled everything.
    rows = [(f"i{k}", a, 1, day(k + 1), None, None, f"c{k}") for k, a in enumerate([1.0, 1.0, 1.0, 1.0, 9.0])]
    rows.append(("i9", 5.0, 1, day(9), " CANCELLED", None, "c9"))
    got = customer_rfm(spark.createDataFrame(rows, schemas.INVOICES)).orderBy("CustomerID").collect()
    assert [(r.CustomerID, r.recency, r.frequency, r.monetary) for r in got] == [
        ("c0", 1, 1, 1), ("c1", 2, 1, 1), ("c2", 3, 1, 1), ("c3", 4, 1, 1), ("c4", 5, 1, 5),
    ]
    assert customer_rfm(spark.createDataFrame([], schemas.INVOICES)).count() == 0


def _lines(spark, units):
    rows = [("i", 1.0, q, p, "c", dt.datetime(y, m, 15, tzinfo=UTC)) for p, y, m, q in units]
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def test_forecast_follows_a_season_that_repeats(spark):
    season = {m: 100 if m in (1, 2) else 10 for m in range(1, 13)}
    units = [("seasonal", y, m, season[m]) for y in (2013, 2014, 2015) for m in range(1, 13)]
    units += [("gone", 2013, 1, 50), ("returned", 2015, 12, -24), ("null", 2015, 12, None)]
    got = {(r.ProductID, r.month): r.units for r in demand_forecast(_lines(spark, units)).collect()}
    assert len(got) == 12
    for month, want in (("2016-01", 100), ("2016-02", 100), ("2016-03", 10)):
        assert abs(got["seasonal", month] - want) < 1e-6
        assert got["returned", month] == got["null", month] == 0
    assert demand_forecast(_lines(spark, [])).count() == 0
    short = demand_forecast(_lines(spark, [("p", 2015, 1, 4), ("p", 2015, 2, 8)])).collect()
    assert [r.units for r in short] == [6, 6, 6]


def test_forecast_of_held_out_months(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "order_lines")
    cut, start = F.lit("2017-11-01 00:00:00").cast("timestamp"), F.lit("2016-11-01 00:00:00").cast("timestamp")
    past = lines.where(F.col("InvoiceDate") < cut)
    mean = past.where(F.col("InvoiceDate") >= start).groupBy("ProductID").agg((F.sum("Quantity") / 12).alias("mean"))
    month = F.date_format("InvoiceDate", "yyyy-MM").alias("month")
    sold = lines.where(F.col("InvoiceDate") >= cut).groupBy("ProductID", month).agg(F.sum("Quantity").alias("sold"))
    both = demand_forecast(past).join(mean, "ProductID", "left").join(sold, ["ProductID", "month"], "left").fillna(0)
    ours, plain = both.select(
        F.sum((F.col("units") - F.col("sold")) ** 2), F.sum((F.col("mean") - F.col("sold")) ** 2)
    ).first()
    assert ours <= 1.25 * plain


def test_pairs_of_repeated_and_incomplete_lines(spark):
    bought = [
        ("i1", "a"), ("i1", "b"), ("i1", "b"), ("i1", None), ("i2", "b"), ("i2", "a"), ("i2", ""), ("i3", "a"),
        (None, "a"), (None, "c"), (None, "c"), ("i4", None),
    ]
    rows = [(i, 1.0, 1, p, "c", dt.datetime(2015, 1, 15, tzinfo=UTC)) for i, p in bought]
    got = product_pairs(spark.createDataFrame(rows, schemas.ORDER_LINES)).orderBy("product_a", "product_b").collect()
    assert [tuple(r) for r in got] == [("", "a", 1, 1, 4, 1.0), ("", "b", 1, 1, 2, 2.0), ("a", "b", 2, 4, 2, 1.0)]
    assert product_pairs(spark.createDataFrame([], schemas.ORDER_LINES)).count() == 0


def test_stock_of_repeated_and_incomplete_rows(spark):
    day = lambda d: dt.datetime(2015, 1, d, tzinfo=UTC)
    stock = [("a", "n", 10, "d"), ("a", "n", 10, "d"), ("a", "n", 5, "d"), (None, "n", 7, "d"), ("", "n", None, "d"), ("unsold", "n", 3, "d")]
    sold = [
        ("a", day(2), "i2", 4), ("a", day(2), "i2", 4), ("a", day(2), "i1", None), ("a", day(9), "i3", -6),
        ("a", None, "i9", 1), ("a", None, None, 2), (None, day(1), "i1", 3), (None, day(5), "i2", 1), ("", day(1), "i1", 2),
        ("0", day(1), "i1", 5),
    ]
    lines = spark.createDataFrame([(i, 1.0, n, p, "c", t) for p, t, i, n in sold], schemas.ORDER_LINES)
    got = stock_run_down(spark.createDataFrame(stock, schemas.INVENTORY), lines)
    assert got.columns == ["ProductID", "InvoiceDate", "InvoiceNo", "units", "stock_after"]
    rows = got.withColumn("InvoiceDate", F.dayofmonth("InvoiceDate")).orderBy("ProductID", "InvoiceDate", "InvoiceNo").collect()
    assert [tuple(r) for r in rows] == [
        (None, 1, "i1", 3, -3), (None, 5, "i2", 1, -4), ("", 1, "i1", 2, -2), ("0", 1, "i1", 5, -5),
        ("a", None, None, 2, 13), ("a", None, "i9", 1, 12), ("a", 2, "i1", 0, 12), ("a", 2, "i2", 8, 4), ("a", 9, "i3", -6, 10),
    ]


def test_rejected_lines_and_reasons(spark):
    header = "Quantity,ProductID,extra,ProductName,Department"
    lines = [
        header, '5,"a,""b""",,n,d\r', '5,"a"b,,n,d', 'x,"a', "x,a,b", "x,a,b,n,d", "9999999999,a,b,n,d", "\r", '"",a 5",b,n,d', "5,a,b,n,d\r\r",
        "5\r,a,b,n,d",
    ]
    rows = [("in/inventory/1.csv", i + 1, line) for i, line in enumerate(lines)]
    got = malformed_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert [(r.line_no, r.line, r.reason, r.bad_columns) for r in got.orderBy("line_no").collect()] == [
        (3, lines[2], "quoting", []),
        (4, lines[3], "quoting", []),
        (5, lines[4], "field_count", []),
        (6, lines[5], "type", ["Quantity"]),
        (7, lines[6], "type", ["Quantity"]),
        (11, lines[10], "type", ["Quantity"]),
    ]
    short = [("in/inventory/2.csv", i + 1, line) for i, line in enumerate(["Quantity,ProductID", "5,a"])]
    assert [r.reason for r in malformed_lines(spark.createDataFrame(short, got.select("file_name", "line_no", "line").schema)).collect()] == ["header"]


def test_rejected_lines_are_those_that_loading_drops(spark, small, odd):
    for folder in (small, odd):
        lines = read_table(spark, folder, "landing_lines")
        dropped = {r.file_name: r.dropped for r in file_summary(lines).collect() if r.dropped}
        rejected = {r.file_name: r["count"] for r in malformed_lines(lines).groupBy("file_name").count().collect()}
        assert rejected == dropped and dropped
