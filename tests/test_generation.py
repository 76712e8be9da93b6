"""Generated tables: keys resolve, totals match, draws follow their weights, seeds repeat."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from bucketwise.operators import synth
from bucketwise.operators.index import hashed_index
from bucketwise.plans import jobs
from bucketwise.plans import queries as q

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def _within(share: float, p: float, n: int) -> bool:
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_customers_laws_and_seed_repeat(spark):
    one = synth.gen_customers(spark, 500, seed=5, partitions=1).drop("cust_idx")
    seven = synth.gen_customers(spark, 500, seed=5, partitions=7).drop("cust_idx")
    rows = one.collect()
    assert sorted(rows) == sorted(seven.collect())
    ids = [r.CustomerID for r in rows]
    assert len(set(ids)) == 500 and all(UUID.match(i) for i in ids)
    for r in rows:
        assert all(v is not None for v in r)
        assert -90 <= r.Latitude <= 90 and -180 <= r.Longitude <= 180
        assert "@" in r.Email
    assert sorted(rows) != sorted(synth.gen_customers(spark, 500, seed=6).drop("cust_idx").collect())


def test_products_and_stock(spark):
    gen = synth.gen_products(spark, 300, seed=3, partitions=3)
    products, inventory = synth.split_products(gen)
    p = products.collect()
    assert len({r.ProductID for r in p}) == 300
    assert all(1 <= r.Price <= 1000 and all(v is not None for v in r) for r in p)
    inv = inventory.collect()
    assert all(101 <= r.Quantity <= 100_100 for r in inv)
    assert {(r.ProductID, r.ProductName, r.Department) for r in inv} == {
        (r.ProductID, r.ProductName, r.Department) for r in p
    }


def test_postal_addresses(spark, odd):
    out = q.gen_postal_addresses_query(spark, odd)
    ids = spark.read.parquet(f"{odd}/customers.parquet").select("CustomerID").distinct().count()
    rows = out.collect()
    assert len(rows) == ids == len({r.CustomerID for r in rows})
    assert all(re.match(r"^\d{5}(-\d{4})?$", r.ZipCode) for r in rows)
    assert out.columns == ["Street", "City", "State", "ZipCode", "Country", "CustomerID"]


def test_weighted_categories_and_line_counts(spark):
    n = 40_000
    base = spark.range(n).withColumnRenamed("id", "row_idx")
    cats = synth.assign_weighted_category(base, seed=9).groupBy("Status", "PaymentType").count().collect()
    status = {}
    pay = {}
    for r in cats:
        status[r.Status] = status.get(r.Status, 0) + r["count"]
        pay[r.PaymentType] = pay.get(r.PaymentType, 0) + r["count"]
    assert _within(status["Cancelled"] / n, 1 / 6, n)
    assert _within(pay["Bank"] / n, 3 / 7, n) and _within(pay["Cheque"] / n, 1 / 7, n)

    lines = synth.expand_line_items(base.select(F.col("row_idx").cast("string").alias("InvoiceNo")), seed=9)
    per = lines.groupBy("InvoiceNo").count().groupBy("count").count().collect()
    dist = {r[0]: r[1] / n for r in per}
    for k, p in {2: 0.2, 3: 0.32, 4: 0.288, 5: 0.1536, 6: 0.0384}.items():
        assert _within(dist[k], p, n)
    total = lines.count()
    qty = {r.Quantity: r["count"] for r in lines.groupBy("Quantity").count().collect()}
    assert set(qty) == set(range(1, 11)) and all(_within(c / total, 0.1, total) for c in qty.values())


def test_row_keys_number_the_copies_of_a_value(spark, monkeypatch):
    monkeypatch.setattr(synth, "COPIES_AT_ONCE", 3)
    values = ["a"] * 10 + ["b", None, None, ""]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, other int")
    keys = synth.row_keys(df, "v").collect()
    assert sorted(str(r.v) for r in keys) == sorted(map(str, values))
    assert len({r.row_idx for r in keys}) == len(values)
    assert sorted(keys, key=str) == sorted(synth.row_keys(df.repartition(5), "v").collect(), key=str)


def test_hashed_index_covers_all_places(spark):
    df = spark.range(500).selectExpr("cast(id % 250 as string) as k").union(spark.sql("select cast(null as string)"))
    found = hashed_index(df, "k", "place", groups=16).collect()
    assert sorted(r.place for r in found) == list(range(250)) and len({r.k for r in found}) == 250
    assert sorted(found) == sorted(hashed_index(df.repartition(7), "k", "place", groups=16).collect())


def test_timestamps_spread_over_six_years(spark):
    n = 30_000
    base = spark.range(n).withColumnRenamed("id", "row_idx")
    ts = synth.assign_timestamp(base, seed=4).select("InvoiceDate")
    bounds = ts.agg(F.min("InvoiceDate"), F.max("InvoiceDate")).first()
    assert bounds[0] >= synth.DATE_FROM.replace(tzinfo=None) and bounds[1] < synth.DATE_TO.replace(tzinfo=None)
    span = F.year(F.add_months(F.col("InvoiceDate"), -1))
    shares = [r["count"] / n for r in ts.groupBy(span).count().collect()]
    assert len(shares) == 6 and all(_within(s, 1 / 6, n) for s in shares)


def test_foreign_keys_uniform_and_existing(spark, small):
    customers = spark.read.parquet(f"{small}/customers.parquet")
    children = spark.range(20_000).withColumnRenamed("id", "row_idx")
    drawn = synth.sample_foreign_key(children, customers, seed=2)
    ids = {r.CustomerID for r in customers.select("CustomerID").distinct().collect()}
    counts = {r.CustomerID: r["count"] for r in drawn.groupBy("CustomerID").count().collect()}
    assert set(counts) <= ids
    mean = 20_000 / len(ids)
    assert all(abs(c - mean) <= 5 * math.sqrt(mean) + 1 for c in counts.values())
    again = synth.sample_foreign_key(children.repartition(3), customers.repartition(5), seed=2)
    assert sorted(drawn.collect()) == sorted(again.collect())


def test_orders_totals_match_lines(spark, small):
    customers = spark.read.parquet(f"{small}/customers.parquet")
    products = spark.read.parquet(f"{small}/products.parquet")
    lines, invoices = synth.gen_orders(spark, customers, products, 2_000, seed=8)
    roll = lines.groupBy("InvoiceNo").agg(F.sum("Quantity").alias("q"), F.sum(F.col("Quantity") * F.col("ItemPrice")).alias("a"))
    joined = invoices.join(roll, "InvoiceNo")
    assert joined.count() == invoices.count() == 2_000
    assert joined.where((F.col("q") != F.col("Quantity")) | (F.abs(F.col("a") - F.col("Amount")) > 1e-6)).count() == 0
    prices = {r.ProductID: r.Price for r in products.collect()}
    assert all(float(prices[r.ProductID]) == r.ItemPrice for r in lines.select("ProductID", "ItemPrice").distinct().collect())
    cust_ids = {r.CustomerID for r in customers.collect()}
    assert {r.CustomerID for r in invoices.select("CustomerID").distinct().collect()} <= cust_ids


def test_generate_job_writes_related_tables(spark, scratch):
    counts = {r.table: r.rows for r in jobs.retail_dataset_generate_job(spark, 200, 100, 400, 1, scratch).collect()}
    assert counts["customers"] == counts["addresses"] == 200
    assert counts["products"] == counts["inventory"] == 100
    assert counts["invoices"] == 400 and counts["orders"] >= 800
    from bucketwise.sources.files import read_csv

    lines = read_csv(spark, f"{scratch}/orders", infer=False)
    customers = read_csv(spark, f"{scratch}/customers")
    assert lines.join(customers, "CustomerID", "left_anti").count() == 0
