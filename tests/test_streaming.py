"""Streaming jobs resume from their checkpoints without losing or repeating input."""

from __future__ import annotations

from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.operators.aggregates import agg_sum_by_key
from bucketwise.sources.landing import load_kind
from bucketwise.streaming import jobs as sj
from bucketwise.streaming.batches import read_appended, read_latest


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _split_into(df, folder, name, column, parts=2):
    """Write ``df`` as ``parts`` Parquet files in ``folder``, cut on a hash of ``column``."""
    pieces = []
    for i in range(parts):
        piece = df.where(F.pmod(F.xxhash64(column), F.lit(parts)) == i)
        path = f"{folder}/{name}-{i}"
        piece.coalesce(1).write.parquet(path)
        pieces.append(path)
    return pieces


def test_births_totals_resume(spark, odd, scratch):
    births = spark.read.parquet(f"{odd}/births.parquet")
    src = f"{scratch}/src"
    first, second = _split_into(births, f"{scratch}/parts", "births", "id")
    spark.read.parquet(first).write.parquet(f"{src}/a")
    stream = sj.read_stream(spark, f"{src}/*", schemas.BIRTHS)
    _run(sj.births_totals(stream, f"{scratch}/out", f"{scratch}/ck"))
    spark.read.parquet(second).write.parquet(f"{src}/b")
    stream = sj.read_stream(spark, f"{src}/*", schemas.BIRTHS)
    _run(sj.births_totals(stream, f"{scratch}/out", f"{scratch}/ck"))
    got = read_latest(spark, f"{scratch}/out", sj.STATE_TOTALS)
    assert sorted(got.collect(), key=str) == sorted(agg_sum_by_key(births).collect(), key=str)


def test_invoice_dedup_across_restarts(spark, odd, scratch):
    invoices = spark.read.parquet(f"{odd}/invoices.parquet")
    src = f"{scratch}/src"
    invoices.write.parquet(f"{src}/a")
    _run(sj.invoice_dedup(sj.read_stream(spark, f"{src}/*", schemas.INVOICES), f"{scratch}/out", f"{scratch}/ck"))
    invoices.limit(50).write.parquet(f"{src}/b")
    _run(sj.invoice_dedup(sj.read_stream(spark, f"{src}/*", schemas.INVOICES), f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.schema(schemas.INVOICES).parquet(f"{scratch}/out")
    assert got.count() == invoices.select("InvoiceNo").distinct().count()
    assert got.groupBy("InvoiceNo").count().where("count > 1").count() == 0


def test_landing_ingest_resume_equals_batch_load(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    src = f"{scratch}/src"
    lines.where(F.col("file_name").startswith("orders/")).write.parquet(f"{src}/a")
    lines.where(~F.col("file_name").startswith("orders/")).write.parquet(f"{src}/b")
    _run(sj.ingest_landing(sj.read_stream(spark, f"{src}/*", sj.LANDING_LINES, max_files_per_trigger=1),
                           f"{scratch}/out", f"{scratch}/ck"))
    _run(sj.ingest_landing(sj.read_stream(spark, f"{src}/*", sj.LANDING_LINES), f"{scratch}/out", f"{scratch}/ck"))
    got = read_appended(spark, f"{scratch}/out", schemas.ORDER_LINES).collect()
    want = load_kind(lines, "orders").collect()
    assert sorted(got, key=str) == sorted(want, key=str)


def test_landing_headers_and_lines_may_come_in_different_batches(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/landing_lines.parquet").where(F.col("file_name").startswith("orders/"))
    src = f"{scratch}/src"
    # Some lines come before their header, the others in a later run.
    arrivals = {"a": "line_no % 3 = 2", "b": "line_no = 1", "c": "line_no != 1 AND line_no % 3 != 2"}
    for folder, condition in arrivals.items():
        lines.where(condition).coalesce(1).write.parquet(f"{src}/{folder}")
        stream = sj.read_stream(spark, f"{src}/*", sj.LANDING_LINES)
        _run(sj.ingest_landing(stream, f"{scratch}/out", f"{scratch}/ck"))
    got = read_appended(spark, f"{scratch}/out", schemas.ORDER_LINES).collect()
    want = load_kind(lines, "orders").collect()
    assert want and sorted(got, key=str) == sorted(want, key=str)


def test_daily_revenue_counts_late_lines_once(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    src = f"{scratch}/src"
    first, second = _split_into(lines, f"{scratch}/parts", "lines", "InvoiceNo")
    spark.read.parquet(first).write.parquet(f"{src}/a")
    _run(sj.daily_revenue(sj.read_stream(spark, f"{src}/*", schemas.ORDER_LINES), f"{scratch}/out", f"{scratch}/ck"))
    spark.read.parquet(second).write.parquet(f"{src}/b")
    _run(sj.daily_revenue(sj.read_stream(spark, f"{src}/*", schemas.ORDER_LINES), f"{scratch}/out", f"{scratch}/ck"))
    got = {r.day: (r.lines, r.units) for r in read_latest(spark, f"{scratch}/out", sj.DAILY_REVENUE).collect()}
    from bucketwise.functions import time as tf

    want = {
        r.day: (r.lines, r.units)
        for r in lines.groupBy(tf.utc_date(F.col("InvoiceDate")).alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"))
        .collect()
    }
    assert got == want


def test_invoice_dedup_with_resend_window(spark, odd, scratch):
    invoices = spark.read.parquet(f"{odd}/invoices.parquet")
    src = f"{scratch}/src"
    invoices.write.parquet(f"{src}/a")
    stream = sj.read_stream(spark, f"{src}/*", schemas.INVOICES)
    _run(sj.invoice_dedup(stream, f"{scratch}/out", f"{scratch}/ck", resend_window="3650 days"))
    got = spark.read.schema(schemas.INVOICES).parquet(f"{scratch}/out")
    assert got.count() == invoices.select("InvoiceNo").distinct().count()


def test_stream_reads_a_table_stored_as_a_directory(spark, odd, scratch):
    births = spark.read.parquet(f"{odd}/births.parquet")
    births.repartition(3).write.parquet(f"{scratch}/tables/births.parquet")
    stream = sj.read_table_stream(spark, f"{scratch}/tables", "births", schemas.BIRTHS)
    _run(sj.births_totals(stream, f"{scratch}/out", f"{scratch}/ck"))
    got = read_latest(spark, f"{scratch}/out", sj.STATE_TOTALS)
    assert sorted(got.collect(), key=str) == sorted(agg_sum_by_key(births).collect(), key=str)
