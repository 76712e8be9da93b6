"""Streaming jobs over file sources.

Each job returns the started ``StreamingQuery``; with ``available_now`` it
processes what is in the source and stops, which suits scheduled runs. A
restart with the same checkpoint folder resumes where the last committed
batch ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bucketwise import schemas
from bucketwise.functions import time as tf
from bucketwise.functions.retail import line_amount
from bucketwise.operators.aggregates import agg_sum_by_key
from bucketwise.sources.landing import lines_of_kind, load_kind
from bucketwise.streaming.batches import commit_batch, read_appended, read_batch

LANDING_LINES = schemas.schema_of("file_name STRING, line_no BIGINT, line STRING")

DAILY_REVENUE = schemas.schema_of("day DATE, lines BIGINT, units BIGINT, revenue DOUBLE")
JOINED_LINES = schemas.schema_of(
    "InvoiceNo STRING, ProductID STRING, CustomerID STRING, InvoiceDate TIMESTAMP, Quantity INT, ItemPrice DOUBLE,"
    " Status STRING, PaymentType STRING"
)
STATE_TOTALS = schemas.schema_of("state STRING, total_births BIGINT")


def read_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream from folder ``source`` (optionally only files matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` of ``folder`` (``folder/name.parquet``), new files as they land.

    A table stored as a directory of part files is watched as that
    directory. A table stored as one local Parquet file is watched through
    its folder, filtered to that file name, since a file stream needs a
    directory.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    local = path[len("file:"):] if path.startswith("file:") else (path if "://" not in path else None)
    if local is not None and os.path.isfile(local):
        return read_stream(spark, folder, schema, glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_landing(
    lines: DataFrame, out: str, checkpoint: str, kind: str = "orders", available_now: bool = True
) -> StreamingQuery:
    """Append the well-formed lines of one landing kind as typed rows, batch by batch.

    Lines are parsed like a batch load (header binding, malformed lines
    dropped) and committed under their batch id. A file's header and lines may
    come in different batches and in any order: a batch appends its new headers
    to those under ``out/headers``, and leaves the lines still without one to
    the next batch, under ``out/waiting``. Lines whose header never comes stay there.
    """
    known, waiting = (f"{out.rstrip('/')}/{name}" for name in ("headers", "waiting"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = lines_of_kind(batch.select(*LANDING_LINES.names), kind).persist()
        try:
            earlier = read_appended(spark, known, LANDING_LINES)
            # A header sent again must not double the file's rows.
            new = seen.where("line_no = 1").groupBy("file_name", "line_no").agg(F.min("line").alias("line"))
            commit_batch(new.join(earlier, "file_name", "left_anti").select(*LANDING_LINES.names), known, batch_id)
            data = seen.where("line_no != 1")
            if batch_id:
                data = data.unionByName(read_batch(spark, waiting, batch_id - 1, LANDING_LINES))
            headers = read_appended(spark, known, LANDING_LINES)
            needed = headers.join(data.select("file_name").distinct(), "file_name", "left_semi")
            commit_batch(load_kind(needed.unionByName(data), kind), out, batch_id)
            commit_batch(data.join(headers, "file_name", "left_anti"), waiting, batch_id)
        finally:
            seen.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def _complete_totals(agg: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, out, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def daily_revenue(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running lines, units and revenue per UTC day; late lines update their day.

    No watermark: every line counts however late, and the state holds one
    row per calendar day, which the calendar bounds.
    """
    agg = lines.groupBy(tf.utc_date(F.col("InvoiceDate")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("Quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("units"),
        F.coalesce(F.sum(line_amount(F.col("Quantity"), F.col("ItemPrice"))), F.lit(0.0)).alias("revenue"),
    )
    return _complete_totals(agg, out, checkpoint, available_now)


def births_totals(births: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running total births per state as stored."""
    return _complete_totals(agg_sum_by_key(births), out, checkpoint, available_now)


def invoice_dedup(
    invoices: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    resend_window: str | None = None,
) -> StreamingQuery:
    """Pass each InvoiceNo through once; resent copies are dropped across batches and restarts.

    By default every seen key stays in the streaming state store (one entry
    per invoice); on large streams use the RocksDB state store provider so it
    spills to local disk and checkpoints incrementally. When resends are
    known to arrive within ``resend_window`` (for example ``"30 days"``) of
    the invoice's date, keys older than that are evicted instead.
    """
    if resend_window:
        deduped = invoices.withWatermark("InvoiceDate", resend_window).dropDuplicatesWithinWatermark(["InvoiceNo"])
    else:
        deduped = invoices.dropDuplicates(["InvoiceNo"])
    writer = deduped.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def order_join(
    lines: DataFrame, invoices: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each invoice line with its invoice's status and payment type, whichever arrives first.

    Nothing comes too late: lines and one header per invoice stay in the
    streaming state. On large streams use the RocksDB state store provider.
    """
    headers = invoices.select(F.col("InvoiceNo").alias("header_no"), "Status", "PaymentType").dropDuplicates(["header_no"])
    joined = lines.join(headers, lines["InvoiceNo"] == headers["header_no"]).select(*JOINED_LINES.names)
    return _start(joined.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now)


DAILY_REVENUE_SQL = """
SELECT CAST(InvoiceDate AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units,
       coalesce(sum(Quantity * ItemPrice), 0.0) AS revenue
FROM order_lines GROUP BY 1
"""

JOINED_LINES_SQL = """
SELECT l.InvoiceNo, l.ProductID, l.CustomerID, l.InvoiceDate, l.Quantity, l.ItemPrice, i.Status, i.PaymentType
FROM order_lines l JOIN (SELECT DISTINCT ON (InvoiceNo) * FROM invoices) i USING (InvoiceNo)
"""

DISTINCT_INVOICES_SQL = "SELECT DISTINCT ON (InvoiceNo) * FROM invoices"
