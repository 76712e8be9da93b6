"""What happened before: stock running down, and what was known of a customer at each invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.functions.retail import is_cancelled
from bucketwise.operators.reuse import parquet_copy
from bucketwise.operators.sequencing import running_totals
from bucketwise.plans.retail import distinct_invoices

RECENT_DAYS = 90


def stock_run_down(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Each product's stock after every invoice with it, in order of time and InvoiceNo.

    Stock starts with the sum of the product's distinct inventory rows, 0 if it
    has none. It may fall below 0, where orders are no longer covered, and
    returns raise it again. The opening stock takes part in the running total
    as an entry without time and invoice, which comes first.
    """
    opening = inventory.distinct().groupBy("ProductID").agg(F.sum(F.col("Quantity").cast("bigint")).alias("opening"))
    known = parquet_copy(opening, "opening-stock").where("ProductID is not null")
    sold = lines.select(
        "ProductID", "InvoiceDate", "InvoiceNo", F.coalesce(F.col("Quantity").cast("bigint"), F.lit(0)).alias("units")
    )
    entries = (
        sold.unionByName(known, allowMissingColumns=True)
        .groupBy("ProductID", "InvoiceDate", "InvoiceNo").agg(F.sum("units").alias("units"), F.sum("opening").alias("opening"))
    )
    change = F.coalesce("opening", F.lit(0)) - F.coalesce("units", F.lit(0))
    totals = running_totals(entries, "ProductID", "InvoiceDate", {"stock_after": change}, "InvoiceNo")
    return totals.where("units is not null").drop("opening")


STOCK_RUN_DOWN_SQL = """
SELECT s.ProductID, InvoiceDate, InvoiceNo, CAST(units AS BIGINT) AS units,
       CAST(coalesce(opening, 0) - sum(units) OVER (PARTITION BY s.ProductID ORDER BY InvoiceDate, InvoiceNo
            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS stock_after
FROM (SELECT ProductID, InvoiceDate, InvoiceNo, coalesce(sum(Quantity), 0) AS units FROM order_lines GROUP BY ALL) s
LEFT JOIN (SELECT ProductID, sum(Quantity) AS opening FROM (SELECT DISTINCT * FROM inventory) GROUP BY 1) o USING (ProductID)
"""


def invoice_history_features(invoices: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Per invoice, its customer's earlier invoices: all, cancelled, and number and amount of recent ones.

    Invoices of the same instant do not see each other. What lies in the recent
    days is the total at the invoice less the total when these days began, so
    no invoice meets another one, however many a customer has. Amounts are
    added as decimals with six places.
    """
    one = distinct_invoices(invoices, "CustomerID", "InvoiceDate", "Amount", "Status")
    began = F.timestamp_micros(F.unix_micros("InvoiceDate") - recent_days * 86_400_000_000)
    amount = F.col("Amount").cast("decimal(30,6)")
    at = lambda when, n, cancelled, spent, sign: F.struct(
        when.alias("at"), F.lit(n).cast("bigint").alias("n"), cancelled.cast("bigint").alias("cancelled"),
        spent.cast("decimal(30,6)").alias("spent"), F.lit(sign).alias("sign"),
    )
    points = F.inline(
        F.array(at(F.col("InvoiceDate"), 1, is_cancelled(F.col("Status")), amount, 1), at(began, 0, F.lit(0), F.lit(0), -1))
    )
    columns = ["InvoiceNo", "CustomerID", "InvoiceDate"]
    known = one.where("CustomerID is not null").select(*columns, points)
    sums = {"n_before": F.col("n"), "cancelled_so_far": F.col("cancelled"), "spent_before": F.col("spent")}
    totals = running_totals(known, "CustomerID", "at", sums)
    here = lambda name: F.sum(F.when(F.col("sign") == 1, F.col(name)).otherwise(0))
    recent = lambda name: F.sum(F.col(name) * F.col("sign"))
    features = totals.groupBy(*columns).agg(
        here("n_before").alias("invoices_before"),
        here("cancelled_so_far").alias("cancelled_before"),
        recent("n_before").alias(f"invoices_{recent_days}d"),
        recent("spent_before").cast("double").alias(f"amount_{recent_days}d"),
    )
    none = [F.lit(0).cast(f.dataType).alias(f.name) for f in features.schema[len(columns) :]]
    return features.unionByName(one.where("CustomerID is null").select(*columns, *none))


INVOICE_HISTORY_FEATURES_SQL = """
WITH one AS (SELECT DISTINCT ON (InvoiceNo) * FROM invoices)
SELECT i.InvoiceNo, i.CustomerID, i.InvoiceDate, count(h.InvoiceNo) AS invoices_before,
       count(*) FILTER (WHERE lower(trim(h.Status)) = 'cancelled') AS cancelled_before,
       count(h.InvoiceNo) FILTER (WHERE h.InvoiceDate >= i.InvoiceDate - INTERVAL 90 DAY) AS invoices_90d,
       coalesce(sum(h.Amount) FILTER (WHERE h.InvoiceDate >= i.InvoiceDate - INTERVAL 90 DAY), 0.0) AS amount_90d
FROM one i LEFT JOIN one h ON h.CustomerID = i.CustomerID AND h.InvoiceDate < i.InvoiceDate
GROUP BY 1, 2, 3
"""
