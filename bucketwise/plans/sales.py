"""Sales at line grain: the joined sales table, products bought together, demand forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketwise.functions import time as tf
from bucketwise.functions.retail import line_amount
from bucketwise.operators.reuse import parquet_copy
from bucketwise.plans.retail import distinct_invoices, distinct_products
from bucketwise.storage import claim, replace_mode


def sales_facts(
    lines: DataFrame, invoices: DataFrame, products: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Every invoice line with its invoice, product, customer and city; no line is lost or multiplied.

    Each joined table has one row per key first. Customers and addresses are
    reduced together, so that lines are shuffled by CustomerID once. Products
    and customers are joined from copies, as some have very many lines.
    """
    people = (
        customers.select("CustomerID", "Name", F.lit(None).cast("string").alias("City"))
        .unionByName(addresses.select("CustomerID", F.lit(None).cast("string").alias("Name"), "City"))
        .groupBy("CustomerID")
        .agg(F.min("Name").alias("Name"), F.min("City").alias("City"))
    )
    catalogue = distinct_products(products, "ProductName", "Department", "Price")
    return (
        lines.join(distinct_invoices(invoices, "Status", "PaymentType"), "InvoiceNo", "left")
        .join(parquet_copy(catalogue, "catalogue"), "ProductID", "left")
        .join(parquet_copy(people, "people"), "CustomerID", "left")
        .select(
            "InvoiceNo", "InvoiceDate", tf.utc_month_key(F.col("InvoiceDate")).alias("month"),
            "CustomerID", "ProductID", "Quantity", "ItemPrice",
            line_amount(F.col("Quantity"), F.col("ItemPrice")).alias("line_amount"),
            "Status", "PaymentType", "ProductName", "Department", "Price", "Name", "City",
        )
    )


def sales_facts_job(
    lines: DataFrame,
    invoices: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    path: str,
) -> DataFrame:
    """Write the sales table to ``path`` in one folder per month, and read it back.

    Rebalancing gathers a month in few files and still splits a large one.
    """
    facts = sales_facts(lines, invoices, products, customers, addresses)
    facts.hint("rebalance", F.col("month")).write.mode(replace_mode(path)).partitionBy("month").parquet(path)
    claim(path)
    return lines.sparkSession.read.schema(facts.schema).parquet(path).select(*facts.columns)


SALES_FACTS_SQL = """
SELECT l.InvoiceNo, l.InvoiceDate, strftime(l.InvoiceDate AT TIME ZONE 'UTC', '%Y-%m') AS month,
       l.CustomerID, l.ProductID, l.Quantity, l.ItemPrice, l.Quantity * l.ItemPrice AS line_amount,
       i.Status, i.PaymentType, p.ProductName, p.Department, p.Price, c.Name, a.City
FROM order_lines l
LEFT JOIN (SELECT DISTINCT ON (InvoiceNo) * FROM invoices) i ON i.InvoiceNo = l.InvoiceNo
LEFT JOIN (SELECT DISTINCT ON (ProductID) * FROM products) p ON p.ProductID = l.ProductID
LEFT JOIN (SELECT CustomerID, min(Name) AS Name FROM customers GROUP BY 1) c ON c.CustomerID = l.CustomerID
LEFT JOIN (SELECT CustomerID, min(City) AS City FROM addresses GROUP BY 1) a ON a.CustomerID = l.CustomerID
"""


def product_pairs(lines: DataFrame) -> DataFrame:
    """Invoices shared by each pair of products, and how many times more than by chance (lift).

    Lines are shuffled once, into the set of products of each invoice. Pairs
    form within such a set and are counted before they are shuffled. Lines
    without an InvoiceNo count as one invoice of their products, but form no pairs.
    """
    invoices = lines.groupBy("InvoiceNo").agg(F.collect_set("ProductID").alias("products"))
    total = lines.select(F.count_distinct("InvoiceNo")).scalar()
    per_product = (
        invoices.select(F.explode("products").alias("ProductID")).groupBy("ProductID").agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = (
        invoices.select(F.when(F.col("InvoiceNo").isNotNull(), F.col("products")).alias("products"))
        .select(F.explode("products").alias("product_a"), "products")
        .select("product_a", F.explode("products").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    )
    for side in "ab":
        pairs = pairs.join(per_product.toDF(f"product_{side}", f"invoices_{side}"), f"product_{side}")
    expected = F.col("invoices_a").cast("double") * F.col("invoices_b")
    return pairs.select(
        "product_a", "product_b", "together", "invoices_a", "invoices_b",
        (F.col("together").cast("double") * total / expected).alias("lift"),
    )


PRODUCT_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT InvoiceNo, ProductID FROM order_lines),
     n AS (SELECT ProductID, count(*) AS n FROM l GROUP BY 1)
SELECT a.ProductID, b.ProductID, count(*) AS together, any_value(na.n) AS invoices_a, any_value(nb.n) AS invoices_b,
       count(*) * (SELECT count(DISTINCT InvoiceNo) FROM l)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift
FROM l a JOIN l b ON a.InvoiceNo = b.InvoiceNo AND a.ProductID < b.ProductID
JOIN n na ON na.ProductID = a.ProductID JOIN n nb ON nb.ProductID = b.ProductID
GROUP BY 1, 2
"""


def _total(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns)


def demand_forecast(lines: DataFrame, months: int = 3, max_years: int = 3) -> DataFrame:
    """Expected units of every product in each of the ``months`` (up to twelve) after the table's last.

    The forecast is the monthly mean of the last twelve months plus the
    season of the calendar month: how far that month lay from the mean over
    up to ``max_years`` years. The season counts in so far as it repeats: its
    weight is 1 if every year had the same course, and falls to 0 as years
    differ from each other by as much as months do.
    """
    month = tf.utc_year(F.col("InvoiceDate")) * 12 + tf.utc_month(F.col("InvoiceDate")) - 1
    first, last = lines.select(F.min(month), F.max(month)).first()
    if last is None:
        first = last = 0
    span = last - first + 1
    years = max(1, min(max_years, span // 12))

    ago = F.col("ago")
    monthly = lines.groupBy("ProductID", (F.lit(last) - month).alias("ago")).agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("double").alias("units")
    )

    def units_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("units")).otherwise(0.0))

    recent = ago < 12 * years
    sums = monthly.groupBy("ProductID").agg(
        F.sum(F.when(recent, F.col("units") * F.col("units")).otherwise(0.0)).alias("squares"),
        *[units_where((ago >= 12 * y) & (ago < 12 * y + 12)).alias(f"year{y}") for y in range(years)],
        *[units_where(recent & (ago % 12 == m)).alias(f"month{m}") for m in range(12)],
    )
    by_year = [F.col(f"year{y}") for y in range(years)]
    by_month = [F.col(f"month{m}") for m in range(12)]
    mean = _total(by_year) / (12 * years)
    # Squared deviations from each year's mean, split into the common season and the rest.
    seasonal = _total([m * m for m in by_month]) / years - mean * mean * 12 * years
    rest = F.col("squares") - _total([y * y for y in by_year]) / 12 - seasonal
    weight = F.lit(0.0)
    if years > 1:
        weight = F.when(seasonal > 0, F.greatest(F.lit(0.0), 1 - F.greatest(F.lit(0.0), rest) / (seasonal * (years - 1))))
        weight = F.coalesce(weight, F.lit(0.0))
    level = F.col("year0") / min(12, span)
    ahead = []
    for h in range(1, months + 1):
        year, number = divmod(last + h, 12)
        units = level + weight * (by_month[(12 - h) % 12] / years - mean)
        ahead.append(
            F.struct(F.lit(f"{year:04d}-{number + 1:02d}").alias("month"), F.greatest(F.lit(0.0), units).alias("units"))
        )
    return sums.select("ProductID", F.inline(F.array(*ahead)))
