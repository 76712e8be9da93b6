"""Analytics over retail invoices, invoice lines, products, stock, customers and addresses.

Design rules for scale, applied throughout:

* invoice headers with one InvoiceNo are copies, so they are reduced to one
  row per InvoiceNo (a shuffle on a near-unique key, free of skew);
* line-grain data is totalled per key *before* it meets a dimension table, so
  joins run at product or customer grain and partial aggregation absorbs hot
  keys (the guest account, the best sellers);
* every SQL constant states the same result in plain SQL over tables
  registered under their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketwise.functions import time as tf
from bucketwise.functions.retail import is_cancelled, line_amount
from bucketwise.operators.aggregates import top_k
from bucketwise.operators.sequencing import previous_in_key


def distinct_invoices(invoices: DataFrame, *cols: str) -> DataFrame:
    """One row per InvoiceNo, keeping ``cols`` (all columns by default).

    Rows sharing an InvoiceNo are identical copies, so a hash-based
    ``distinct`` over the kept columns (which include InvoiceNo) equals a
    de-duplication on InvoiceNo, and it runs as a partial hash aggregate
    instead of the sort-based one ``dropDuplicates`` needs for string columns.
    """
    keep = list(cols) if cols else list(invoices.columns)
    if "InvoiceNo" not in keep:
        keep.insert(0, "InvoiceNo")
    return invoices.select(*keep).distinct()


def _line_totals(lines: DataFrame, *keys: str | Column) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity").cast("bigint")).alias("units"),
        F.sum(line_amount(F.col("Quantity"), F.col("ItemPrice"))).alias("revenue"),
    )


def _zero(c: str, dtype: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c)


# --- reconciliation -----------------------------------------------------------------


def invoice_reconcile(invoices: DataFrame, lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Invoices whose header totals disagree with their lines, or that lack either side."""
    heads = invoices.groupBy("InvoiceNo").agg(
        F.first("Quantity").alias("header_quantity"), F.first("Amount").alias("header_amount"),
        F.lit(True).alias("_has_header"),
    )
    sums = lines.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("Quantity").cast("bigint")).alias("line_quantity"),
        F.sum(line_amount(F.col("Quantity"), F.col("ItemPrice"))).alias("line_amount"),
    )
    both = heads.join(sums, "InvoiceNo", "full_outer")
    has_head = F.coalesce(F.col("_has_header"), F.lit(False))
    has_lines = F.col("line_count").isNotNull()
    mismatch = (
        ~F.col("header_quantity").cast("bigint").eqNullSafe(F.col("line_quantity"))
        | F.col("line_amount").isNull()
        | (F.abs(F.col("header_amount") - F.col("line_amount")) > F.lit(tolerance))
    )
    issue = (
        F.when(has_head & ~has_lines, F.lit("no_lines"))
        .when(~has_head & has_lines, F.lit("no_header"))
        .when(F.coalesce(mismatch, F.lit(True)), F.lit("mismatch"))
    )
    return both.select(
        "InvoiceNo",
        issue.alias("issue"),
        F.col("header_quantity").cast("int").alias("header_quantity"),
        "header_amount",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "line_quantity",
        "line_amount",
    ).where(F.col("issue").isNotNull())


INVOICE_RECONCILE_SQL = """
WITH h AS (
    SELECT InvoiceNo, any_value(Quantity) AS header_quantity, any_value(Amount) AS header_amount
    FROM invoices GROUP BY InvoiceNo
), l AS (
    SELECT InvoiceNo, count(*) AS line_count, CAST(sum(Quantity) AS BIGINT) AS line_quantity,
           sum(Quantity * ItemPrice) AS line_amount
    FROM order_lines GROUP BY InvoiceNo
), j AS (
    SELECT coalesce(h.InvoiceNo, l.InvoiceNo) AS InvoiceNo, h.InvoiceNo IS NOT NULL AS has_h,
           l.InvoiceNo IS NOT NULL AS has_l, header_quantity, header_amount,
           line_count, line_quantity, line_amount
    FROM h FULL OUTER JOIN l ON h.InvoiceNo = l.InvoiceNo
)
SELECT InvoiceNo,
       CASE WHEN has_h AND NOT has_l THEN 'no_lines'
            WHEN has_l AND NOT has_h THEN 'no_header'
            ELSE 'mismatch' END AS issue,
       CAST(header_quantity AS INTEGER) AS header_quantity, header_amount,
       CAST(coalesce(line_count, 0) AS BIGINT) AS line_count, line_quantity, line_amount
FROM j
WHERE NOT (has_h AND has_l)
   OR header_quantity IS DISTINCT FROM line_quantity
   OR line_amount IS NULL
   OR abs(header_amount - line_amount) > 0.005
"""


# --- customers ----------------------------------------------------------------------


def customer_revenue(invoices: DataFrame) -> DataFrame:
    """Per non-null CustomerID: invoices, cancellations, amount not cancelled, first and last date."""
    inv = distinct_invoices(invoices, "CustomerID", "Status", "Amount", "InvoiceDate").where(
        F.col("CustomerID").isNotNull()
    )
    cancelled = is_cancelled(F.col("Status"))
    return inv.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(cancelled.cast("bigint")).alias("cancelled"),
        F.coalesce(F.sum(F.when(~cancelled, F.col("Amount"))), F.lit(0.0)).alias("amount"),
        F.min("InvoiceDate").alias("first_invoice"),
        F.max("InvoiceDate").alias("last_invoice"),
    )


_CANCELLED_SQL = "coalesce(lower(trim(Status)) = 'cancelled', false)"
_DISTINCT_INVOICES_SQL = "(SELECT DISTINCT ON (InvoiceNo) * FROM invoices)"

CUSTOMER_REVENUE_SQL = f"""
SELECT CustomerID,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(sum(CASE WHEN {_CANCELLED_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS cancelled,
       coalesce(sum(CASE WHEN NOT {_CANCELLED_SQL} THEN Amount END), 0.0) AS amount,
       min(InvoiceDate) AS first_invoice, max(InvoiceDate) AS last_invoice
FROM {_DISTINCT_INVOICES_SQL} i
WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
"""


def _amount_not_cancelled(invoices: DataFrame) -> DataFrame:
    inv = distinct_invoices(invoices, "CustomerID", "Status", "Amount").where(F.col("CustomerID").isNotNull())
    return inv.groupBy("CustomerID").agg(
        F.coalesce(F.sum(F.when(~is_cancelled(F.col("Status")), F.col("Amount"))), F.lit(0.0)).alias("amount")
    )


def top_customers_by_amount(invoices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest amount not cancelled; ties by CustomerID."""
    per = _amount_not_cancelled(invoices)
    return top_k(per, k, [F.col("amount").desc(), F.col("CustomerID").asc()])


TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, CustomerID) AS INTEGER) AS rank, CustomerID, amount
FROM (
    SELECT CustomerID, coalesce(sum(CASE WHEN NOT {_CANCELLED_SQL} THEN Amount END), 0.0) AS amount
    FROM {_DISTINCT_INVOICES_SQL} i WHERE CustomerID IS NOT NULL GROUP BY CustomerID
) t
ORDER BY amount DESC, CustomerID
LIMIT 10
"""


def customers_without_address(customers: DataFrame, addresses: DataFrame, invoices: DataFrame) -> DataFrame:
    """Customer ids with no address, with their count of distinct invoices."""
    ids = customers.select("CustomerID").distinct()
    homeless = ids.join(addresses.select("CustomerID").distinct(), "CustomerID", "left_anti")
    per = (
        invoices.where(F.col("CustomerID").isNotNull())
        .select("CustomerID", "InvoiceNo")
        .distinct()
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    return homeless.join(per, "CustomerID", "left").select("CustomerID", _zero("invoices", "bigint"))


CUSTOMERS_WITHOUT_ADDRESS_SQL = """
SELECT c.CustomerID, CAST(count(DISTINCT i.InvoiceNo) AS BIGINT) AS invoices
FROM (SELECT DISTINCT CustomerID FROM customers) c
LEFT JOIN invoices i ON i.CustomerID = c.CustomerID
WHERE c.CustomerID NOT IN (SELECT CustomerID FROM addresses WHERE CustomerID IS NOT NULL)
GROUP BY c.CustomerID
"""


def customer_dedup(customers: DataFrame) -> DataFrame:
    """One row per CustomerID: one of its distinct versions, and how many there are."""
    cols = [c for c in customers.columns if c != "CustomerID"]
    versions = customers.distinct()
    pickd = versions.groupBy("CustomerID").agg(
        F.min(F.struct(*cols)).alias("_row"), F.count(F.lit(1)).alias("versions")
    )
    return pickd.select("CustomerID", *[F.col("_row")[c].alias(c) for c in cols], "versions")


def customer_invoice_gaps(invoices: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per invoice: the same customer's previous invoice and the whole seconds since it."""
    inv = distinct_invoices(invoices, "CustomerID", "InvoiceDate").where(F.col("CustomerID").isNotNull())
    prev = previous_in_key(inv, "CustomerID", "InvoiceDate", "InvoiceNo", bucket_seconds)
    return prev.select(
        "InvoiceNo",
        "CustomerID",
        "InvoiceDate",
        F.col("prev_InvoiceNo").alias("prev_invoice"),
        tf.whole_seconds_between(F.col("prev_InvoiceDate"), F.col("InvoiceDate")).alias("gap_seconds"),
    )


CUSTOMER_INVOICE_GAPS_SQL = f"""
SELECT InvoiceNo, CustomerID, InvoiceDate,
       lag(InvoiceNo) OVER w AS prev_invoice,
       CAST(trunc((epoch_us(InvoiceDate) - epoch_us(lag(InvoiceDate) OVER w)) / 1000000) AS BIGINT) AS gap_seconds
FROM {_DISTINCT_INVOICES_SQL} i
WHERE CustomerID IS NOT NULL
WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate, InvoiceNo)
"""


def join_key_skew(customers: DataFrame, addresses: DataFrame, invoices: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Per key: rows in each of the three tables and the rows their inner join yields."""

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))

    parts = [rows(customers, "customer_rows"), rows(addresses, "address_rows"), rows(invoices, "invoice_rows")]
    joined = reduce(lambda a, b: a.join(b, key, "full_outer"), parts)
    c, a, i = (F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in ("customer_rows", "address_rows", "invoice_rows"))
    return joined.select(
        key, c.alias("customer_rows"), a.alias("address_rows"), i.alias("invoice_rows"), (c * a * i).alias("joined_rows")
    )


JOIN_KEY_SKEW_SQL = """
WITH c AS (SELECT CustomerID, count(*) AS n FROM customers WHERE CustomerID IS NOT NULL GROUP BY 1),
     a AS (SELECT CustomerID, count(*) AS n FROM addresses WHERE CustomerID IS NOT NULL GROUP BY 1),
     i AS (SELECT CustomerID, count(*) AS n FROM invoices WHERE CustomerID IS NOT NULL GROUP BY 1),
     k AS (SELECT CustomerID FROM c UNION SELECT CustomerID FROM a UNION SELECT CustomerID FROM i)
SELECT k.CustomerID,
       CAST(coalesce(c.n, 0) AS BIGINT) AS customer_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS address_rows,
       CAST(coalesce(i.n, 0) AS BIGINT) AS invoice_rows,
       CAST(coalesce(c.n, 0) * coalesce(a.n, 0) * coalesce(i.n, 0) AS BIGINT) AS joined_rows
FROM k LEFT JOIN c USING (CustomerID) LEFT JOIN a USING (CustomerID) LEFT JOIN i USING (CustomerID)
"""


# --- geography and time ---------------------------------------------------------------


def city_revenue(invoices: DataFrame, addresses: DataFrame) -> DataFrame:
    """Invoices and amount not cancelled per customer City.

    Invoices are totalled per customer first, so the join with addresses runs
    at customer grain; a customer's totals count once for each of its
    distinct cities.
    """
    inv = distinct_invoices(invoices, "CustomerID", "Status", "Amount").where(
        F.col("CustomerID").isNotNull() & ~is_cancelled(F.col("Status"))
    )
    per_customer = inv.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("Amount").alias("amount")
    )
    cities = addresses.select("CustomerID", "City").distinct()
    return (
        per_customer.join(cities, "CustomerID")
        .groupBy("City")
        .agg(F.sum("invoices").cast("bigint").alias("invoices"), F.sum("amount").alias("amount"))
    )


CITY_REVENUE_SQL = f"""
SELECT a.City, CAST(count(*) AS BIGINT) AS invoices, sum(i.Amount) AS amount
FROM {_DISTINCT_INVOICES_SQL} i
JOIN (SELECT DISTINCT CustomerID, City FROM addresses) a ON a.CustomerID = i.CustomerID
WHERE NOT {_CANCELLED_SQL}
GROUP BY a.City
"""


def payment_status_mix(invoices: DataFrame) -> DataFrame:
    """Invoice count and amount per (UTC year, PaymentType, Status) as stored."""
    inv = distinct_invoices(invoices, "InvoiceDate", "PaymentType", "Status", "Amount")
    return inv.groupBy(
        tf.utc_year(F.col("InvoiceDate")).cast("int").alias("year"), "PaymentType", "Status"
    ).agg(F.count(F.lit(1)).alias("invoices"), F.sum("Amount").alias("amount"))


PAYMENT_STATUS_MIX_SQL = f"""
SELECT CAST(year(InvoiceDate AT TIME ZONE 'UTC') AS INTEGER) AS year, PaymentType, Status,
       CAST(count(*) AS BIGINT) AS invoices, sum(Amount) AS amount
FROM {_DISTINCT_INVOICES_SQL} i
GROUP BY 1, 2, 3
"""


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue of invoice lines per UTC month 'YYYY-MM'."""
    return _line_totals(lines, tf.utc_month_key(F.col("InvoiceDate")).alias("month")).select(
        "month", "lines", _zero("units", "bigint"), _zero("revenue", "double")
    )


MONTHLY_REVENUE_SQL = """
SELECT strftime(InvoiceDate AT TIME ZONE 'UTC', '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units,
       coalesce(sum(Quantity * ItemPrice), 0.0) AS revenue
FROM order_lines
GROUP BY 1
"""


# --- products -----------------------------------------------------------------------


def distinct_products(products: DataFrame, *cols: str) -> DataFrame:
    """One row per ProductID, keeping ``cols`` (rows sharing a ProductID are identical copies)."""
    keep = list(cols) if cols else list(products.columns)
    if "ProductID" not in keep:
        keep.insert(0, "ProductID")
    return products.select(*keep).distinct()


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per ProductID on invoice lines: lines, units, revenue and distinct invoices, with name and department."""
    per = lines.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity").cast("bigint")).alias("units"),
        F.sum(line_amount(F.col("Quantity"), F.col("ItemPrice"))).alias("revenue"),
        F.countDistinct("InvoiceNo").alias("invoices"),
    )
    names = distinct_products(products, "ProductName", "Department")
    return per.join(names, "ProductID", "left").select(
        "ProductID", "ProductName", "Department", "lines",
        _zero("units", "bigint"), _zero("revenue", "double"), F.col("invoices").cast("bigint"),
    )


PRODUCT_SALES_SQL = """
SELECT l.ProductID, p.ProductName, p.Department,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(l.Quantity), 0) AS BIGINT) AS units,
       coalesce(sum(l.Quantity * l.ItemPrice), 0.0) AS revenue,
       CAST(count(DISTINCT l.InvoiceNo) AS BIGINT) AS invoices
FROM order_lines l
LEFT JOIN (SELECT DISTINCT ON (ProductID) ProductID, ProductName, Department FROM products) p
       ON p.ProductID = l.ProductID
GROUP BY l.ProductID, p.ProductName, p.Department
"""


def department_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per catalogue Department (unmatched lines: null Department)."""
    per_product = _line_totals(lines, "ProductID")
    depts = distinct_products(products, "Department")
    return (
        per_product.join(depts, "ProductID", "left")
        .groupBy("Department")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


DEPARTMENT_REVENUE_SQL = """
SELECT p.Department, CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.Quantity) AS BIGINT) AS units,
       coalesce(sum(l.Quantity * l.ItemPrice), 0.0) AS revenue
FROM order_lines l
LEFT JOIN (SELECT DISTINCT ON (ProductID) ProductID, Department FROM products) p ON p.ProductID = l.ProductID
GROUP BY p.Department
"""


def inventory_coverage(products: DataFrame, inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock on hand against units sold for every catalogue product; ``short`` when stock falls below."""
    ids = products.select("ProductID").distinct()
    stock = inventory.distinct().groupBy("ProductID").agg(F.sum(F.col("Quantity").cast("bigint")).alias("stock"))
    sold = lines.groupBy("ProductID").agg(F.sum(F.col("Quantity").cast("bigint")).alias("units_sold"))
    out = ids.join(stock, "ProductID", "left").join(sold, "ProductID", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    return out.select(
        "ProductID", "stock", units.alias("units_sold"),
        (F.col("stock").isNull() | (F.col("stock") < units)).alias("short"),
    )


INVENTORY_COVERAGE_SQL = """
WITH s AS (SELECT ProductID, CAST(sum(Quantity) AS BIGINT) AS stock FROM (SELECT DISTINCT * FROM inventory) GROUP BY 1),
     u AS (SELECT ProductID, CAST(sum(Quantity) AS BIGINT) AS units_sold FROM order_lines GROUP BY 1)
SELECT p.ProductID, s.stock, CAST(coalesce(u.units_sold, 0) AS BIGINT) AS units_sold,
       (s.stock IS NULL OR s.stock < coalesce(u.units_sold, 0)) AS short
FROM (SELECT DISTINCT ProductID FROM products) p
LEFT JOIN s ON s.ProductID = p.ProductID
LEFT JOIN u ON u.ProductID = p.ProductID
"""


def top_products_by_units(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units; ties by ProductID."""
    per = lines.groupBy("ProductID").agg(
        F.coalesce(F.sum(F.col("Quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("units")
    )
    return top_k(per, k, [F.col("units").desc(), F.col("ProductID").asc()])


TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, ProductID) AS INTEGER) AS rank, ProductID, units
FROM (SELECT ProductID, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units FROM order_lines GROUP BY 1) t
ORDER BY units DESC, ProductID
LIMIT 20
"""


def price_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per priced product with lines: lines charged off the catalogue price and the range charged.

    Lines are first counted per (ProductID, ItemPrice), which collapses them
    to a handful of rows per product before the join.
    """
    per_price = lines.groupBy("ProductID", "ItemPrice").agg(F.count(F.lit(1)).alias("n"))
    prices = distinct_products(products, "Price").where(F.col("Price").isNotNull())
    j = per_price.join(prices, "ProductID")
    return j.groupBy("ProductID", "Price").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("ItemPrice") != F.col("Price").cast("double"), F.col("n")).otherwise(0)).cast("bigint").alias("off_price"),
        F.min("ItemPrice").alias("min_item_price"),
        F.max("ItemPrice").alias("max_item_price"),
    )


PRICE_DRIFT_SQL = """
SELECT l.ProductID, p.Price, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN l.ItemPrice <> p.Price THEN 1 ELSE 0 END) AS BIGINT) AS off_price,
       min(l.ItemPrice) AS min_item_price, max(l.ItemPrice) AS max_item_price
FROM order_lines l
JOIN (SELECT DISTINCT ON (ProductID) ProductID, Price FROM products WHERE Price IS NOT NULL) p
  ON p.ProductID = l.ProductID
GROUP BY l.ProductID, p.Price
"""


# --- referential checks -------------------------------------------------------------


def _orphans(referring: DataFrame, ref_key: str, target: DataFrame, target_key: str, check: str) -> DataFrame:
    """Rows and distinct keys of ``referring.ref_key`` that match no ``target.target_key``."""
    per_key = (
        referring.where(F.col(ref_key).isNotNull())
        .groupBy(F.col(ref_key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # An outer join plus a null test, rather than an anti-join: Catalyst would
    # push an anti-join below the aggregate, back to row grain.
    known = target.select(F.col(target_key).alias("_k")).distinct().withColumn("_known", F.lit(True))
    missing = per_key.join(known, "_k", "left").where(F.col("_known").isNull())
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
    ).select(F.lit(check).alias("check"), "rows", "keys")


def orphan_references(
    lines: DataFrame, invoices: DataFrame, customers: DataFrame, products: DataFrame,
    inventory: DataFrame, addresses: DataFrame,
) -> DataFrame:
    """Rows and distinct keys of each reference between retail tables that points to nothing.

    Each check reads only its key column (Parquet prunes the rest) and counts
    referring rows per key before the join, so a hot key crosses the shuffle
    as one row. Measured on 10M lines this beats a single scan that explodes
    (check, key) pairs, whose wider keys cost more than the pruned re-reads.
    """
    checks = [
        _orphans(lines, "InvoiceNo", invoices, "InvoiceNo", "line_invoice"),
        _orphans(lines, "ProductID", products, "ProductID", "line_product"),
        _orphans(lines, "CustomerID", customers, "CustomerID", "line_customer"),
        _orphans(invoices, "CustomerID", customers, "CustomerID", "invoice_customer"),
        _orphans(inventory, "ProductID", products, "ProductID", "stock_product"),
        _orphans(addresses, "CustomerID", customers, "CustomerID", "address_customer"),
    ]
    return reduce(DataFrame.unionByName, checks)


def _orphan_sql(check: str, ref: str, key: str, target: str, tkey: str) -> str:
    return (
        f"SELECT '{check}' AS \"check\", CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(DISTINCT r.{key}) AS BIGINT) AS keys FROM {ref} r "
        f"WHERE r.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{tkey} = r.{key})"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        _orphan_sql("line_invoice", "order_lines", "InvoiceNo", "invoices", "InvoiceNo"),
        _orphan_sql("line_product", "order_lines", "ProductID", "products", "ProductID"),
        _orphan_sql("line_customer", "order_lines", "CustomerID", "customers", "CustomerID"),
        _orphan_sql("invoice_customer", "invoices", "CustomerID", "customers", "CustomerID"),
        _orphan_sql("stock_product", "inventory", "ProductID", "products", "ProductID"),
        _orphan_sql("address_customer", "addresses", "CustomerID", "customers", "CustomerID"),
    ]
)


# --- plain SQL of the core operators ---------------------------------------------------

INVOICE_ROLLUP_SQL = """
SELECT InvoiceNo, CustomerID, InvoiceDate,
       CAST(sum(Quantity) AS BIGINT) AS Quantity, sum(Quantity * ItemPrice) AS Amount
FROM order_lines
GROUP BY InvoiceNo, CustomerID, InvoiceDate
"""

CUSTOMER_ADDRESS_JOIN_SQL = """
SELECT c.CustomerID, c.Name, c.UserName, c.Email, c.Phone, c.Website, c.Company,
       a.Street, a.Suite, a.City, a.ZipCode, a.Latitude, a.Longitude
FROM customers c JOIN addresses a ON a.CustomerID = c.CustomerID
"""

INVOICE_CUSTOMER_ADDRESS_JOIN_SQL = """
SELECT i.CustomerID, i.InvoiceNo, i.Amount, i.Quantity, i.InvoiceDate, i.Status, i.PaymentType,
       c.Name, c.UserName, c.Email, c.Phone, c.Website, c.Company,
       a.Street, a.Suite, a.City, a.ZipCode, a.Latitude, a.Longitude
FROM invoices i
JOIN customers c ON c.CustomerID = i.CustomerID
JOIN addresses a ON a.CustomerID = i.CustomerID
"""

CUSTOMER_ADDRESS_INVOICE_JOIN_SQL = """
SELECT c.CustomerID, c.Name, c.UserName, c.Email, c.Phone, c.Website, c.Company,
       a.Street, a.Suite, a.City, a.ZipCode, a.Latitude, a.Longitude,
       i.InvoiceNo, i.Amount, i.Quantity, i.InvoiceDate, i.Status, i.PaymentType
FROM customers c
JOIN addresses a ON a.CustomerID = c.CustomerID
JOIN invoices i ON i.CustomerID = c.CustomerID
"""

ALL_CUSTOMERS_SQL = "SELECT * FROM customers"
ALL_INVOICES_SQL = "SELECT * FROM invoices"
ALL_ADDRESSES_SQL = "SELECT * FROM addresses"
ALL_ORDER_LINES_SQL = "SELECT * FROM order_lines"
PRODUCT_TEXT_LINES_SQL = """
SELECT concat_ws(',', coalesce(ProductID, 'null'), coalesce(ProductName, 'null'),
                 coalesce(CAST(Price AS VARCHAR), 'null'), coalesce(Department, 'null'),
                 coalesce(Color, 'null'), coalesce(Material, 'null')) AS value
FROM products
"""
EXPORTED_ROW_COUNTS_SQL = """
SELECT 'customers' AS "table", CAST(count(*) AS BIGINT) AS rows FROM customers
UNION ALL SELECT 'addresses', CAST(count(*) AS BIGINT) FROM addresses
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'inventory', CAST(count(*) AS BIGINT) FROM inventory
UNION ALL SELECT 'invoices', CAST(count(*) AS BIGINT) FROM invoices
UNION ALL SELECT 'orders', CAST(count(*) AS BIGINT) FROM order_lines
"""


# --- data quality -----------------------------------------------------------------------


def customers_with_several_addresses(addresses: DataFrame) -> DataFrame:
    """Customers with more than one distinct address row: the keys that multiply join rows."""
    return (
        addresses.where(F.col("CustomerID").isNotNull())
        .distinct()
        .groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("addresses"), F.countDistinct("City").cast("bigint").alias("cities"))
        .where(F.col("addresses") > 1)
    )


CUSTOMERS_WITH_SEVERAL_ADDRESSES_SQL = """
SELECT CustomerID, CAST(count(*) AS BIGINT) AS addresses, CAST(count(DISTINCT City) AS BIGINT) AS cities
FROM (SELECT DISTINCT * FROM addresses WHERE CustomerID IS NOT NULL) a
GROUP BY CustomerID
HAVING count(*) > 1
"""


def status_spellings(invoices: DataFrame) -> DataFrame:
    """Distinct invoices per Status as stored, with the status it normalises to.

    ``normalized`` is Delivered or Cancelled when the trimmed, lower-cased
    value is one of those, 'other' for anything else, null for a null Status.
    """
    inv = distinct_invoices(invoices, "Status")
    key = F.lower(F.trim(F.col("Status")))
    normalized = (
        F.when(F.col("Status").isNull(), F.lit(None).cast("string"))
        .when(key == "delivered", F.lit("Delivered"))
        .when(key == "cancelled", F.lit("Cancelled"))
        .otherwise(F.lit("other"))
    )
    return inv.groupBy("Status").agg(F.count(F.lit(1)).alias("invoices")).select(
        "Status", normalized.alias("normalized"), "invoices"
    )


STATUS_SPELLINGS_SQL = f"""
SELECT Status,
       CASE WHEN Status IS NULL THEN NULL
            WHEN lower(trim(Status)) = 'delivered' THEN 'Delivered'
            WHEN lower(trim(Status)) = 'cancelled' THEN 'Cancelled'
            ELSE 'other' END AS normalized,
       CAST(count(*) AS BIGINT) AS invoices
FROM {_DISTINCT_INVOICES_SQL} i
GROUP BY Status
"""


def department_stock(products: DataFrame, inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Per catalogue Department: products, stock on hand and units sold.

    Stock and sales are totalled per product first, then rolled up over each
    product's department, so the joins run at product grain.
    """
    depts = distinct_products(products, "Department")
    stock = inventory.distinct().groupBy("ProductID").agg(F.sum(F.col("Quantity").cast("bigint")).alias("stock"))
    sold = lines.groupBy("ProductID").agg(F.sum(F.col("Quantity").cast("bigint")).alias("sold"))
    per_product = depts.join(stock, "ProductID", "left").join(sold, "ProductID", "left")
    return per_product.groupBy("Department").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("stock"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("units_sold"),
    )


DEPARTMENT_STOCK_SQL = """
WITH p AS (SELECT DISTINCT ON (ProductID) ProductID, Department FROM products),
     s AS (SELECT ProductID, sum(Quantity) AS stock FROM (SELECT DISTINCT * FROM inventory) GROUP BY 1),
     u AS (SELECT ProductID, sum(Quantity) AS sold FROM order_lines GROUP BY 1)
SELECT p.Department, CAST(count(*) AS BIGINT) AS products,
       CAST(coalesce(sum(s.stock), 0) AS BIGINT) AS stock,
       CAST(coalesce(sum(u.sold), 0) AS BIGINT) AS units_sold
FROM p LEFT JOIN s ON s.ProductID = p.ProductID LEFT JOIN u ON u.ProductID = p.ProductID
GROUP BY p.Department
"""


# --- cohorts ------------------------------------------------------------------------------


def customer_cohorts(invoices: DataFrame) -> DataFrame:
    """Customers by month of first invoice (cohort) and months since: active customers, invoices, amount.

    Invoices are first reduced to one row per (customer, UTC month), so the
    window that finds each customer's first month sees at most one row per
    month of history, however many invoices a customer has. ``amount``
    counts invoices not cancelled.
    """
    inv = distinct_invoices(invoices, "CustomerID", "InvoiceDate", "Status", "Amount").where(
        F.col("CustomerID").isNotNull()
    )
    month = F.date_trunc("month", tf.utc_wall(F.col("InvoiceDate")))
    monthly = inv.groupBy("CustomerID", month.alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum(F.when(~is_cancelled(F.col("Status")), F.col("Amount"))), F.lit(0.0)).alias("amount"),
    )
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    tagged = monthly.select("*", first.alias("first_month"))
    return tagged.groupBy(
        F.date_format("first_month", "yyyy-MM").alias("cohort"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("amount").alias("amount"),
    )


CUSTOMER_COHORTS_SQL = f"""
WITH m AS (
    SELECT CustomerID, date_trunc('month', InvoiceDate AT TIME ZONE 'UTC') AS month,
           count(*) AS invoices,
           coalesce(sum(CASE WHEN NOT {_CANCELLED_SQL} THEN Amount END), 0.0) AS amount
    FROM {_DISTINCT_INVOICES_SQL} i
    WHERE CustomerID IS NOT NULL
    GROUP BY 1, 2
), f AS (
    SELECT *, min(month) OVER (PARTITION BY CustomerID) AS first_month FROM m
)
SELECT strftime(first_month, '%Y-%m') AS cohort,
       CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(invoices) AS BIGINT) AS invoices,
       sum(amount) AS amount
FROM f
GROUP BY 1, 2
"""
