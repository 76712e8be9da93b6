"""Seeded generation of related retail tables, at any size, as Spark jobs.

Every value is a function of (seed, field tag, row key), so the same seed
gives the same tables at any partition count. Tables start from
``spark.range`` and grow with the requested row counts; parents are picked
by joining on a dense index, never by collecting them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketwise.functions import draws as D
from bucketwise.operators.aggregates import invoice_rollup
from bucketwise.operators.index import dense_index, hashed_index

# Word lists for invented names and places.
FIRST_NAMES = [
    "Ada", "Bram", "Cleo", "Dario", "Edda", "Femi", "Gus", "Hana", "Ivo", "Juno",
    "Kira", "Lev", "Mira", "Nils", "Omar", "Pia", "Quin", "Rosa", "Sami", "Tove",
    "Uma", "Vik", "Wren", "Xena", "Yuri", "Zoe",
]
LAST_NAMES = [
    "Abbot", "Brook", "Castell", "Dunmore", "Eastwick", "Fairley", "Garrow", "Hollis",
    "Ingram", "Jessop", "Kettle", "Lowell", "Marsh", "Norcott", "Oakes", "Pryor",
    "Quarry", "Rowan", "Selby", "Thorne", "Upton", "Vale", "Wick", "Yardley",
]
DOMAINS = ["example.com", "example.org", "example.net", "mail.example", "inbox.example"]
COMPANY_SUFFIX = ["Ltd", "LLC", "Group", "Trading", "and Sons", "Holdings", "Partners"]
STREET_NAMES = ["Oak", "Maple", "Harbor", "Falcon", "Mill", "Church", "River", "Hill", "Park", "Lake"]
STREET_KINDS = ["Street", "Avenue", "Lane", "Road", "Drive", "Terrace", "Way", "Court"]
CITY_STEMS = ["North", "South", "East", "West", "New", "Old", "Fair", "Green", "Stone", "Clear"]
CITY_ENDS = ["field", "ford", "haven", "port", "ton", "dale", "bury", "wick", "mouth", "view"]
STATES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA",
    "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT",
    "VA", "WA", "WV", "WI", "WY", "DC",
]
COUNTRIES = ["United States", "Canada", "Mexico", "United Kingdom", "Ireland", "Australia"]
DEPARTMENTS = [
    "Automotive", "Baby", "Beauty", "Books", "Clothing", "Computers", "Electronics", "Games",
    "Garden", "Grocery", "Health", "Home", "Industrial", "Jewelry", "Kids", "Movies", "Music",
    "Outdoors", "Shoes", "Sports", "Tools", "Toys",
]
ADJECTIVES = ["Bold", "Handy", "Nimble", "Grand", "Tiny", "Smart", "Sleek", "Rustic", "Sturdy", "Cozy"]
MATERIALS = ["Plastic", "Steel", "Wooden", "Cotton", "Granite", "Rubber", "Concrete", "Fresh", "Soft", "Frozen"]
NOUNS = ["Blanket", "Basket", "Kettle", "Mug", "Chair", "Lamp", "Table", "Towel", "Gloves", "Shirt"]
COLORS = ["red", "blue", "green", "amber", "lime", "maroon", "teal", "ivory", "black", "white"]

# Weights of the categorical draws: status, payment type and lines per invoice.
STATUS_WEIGHTS = [("Delivered", 5), ("Cancelled", 1)]
PAYMENT_WEIGHTS = [("Bank", 3), ("CreditCard", 3), ("Cheque", 1)]
# Lines per invoice 2..6 with probabilities .2, .32, .288, .1536, .0384 (in 625ths).
LINE_COUNT_WEIGHTS = [(2, 125), (3, 200), (4, 180), (5, 96), (6, 24)]

DATE_FROM = _dt.datetime(2012, 2, 1, tzinfo=_dt.timezone.utc)
DATE_TO = _dt.datetime(2018, 2, 1, tzinfo=_dt.timezone.utc)


def _ms(d: _dt.datetime) -> int:
    return int(d.timestamp() * 1000)


def _range(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)


def gen_customers(
    spark: SparkSession, n: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """``n`` customers, each with one address; ``cust_idx`` is the dense index 0..n-1.

    Columns: cust_idx, the seven customer columns and the six address columns.
    """
    i = F.col("id")
    first = D.pick(FIRST_NAMES, seed, "first", i)
    last = D.pick(LAST_NAMES, seed, "last", i)
    user = F.concat(first, F.lit("."), F.lower(last), D.draw_between(seed, "usernum", 1, 999, i).cast("string"))
    return _range(spark, n, partitions).select(
        i.alias("cust_idx"),
        D.uuid_text(seed, "customer", i).alias("CustomerID"),
        F.concat(first, F.lit(" "), last).alias("Name"),
        user.alias("UserName"),
        F.lower(F.concat(user, F.lit("@"), D.pick(DOMAINS, seed, "domain", i))).alias("Email"),
        F.format_string(
            "555-%03d-%04d",
            D.draw_between(seed, "ph1", 0, 999, i),
            D.draw_between(seed, "ph2", 0, 9999, i),
        ).alias("Phone"),
        F.concat(F.lower(last), F.lit(".example")).alias("Website"),
        F.concat(D.pick(LAST_NAMES, seed, "co", i), F.lit(" "), D.pick(COMPANY_SUFFIX, seed, "cosfx", i)).alias("Company"),
        F.concat(
            D.draw_between(seed, "house", 1, 99999, i).cast("string"), F.lit(" "),
            D.pick(STREET_NAMES, seed, "street", i), F.lit(" "), D.pick(STREET_KINDS, seed, "skind", i),
        ).alias("Street"),
        F.concat(F.lit("Suite "), D.draw_between(seed, "suite", 1, 999, i).cast("string")).alias("Suite"),
        F.concat(D.pick(CITY_STEMS, seed, "city1", i), D.pick(CITY_ENDS, seed, "city2", i)).alias("City"),
        _zip(seed, i).alias("ZipCode"),
        F.round(D.draw_uniform(seed, "lat", i) * 180 - 90, 4).alias("Latitude"),
        F.round(D.draw_uniform(seed, "lon", i) * 360 - 180, 4).alias("Longitude"),
    )


def _zip(seed: int, key: Column) -> Column:
    base = F.lpad(D.draw_between(seed, "zip", 0, 99999, key).cast("string"), 5, "0")
    plus4 = F.lpad(D.draw_between(seed, "zip4", 0, 9999, key).cast("string"), 4, "0")
    return F.when(D.draw_uniform(seed, "zipform", key) < 0.2, F.concat(base, F.lit("-"), plus4)).otherwise(base)


CUSTOMER_COLUMNS = ["CustomerID", "Name", "UserName", "Email", "Phone", "Website", "Company"]
ADDRESS_COLUMNS = ["CustomerID", "Street", "Suite", "City", "ZipCode", "Latitude", "Longitude"]


def split_customers(generated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customers table and the addresses table of ``gen_customers`` output."""
    return generated.select(*CUSTOMER_COLUMNS), generated.select(*ADDRESS_COLUMNS)


def gen_postal_addresses(customers: DataFrame, seed: int) -> DataFrame:
    """One invented postal address per distinct CustomerID: Street, City, State, ZipCode, Country."""
    k = F.col("CustomerID")
    ids = customers.select("CustomerID").where(k.isNotNull()).distinct()
    return ids.select(
        F.concat(
            D.draw_between(seed, "house", 1, 99999, k).cast("string"), F.lit(" "),
            D.pick(STREET_NAMES, seed, "street", k), F.lit(" "), D.pick(STREET_KINDS, seed, "skind", k),
        ).alias("Street"),
        F.concat(D.pick(CITY_STEMS, seed, "city1", k), D.pick(CITY_ENDS, seed, "city2", k)).alias("City"),
        D.pick(STATES, seed, "state", k).alias("State"),
        _zip(seed, k).alias("ZipCode"),
        D.pick(COUNTRIES, seed, "country", k).alias("Country"),
        k.alias("CustomerID"),
    )


def gen_products(
    spark: SparkSession, n: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """``n`` products with ``prod_idx`` 0..n-1 and their stock ``StockQuantity`` (101..100,100)."""
    i = F.col("id")
    material = D.pick(MATERIALS, seed, "material", i)
    return _range(spark, n, partitions).select(
        i.alias("prod_idx"),
        D.uuid_text(seed, "product", i).alias("ProductID"),
        F.concat_ws(" ", D.pick(ADJECTIVES, seed, "adj", i), material, D.pick(NOUNS, seed, "noun", i)).alias("ProductName"),
        D.draw_between(seed, "price", 1, 1000, i).cast("int").alias("Price"),
        D.pick(DEPARTMENTS, seed, "dept", i).alias("Department"),
        D.pick(COLORS, seed, "color", i).alias("Color"),
        material.alias("Material"),
        D.draw_between(seed, "stock", 101, 100_100, i).cast("int").alias("StockQuantity"),
    )


PRODUCT_COLUMNS = ["ProductID", "ProductName", "Price", "Department", "Color", "Material"]


def split_products(generated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The products table and the inventory table (one stock row per product)."""
    products = generated.select(*PRODUCT_COLUMNS)
    inventory = generated.select(
        "ProductID", "ProductName", F.col("StockQuantity").alias("Quantity"), "Department"
    )
    return products, inventory


#: Copies of one value that are written out together.
COPIES_AT_ONCE = 10_000


def row_keys(df: DataFrame, column: str, name: str = "row_idx") -> DataFrame:
    """``column`` of every row with a key for per-row draws: (``column``, ``name``).

    Copies of a value differ in nothing else here, so they are counted and
    written out again with a number each. A value that most rows share is one
    row per task until then, and the keys are the same at any partition count.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    firsts = F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(COPIES_AT_ONCE).cast("long"))).alias("_first")
    some = counts.select(column, "_n", firsts)
    lasts = F.least(F.col("_first") + COPIES_AT_ONCE, "_n") - 1
    copies = some.select(column, F.explode(F.sequence("_first", lasts)).alias("_copy"))
    return copies.select(column, F.xxhash64(column, "_copy").alias(name))


def sample_foreign_key(
    children: DataFrame,
    parents: DataFrame,
    seed: int,
    parent_key: str = "CustomerID",
    child_key: str = "row_idx",
    parent_index: str | None = None,
    tag: str = "fk",
) -> DataFrame:
    """Give each child row a uniformly drawn parent key, with replacement.

    ``parents`` holds distinct keys; their index from 0 (given, or made from
    hashes of the keys) maps a uniform draw in [0, C) to a parent by an
    equi-join, so nothing is collected and a hot parent is impossible by design.
    """
    if parent_index is None:
        parents = hashed_index(parents, parent_key, "_pidx")
        parent_index = "_pidx"
    else:
        parents = parents.select(parent_key, parent_index)
    n_parents = parents.count()
    if n_parents == 0:
        return children.withColumn(parent_key, F.lit(None).cast("string")).limit(0)
    drawn = children.withColumn("_draw", D.draw_index(seed, tag, n_parents, F.col(child_key)))
    picked = parents.select(F.col(parent_index).alias("_draw"), F.col(parent_key).alias("_parent"))
    out = drawn.join(picked, "_draw").drop("_draw")
    if parent_key in children.columns:
        out = out.drop(parent_key)
    return out.withColumnRenamed("_parent", parent_key)


def assign_weighted_category(df: DataFrame, seed: int, key: str = "row_idx") -> DataFrame:
    """Add Status (Delivered 5 : Cancelled 1) and PaymentType (Bank 3, CreditCard 3, Cheque 1)."""
    k = F.col(key)
    return df.withColumn("Status", D.pick_weighted(STATUS_WEIGHTS, seed, "status", k)).withColumn(
        "PaymentType", D.pick_weighted(PAYMENT_WEIGHTS, seed, "payment", k)
    )


def assign_timestamp(
    df: DataFrame,
    seed: int,
    key: str = "row_idx",
    column: str = "InvoiceDate",
    start: _dt.datetime = DATE_FROM,
    end: _dt.datetime = DATE_TO,
) -> DataFrame:
    """Add an instant uniform on [start, end) at millisecond precision."""
    lo, hi = _ms(start), _ms(end)
    offset = D.draw_index(seed, "instant", hi - lo, F.col(key))
    return df.withColumn(column, F.timestamp_millis(F.lit(lo) + offset))


def expand_line_items(invoices: DataFrame, seed: int, key: str = "InvoiceNo") -> DataFrame:
    """Expand each invoice into 2..6 lines (``line`` 1..k) with Quantity uniform on 1..10."""
    k = F.col(key)
    count = D.pick_weighted(LINE_COUNT_WEIGHTS, seed, "nlines", k)
    exploded = invoices.withColumn("line", F.explode(F.sequence(F.lit(1), count.cast("int"))))
    return exploded.withColumn(
        "Quantity", D.draw_between(seed, "qty", 1, 10, k, F.col("line")).cast("int")
    )


INVOICE_COLUMNS = ["InvoiceNo", "Amount", "Quantity", "InvoiceDate", "Status", "PaymentType", "CustomerID"]
LINE_COLUMNS = ["InvoiceNo", "ItemPrice", "Quantity", "ProductID", "CustomerID", "InvoiceDate"]


def gen_orders(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    k: int,
    seed: int,
    partitions: int | None = None,
    customer_index: str | None = None,
    product_index: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``k`` invoices over the given customers and products, and their lines.

    Returns (lines, invoices). Each invoice draws a customer, an instant, a
    status and a payment type; each line a product (its Price becomes the
    line's ItemPrice) and a quantity. Invoice Quantity and Amount are the sums
    of its lines.
    """
    if product_index is None:
        products = dense_index(
            products.where(F.col("Price").isNotNull()).select("ProductID", "Price").distinct(),
            ["ProductID"],
            "_prod_idx",
        )
        product_index = "_prod_idx"
    if customer_index is None:
        customers = customers.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()

    heads = _range(spark, k, partitions).select(
        F.col("id").alias("inv_idx"), D.uuid_text(seed, "invoice", F.col("id")).alias("InvoiceNo")
    )
    heads = sample_foreign_key(heads, customers, seed, "CustomerID", "inv_idx", customer_index, tag="customer")
    heads = assign_timestamp(heads, seed, "inv_idx")
    heads = assign_weighted_category(heads, seed, "inv_idx")

    lines = expand_line_items(heads.select("InvoiceNo", "CustomerID", "InvoiceDate"), seed)
    n_products = products.count()
    lines = lines.withColumn(
        "_draw", D.draw_index(seed, "product", n_products, F.col("InvoiceNo"), F.col("line"))
    )
    picked = products.select(
        F.col(product_index).alias("_draw"), "ProductID", F.col("Price").cast("double").alias("ItemPrice")
    )
    lines = lines.join(picked, "_draw").select(*LINE_COLUMNS)

    totals = invoice_rollup(lines).select(
        "InvoiceNo", F.col("Quantity").cast("int").alias("Quantity"), "Amount"
    )
    invoices = heads.join(totals, "InvoiceNo").select(*INVOICE_COLUMNS)
    return lines, invoices
