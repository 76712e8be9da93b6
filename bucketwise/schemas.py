"""Declared schemas of the retail and births tables.

Column names and types follow the record declarations of the original jobs;
retail keys are strings. CSV drops are bound to these by header name.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def schema_of(columns: str) -> T.StructType:
    """A schema from 'name TYPE, ...' with the flat types the tables use."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


CUSTOMERS = schema_of(
    "CustomerID STRING, Name STRING, UserName STRING, Email STRING, Phone STRING, "
    "Website STRING, Company STRING"
)
ADDRESSES = schema_of(
    "CustomerID STRING, Street STRING, Suite STRING, City STRING, ZipCode STRING, "
    "Latitude DOUBLE, Longitude DOUBLE"
)
PRODUCTS = schema_of(
    "ProductID STRING, ProductName STRING, Price INT, Department STRING, Color STRING, "
    "Material STRING"
)
INVENTORY = schema_of("ProductID STRING, ProductName STRING, Quantity INT, Department STRING")
INVOICES = schema_of(
    "InvoiceNo STRING, Amount DOUBLE, Quantity INT, InvoiceDate TIMESTAMP, Status STRING, "
    "PaymentType STRING, CustomerID STRING"
)
ORDER_LINES = schema_of(
    "InvoiceNo STRING, ItemPrice DOUBLE, Quantity INT, ProductID STRING, CustomerID STRING, "
    "InvoiceDate TIMESTAMP"
)
BIRTHS = schema_of(
    "id BIGINT, state STRING, year INT, month INT, day INT, date TIMESTAMP, wday STRING, "
    "births INT"
)

TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "addresses": ADDRESSES,
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "invoices": INVOICES,
    "order_lines": ORDER_LINES,
    "births": BIRTHS,
}

# Landing folder name (the kind of a CSV drop) -> table it loads into.
KIND_TABLE: dict[str, str] = {
    "customers": "customers",
    "addresses": "addresses",
    "products": "products",
    "inventory": "inventory",
    "invoices": "invoices",
    "orders": "order_lines",
    "birthdays": "births",
}

RETAIL_KINDS = ("customers", "addresses", "products", "inventory", "invoices", "orders")


def kind_schema(kind: str) -> T.StructType:
    return TABLES[KIND_TABLE[kind]]


def as_strings(schema: T.StructType) -> T.StructType:
    """The same columns, every one a string (binding without type checks)."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
