"""Customer master data and customer scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketwise.functions.retail import is_cancelled
from bucketwise.operators.index import values_at
from bucketwise.operators.reuse import checkpoint_table
from bucketwise.plans.retail import distinct_invoices

DETAILS = ["Name", "UserName", "Email", "Phone", "Website", "Company"]


def tidy(text: Column) -> Column:
    """Runs of white space as one space, none at the ends; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")), F.lit(""))


def first_name_first(name: Column) -> Column:
    """'Last, First' as 'First Last'; names of any other form stay."""
    return F.regexp_replace(name, r"\A *([^,]*[^, ]) *, *([^,]*[^, ]) *\z", "$2 $1")


def valid_email(email: Column) -> Column:
    """In lower case; null unless one '@' has text on both sides."""
    return F.when(email.rlike(r"\A[^@]+@[^@]+\z"), F.lower(email))


def ten_digit_phone(phone: Column) -> Column:
    """The ten digits before any extension, without the country code 1; null for other counts."""
    digits = F.regexp_replace(F.regexp_replace(phone, r"(?s)[xX].*", ""), "[^0-9]", "")
    return F.nullif(F.regexp_extract(digits, r"\A1?([0-9]{10})\z", 1), F.lit(""))


def customer_master(customers: DataFrame) -> DataFrame:
    """One cleaned row per CustomerID, with the number of columns whose versions disagree.

    Where versions differ, the first value in byte order is kept, so the
    result does not depend on row order. Minimum and maximum are all it takes,
    and both combine before the shuffle.
    """
    clean = {c: tidy(F.col(c)) for c in DETAILS}
    clean["Name"] = first_name_first(clean["Name"])
    clean["Email"] = valid_email(clean["Email"])
    clean["Phone"] = ten_digit_phone(clean["Phone"])
    ends = (
        customers.select("CustomerID", *[v.alias(c) for c, v in clean.items()])
        .groupBy("CustomerID")
        .agg(*[F.min(c).alias(c) for c in DETAILS], *[F.max(c).alias(f"last_{c}") for c in DETAILS])
    )
    differs = [F.coalesce((F.col(c) != F.col(f"last_{c}")).cast("int"), F.lit(0)) for c in DETAILS]
    return ends.select("CustomerID", *DETAILS, reduce(Column.__add__, differs).alias("conflicts"))


CUSTOMER_MASTER_SQL = r"""
WITH tidy AS (
    SELECT CustomerID, nullif(trim(regexp_replace(COLUMNS(* EXCLUDE CustomerID), '[ \t\r\n]+', ' ', 'g')), '')
    FROM customers
), digits AS (
    SELECT *, regexp_replace(split_part(lower(Phone), 'x', 1), '[^0-9]', '', 'g') AS d FROM tidy
), clean AS (
    SELECT CustomerID, UserName, Website, Company,
           CASE WHEN length(Name) - length(replace(Name, ',', '')) = 1
                     AND trim(split_part(Name, ',', 1)) <> '' AND trim(split_part(Name, ',', 2)) <> ''
                THEN trim(split_part(Name, ',', 2)) || ' ' || trim(split_part(Name, ',', 1)) ELSE Name END AS Name,
           CASE WHEN length(Email) - length(replace(Email, '@', '')) = 1
                     AND split_part(Email, '@', 1) <> '' AND split_part(Email, '@', 2) <> ''
                THEN lower(Email) END AS Email,
           CASE WHEN length(d) = 10 THEN d WHEN length(d) = 11 AND d[1] = '1' THEN d[2:] END AS Phone
    FROM digits
)
SELECT CustomerID, min(Name), min(UserName), min(Email), min(Phone), min(Website), min(Company),
       CAST((count(DISTINCT Name) > 1)::INT + (count(DISTINCT UserName) > 1)::INT + (count(DISTINCT Email) > 1)::INT
          + (count(DISTINCT Phone) > 1)::INT + (count(DISTINCT Website) > 1)::INT
          + (count(DISTINCT Company) > 1)::INT AS INTEGER) AS conflicts
FROM clean GROUP BY CustomerID
"""


def _fifth(scores: DataFrame, value: Column, rows: int) -> Column:
    """1 to 5 by the share of rows with a smaller value: 1 + floor(5 * smaller / rows).

    At least s fifths of the rows are smaller exactly when the value at that
    place of the sorted column is, so four values of it decide every score.
    """
    places = [-(-s * rows // 5) - 1 for s in range(1, 5)] if rows else []
    limits = values_at(scores.select(value.alias("value")), places)
    return reduce(Column.__add__, [(value > F.lit(x)).cast("int") for x in limits], F.lit(1))


def customer_rfm(invoices: DataFrame) -> DataFrame:
    """Customers scored from 1 to 5 on how recently, how often and for how much they bought."""
    bought = distinct_invoices(invoices, "CustomerID", "Status", "Amount", "InvoiceDate").where(
        F.col("CustomerID").isNotNull() & ~is_cancelled(F.col("Status"))
    )
    scores = checkpoint_table(
        bought.groupBy("CustomerID").agg(
            F.max("InvoiceDate").alias("last_invoice"),
            F.count(F.lit(1)).alias("invoices"),
            F.round(F.sum("Amount"), 2).alias("amount"),
        )
    )
    rows = scores.count()
    return scores.select(
        "*",
        _fifth(scores, F.unix_micros("last_invoice"), rows).alias("recency"),
        _fifth(scores, F.col("invoices"), rows).alias("frequency"),
        _fifth(scores, F.col("amount"), rows).alias("monetary"),
    )


CUSTOMER_RFM_SQL = """
WITH c AS (
    SELECT CustomerID, max(InvoiceDate) AS last_invoice, count(*) AS invoices, round(sum(Amount), 2) AS amount
    FROM (SELECT DISTINCT ON (InvoiceNo) * FROM invoices) i
    WHERE CustomerID IS NOT NULL AND NOT coalesce(lower(trim(Status)) = 'cancelled', false)
    GROUP BY CustomerID
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_invoice) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM c
"""
