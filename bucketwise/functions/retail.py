"""Retail business rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_cancelled(status: Column) -> Column:
    """Status, trimmed, equals 'cancelled' ignoring case; a null status is not cancelled."""
    return F.coalesce(F.lower(F.trim(status)) == F.lit("cancelled"), F.lit(False))


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times price; null when the quantity is null."""
    return quantity.cast("double") * price
