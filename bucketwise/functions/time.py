"""Calendar parts of instants in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    Counted from the epoch: local wall time names two instants when clocks go back.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_wall(ts))


def utc_day(ts: Column) -> Column:
    return F.dayofmonth(utc_wall(ts))


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def utc_month_key(ts: Column) -> Column:
    """'YYYY-MM' of the instant in UTC."""
    return F.date_format(utc_wall(ts), "yyyy-MM")


def utc_weekday_abbrev(ts: Column) -> Column:
    """English three-letter weekday (Mon..Sun) of the instant in UTC."""
    return F.date_format(utc_wall(ts), "EEE")


def whole_seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        -F.floor(-micros / 1_000_000)
    ).cast("bigint")
