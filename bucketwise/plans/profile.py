"""A profile of every column of some tables: gaps, distinct values, hot values and ranges."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value_and_measure(field: T.StructField) -> tuple[Column, Column]:
    """What tells values apart, as text, and what minimum and maximum compare."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.NumericType):
        number = value + 0 if isinstance(field.dataType, T.FractionalType) else value  # -0.0 becomes 0.0
        return number.cast("string"), F.nanvl(value.cast("double"), F.lit(None).cast("double"))
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(value).cast("string"), F.unix_micros(value) / 1e6
    return value.cast("string"), F.char_length(value.cast("string")).cast("double")


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls, distinct_values, top_rows, minimum, maximum.

    Rows are counted per column and value first, within each task before the
    shuffle, so a value that most rows share costs no more than others.
    ``top_rows`` belong to the most frequent value. Numbers are compared as
    such, timestamps in seconds since 1970, anything else by its length as text.
    """
    cells = [F.struct(F.lit(i).alias("place"), *(c.alias(n) for c, n in zip(_value_and_measure(f), ("value", "measure"))))
             for i, f in enumerate(df.schema.fields)]
    counted = df.select(F.inline(F.array(*cells))).groupBy("place", "value", "measure").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    found = counted.groupBy("place").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(known, F.col("n"))).alias("top_rows"),
        F.min("measure").alias("minimum"),
        F.max("measure").alias("maximum"),
    )
    names = df.sparkSession.createDataFrame([(i, name, c) for i, c in enumerate(df.columns)], "place int, table string, column string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values", "top_rows")]
    return names.join(found, "place", "left").select("table", "column", *counts, "minimum", "maximum")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profiles of all ``tables``, named by their keys."""
    return reduce(DataFrame.unionByName, [table_profile(name, df) for name, df in tables.items()])


def column_profile_sql(table: str, column: str, measure: str) -> str:
    """SQL for one column's profile; ``measure`` is the expression that minimum and maximum compare."""
    return f"""
SELECT '{table}' AS "table", '{column}' AS "column", count(*) AS rows, count(*) - count({column}) AS nulls,
       count(DISTINCT {column}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})), 0) AS top_rows,
       CAST(min({measure}) AS DOUBLE) AS minimum, CAST(max({measure}) AS DOUBLE) AS maximum
FROM {table}"""


def profile_sql(tables: Mapping[str, T.StructType]) -> str:
    """SQL for the profiles of tables with these schemas."""
    measures = {T.StringType(): "length({})", T.TimestampType(): "epoch({})"}
    columns = [(t, f.name, measures.get(f.dataType, "{}").format(f.name)) for t, s in tables.items() for f in s.fields]
    return "\nUNION ALL".join(column_profile_sql(*c) for c in columns)
