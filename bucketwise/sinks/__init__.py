"""Writers: delimited text, CSV, JSON Lines and multi-table CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketwise.sources.files import read_csv
from bucketwise.storage import claim, replace_mode

TIMESTAMP_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: CSV files with line breaks inside fields cannot be split, so none gets more rows than this.
ROWS_PER_CSV_FILE = 1_000_000


def delimited_lines(df: DataFrame) -> DataFrame:
    """Each row as its fields joined by ',' (no quoting; null written as 'null')."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return df.select(F.concat_ws(",", *parts).alias("value"))


def sink_delimited_text(df: DataFrame, target: str, single_file: bool = True) -> str:
    """Replace ``target`` with comma-joined text lines, no header or quoting.

    ``single_file`` funnels all rows through one task to make one file, as the
    format's consumers expect; turn it off for large tables.
    """
    lines = delimited_lines(df)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(replace_mode(target)).text(target)
    claim(target)
    return target


def csv_writer(df: DataFrame):
    """A CSV writer that keeps blanks, quotes and the null/empty distinction; times in UTC to the microsecond."""
    return (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_MICROS)
        .option("timeZone", "UTC")
        .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
    )


def sink_csv(df: DataFrame, target: str) -> str:
    """Write ``df`` as a CSV folder with a header row, replacing ``target``."""
    csv_writer(df).mode(replace_mode(target)).csv(target)
    claim(target)
    return target


def read_back_csv(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return read_csv(spark, target, schema=schema, multiline=True)


def sink_json(df: DataFrame, target: str) -> str:
    """Write ``df`` as JSON Lines (one object per row), timestamps to the microsecond."""
    df.write.mode(replace_mode(target)).option("timestampFormat", TIMESTAMP_MICROS).json(target)
    claim(target)
    return target


def read_back_json(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_MICROS).json(target)


def export_dataset(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write each table as CSV with a header into ``target/<name>``.

    Returns one row per table with the row count read back from its folder.
    An empty table still gets a folder holding just the header.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        folder = f"{target.rstrip('/')}/{name}"
        sink_csv(df, folder)
        back = read_csv(spark, folder, schema=_all_strings(df.schema), multiline=True)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    claim(target)
    return reduce(DataFrame.unionByName, counts)


def _all_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
