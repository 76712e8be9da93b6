"""CSV and text file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Reader-side null marker: with it an unquoted empty field reads as null while a
# quoted empty field ("") stays an empty string.
NULL_MARK = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header row, quotes escaped by doubling.

    With ``schema`` the header must name the schema's columns (checked, not
    trusted by position). With ``infer`` each column gets the narrowest of INT,
    BIGINT, DOUBLE, TIMESTAMP and STRING that parses all its values, at the
    cost of an extra pass over the files. With ``multiline`` quoted fields may
    hold line breaks; each file is then read by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    elif infer:
        found = reader.option("inferSchema", True).option("preferDate", False).csv(path).schema
        plain = {T.DecimalType: T.DoubleType(), T.BooleanType: T.StringType(), T.DateType: T.StringType()}
        reader = reader.schema(
            T.StructType([T.StructField(f.name, plain.get(type(f.dataType), f.dataType)) for f in found.fields])
        )
    return reader.csv(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as lines; LF, CR and CRLF all end a line; blank lines kept."""
    return spark.read.text(path).select("value")
