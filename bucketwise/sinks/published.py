"""Text lists that are replaced whole, while readers keep a complete one.

Every list is written to a folder of its own, and a record committed afterwards
names the current one. A run that fails leaves the former list as it was, and
nothing is deleted. Publish to one target by one run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bucketwise import schemas
from bucketwise.sinks import delimited_lines
from bucketwise.sources.files import scan_text_lines
from bucketwise.streaming.batches import commit_batch, read_appended

_LISTS = schemas.schema_of("number BIGINT, path STRING")


def _current(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """Number and folder of the current list."""
    last = read_appended(spark, f"{target}/published", _LISTS).orderBy("number", ascending=False).first()
    return (last["number"], last["path"]) if last else None


def _exists(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.text(folder)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def publish_text(df: DataFrame, target: str, replace: bool = False, single_file: bool = True) -> None:
    """Publish the rows of ``df`` under ``target`` as comma-joined lines, no header or quoting.

    An existing ``target``, also one of plain text files from another program,
    is replaced only with ``replace``. ``single_file`` funnels all rows
    through one task to make one file; turn it off for large tables.
    """
    spark, target = df.sparkSession, target.rstrip("/")
    if not replace and _exists(spark, target):
        raise ValueError(f"{target} exists; pass replace=True to replace what it holds")
    current = _current(spark, target)
    path = f"{target}/lists/{uuid.uuid4().hex[:12]}"
    lines = delimited_lines(df)
    (lines.coalesce(1) if single_file else lines).write.text(path)
    number = current[0] + 1 if current else 0
    commit_batch(spark.createDataFrame([(number, path)], _LISTS).coalesce(1), f"{target}/published", number)


def published_text(spark: SparkSession, target: str) -> DataFrame:
    """The lines of the list published last, or of the plain text files in ``target``."""
    target = target.rstrip("/")
    current = _current(spark, target)
    return scan_text_lines(spark, current[1] if current else target)
