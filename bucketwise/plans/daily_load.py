"""Published retail tables that grow by daily CSV drops.

A published table is a list of Parquet folders. Every load writes new folders
and then commits one record naming them all, so the six tables change together
or not at all, and a day's drop costs a day's writing, not a rewrite of the
tables. Run one load at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.sources.landing import kind_of, load_kind, malformed_lines
from bucketwise.streaming.batches import commit_batch, read_appended

RETAIL_TABLES = [schemas.KIND_TABLE[kind] for kind in schemas.RETAIL_KINDS]

#: Kept beside the retail tables: rejected lines, and the names of the files loaded.
QUARANTINE, LOADED_FILES = "quarantine", "loaded_files"

LOADS = schemas.schema_of(
    "load INT, replaces BOOLEAN, table STRING, path STRING, before BIGINT, added BIGINT, malformed BIGINT, after BIGINT"
)


def _loads(spark: SparkSession, root: str) -> list[Row]:
    """One record per load and table, in order."""
    return read_appended(spark, f"{root}/loads", LOADS).orderBy("load").collect()


def _store(df: DataFrame, root: str, table: str) -> tuple[str, int]:
    """Write ``df`` to a new folder of ``table``; its path and number of rows."""
    path = f"{root}/{table}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path, df.sparkSession.read.schema(df.schema).parquet(path).count()


def _commit(spark: SparkSession, root: str, load: int, records: list[tuple]) -> None:
    rows = spark.createDataFrame([(load, *r) for r in records], LOADS)
    commit_batch(rows.coalesce(1), f"{root}/loads", load)


def publish_tables(tables: Mapping[str, DataFrame], root: str, replace: bool = False) -> None:
    """Publish the six retail tables, whole, under ``root``.

    Tables published there before are replaced only with ``replace``. Their
    files stay, so queries that still read them finish; so does the list of
    files loaded, which are not loaded again.
    """
    spark = next(iter(tables.values())).sparkSession
    root = root.rstrip("/")
    log = _loads(spark, root)
    if log and not replace:
        raise ValueError(f"{root} holds published tables; pass replace=True to replace them")
    records = []
    for table in RETAIL_TABLES:
        path, rows = _store(tables[table].select(*schemas.TABLES[table].names), root, table)
        records.append((True, table, path, 0, rows, 0, rows))
    _commit(spark, root, log[-1].load + 1 if log else 0, records)


def published_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current rows of a published table, of ``quarantine`` or of ``loaded_files``."""
    root = root.rstrip("/")
    records = [r for r in _loads(spark, root) if r.table == table]
    start = max((r.load for r in records if r.replaces), default=0)
    paths = [r.path for r in records if r.load >= start]
    if table in schemas.TABLES:
        schema = schemas.TABLES[table]
    elif table == LOADED_FILES:
        schema = schemas.schema_of("file_name STRING")
    else:
        schema = malformed_lines(spark.createDataFrame([], "file_name string, line_no bigint, line string")).schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_drops(lines: DataFrame, root: str) -> DataFrame:
    """Add the well-formed lines of files not loaded before to the published tables.

    Malformed lines go to the quarantine table with their reasons. Returns the
    row counts per table; without new files nothing changes, and the counts
    are those of the last load.
    """
    spark = lines.sparkSession
    root = root.rstrip("/")
    log = _loads(spark, root)
    if not log:
        raise ValueError(f"{root} holds no published tables")
    retail = lines.where(kind_of(F.col("file_name")).isin(*schemas.RETAIL_KINDS))
    names = retail.select("file_name").distinct()
    files, count = _store(names.join(published_table(spark, root, LOADED_FILES), "file_name", "left_anti"), root, LOADED_FILES)
    if count:
        # The saved list fixes what this load reads, even if more files arrive meanwhile.
        new = retail.join(spark.read.schema(names.schema).parquet(files), "file_name", "left_semi")
        rejected, _ = _store(malformed_lines(new), root, QUARANTINE)
        per_kind = spark.read.parquet(rejected).groupBy(kind_of(F.col("file_name")).alias("kind")).count().collect()
        malformed = {r["kind"]: r["count"] for r in per_kind}
        before = {r.table: r.after for r in log}
        records = [(False, LOADED_FILES, files, None, None, None, None), (False, QUARANTINE, rejected, None, None, None, None)]
        for kind in schemas.RETAIL_KINDS:
            table = schemas.KIND_TABLE[kind]
            path, added = _store(load_kind(new, kind), root, table)
            records.append((False, table, path, before[table], added, malformed.get(kind, 0), before[table] + added))
        _commit(spark, root, log[-1].load + 1, records)
    last = F.col("load") == _loads(spark, root)[-1].load
    return (
        read_appended(spark, f"{root}/loads", LOADS)
        .where(last & F.col("table").isin(RETAIL_TABLES))
        .select("table", "before", "added", "malformed", "after")
    )
