"""Daily drops added to published tables: once each, whole, and only on request in place of others."""

import pytest
from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.plans import daily_load
from bucketwise.sources.landing import file_summary, kind_of, load_kind
from bucketwise.sources.tables import read_table
from tests.compare import multiset


def _published(spark, root):
    return {t: multiset(daily_load.published_table(spark, root, t).collect()) for t in daily_load.RETAIL_TABLES}


def test_drops_are_added_once(spark, odd, scratch, monkeypatch):
    tables = {t: read_table(spark, odd, t) for t in daily_load.RETAIL_TABLES}
    lines = read_table(spark, odd, "landing_lines")
    daily_load.publish_tables(tables, scratch)
    start = _published(spark, scratch)

    with monkeypatch.context() as broken:
        broken.setattr(daily_load, "_commit", lambda *a: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            daily_load.add_drops(lines, scratch)
    assert _published(spark, scratch) == start

    counts = {r.table: r for r in daily_load.add_drops(lines, scratch).collect()}
    dropped = {r.kind: r.n for r in file_summary(lines).groupBy(kind_of(F.col("file_name")).alias("kind")).agg(F.sum("dropped").alias("n")).collect()}
    after = _published(spark, scratch)
    for kind in schemas.RETAIL_KINDS:
        table = schemas.KIND_TABLE[kind]
        added = load_kind(lines, kind).select(*tables[table].columns)
        want = tables[table].unionByName(added).select(*schemas.TABLES[table].names)
        assert after[table] == multiset(want.collect())
        n = added.count()
        assert tuple(counts[table]) == (table, len(start[table]), n, dropped.get(kind, 0), len(start[table]) + n)
    assert daily_load.published_table(spark, scratch, "quarantine").count() == sum(r.malformed for r in counts.values())

    again = {r.table: r for r in daily_load.add_drops(lines, scratch).collect()}
    assert again == counts and _published(spark, scratch) == after

    # A made-up file that arrives the next day.
    late = spark.createDataFrame(
        [("inventory/late.csv", 1, "ProductID,ProductName,Quantity,Department"), ("inventory/late.csv", 2, 'p,5" pipe,3,d')],
        "file_name string, line_no bigint, line string",
    )
    day = {r.table: r.added for r in daily_load.add_drops(lines.select(*late.columns).unionByName(late), scratch).collect()}
    assert day == {t: int(t == "inventory") for t in daily_load.RETAIL_TABLES}


def test_published_tables_are_replaced_only_on_request(spark, small, scratch):
    tables = {t: read_table(spark, small, t).limit(5) for t in daily_load.RETAIL_TABLES}
    with pytest.raises(ValueError):
        daily_load.add_drops(read_table(spark, small, "landing_lines"), scratch)
    daily_load.publish_tables(tables, scratch)
    with pytest.raises(ValueError):
        daily_load.publish_tables(tables, scratch)
    fewer = {t: df.limit(2) for t, df in tables.items()}
    daily_load.publish_tables(fewer, scratch, replace=True)
    assert {len(rows) for rows in _published(spark, scratch).values()} == {2}
