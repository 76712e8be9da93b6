"""Partition layouts, bucketed tables, reuse, checkpoints and committed snapshots."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bucketwise.operators import partitions as parts
from bucketwise.operators.aggregates import agg_sum_by_key
from bucketwise.operators.joins import join_bucketed, join_customer_address
from bucketwise.operators.reuse import checkpoint_table, count_and_keep
from bucketwise.operators.rows import limit_rows, shuffle_rows
from bucketwise.plans import jobs
from bucketwise.plans import queries as q
from bucketwise.sources.catalog import bucket_spec, save_bucketed
from bucketwise.storage import committed_snapshot, restore_or_build, save_snapshot, unique_table_name


def _explain(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _births(spark, folder):
    return spark.read.parquet(f"{folder}/births.parquet")


def test_repartition_by_key_keeps_states_together(spark, odd):
    births = _births(spark, odd)
    rows = q.repartition_by_key_query(spark, odd).collect()
    assert len(rows) == births.count()
    by_state = {}
    for r in rows:
        assert 0 <= r.partition_id < 20
        by_state.setdefault(r.state, set()).add(r.partition_id)
    assert all(len(p) == 1 for p in by_state.values())
    assert sorted(r.id for r in rows) == sorted(r.id for r in births.select("id").collect())


def test_partition_profile_counts_whole_states(spark, odd):
    births = _births(spark, odd)
    profile = {r.partition_id: r.rows for r in q.partition_profile_query(spark, odd).collect()}
    assert sorted(profile) == list(range(50))
    assert sum(profile.values()) == births.count()
    assert 0 in profile.values()
    tagged = parts.repartition_by_key(births, "state", 50).groupBy("partition_id").count().collect()
    assert {r.partition_id: r["count"] for r in tagged} == {k: v for k, v in profile.items() if v}


def test_partition_contents_lists_every_row_once(spark, odd):
    births = _births(spark, odd)
    out = q.partition_contents_query(spark, odd).collect()
    assert sorted(r.partition_id for r in out) == list(range(20))
    ids = [b.id for r in out for b in r.block_ids]
    assert sorted(ids) == sorted(r.id for r in births.select("id").collect())
    home = {}
    for r in out:
        for b in r.block_ids:
            assert home.setdefault(b.state, r.partition_id) == r.partition_id
    assert any(len(r.block_ids) == 0 for r in out)


def test_chunked_contents_are_bounded_and_complete(spark, odd):
    births = _births(spark, odd)
    out = parts.partition_contents_chunked(births, "state", 20, max_rows=7).collect()
    assert all(len(r.block_ids) <= 7 for r in out)
    ids = [b.id for r in out for b in r.block_ids]
    assert sorted(ids) == sorted(r.id for r in births.select("id").collect())
    home = {}
    for r in out:
        for b in r.block_ids:
            assert home.setdefault(b.state, r.partition_id) == r.partition_id
    assert sorted({r.partition_id for r in out}) == list(range(20))
    assert len({(r.partition_id, r.chunk) for r in out}) == len(out)


def test_limit_rows_takes_existing_rows(spark, odd):
    births = _births(spark, odd)
    got = limit_rows(births, 100).collect()
    assert len(got) == min(100, births.count())
    pool = Counter(births.collect())
    assert not Counter(got) - pool
    assert len(limit_rows(births, 10_000).collect()) == births.count()


def test_shuffle_rows_order_ignores_partitioning(spark, odd):
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    one = shuffle_rows(lines.repartition(1), 7).collect()
    seven = shuffle_rows(lines.repartition(7), 7).collect()
    assert one == seven
    assert Counter(one) == Counter(lines.collect())
    assert one != shuffle_rows(lines, 8).collect()


def test_bucketed_tables_record_their_layout(spark, small):
    q.sink_bucketed_query(spark, small)
    customers = spark.read.parquet(f"{small}/customers.parquet")
    name = unique_table_name("t_customers")
    from bucketwise.storage import fresh_folder

    save_bucketed(customers, name, "CustomerID", 20, fresh_folder(spark, "t"))
    assert bucket_spec(spark, name) == (20, ["CustomerID"], [])
    sorted_name = unique_table_name("t_invoices")
    save_bucketed(spark.read.parquet(f"{small}/invoices.parquet"), sorted_name, "CustomerID", 50,
                  fresh_folder(spark, "t"), sort=True)
    assert bucket_spec(spark, sorted_name) == (50, ["CustomerID"], ["CustomerID"])


def test_equal_keys_share_a_bucket_file(spark, odd):
    from bucketwise.storage import fresh_folder

    path = fresh_folder(spark, "bucket-files")
    customers = spark.read.parquet(f"{odd}/customers.parquet")
    save_bucketed(customers, unique_table_name("t_files"), "CustomerID", 20, path)
    per_file = spark.read.parquet(path).select("CustomerID", F.input_file_name().alias("f"))
    files_per_key = per_file.groupBy("CustomerID").agg(F.countDistinct("f").alias("n"))
    assert files_per_key.where("n > 1").count() == 0
    assert len({r.f for r in per_file.select("f").distinct().collect()}) <= 20


def test_a_bucketed_table_is_replaced_only_by_a_complete_one(spark, scratch):
    name, path = unique_table_name("t_daily"), f"{scratch}/daily"
    save_bucketed(spark.range(10), name, "id", 4, f"{path}/1")
    broken = spark.range(5).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("bad row"))))
    broken = broken.toDF("id")
    with pytest.raises(Exception, match="bad row"):
        save_bucketed(broken, name, "id", 4, f"{path}/2")
    with pytest.raises(Exception, match="(?i)not empty|non-empty|exist"):
        save_bucketed(spark.range(7), name, "id", 8, f"{path}/1")
    assert spark.table(name).count() == 10
    save_bucketed(spark.range(7), name, "id", 8, f"{path}/3")
    assert spark.table(name).count() == 7
    assert bucket_spec(spark, name)[:2] == (8, ["id"])


def test_bucketed_join_has_no_exchange(spark, small, capsys):
    df = q.join_bucketed_query(spark, small)
    df.collect()
    plan = _explain(df, capsys)
    assert "Exchange" not in plan
    assert "SortMergeJoin" in plan


def test_equal_buckets_make_the_three_way_join_shuffle_free(spark, small, capsys):
    df = q.orders_equal_bucket_join_query(spark, small)
    df.collect()
    assert "Exchange" not in _explain(df, capsys)


def test_bucketed_three_way_keeps_pair_in_memory(spark, small, capsys):
    df = q.join_bucketed_three_way_query(spark, small)
    plan = _explain(df, capsys)
    assert "InMemoryRelation" in plan or "InMemoryTableScan" in plan


def test_join_key_spelled_in_other_case_resolves(spark, small):
    customers = spark.read.parquet(f"{small}/customers.parquet")
    addresses = spark.read.parquet(f"{small}/addresses.parquet")
    out = join_customer_address(customers, addresses, key="CustomerId")
    assert out.columns[0] == "CustomerID"
    assert out.count() == join_customer_address(customers, addresses).count()


def test_join_multiplies_repeated_keys(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "CustomerID string, x int")
    right = spark.createDataFrame([("a", 5), ("a", 6), (None, 7), ("c", 8)], "CustomerID string, y int")
    assert join_customer_address(left, right).count() == 4


def test_count_and_keep_serves_both_consumers(spark, small):
    customers = spark.read.parquet(f"{small}/customers.parquet")
    addresses = spark.read.parquet(f"{small}/addresses.parquet")
    n, rows = count_and_keep(join_customer_address(customers, addresses))
    assert n == rows.count()


def test_checkpoint_cuts_lineage(spark, small, capsys):
    df = checkpoint_table(_births(spark, small))
    plan = _explain(df, capsys)
    assert "births.parquet" not in plan
    assert df.count() == _births(spark, small).count()


def test_sum_edges(spark):
    big = 2**31 - 1
    df = spark.createDataFrame(
        [("OH", big), ("OH", big), ("oh", None), (None, 3), (None, 4), (" OH", 1)], "state string, births int"
    )
    got = {r.state: r.total_births for r in agg_sum_by_key(df).collect()}
    assert got == {"OH": 4294967294, "oh": None, None: 7, " OH": 1}


def test_filters_are_strict(spark):
    df = spark.createDataFrame([(i, "OH", b) for i, b in enumerate([100, 101, 500, 501, None, 449, 450])],
                               "id long, state string, births int")
    from bucketwise.operators.rows import filter_chained, filter_threshold, repair_conditional

    assert sorted(r.births for r in filter_threshold(df).collect()) == [101, 449, 450, 500, 501]
    assert [r.births for r in filter_chained(df).collect()] == [501]
    repaired = {r.id: r.births for r in repair_conditional(df).collect()}
    assert repaired[5] == 451 and repaired[6] == 450 and repaired[4] is None


def test_snapshot_restores_without_source(spark, small, scratch):
    births = _births(spark, small)
    first = restore_or_build(spark, scratch, "v1", lambda: births)
    assert first.count() == births.count()
    from bucketwise.storage import COMMIT_SCHEMA

    record = spark.read.schema(COMMIT_SCHEMA).json(f"{scratch}/v1/commits").first()
    assert record.rows == births.count() and record.version == "v1"

    def source_gone():
        raise RuntimeError("the source is gone")

    later = spark.newSession()
    again = restore_or_build(later, scratch, "v1", source_gone)
    assert sorted(again.collect()) == sorted(births.collect())
    assert again.schema == births.schema
    with pytest.raises(RuntimeError):
        restore_or_build(later, scratch, "v2", source_gone)


def test_unfinished_snapshot_is_recomputed(spark, small, scratch):
    births = _births(spark, small)
    births.write.parquet(f"{scratch}/v1/data-unfinished")
    assert committed_snapshot(spark, scratch, "v1") is None
    calls = []

    def build():
        calls.append(1)
        return births

    out = restore_or_build(spark, scratch, "v1", build)
    assert calls == [1] and out.count() == births.count()
    restore_or_build(spark, scratch, "v1", build)
    assert calls == [1]


def test_empty_snapshot(spark, scratch):
    empty = spark.createDataFrame([], "state string, total_births bigint")
    path = save_snapshot(empty, scratch, "v1")
    assert spark.read.parquet(path).count() == 0
    assert restore_or_build(spark, scratch, "v1", lambda: empty).count() == 0


def test_staged_resume_does_not_recompute(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    first = jobs.staged_resume(spark, lambda: lines, scratch, "v1").collect()

    def source_gone():
        raise RuntimeError("the source is gone")

    second = jobs.staged_resume(spark.newSession(), source_gone, scratch, "v1").collect()
    assert sorted(first, key=str) == sorted(second, key=str)


def test_number_sequence_job(spark):
    assert sorted(r.value for r in jobs.number_sequence_job(spark, 5).collect()) == [4, 8]
    assert jobs.number_sequence_job(spark, 0).count() == 0
    assert jobs.number_sequence_job(spark, 1).count() == 0


def test_births_report_writes_side_reports(spark, odd, scratch):
    births = _births(spark, odd)
    totals = jobs.births_report_job(births, scratch)
    assert totals.count() == births.select("state").distinct().count()
    oh = spark.read.parquet(f"{scratch}/oh_above_500")
    assert oh.count() == births.where("state = 'OH' AND births > 500").count()
    profile = spark.read.parquet(f"{scratch}/partition_profile")
    assert profile.count() == 50
    assert profile.agg(F.sum("rows")).first()[0] == births.count()


def test_births_checkpoint_job_lists_partitions(spark, odd, scratch):
    births = _births(spark, odd)
    totals = jobs.births_checkpoint_job(births, scratch)
    assert sorted(totals.collect(), key=str) == sorted(agg_sum_by_key(births).collect(), key=str)
    contents = spark.read.parquet(f"{scratch}/v1-partition-contents")
    assert contents.count() == 20
    assert contents.select(F.sum(F.size("block_ids"))).first()[0] == births.count()


def test_sorted_buckets_are_sorted_within_each_file(spark, odd):
    from bucketwise.storage import fresh_folder

    path = fresh_folder(spark, "sorted-buckets")
    invoices = spark.read.parquet(f"{odd}/invoices.parquet")
    save_bucketed(invoices, unique_table_name("t_sorted"), "CustomerID", 50, path, sort=True)
    rows = spark.read.parquet(path).select(F.input_file_name().alias("f"), "CustomerID").collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r.f, []).append(r.CustomerID)
    for keys in per_file.values():
        present = [k for k in keys if k is not None]
        assert present == sorted(present)
    assert sum(len(v) for v in per_file.values()) == invoices.count()
