"""Physical-plan properties the library relies on for large tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.operators.joins import join_bucketed_three_way, join_invoice_customer_address
from bucketwise.plans import jobs
from bucketwise.plans import queries as q
from bucketwise.plans import sales
from tests.compare import multiset


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_filters_reach_the_scan(spark, small, capsys):
    plan = _plan(q.filter_chained_query(spark, small), capsys)
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "EqualTo(state,OH)" in pushed and "GreaterThan(births,500)" in pushed


def test_projection_prunes_columns(spark, small, capsys):
    plan = _plan(q.project_columns_query(spark, small), capsys)
    assert re.search(r"ReadSchema: struct<state:string,births:int>", plan)


def test_totals_aggregate_before_the_shuffle(spark, small, capsys):
    plan = _plan(q.agg_sum_by_key_query(spark, small), capsys)
    assert "partial_sum" in plan
    assert plan.split("\n\n")[0].count("Exchange") == 1


def test_prepartitioned_totals_shuffle_once_into_fifty(spark, small, capsys):
    plan = _plan(q.agg_sum_prepartitioned_query(spark, small), capsys)
    assert plan.split("\n\n")[0].count("Exchange") == 1
    assert "hashpartitioning(state" in plan and ", 50)" in plan


def test_landing_headers_are_broadcast_and_fields_converted_once(spark, small, capsys):
    plan = _plan(q.load_order_lines_query(spark, small), capsys)
    tree = plan.split("\n\n")[0]
    assert "BroadcastHashJoin" in tree and "Generate" in tree
    assert "SortMergeJoin" not in tree


def test_line_totals_meet_products_at_product_grain(spark, small, capsys):
    plan = _plan(q.department_revenue_query(spark, small), capsys)
    tree = plan.split("\n\n")[0]
    join_at = tree.find("Join")
    assert join_at > 0 and "HashAggregate" in tree[join_at:]


def _orders_with_a_hot_customer(spark):
    """Made-up customers, addresses and invoices: customer 0 has a third of all invoices, and two addresses."""
    ids = [str(c) for c in range(60)]
    customers = spark.createDataFrame([(c, *["x"] * 6) for c in ids], schemas.CUSTOMERS)
    addresses = spark.createDataFrame([(c, "s", None, "t", None, 0.0, 0.0) for c in [*ids, "0"]], schemas.ADDRESSES)
    owners = ["0"] * 300 + ids * 10 + [None, "unknown"]
    invoices = spark.createDataFrame([(f"i{n}", 1.0, 1, None, None, None, c) for n, c in enumerate(owners)], schemas.INVOICES)
    return customers, addresses, invoices


def test_hot_customer_is_joined_apart_in_plain_joins(spark, capsys):
    customers, addresses, invoices = _orders_with_a_hot_customer(spark)
    joined = join_invoice_customer_address(invoices, customers, addresses, hot_rows=100)
    plain = invoices.join(customers, "CustomerID").join(addresses, "CustomerID")
    assert joined.columns == plain.columns and multiset(joined.collect()) == multiset(plain.collect())
    assert "Union" in _plan(joined, capsys)
    assert "Union" not in _plan(join_invoice_customer_address(invoices, customers, addresses, hot_rows=1000), capsys)


def test_hot_keys_are_split_in_joins_with_distinct_rows(spark, capsys):
    # Made-up lines: half of them are of one product and one customer. The limits fit their size.
    hot = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    lines = spark.range(200_000).select(
        F.col("id").cast("string").alias("InvoiceNo"), F.lit(1.0).alias("ItemPrice"), F.lit(1).alias("Quantity"),
        hot.cast("string").alias("ProductID"), hot.cast("string").alias("CustomerID"),
        F.timestamp_seconds(F.col("id")).alias("InvoiceDate"),
    )
    ids = spark.range(1000).select(F.col("id").cast("string").alias("key"))
    empty = lambda schema, key: ids.select(*[F.col("key").alias(f.name) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        facts = sales.sales_facts(
            lines, spark.createDataFrame([], schemas.INVOICES), empty(schemas.PRODUCTS, "ProductID"),
            empty(schemas.CUSTOMERS, "CustomerID"), empty(schemas.ADDRESSES, "CustomerID"),
        )
        assert len(facts.collect()) == 200_000
        assert _plan(facts, capsys).split("Initial Plan")[0].count("SortMergeJoin(skew=true)") == 2
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_lines_are_shuffled_by_invoice_alone_to_find_pairs(spark, small, capsys):
    plan = _plan(q.product_pairs_query(spark, small), capsys)
    assert re.search(r"hashpartitioning\(InvoiceNo#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(InvoiceNo#\d+, ProductID", plan)


def test_rows_are_not_shuffled_again_after_their_running_totals(spark, small, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        tree = _plan(q.stock_run_down_query(spark, small), capsys).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in tree and "Exchange" not in tree[: tree.index("Window")]


def test_rows_are_numbered_without_a_global_order(spark, small, capsys):
    for query in (q.sample_foreign_key_query, q.assign_weighted_category_query, q.assign_timestamp_query):
        plan = _plan(query(spark, small), capsys)
        assert "rangepartitioning" not in plan and "ExistingRDD" not in plan


def test_hot_customer_is_joined_apart_from_the_buckets(spark, scratch, capsys):
    customers, addresses, invoices = _orders_with_a_hot_customer(spark)
    names = jobs.store_orders_bucketed(customers, addresses, invoices, scratch, (10, 10, 10))
    joined = join_bucketed_three_way(spark, names.customers, names.addresses, names.invoices, keep=False, hot_rows=100)
    assert multiset(joined.collect()) == multiset(jobs.orders_unbucketed_join(customers, addresses, invoices).collect())
    tree = _plan(joined, capsys).split("\n\n")[0]
    assert "Union" in tree and "BroadcastHashJoin" in tree
    assert tree.count("Exchange") == tree.count("BroadcastExchange")
