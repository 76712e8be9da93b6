"""Ready-to-run queries: each takes (spark, tables_folder) and returns a DataFrame.

``tables_folder`` holds one Parquet table per name (``customers.parquet``,
``births.parquet``...). Queries that write (bucketed tables, snapshots,
exports, stream outputs) do so in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketwise import schemas
from bucketwise.operators import aggregates as agg
from bucketwise.operators import approx, models, synth
from bucketwise.operators import partitions as parts
from bucketwise.operators import rows as rowops
from bucketwise.operators import sequence as seq
from bucketwise.operators.joins import (
    join_bucketed,
    join_bucketed_three_way,
    join_customer_address,
    join_invoice_customer_address,
)
from bucketwise.operators.reuse import checkpoint_table
from bucketwise.plans import births as births_plans
from bucketwise.plans import births_refresh
from bucketwise.plans import daily_load
from bucketwise.plans import customers as customer_plans
from bucketwise.plans import histories
from bucketwise.plans import jobs
from bucketwise.plans import profile
from bucketwise.plans import retail
from bucketwise.plans import sales
from bucketwise.plans import special_days
from bucketwise.functions import time as tf
from bucketwise.sinks import (
    delimited_lines,
    export_dataset,
    read_back_csv,
    read_back_json,
    sink_csv,
    sink_delimited_text,
    sink_json,
)
from bucketwise.sinks.published import publish_text, published_text
from bucketwise.sources import landing
from bucketwise.sources.catalog import save_bucketed, scan_table
from bucketwise.sources.files import read_csv, scan_text_lines
from bucketwise.sources.tables import read_table
from bucketwise.storage import (
    claim,
    fresh_folder,
    replace_mode,
    restore_or_build,
    save_snapshot,
    unique_table_name,
)
from bucketwise.streaming import jobs as stream_jobs
from bucketwise.streaming.batches import read_appended, read_latest

SEED = 42


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _births(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "births")


# --- births: filters, totals, partitions -------------------------------------------------


def project_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    return rowops.project_columns(_births(spark, folder), "state", "births")


def filter_threshold_query(spark: SparkSession, folder: str) -> DataFrame:
    return rowops.filter_threshold(_births(spark, folder), "births", 100)


def filter_equals_query(spark: SparkSession, folder: str) -> DataFrame:
    return rowops.filter_equals(_births(spark, folder), "state", "OH")


def filter_chained_query(spark: SparkSession, folder: str) -> DataFrame:
    return rowops.filter_chained(_births(spark, folder))


def repair_conditional_query(spark: SparkSession, folder: str) -> DataFrame:
    return rowops.repair_conditional(_births(spark, folder))


def agg_sum_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return agg.agg_sum_by_key(_births(spark, folder))


def agg_sum_prepartitioned_query(spark: SparkSession, folder: str) -> DataFrame:
    return agg.agg_sum_prepartitioned(_births(spark, folder), partitions=50)


def limit_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return rowops.limit_rows(_births(spark, folder), 100)


def repartition_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return parts.repartition_by_key(_births(spark, folder), "state", 20)


def partition_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return parts.partition_profile(_births(spark, folder), "state", 50)


def partition_contents_query(spark: SparkSession, folder: str) -> DataFrame:
    return parts.partition_contents(_births(spark, folder), "state", 20)


def partition_contents_chunked_query(spark: SparkSession, folder: str) -> DataFrame:
    return parts.partition_contents_chunked(_births(spark, folder), "state", 20, 10_000)


def checkpoint_table_query(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint_table(_births(spark, folder))


def births_by_state_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return births_plans.births_by_state_month(_births(spark, folder))


def births_weekday_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return births_plans.births_weekday_profile(_births(spark, folder))


def births_state_share_query(spark: SparkSession, folder: str) -> DataFrame:
    return births_plans.births_state_share(_births(spark, folder))


def births_state_spellings_query(spark: SparkSession, folder: str) -> DataFrame:
    return births_plans.births_state_spellings(_births(spark, folder))


def births_consistency_check_query(spark: SparkSession, folder: str) -> DataFrame:
    return births_plans.births_consistency_check(_births(spark, folder))


# --- number pipeline -------------------------------------------------------------------


def _births_count(spark: SparkSession, folder: str) -> int:
    return _births(spark, folder).count()


def source_sequence_query(spark: SparkSession, folder: str) -> DataFrame:
    return seq.source_sequence(spark, _births_count(spark, folder))


def map_scale_query(spark: SparkSession, folder: str) -> DataFrame:
    return seq.map_scale(seq.source_sequence(spark, _births_count(spark, folder)))


def filter_multiple_of_query(spark: SparkSession, folder: str) -> DataFrame:
    doubled = seq.map_scale(seq.source_sequence(spark, _births_count(spark, folder)))
    return seq.filter_multiple_of(doubled, 4)


def number_sequence_job_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.number_sequence_job(spark, _births_count(spark, folder))


# --- retail analytics --------------------------------------------------------------------


def invoice_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    return agg.invoice_rollup(_t(spark, folder, "order_lines"))


def shuffle_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return rowops.shuffle_rows(_t(spark, folder, "order_lines"), SEED)


def invoice_reconcile_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.invoice_reconcile(_t(spark, folder, "invoices"), _t(spark, folder, "order_lines"))


def customer_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_revenue(_t(spark, folder, "invoices"))


def product_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.product_sales(_t(spark, folder, "order_lines"), _t(spark, folder, "products"))


def department_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.department_revenue(_t(spark, folder, "order_lines"), _t(spark, folder, "products"))


def inventory_coverage_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.inventory_coverage(
        _t(spark, folder, "products"), _t(spark, folder, "inventory"), _t(spark, folder, "order_lines")
    )


def city_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.city_revenue(_t(spark, folder, "invoices"), _t(spark, folder, "addresses"))


def payment_status_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.payment_status_mix(_t(spark, folder, "invoices"))


def monthly_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.monthly_revenue(_t(spark, folder, "order_lines"))


def customers_without_address_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customers_without_address(
        _t(spark, folder, "customers"), _t(spark, folder, "addresses"), _t(spark, folder, "invoices")
    )


def orphan_references_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.orphan_references(
        _t(spark, folder, "order_lines"), _t(spark, folder, "invoices"), _t(spark, folder, "customers"),
        _t(spark, folder, "products"), _t(spark, folder, "inventory"), _t(spark, folder, "addresses"),
    )


def top_customers_by_amount_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.top_customers_by_amount(_t(spark, folder, "invoices"), 10)


def top_products_by_units_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.top_products_by_units(_t(spark, folder, "order_lines"), 20)


def customer_invoice_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_invoice_gaps(_t(spark, folder, "invoices"))


def price_drift_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.price_drift(_t(spark, folder, "order_lines"), _t(spark, folder, "products"))


def customer_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_dedup(_t(spark, folder, "customers"))


def join_key_skew_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.join_key_skew(
        _t(spark, folder, "customers"), _t(spark, folder, "addresses"), _t(spark, folder, "invoices")
    )


def customers_with_several_addresses_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customers_with_several_addresses(_t(spark, folder, "addresses"))


def status_spellings_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.status_spellings(_t(spark, folder, "invoices"))


def department_stock_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.department_stock(
        _t(spark, folder, "products"), _t(spark, folder, "inventory"), _t(spark, folder, "order_lines")
    )


def customer_cohorts_query(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_cohorts(_t(spark, folder, "invoices"))


# --- joins -----------------------------------------------------------------------------


def join_customer_address_query(spark: SparkSession, folder: str) -> DataFrame:
    return join_customer_address(_t(spark, folder, "customers"), _t(spark, folder, "addresses"))


def join_invoice_customer_address_query(spark: SparkSession, folder: str) -> DataFrame:
    return join_invoice_customer_address(
        _t(spark, folder, "invoices"), _t(spark, folder, "customers"), _t(spark, folder, "addresses")
    )


def cache_reuse_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.cache_reuse(_t(spark, folder, "customers"), _t(spark, folder, "addresses"))


def join_bucketed_query(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "join-bucketed")
    c = save_bucketed(_t(spark, folder, "customers"), _name("customers"), "CustomerID", 20, f"{out}/customers")
    a = save_bucketed(_t(spark, folder, "addresses"), _name("addresses"), "CustomerID", 20, f"{out}/addresses")
    return join_bucketed(spark, c, a)


def join_bucketed_three_way_query(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "join-three-way")
    names = jobs.store_orders_bucketed(
        _t(spark, folder, "customers"), _t(spark, folder, "addresses"), _t(spark, folder, "invoices"), out
    )
    return join_bucketed_three_way(spark, names.customers, names.addresses, names.invoices)


def orders_bucketed_join_job_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.orders_bucketed_join_job(
        spark, _t(spark, folder, "customers"), _t(spark, folder, "addresses"), _t(spark, folder, "invoices"),
        fresh_folder(spark, "orders-bucketed"),
    )


def orders_equal_bucket_join_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.orders_equal_bucket_join(
        spark, _t(spark, folder, "customers"), _t(spark, folder, "addresses"), _t(spark, folder, "invoices"),
        fresh_folder(spark, "orders-equal-buckets"),
    )


def orders_unbucketed_join_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.orders_unbucketed_join(
        _t(spark, folder, "customers"), _t(spark, folder, "addresses"), _t(spark, folder, "invoices")
    )


def _name(prefix: str) -> str:
    return unique_table_name(prefix)


# --- catalog, files and sinks --------------------------------------------------------------


def scan_table_query(spark: SparkSession, folder: str) -> DataFrame:
    name = save_bucketed(
        _t(spark, folder, "customers"), _name("customers"), "CustomerID", 20, fresh_folder(spark, "scan-table")
    )
    return scan_table(spark, name)


def sink_bucketed_query(spark: SparkSession, folder: str) -> DataFrame:
    name = save_bucketed(
        _t(spark, folder, "customers"), _name("customers"), "CustomerID", 20, fresh_folder(spark, "sink-bucketed")
    )
    return scan_table(spark, name)


def sink_bucketed_sorted_query(spark: SparkSession, folder: str) -> DataFrame:
    name = save_bucketed(
        _t(spark, folder, "invoices"), _name("invoices"), "CustomerID", 50,
        fresh_folder(spark, "sink-bucketed-sorted"), sort=True,
    )
    return scan_table(spark, name)


def scan_csv_inferred_query(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "addresses-csv")
    sink_csv(_t(spark, folder, "addresses"), target)
    return read_csv(spark, target, infer=True, multiline=True)


def scan_text_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    lines = _t(spark, folder, "landing_lines")
    target = fresh_folder(spark, "landing-text")
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode(replace_mode(target))
        .partitionBy("file_name")
        .text(target)
    )
    claim(target)
    return scan_text_lines(spark, target)


def sink_delimited_text_query(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "products-text")
    sink_delimited_text(_t(spark, folder, "products"), target)
    return scan_text_lines(spark, target)


def sink_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "customers-csv")
    customers = _t(spark, folder, "customers")
    sink_csv(customers, target)
    return read_back_csv(spark, target, schemas.as_strings(customers.schema))


def sink_json_query(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "invoices-json")
    sink_json(_t(spark, folder, "invoices"), target)
    return read_back_json(spark, target, schemas.INVOICES)


def _retail_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "customers": _t(spark, folder, "customers"),
        "addresses": _t(spark, folder, "addresses"),
        "products": _t(spark, folder, "products"),
        "inventory": _t(spark, folder, "inventory"),
        "invoices": _t(spark, folder, "invoices"),
        "orders": _t(spark, folder, "order_lines"),
    }


def export_dataset_query(spark: SparkSession, folder: str) -> DataFrame:
    return export_dataset(_retail_tables(spark, folder), fresh_folder(spark, "export"))


# --- landing CSV ------------------------------------------------------------------------------


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "landing_lines")


def scan_csv_drop_malformed_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_summary(_landing(spark, folder))


def bind_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.bind_by_header(_landing(spark, folder), "invoices")


def load_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_kind(_landing(spark, folder), "customers")


def load_addresses_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_kind(_landing(spark, folder), "addresses")


def load_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_kind(_landing(spark, folder), "products")


def load_invoices_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_kind(_landing(spark, folder), "invoices")


def load_inventory_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_kind(_landing(spark, folder), "inventory")


def load_order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_kind(_landing(spark, folder), "orders")


def load_births_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_kind(_landing(spark, folder), "birthdays")


def retail_csv_ingest_job_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.retail_csv_ingest_job(_landing(spark, folder), fresh_folder(spark, "ingest"))


# --- jobs with snapshots ------------------------------------------------------------------------


def births_report_job_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.births_report_job(_births(spark, folder), fresh_folder(spark, "births-report"))


def births_checkpoint_job_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.births_checkpoint_job(_births(spark, folder), fresh_folder(spark, "births-checkpoint"))


def births_staged_recovery_job_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.births_staged_recovery_job(
        spark, lambda: _births(spark, folder), fresh_folder(spark, "births-staged"), "v1"
    )


def snapshot_aggregate_query(spark: SparkSession, folder: str) -> DataFrame:
    path = save_snapshot(agg.agg_sum_by_key(_births(spark, folder)), fresh_folder(spark, "births-totals"), "v1")
    return spark.read.parquet(path)


def snapshot_restore_query(spark: SparkSession, folder: str) -> DataFrame:
    return restore_or_build(spark, fresh_folder(spark, "births-snapshot"), "v1", lambda: _births(spark, folder))


def staged_resume_query(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.staged_resume(
        spark, lambda: _t(spark, folder, "order_lines"), fresh_folder(spark, "rollup-stage"), "v1"
    )


# --- generation --------------------------------------------------------------------------------


def gen_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    n = _t(spark, folder, "customers").count()
    generated = synth.gen_customers(spark, n, SEED)
    _, addresses = synth.split_customers(generated)
    target = fresh_folder(spark, "generated-addresses")
    addresses.write.mode(replace_mode(target)).parquet(target)
    claim(target)
    return generated.drop("cust_idx")


def gen_postal_addresses_query(spark: SparkSession, folder: str) -> DataFrame:
    return synth.gen_postal_addresses(_t(spark, folder, "customers"), SEED)


def gen_products_query(spark: SparkSession, folder: str) -> DataFrame:
    m = _t(spark, folder, "products").count()
    products, inventory = synth.split_products(synth.gen_products(spark, m, SEED))
    target = fresh_folder(spark, "generated-inventory")
    inventory.write.mode(replace_mode(target)).parquet(target)
    claim(target)
    return products


def sample_foreign_key_query(spark: SparkSession, folder: str) -> DataFrame:
    invoices = synth.row_keys(_t(spark, folder, "invoices"), "InvoiceNo")
    drawn = synth.sample_foreign_key(invoices, _t(spark, folder, "customers"), SEED)
    return drawn.select("InvoiceNo", "CustomerID")


def assign_weighted_category_query(spark: SparkSession, folder: str) -> DataFrame:
    invoices = synth.row_keys(_t(spark, folder, "invoices"), "InvoiceNo")
    return synth.assign_weighted_category(invoices, SEED).select("InvoiceNo", "Status", "PaymentType")


def assign_timestamp_query(spark: SparkSession, folder: str) -> DataFrame:
    invoices = synth.row_keys(_t(spark, folder, "invoices"), "InvoiceNo")
    return synth.assign_timestamp(invoices, SEED).select("InvoiceNo", "InvoiceDate")


def expand_line_items_query(spark: SparkSession, folder: str) -> DataFrame:
    ids = _t(spark, folder, "invoices").select("InvoiceNo").distinct()
    return synth.expand_line_items(ids, SEED).select("InvoiceNo", F.col("line").cast("int"), "Quantity")


def gen_orders_query(spark: SparkSession, folder: str, k: int = 200_000) -> DataFrame:
    customers = _t(spark, folder, "customers")
    lines, invoices = synth.gen_orders(spark, customers, _t(spark, folder, "products"), k, SEED)
    target = fresh_folder(spark, "generated-invoices")
    invoices.write.mode(replace_mode(target)).parquet(target)
    claim(target)
    return lines


def retail_dataset_generate_job_query(spark: SparkSession, folder: str) -> DataFrame:
    n = _t(spark, folder, "customers").count()
    m = _t(spark, folder, "products").count()
    k = _t(spark, folder, "invoices").count()
    return jobs.retail_dataset_generate_job(spark, n, m, k, SEED, fresh_folder(spark, "generated"))


# --- approximate, sampled and learned -------------------------------------------------------------


def approx_distinct_customers_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    inv = _t(spark, folder, "invoices").where(F.col("CustomerID").isNotNull())
    return approx.approx_distinct_by(inv, tf.utc_month_key(F.col("InvoiceDate")).alias("month"), "CustomerID", 0.01, "customers")


def approx_amount_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    inv = retail.distinct_invoices(_t(spark, folder, "invoices"), "PaymentType", "Amount")
    return approx.approx_quantiles_by(inv, "PaymentType", "Amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_top_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx.frequent_items(_t(spark, folder, "order_lines"), "ProductID", 0.01, "est_rows")


def sample_invoices_query(spark: SparkSession, folder: str) -> DataFrame:
    sampled = approx.bernoulli_sample(_t(spark, folder, "invoices"), 0.01, SEED, "InvoiceNo")
    return retail.distinct_invoices(sampled)


def customer_location_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    return models.location_clusters(_t(spark, folder, "addresses"), k=8)


def cancellation_model_query(spark: SparkSession, folder: str) -> DataFrame:
    return models.cancellation_model(_t(spark, folder, "invoices"))


def product_recommendations_query(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(_t(spark, folder, "order_lines"))


# --- streaming ------------------------------------------------------------------------------------


def _run(query) -> None:
    """Wait until an available-now stream has read all its input, however long that takes."""
    query.awaitTermination()


def stream_landing_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "stream-landing")
    lines = stream_jobs.read_table_stream(spark, folder, "landing_lines", stream_jobs.LANDING_LINES)
    _run(stream_jobs.ingest_landing(lines, f"{work}/out", f"{work}/checkpoint", "orders"))
    return read_appended(spark, f"{work}/out", schemas.ORDER_LINES)


def stream_daily_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "stream-daily-revenue")
    lines = stream_jobs.read_table_stream(spark, folder, "order_lines", schemas.ORDER_LINES)
    _run(stream_jobs.daily_revenue(lines, f"{work}/out", f"{work}/checkpoint"))
    return read_latest(spark, f"{work}/out", stream_jobs.DAILY_REVENUE)


def stream_births_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "stream-births")
    births = stream_jobs.read_table_stream(spark, folder, "births", schemas.BIRTHS)
    _run(stream_jobs.births_totals(births, f"{work}/out", f"{work}/checkpoint"))
    return read_latest(spark, f"{work}/out", stream_jobs.STATE_TOTALS)


def stream_invoice_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "stream-invoice-dedup")
    invoices = stream_jobs.read_table_stream(spark, folder, "invoices", schemas.INVOICES)
    _run(stream_jobs.invoice_dedup(invoices, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(schemas.INVOICES).parquet(f"{work}/out")


def stream_order_join_query(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "stream-order-join")
    lines = stream_jobs.read_table_stream(spark, folder, "order_lines", schemas.ORDER_LINES)
    invoices = stream_jobs.read_table_stream(spark, folder, "invoices", schemas.INVOICES)
    _run(stream_jobs.order_join(lines, invoices, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(stream_jobs.JOINED_LINES).parquet(f"{work}/out")


# --- customers, sales and demand ---------------------------------------------------------------


def customer_master_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_plans.customer_master(_t(spark, folder, "customers"))


def customer_rfm_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_plans.customer_rfm(_t(spark, folder, "invoices"))


def sales_facts_query(spark: SparkSession, folder: str) -> DataFrame:
    tables = [_t(spark, folder, t) for t in ("order_lines", "invoices", "products", "customers", "addresses")]
    return sales.sales_facts_job(*tables, fresh_folder(spark, "sales"))


def product_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_pairs(_t(spark, folder, "order_lines"))


def demand_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales.demand_forecast(_t(spark, folder, "order_lines"))


def births_rolling_year_query(spark: SparkSession, folder: str) -> DataFrame:
    return births_plans.births_rolling_year(_births(spark, folder))


def births_special_days_query(spark: SparkSession, folder: str) -> DataFrame:
    return special_days.births_special_days(_births(spark, folder))


def landing_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    return landing.malformed_lines(_landing(spark, folder))


def retail_daily_load_query(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "published")
    tables = {schemas.KIND_TABLE[kind]: table for kind, table in _retail_tables(spark, folder).items()}
    daily_load.publish_tables(tables, root)
    return daily_load.add_drops(_landing(spark, folder), root)


def product_list_republish_query(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "product-list")
    products = _t(spark, folder, "products")
    publish_text(products, target)
    landed = landing.load_kind(_landing(spark, folder), "products").select(*products.columns)
    publish_text(products.unionByName(landed), target, replace=True)
    return published_text(spark, target)


def births_totals_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "births-totals")
    births_refresh.save_births_totals(_births(spark, folder), root)
    return births_refresh.refresh_births_totals(_landing(spark, folder), root)


def table_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_tables({name: _t(spark, folder, name) for name in schemas.TABLES})


def stock_run_down_query(spark: SparkSession, folder: str) -> DataFrame:
    return histories.stock_run_down(_t(spark, folder, "inventory"), _t(spark, folder, "order_lines"))


def invoice_history_features_query(spark: SparkSession, folder: str) -> DataFrame:
    return histories.invoice_history_features(_t(spark, folder, "invoices"))
