"""Every query that plain SQL can state is compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from bucketwise import schemas
from bucketwise.operators import sequence
from bucketwise.plans import births, customers, histories, jobs, profile, retail, sales
from bucketwise.plans import queries as q
from bucketwise.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

CASES = [
    (q.agg_sum_by_key_query, births.TOTAL_BIRTHS_BY_STATE_SQL),
    (q.agg_sum_prepartitioned_query, births.TOTAL_BIRTHS_BY_STATE_SQL),
    (q.births_report_job_query, births.TOTAL_BIRTHS_BY_STATE_SQL),
    (q.births_checkpoint_job_query, births.TOTAL_BIRTHS_BY_STATE_SQL),
    (q.snapshot_aggregate_query, births.TOTAL_BIRTHS_BY_STATE_SQL),
    (q.stream_births_totals_query, births.TOTAL_BIRTHS_BY_STATE_SQL),
    (q.filter_threshold_query, births.BIRTHS_ABOVE_100_SQL),
    (q.filter_equals_query, births.BIRTHS_OF_OH_SQL),
    (q.filter_chained_query, births.BIRTHS_OF_OH_ABOVE_500_SQL),
    (q.project_columns_query, births.STATE_AND_BIRTHS_SQL),
    (q.repair_conditional_query, births.REPAIRED_OH_BIRTHS_SQL),
    (q.checkpoint_table_query, births.ALL_BIRTHS_SQL),
    (q.snapshot_restore_query, births.ALL_BIRTHS_SQL),
    (q.births_staged_recovery_job_query, births.ALL_BIRTHS_SQL),
    (q.births_by_state_month_query, births.BIRTHS_BY_STATE_MONTH_SQL),
    (q.births_weekday_profile_query, births.BIRTHS_WEEKDAY_PROFILE_SQL),
    (q.births_state_share_query, births.BIRTHS_STATE_SHARE_SQL),
    (q.births_consistency_check_query, births.BIRTHS_CONSISTENCY_CHECK_SQL),
    (q.births_state_spellings_query, births.BIRTHS_STATE_SPELLINGS_SQL),
    (q.source_sequence_query, sequence.SEQUENCE_TO_BIRTHS_COUNT_SQL),
    (q.map_scale_query, sequence.DOUBLED_SEQUENCE_SQL),
    (q.filter_multiple_of_query, sequence.DOUBLED_MULTIPLES_OF_FOUR_SQL),
    (q.number_sequence_job_query, sequence.DOUBLED_MULTIPLES_OF_FOUR_SQL),
    (q.invoice_rollup_query, retail.INVOICE_ROLLUP_SQL),
    (q.shuffle_rows_query, retail.ALL_ORDER_LINES_SQL),
    (q.join_customer_address_query, retail.CUSTOMER_ADDRESS_JOIN_SQL),
    (q.cache_reuse_query, retail.CUSTOMER_ADDRESS_JOIN_SQL),
    (q.join_bucketed_query, retail.CUSTOMER_ADDRESS_JOIN_SQL),
    (q.join_invoice_customer_address_query, retail.INVOICE_CUSTOMER_ADDRESS_JOIN_SQL),
    (q.join_bucketed_three_way_query, retail.CUSTOMER_ADDRESS_INVOICE_JOIN_SQL),
    (q.orders_bucketed_join_job_query, retail.CUSTOMER_ADDRESS_INVOICE_JOIN_SQL),
    (q.orders_equal_bucket_join_query, retail.CUSTOMER_ADDRESS_INVOICE_JOIN_SQL),
    (q.orders_unbucketed_join_query, retail.CUSTOMER_ADDRESS_INVOICE_JOIN_SQL),
    (q.scan_table_query, retail.ALL_CUSTOMERS_SQL),
    (q.sink_bucketed_query, retail.ALL_CUSTOMERS_SQL),
    (q.sink_csv_query, retail.ALL_CUSTOMERS_SQL),
    (q.sink_bucketed_sorted_query, retail.ALL_INVOICES_SQL),
    (q.sink_json_query, retail.ALL_INVOICES_SQL),
    (q.sink_delimited_text_query, retail.PRODUCT_TEXT_LINES_SQL),
    (q.export_dataset_query, retail.EXPORTED_ROW_COUNTS_SQL),
    (q.invoice_reconcile_query, retail.INVOICE_RECONCILE_SQL),
    (q.customer_revenue_query, retail.CUSTOMER_REVENUE_SQL),
    (q.product_sales_query, retail.PRODUCT_SALES_SQL),
    (q.department_revenue_query, retail.DEPARTMENT_REVENUE_SQL),
    (q.inventory_coverage_query, retail.INVENTORY_COVERAGE_SQL),
    (q.city_revenue_query, retail.CITY_REVENUE_SQL),
    (q.payment_status_mix_query, retail.PAYMENT_STATUS_MIX_SQL),
    (q.monthly_revenue_query, retail.MONTHLY_REVENUE_SQL),
    (q.customers_without_address_query, retail.CUSTOMERS_WITHOUT_ADDRESS_SQL),
    (q.orphan_references_query, retail.ORPHAN_REFERENCES_SQL),
    (q.top_customers_by_amount_query, retail.TOP_CUSTOMERS_BY_AMOUNT_SQL),
    (q.top_products_by_units_query, retail.TOP_PRODUCTS_BY_UNITS_SQL),
    (q.customer_invoice_gaps_query, retail.CUSTOMER_INVOICE_GAPS_SQL),
    (q.price_drift_query, retail.PRICE_DRIFT_SQL),
    (q.join_key_skew_query, retail.JOIN_KEY_SKEW_SQL),
    (q.staged_resume_query, jobs.CUSTOMER_TOTALS_FROM_ROLLUP_SQL),
    (q.customers_with_several_addresses_query, retail.CUSTOMERS_WITH_SEVERAL_ADDRESSES_SQL),
    (q.status_spellings_query, retail.STATUS_SPELLINGS_SQL),
    (q.department_stock_query, retail.DEPARTMENT_STOCK_SQL),
    (q.customer_cohorts_query, retail.CUSTOMER_COHORTS_SQL),
    (q.customer_master_query, customers.CUSTOMER_MASTER_SQL),
    (q.customer_rfm_query, customers.CUSTOMER_RFM_SQL),
    (q.sales_facts_query, sales.SALES_FACTS_SQL),
    (q.product_pairs_query, sales.PRODUCT_PAIRS_SQL),
    (q.births_rolling_year_query, births.BIRTHS_ROLLING_YEAR_SQL),
    (q.stock_run_down_query, histories.STOCK_RUN_DOWN_SQL),
    (q.invoice_history_features_query, histories.INVOICE_HISTORY_FEATURES_SQL),
    (q.table_profile_query, profile.profile_sql(schemas.TABLES)),
    (q.stream_order_join_query, stream_jobs.JOINED_LINES_SQL),
    (q.stream_daily_revenue_query, stream_jobs.DAILY_REVENUE_SQL),
    (q.stream_invoice_dedup_query, stream_jobs.DISTINCT_INVOICES_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(request, spark, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)
