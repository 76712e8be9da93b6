"""Calendar results are in UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from bucketwise.plans import queries as q

CALENDAR_QUERIES = [
    q.monthly_revenue_query,
    q.payment_status_mix_query,
    q.births_by_state_month_query,
    q.births_consistency_check_query,
    q.approx_distinct_customers_by_month_query,
    q.load_invoices_query,
]


@pytest.mark.parametrize("query", CALENDAR_QUERIES, ids=[f.__name__ for f in CALENDAR_QUERIES])
def test_same_answer_in_another_zone(spark, odd, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(query(spark, odd).collect(), key=str)
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = sorted(query(spark, odd).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far
