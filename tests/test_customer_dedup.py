"""customer_dedup against a plain-Python grouping of distinct rows."""

from __future__ import annotations

from bucketwise.plans import queries as q


def test_customer_dedup_matches_python(spark, odd):
    rows = spark.read.parquet(f"{odd}/customers.parquet").collect()
    versions: dict = {}
    for r in set(rows):
        versions.setdefault(r.CustomerID, set()).add(tuple(r))
    got = q.customer_dedup_query(spark, odd).collect()
    assert len(got) == len(versions)
    for g in got:
        assert g.versions == len(versions[g.CustomerID])
        assert tuple(g)[:-1] in versions[g.CustomerID]
    assert any(g.versions > 1 for g in got)
