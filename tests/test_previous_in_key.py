"""The previous row and running totals within a key, across time buckets, against plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bucketwise.operators.sequencing import previous_in_key, running_totals


def test_previous_row_across_buckets(spark):
    base = dt.datetime(2020, 1, 1)
    rows = []
    # A hot key spread over many hours (with gaps and ties), a small key, a key with one row.
    for i in range(300):
        rows.append(("hot", base + dt.timedelta(minutes=37 * i), f"h{i:04d}"))
    rows.append(("hot", base + dt.timedelta(minutes=37 * 5), "h0005b"))
    rows.append(("hot", base + dt.timedelta(days=40), "late"))
    rows += [("small", base + dt.timedelta(hours=h), f"s{h}") for h in (0, 5, 5, 29)]
    rows[-2] = ("small", base + dt.timedelta(hours=5), "s5b")
    rows.append(("single", base, "only"))
    rows.append(("nulltime", None, "n1"))
    df = spark.createDataFrame(rows, "k string, t timestamp, id string")
    got = {r.id: (r.prev_id, r.prev_t) for r in previous_in_key(df, "k", "t", "id", bucket_seconds=3600).collect()}

    want = {}
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append((t is not None, t or base, i, t))
    for items in by_key.values():
        items.sort(key=lambda x: (x[0], x[1], x[2]))
        prev = None
        for _, _, i, t in items:
            want[i] = (prev[0], prev[1]) if prev else (None, None)
            prev = (i, t)
    assert got == want


def test_running_totals_keep_a_missing_key_apart_from_zero(spark):
    day = lambda d: dt.datetime(2020, 1, d)
    rows = [(k, t, n) for k in (None, 0, 7) for n, t in enumerate([None, day(1), day(1), day(3)], start=k or 10)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp, n bigint")
    got = running_totals(df, "k", "t", {"before": F.col("n")})
    assert got.columns == ["k", "t", "n", "before"]
    want = [
        (k, t, n, sum(m for j, u, m in rows if j == k and (u or dt.datetime.min) < (t or dt.datetime.min))) for k, t, n in rows
    ]
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, want))
