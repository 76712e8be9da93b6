"""Approximate answers within their stated error, and models checked on held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from bucketwise.functions import time as tf
from bucketwise import schemas
from bucketwise.operators import best_items, models
from bucketwise.plans import queries as q
from bucketwise.plans.retail import distinct_invoices


def test_distinct_customers_within_five_percent(spark, odd):
    got = {r.month: r.customers for r in q.approx_distinct_customers_by_month_query(spark, odd).collect()}
    inv = spark.read.parquet(f"{odd}/invoices.parquet").where(F.col("CustomerID").isNotNull())
    exact = {
        r.month: r.n
        for r in inv.groupBy(tf.utc_month_key(F.col("InvoiceDate")).alias("month"))
        .agg(F.countDistinct("CustomerID").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_rank_error(spark, odd):
    got = q.approx_amount_quantiles_query(spark, odd).collect()
    inv = distinct_invoices(spark.read.parquet(f"{odd}/invoices.parquet")).collect()
    for r in got:
        amounts = sorted(i.Amount for i in inv if i.PaymentType == r.PaymentType)
        n = len(amounts)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_frequent_products(spark, odd):
    got = {r.ProductID: r.est_rows for r in q.approx_top_products_query(spark, odd).collect()}
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    n = lines.count()
    exact = {r.ProductID: r["count"] for r in lines.groupBy("ProductID").count().collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_sample_is_seeded_and_sized(spark, small):
    inv = spark.read.parquet(f"{small}/invoices.parquet")
    big = inv.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(99)))).select(
        F.concat_ws("-", "InvoiceNo", "copy").alias("InvoiceNo"), "Amount", "Quantity", "InvoiceDate",
        "Status", "PaymentType", "CustomerID",
    )
    from bucketwise.operators.approx import bernoulli_sample

    one = bernoulli_sample(big.repartition(1), 0.01, 42, "InvoiceNo")
    many = bernoulli_sample(big.repartition(9), 0.01, 42, "InvoiceNo")
    a, b = sorted(distinct_invoices(one).collect()), sorted(distinct_invoices(many).collect())
    assert a == b
    n = big.select("InvoiceNo").distinct().count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_location_clusters_converge(spark, small):
    clusters = q.customer_location_clusters_query(spark, small).collect()
    assert len(clusters) == 8 and all(c.members > 0 for c in clusters)
    pts = (
        spark.read.parquet(f"{small}/addresses.parquet")
        .where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
        .collect()
    )
    assert sum(c.members for c in clusters) == len(pts)
    centres = [(c.center_lat, c.center_lon) for c in clusters]
    members = {c.cluster: 0 for c in clusters}
    for p in pts:
        d = [(p.Latitude - a) ** 2 + (p.Longitude - b) ** 2 for a, b in centres]
        members[clusters[d.index(min(d))].cluster] += 1
    assert members == {c.cluster: c.members for c in clusters}


def test_cancellation_model_beats_base_rate_or_matches(spark, odd):
    scored = q.cancellation_model_query(spark, odd)
    rows = scored.collect()
    assert all(0.0 <= r.p_cancelled <= 1.0 for r in rows)
    train = [r for r in rows if not r.held_out]
    test = [r for r in rows if r.held_out]
    base = sum(r.label for r in train) / len(train)

    def logloss(ps, ys):
        eps = 1e-9
        return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for p, y in zip(ps, ys)) / len(ys)

    model_loss = logloss([r.p_cancelled for r in test], [r.label for r in test])
    base_loss = logloss([base] * len(test), [r.label for r in test])
    assert model_loss <= base_loss + 0.05


def test_recommendations(spark, small):
    recs = q.product_recommendations_query(spark, small)
    rows = recs.collect()
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    products = {r.ProductID for r in lines.select("ProductID").distinct().collect()}
    per = {}
    for r in rows:
        assert r.ProductID in products
        per.setdefault(r.CustomerID, []).append(r.rank)
    assert per and all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())


def test_recommendations_follow_taste(spark, capsys):
    # Made-up purchases: even customers buy tools, odd ones buy toys, each of them six of twelve.
    rows = []
    for c in range(40):
        group = ("tool", "toy")[c % 2]
        rows += [(f"i{c}", 1.0, 1 + k % 3, f"{group}{(c // 2 + k * k) % 12}", f"c{c}", None) for k in range(6)]
    lines = spark.createDataFrame(rows, schemas.ORDER_LINES)
    recs = models.product_recommendations(lines, top=6, rank=4)
    got = recs.collect()
    assert len(got) == 40 * 6
    own = sum(r.ProductID.startswith(("tool", "toy")[int(r.CustomerID[1:]) % 2]) for r in got)
    assert own >= 0.97 * len(got)
    capsys.readouterr()
    recs.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_recommendations_are_the_best_of_all_products(spark, small, monkeypatch):
    factors = {}
    for name in ("userFactors", "itemFactors"):
        whole = getattr(ALSModel, name).fget
        monkeypatch.setattr(ALSModel, name, property(lambda model, n=name, f=whole: factors.setdefault(n, f(model))))
    # Made-up purchases: p000 is bought once or twice with each of over 80 others; p100 to p104 sell in bulk elsewhere.
    rows = [(f"i{k}-{n}", 1.0, 1, p, f"c{k}-{n}", None) for k in range(80) for n in range(2) for p in ("p000", f"p{k + 1:03}")]
    rows += [("j", 1.0, 1, p, "bridge", None) for p in ("p000", "p100")]
    rows += [(f"b{c}", 1.0, 50, f"p{100 + (c + k) % 5}", f"b{c}", None) for c in range(30) for k in range(4)]
    got = models.product_recommendations(spark.createDataFrame(rows, schemas.ORDER_LINES)).collect()
    users, items = (np.array([r.features for r in factors[n].orderBy("id").collect()]) for n in ("userFactors", "itemFactors"))
    best = np.sort(users @ items.T, axis=1)[:, :-11:-1]
    customers = sorted({r.CustomerID for r in got})
    found = {(r.CustomerID, r["rank"]): r.score for r in got}
    assert len(customers) == len(users) and len(got) == 10 * len(users)
    np.testing.assert_allclose([[found[c, k] for k in range(1, 11)] for c in customers], best, atol=1e-6)


@pytest.mark.parametrize("at_once, in_block", [(7, 3), (64, 16), (10**6, 1024)])
def test_best_items_however_they_are_divided(spark, monkeypatch, at_once, in_block):
    monkeypatch.setattr(best_items, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(best_items, "ITEMS_IN_BLOCK", in_block)
    draw = np.random.default_rng(1)
    # Small whole numbers give many equal scores; the first user has no taste at all.
    users, items = draw.integers(-2, 4, (30, 3)), draw.integers(-2, 4, (40, 3)) * draw.integers(1, 4, (40, 1))
    users[0] = 0
    table = lambda m: spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(m)], "id int, features array<float>")
    got = {(r.user, r["rank"]): (r.item, r.score) for r in best_items.best_items(table(users), table(items), 9).collect()}
    expected = {}
    for u, scores in enumerate(users @ items.T):
        for place, i in enumerate(sorted(range(40), key=lambda i: (-scores[i], i))[:9], 1):
            expected[u, place] = (i, scores[i])
    assert got == expected


def test_model_after_a_snapshot_in_the_same_session(spark, small, scratch):
    from bucketwise.storage import save_snapshot

    save_snapshot(spark.read.parquet(f"{small}/births.parquet"), scratch, "v1")
    scored = q.cancellation_model_query(spark, small)
    assert scored.count() == spark.read.parquet(f"{small}/invoices.parquet").select("InvoiceNo").distinct().count()
