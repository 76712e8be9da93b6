"""Published lists and saved totals that later runs replace or add to."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from bucketwise.plans import births_refresh
from bucketwise.plans import queries as q
from bucketwise.sinks import delimited_lines, published, sink_delimited_text
from bucketwise.sources.landing import load_kind
from bucketwise.sources.tables import read_table
from tests.compare import multiset

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

LATER_RUN = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    from bucketwise.sinks.published import publish_text

    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    rows = spark.createDataFrame([("b", None), ("c", 3)], "name string, n int")
    try:
        publish_text(rows, sys.argv[1])
        print("REPLACED UNASKED")
    except ValueError:
        publish_text(rows, sys.argv[1], replace=True)
    """
)


def _lines(spark, target):
    return sorted(r.value for r in published.published_text(spark, target).collect())


@pytest.mark.parametrize("write", [published.publish_text, sink_delimited_text])
def test_another_process_replaces_a_list_on_request(spark, scratch, write):
    write(spark.createDataFrame([("a", 1)], "name string, n int"), scratch)
    assert _lines(spark, scratch) == ["a,1"]
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", LATER_RUN, scratch], capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0 and "UNASKED" not in done.stdout, done.stderr[-2000:]
    assert _lines(spark, scratch) == ["b,null", "c,3"]


def test_a_failed_run_leaves_the_former_list(spark, scratch, monkeypatch):
    published.publish_text(spark.createDataFrame([("a",)], "name string"), scratch)
    with monkeypatch.context() as broken:
        broken.setattr(published, "commit_batch", lambda *a: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            published.publish_text(spark.createDataFrame([("b",)], "name string"), scratch, replace=True)
    assert _lines(spark, scratch) == ["a"]


def test_product_list_has_old_and_landed_products(spark, odd):
    products = read_table(spark, odd, "products")
    landed = load_kind(read_table(spark, odd, "landing_lines"), "products").select(*products.columns)
    assert landed.count() > 0
    want = delimited_lines(products.unionByName(landed))
    assert multiset(q.product_list_republish_query(spark, odd).collect()) == multiset(want.collect())


def test_birth_totals_count_each_file_once(spark, odd, scratch, monkeypatch):
    births, lines = read_table(spark, odd, "births"), read_table(spark, odd, "landing_lines")
    everything = births.unionByName(load_kind(lines, "birthdays").select(*births.columns))
    afresh = lambda df: multiset(df.groupBy("state").agg(F.count("*"), F.sum("births")).collect())
    births_refresh.save_births_totals(births, scratch)
    with pytest.raises(ValueError):
        births_refresh.save_births_totals(births, scratch)

    with monkeypatch.context() as broken:
        broken.setattr(births_refresh, "commit_batch", lambda *a: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            births_refresh.refresh_births_totals(lines, scratch)
    assert multiset(births_refresh.saved_births_totals(spark, scratch).collect()) == afresh(births)

    for _ in range(2):
        assert multiset(births_refresh.refresh_births_totals(lines, scratch).collect()) == afresh(everything)

    # A made-up file that arrives the next day.
    header, row = "id,state,year,month,day,date,wday,births", "1,ZZ,2001,1,1,2001-01-01 00:00:00,Mon,5"
    late = spark.createDataFrame([("birthdays/late.csv", 1, header), ("birthdays/late.csv", 2, row)], "file_name string, line_no bigint, line string")
    totals = births_refresh.refresh_births_totals(late.unionByName(lines.select(*late.columns)), scratch)
    assert [tuple(r) for r in totals.where("state = 'ZZ'").collect()] == [("ZZ", 1, 5)]
    assert totals.agg(F.sum("records")).first()[0] == everything.count() + 1
