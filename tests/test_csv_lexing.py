"""The column-expression CSV lexer agrees with a character-by-character reading on random lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bucketwise.functions import csv as csvf
from tests import landing_expected as ref

LINES = st.lists(st.text(alphabet='ab,"é ', min_size=0, max_size=12), min_size=50, max_size=80)

FIXED = ["a,b", ",", '""', '"a""b",c', 'a,"b', 'a"b', '"a"b', '"a,b"', "a,", "", '""""', '"",""', ' a , b ']


def _check(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {
        r.i: (r.ok, r.fields)
        for r in df.select(
            "i",
            csvf.well_quoted(F.col("line")).alias("ok"),
            csvf.unquoted_fields(F.col("line")).alias("fields"),
        ).collect()
    }
    for i, line in enumerate(lines):
        want = ref.split_line(line)
        ok, fields = got[i]
        assert ok == (want is not None), line
        if want is not None:
            assert list(fields) == want, line


def test_fixed_lines(spark):
    _check(spark, FIXED)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(LINES)
def test_random_lines(spark, lines):
    _check(spark, lines)
