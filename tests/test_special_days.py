"""The effect of one calendar day, found again in births made up from known factors."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from bucketwise.plans.special_days import births_special_days

SCHEMA = "state string, date timestamp, births int"


def _made_up(draw: random.Random, factor: float) -> list[tuple]:
    weekday = [1.0, 1.1, 1.12, 1.1, 1.05, 0.75, 0.65]
    found = []
    for n in range(20 * 365 + 5):
        day = dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(n)
        usual = weekday[day.weekday()] * 1.03 ** (n / 365.25) * (1 + 0.1 * math.sin(2 * math.pi * n / 365.25 + 1))
        usual *= factor if (day.month, day.day) == (7, 4) else 1
        found += [(s, day, round(level * usual)) for s, level in (("OH", 300), (" ny", 900), (None, 2000)) if draw.random() < 0.5]
    return found


@pytest.mark.parametrize("factor", [0.7, 1.3])
def test_one_special_day(spark, factor):
    births = spark.createDataFrame(_made_up(random.Random(5), factor), SCHEMA)
    found = {(r.month, r.day): r for r in births_special_days(births).collect()}
    assert len(found) == 366
    assert found[7, 4].effect == pytest.approx(factor, abs=0.03)
    assert all(abs(r.effect - 1) < 0.03 for day, r in found.items() if day != (7, 4))
    assert found[2, 29].years <= 5


def test_rows_without_births_or_dates(spark):
    day = dt.datetime(2001, 3, 1, tzinfo=dt.timezone.utc)
    odd = [("OH", None, 5), ("OH", day, None), ("OH", day, 0), (None, day, 0)]
    assert [tuple(r) for r in births_special_days(spark.createDataFrame(odd, SCHEMA)).collect()] == [(3, 1, 1, 1.0)]
    assert births_special_days(spark.createDataFrame([], SCHEMA)).count() == 0
