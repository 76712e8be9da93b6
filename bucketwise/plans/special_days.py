"""Calendar days on which more or fewer children are born than usual."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketwise.functions import time as tf

SECONDS_A_YEAR = 365.2425 * 86400
#: Waves a year that make up the season. More would follow single days.
WAVES = 3


def births_special_days(births: DataFrame) -> DataFrame:
    """(month, day, years, effect) for every calendar day with births rows, over all states.

    A linear model of the logarithm of births gives what each row's state,
    weekday, season and long-term trend let expect; ``effect`` is the births of
    all rows of a day over the sum of that. Missing dates or births play no
    part; without any births above zero every effect is 1.
    """
    at = F.unix_timestamp("date") / SECONDS_A_YEAR
    days = births.where("date IS NOT NULL AND births IS NOT NULL").select(
        F.coalesce(F.concat(F.lit("="), F.upper(F.trim("state"))), F.lit("missing")).alias("state"),
        F.pmod(F.floor(F.unix_timestamp("date") / 86400), F.lit(7)).cast("string").alias("weekday"),
        tf.utc_year(F.col("date")).alias("year"),
        tf.utc_month(F.col("date")).alias("month"),
        tf.utc_day(F.col("date")).alias("day"),
        F.greatest(F.col("births").cast("double"), F.lit(0.0)).alias("births"),
        ((at - 30) / 10).alias("trend"),
        F.pow((at - 30) / 10, 2).alias("bend"),
        *[f(2 * math.pi * k * at).alias(f"{f.__name__}{k}") for k in range(1, WAVES + 1) for f in (F.sin, F.cos)],
    )
    seen = days.where("births > 0").withColumn("log_births", F.log("births"))
    if seen.isEmpty():
        expected = days.withColumn("expected", F.col("births"))
    else:
        waves = [c for c in days.columns if c[:3] in ("sin", "cos")]
        names = ["state", "weekday"]
        model = Pipeline(stages=[
            StringIndexer(inputCols=names, outputCols=[f"{n}_index" for n in names], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{n}_index" for n in names], outputCols=[f"{n}_is" for n in names]),
            VectorAssembler(inputCols=["state_is", "weekday_is", "trend", "bend", *waves], outputCol="features"),
            LinearRegression(labelCol="log_births", predictionCol="log_expected"),
        ]).fit(seen)
        expected = model.transform(days).withColumn("expected", F.exp("log_expected"))
    per_day = expected.groupBy("month", "day").agg(
        F.countDistinct("year").alias("years"), F.sum("births").alias("births"), F.sum("expected").alias("expected")
    )
    effect = F.when(F.col("expected") > 0, F.col("births") / F.col("expected")).otherwise(1.0)
    return per_day.select(F.col("month").cast("int"), F.col("day").cast("int"), "years", effect.alias("effect"))
