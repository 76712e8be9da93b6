"""Analytics over daily birth counts.

Each query is a function of DataFrames; the SQL constants beside them state
the same results in plain SQL over tables registered under their names, and
serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketwise.functions import time as tf

BIRTH_COLUMNS = ["id", "state", "year", "month", "day", "date", "wday", "births"]


def births_by_state_month(births: DataFrame) -> DataFrame:
    """Days and total births per (state, UTC year, UTC month of ``date``)."""
    return births.groupBy(
        "state",
        tf.utc_year(F.col("date")).cast("int").alias("year"),
        tf.utc_month(F.col("date")).cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.col("births").cast("bigint")).alias("total_births"),
    )


BIRTHS_BY_STATE_MONTH_SQL = """
SELECT state,
       CAST(year(date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(date AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS days,
       CAST(sum(births) AS BIGINT) AS total_births
FROM births
GROUP BY 1, 2, 3
"""


def births_weekday_profile(births: DataFrame) -> DataFrame:
    """Rows, total and average births per weekday value as stored."""
    return births.groupBy("wday").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("births").cast("bigint")).alias("total_births"),
        F.avg(F.col("births").cast("double")).alias("avg_births"),
    )


BIRTHS_WEEKDAY_PROFILE_SQL = """
SELECT wday,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(births) AS BIGINT) AS total_births,
       avg(CAST(births AS DOUBLE)) AS avg_births
FROM births
GROUP BY wday
"""


def births_state_share(births: DataFrame) -> DataFrame:
    """Each state's total births and share of the grand total.

    The grand total is a scalar subquery (a global aggregate of the per-state
    totals, computed once), so no join is needed and no task ever holds all
    the state values at once.
    """
    totals = (
        births.where(F.col("state").isNotNull() & F.col("births").isNotNull())
        .groupBy("state")
        .agg(F.sum(F.col("births").cast("bigint")).alias("total_births"))
    )
    grand = totals.agg(F.sum("total_births")).scalar()
    return totals.select("state", "total_births", (F.col("total_births") / grand).alias("share"))


BIRTHS_STATE_SHARE_SQL = """
SELECT state, total_births,
       CAST(total_births AS DOUBLE) / CAST(sum(total_births) OVER () AS DOUBLE) AS share
FROM (
    SELECT state, CAST(sum(births) AS BIGINT) AS total_births
    FROM births
    WHERE state IS NOT NULL AND births IS NOT NULL
    GROUP BY state
) t
"""


def births_consistency_check(births: DataFrame) -> DataFrame:
    """One row per (id, problem) for rows that disagree with their date or domain.

    Problems: date_parts, wday, state, births (see the SQL below).
    """
    d = F.col("date")
    date_parts = (
        F.col("year").isNull()
        | F.col("month").isNull()
        | F.col("day").isNull()
        | (F.col("year") != tf.utc_year(d))
        | (F.col("month") != tf.utc_month(d))
        | (F.col("day") != tf.utc_day(d))
    )
    wday = F.col("wday").isNull() | (F.col("wday") != tf.utc_weekday_abbrev(d))
    state = F.col("state").isNull() | ~F.col("state").rlike(r"^[A-Z]{2}\z")
    births_bad = F.col("births").isNull() | (F.col("births") < 0)
    problems = F.array(
        F.when(F.coalesce(date_parts, F.lit(True)), F.lit("date_parts")),
        F.when(F.coalesce(wday, F.lit(True)), F.lit("wday")),
        F.when(state, F.lit("state")),
        F.when(births_bad, F.lit("births")),
    )
    return births.select("id", F.explode(F.array_compact(problems)).alias("problem"))


BIRTHS_CONSISTENCY_CHECK_SQL = """
WITH b AS (
    SELECT id, state, year, month, day, wday, births, date AT TIME ZONE 'UTC' AS d FROM births
)
SELECT id, 'date_parts' AS problem FROM b
WHERE year IS NULL OR month IS NULL OR day IS NULL
   OR year <> year(d) OR month <> month(d) OR day <> day(d)
UNION ALL
SELECT id, 'wday' FROM b
WHERE wday IS NULL OR wday <> strftime(d, '%a')
UNION ALL
SELECT id, 'state' FROM b
WHERE state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}')
UNION ALL
SELECT id, 'births' FROM b
WHERE births IS NULL OR births < 0
"""

TOTAL_BIRTHS_BY_STATE_SQL = """
SELECT state, CAST(sum(births) AS BIGINT) AS total_births FROM births GROUP BY state
"""

BIRTHS_ABOVE_100_SQL = "SELECT * FROM births WHERE births > 100"
BIRTHS_OF_OH_SQL = "SELECT * FROM births WHERE state = 'OH'"
BIRTHS_OF_OH_ABOVE_500_SQL = "SELECT * FROM births WHERE state = 'OH' AND births > 500"
STATE_AND_BIRTHS_SQL = "SELECT state, births FROM births"
REPAIRED_OH_BIRTHS_SQL = """
SELECT id, state, year, month, day, date, wday,
       CAST(CASE WHEN births < 450 THEN births + 2 ELSE births END AS INTEGER) AS births
FROM births WHERE state = 'OH'
"""
ALL_BIRTHS_SQL = "SELECT * FROM births"


def births_state_spellings(births: DataFrame) -> DataFrame:
    """Rows per state value as stored, with its normalised form (trimmed, upper-cased).

    ``valid`` tells whether the normalised value is two letters A-Z; a null
    state normalises to null and is not valid.
    """
    normalized = F.upper(F.trim(F.col("state")))
    return births.groupBy("state").agg(F.count(F.lit(1)).alias("rows")).select(
        "state",
        normalized.alias("normalized"),
        F.coalesce(normalized.rlike(r"^[A-Z]{2}\z"), F.lit(False)).alias("valid"),
        "rows",
    )


BIRTHS_STATE_SPELLINGS_SQL = """
SELECT state, upper(trim(state)) AS normalized,
       coalesce(regexp_full_match(upper(trim(state)), '[A-Z]{2}'), false) AS valid,
       CAST(count(*) AS BIGINT) AS rows
FROM births
GROUP BY state
"""


def births_rolling_year(births: DataFrame) -> DataFrame:
    """Births per state and month, over the last twelve months, and their change against the year before.

    Daily rows are totalled first; months without rows join as zeros, so the
    windows run over one row per state and month.
    """
    month = tf.utc_year(F.col("date")) * 12 + tf.utc_month(F.col("date")) - 1
    monthly = births.groupBy(F.upper(F.trim("state")).alias("state"), month.alias("m")).agg(
        F.coalesce(F.sum(F.col("births").cast("bigint")), F.lit(0)).alias("births")
    )
    span = monthly.groupBy("state").agg(F.sequence(F.min("m"), F.max("m")).alias("months"))
    zeros = span.select("state", F.explode("months").alias("m"), F.lit(0).cast("bigint").alias("births"))
    months = monthly.unionByName(zeros).groupBy("state", "m").agg(F.sum("births").alias("births"))

    by_month = Window.partitionBy("state").orderBy("m")
    year = by_month.rowsBetween(-11, 0)
    rolling = months.withColumn("last_12", F.when(F.count(F.lit(1)).over(year) == 12, F.sum("births").over(year)))
    earlier = F.nullif(F.lag("last_12", 12).over(by_month), F.lit(0))
    return rolling.select(
        "state",
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"),
        "births",
        "last_12",
        (F.col("last_12") / earlier - 1).alias("change"),
    )


BIRTHS_ROLLING_YEAR_SQL = """
WITH b AS (
    SELECT upper(trim(state)) AS state, date_trunc('month', date AT TIME ZONE 'UTC') AS m, births FROM births
), grid AS (
    SELECT state, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM b GROUP BY state
), monthly AS (
    SELECT g.state, g.m, CAST(coalesce(sum(b.births), 0) AS BIGINT) AS births
    FROM grid g LEFT JOIN b ON b.m = g.m AND b.state IS NOT DISTINCT FROM g.state
    GROUP BY 1, 2
), rolling AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY state ORDER BY m) >= 12 THEN CAST(sum(births) OVER (
        PARTITION BY state ORDER BY m ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) END AS last_12
    FROM monthly
)
SELECT state, strftime(m, '%Y-%m') AS month, births, last_12,
       last_12 / nullif(lag(last_12, 12) OVER (PARTITION BY state ORDER BY m), 0)::DOUBLE - 1 AS change
FROM rolling
"""
