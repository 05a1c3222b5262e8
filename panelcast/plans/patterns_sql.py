"""DuckDB reference queries for the pattern analysis jobs."""

from panelcast.plans.inputs_sql import PANEL, SERIES_WINDOW

LAG_AUTOCORRELATION = f"""
WITH {PANEL},
lagged AS (
    SELECT *, lag(weekly_sales, lag_rows) OVER (
        PARTITION BY store, dept, lag_rows ORDER BY date
    ) AS past
    FROM (SELECT *, unnest([1, 2, 4, 8, 12, 26, 52]) AS lag_rows FROM panel)
)
SELECT store, dept, lag_rows, count(weekly_sales + past) AS n_pairs,
    CASE WHEN n_pairs >= 3 AND count(DISTINCT weekly_sales) FILTER (past IS NOT NULL) > 1
        AND count(DISTINCT past) FILTER (weekly_sales IS NOT NULL) > 1
    THEN corr(weekly_sales, past) END AS correlation
FROM lagged GROUP BY store, dept, lag_rows
"""

SEASONAL_DECOMPOSITION = f"""
WITH {PANEL},
trends AS (
    SELECT store, dept, date, weekly_sales,
        CASE WHEN date - min(date) OVER series >= 182 AND max(date) OVER series - date >= 182
        THEN avg(weekly_sales) OVER (
            {SERIES_WINDOW} RANGE BETWEEN INTERVAL 182 DAY PRECEDING AND INTERVAL 182 DAY FOLLOWING
        ) END AS trend
    FROM panel WINDOW series AS (PARTITION BY store, dept)
)
SELECT *, avg(weekly_sales - trend) OVER (PARTITION BY store, dept, weekofyear(date)) AS seasonal,
    weekly_sales - trend - seasonal AS remainder
FROM trends
"""

_BACKFITTING_STEPS = "".join(
    f""",
step_{step + 1} AS (
    SELECT * REPLACE (avg(y - {other_effects}) OVER (PARTITION BY {factor}) AS of_{factor})
    FROM step_{step}
)"""
    for step, (factor, other_effects) in enumerate(
        10
        * [
            ("dept", "of_date - of_store"),
            ("date", "of_dept - of_store"),
            ("store", "of_dept - of_date"),
        ]
    )
)

STORE_EFFECTS = f"""
WITH {PANEL},
step_0 AS (
    SELECT store, dept, date, ln(weekly_sales) AS y, 0 AS of_dept, 0 AS of_date, 0 AS of_store
    FROM panel WHERE weekly_sales > 0
){_BACKFITTING_STEPS}
SELECT store, count(*) AS n_rows, max(of_store) - avg(max(of_store)) OVER () AS effect
FROM step_30 GROUP BY store
"""
