"""DuckDB reference queries for the forecasting jobs."""

from panelcast.plans.inputs_sql import (
    BASELINES,
    KEYS_NOT_NULL,
    PANEL,
    SERIES_WINDOW,
    SPLIT,
)

_REQUESTS = f"requests AS (SELECT DISTINCT store, dept, date FROM forecast_requests WHERE {KEYS_NOT_NULL})"

FORECAST_NAIVE = f"""
WITH {PANEL}, {BASELINES}
SELECT store, dept, date, weekly_sales, naive AS prediction, naive_fallback AS used_fallback
FROM forecasts
"""

FORECAST_SEASONAL = f"""
WITH {PANEL}, {BASELINES}
SELECT store, dept, date, weekly_sales, seasonal AS prediction, seasonal_fallback AS used_fallback
FROM forecasts
"""

SERIES_LAST_VALUE = f"""
WITH {PANEL}, {BASELINES}
SELECT *, ((SELECT min(date) FROM validation) - last_date)::INT AS age_days FROM last_values
"""

SEASONAL_PROFILE = f"""
WITH {PANEL}, {SPLIT}
SELECT store, dept, weekofyear(date)::INT AS week_of_year, count(weekly_sales) AS n_values,
    avg(weekly_sales) AS mean_sales
FROM train GROUP BY ALL
"""

FORECAST_REQUESTED_WEEKS = f"""
WITH {PANEL}, {_REQUESTS},
overall AS (SELECT avg(weekly_sales) FROM panel),
own AS (
    SELECT store, dept, r.date, arg_max(weekly_sales, p.date) AS naive,
        avg(weekly_sales) FILTER (weekofyear(p.date) = weekofyear(r.date)) AS seasonal
    FROM requests r LEFT JOIN panel p USING (store, dept) GROUP BY ALL
)
SELECT store, dept, date, coalesce(naive, (FROM overall)) AS naive_prediction,
    coalesce(seasonal, (FROM overall)) AS seasonal_prediction,
    naive IS NULL AS naive_fallback, seasonal IS NULL AS seasonal_fallback
FROM own
"""

FORECAST_COLD_START = f"""
WITH {PANEL}, {_REQUESTS},
known AS (FROM panel LEFT JOIN stores USING (store) WHERE weekly_sales IS NOT NULL),
cold AS (FROM requests ANTI JOIN known USING (store, dept) LEFT JOIN stores USING (store)),
pooled AS (
    SELECT c.store, c.dept, c.date, avg(weekly_sales) AS by_dept,
        avg(weekly_sales) FILTER (k.store_type = c.store_type) AS by_type
    FROM cold c LEFT JOIN known k ON c.dept = k.dept AND weekofyear(c.date) = weekofyear(k.date)
    GROUP BY ALL
)
SELECT store, dept, date,
    coalesce(by_type, by_dept, (SELECT avg(weekly_sales) FROM panel)) AS prediction,
    CASE WHEN by_type IS NOT NULL THEN 'store_type' WHEN by_dept IS NOT NULL THEN 'dept'
        ELSE 'overall' END AS basis
FROM pooled
"""

FORECAST_TOP_DOWN = f"""
WITH {PANEL}, {SPLIT},
shares AS (
    SELECT store, dept,
        sum(weekly_sales) / sum(sum(weekly_sales)) OVER (PARTITION BY store) AS share
    FROM train JOIN calendar USING (date) WHERE age <= 24 AND weekly_sales > 0 GROUP BY store, dept
),
wanted AS (SELECT *, unnest((SELECT list(date) FROM calendar WHERE age <= 12)) AS date FROM shares),
totals AS (SELECT store, date, sum(weekly_sales) AS total FROM train GROUP BY ALL),
seasons AS (SELECT store, weekofyear(date) AS week, avg(total) AS mean FROM totals GROUP BY ALL)
SELECT w.store, dept, date, share, mean AS store_prediction, share * mean AS prediction
FROM wanted w LEFT JOIN seasons s ON w.store = s.store AND weekofyear(date) = week
"""


def naive_intervals_cte(table: str) -> str:
    """Return CTEs defining ``bands``, the naive prediction interval per series and horizon."""
    return f"""
changes AS (
    SELECT *, weekly_sales - lag(weekly_sales, horizon) OVER (
        PARTITION BY store, dept, horizon ORDER BY date
    ) AS change
    FROM (
        SELECT *, unnest(range(1, 13))::INT AS horizon FROM {table} WHERE weekly_sales IS NOT NULL
    )
),
bands AS (
    SELECT store, dept, horizon, arg_max(weekly_sales, date) AS prediction,
        count(change) AS n_changes,
        if(n_changes >= 10, prediction + quantile_cont(change, 0.1), NULL) AS lower_bound,
        if(n_changes >= 10, prediction + quantile_cont(change, 0.9), NULL) AS upper_bound
    FROM changes GROUP BY store, dept, horizon
)"""


FORECAST_INTERVALS = f"WITH {PANEL}, {naive_intervals_cte('panel')} SELECT * FROM bands"

FORECAST_EXPONENTIAL_SMOOTHING = f"""
WITH RECURSIVE {PANEL}, {SPLIT},
known AS MATERIALIZED (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) AS step FROM train WHERE weekly_sales IS NOT NULL
),
smoothed AS (
    SELECT store, dept, unnest(range(1, 11)) / 10 AS alpha, step, weekly_sales AS level,
        0::DOUBLE AS squares
    FROM known WHERE step = 1
    UNION ALL
    SELECT k.store, k.dept, alpha, k.step, level + alpha * (weekly_sales - level),
        squares + pow(weekly_sales - level, 2)
    FROM smoothed s JOIN known k ON k.store = s.store AND k.dept = s.dept AND k.step = s.step + 1
),
fits AS (
    SELECT store, dept, alpha, sqrt(max(squares) / (max(step) - 1)) AS fit_rmse,
        arg_max(level, step) AS prediction
    FROM smoothed WHERE step > 1 GROUP BY store, dept, alpha
    QUALIFY fit_rmse <= min(fit_rmse) OVER (PARTITION BY store, dept) + 1e-6
)
SELECT * FROM fits QUALIFY alpha = min(alpha) OVER (PARTITION BY store, dept)
"""

FORECAST_BLEND = f"""
WITH {PANEL}, {SPLIT},
aged AS (FROM panel JOIN calendar USING (date)),
estimates AS (
    SELECT v.store, v.dept, v.date, v.weekly_sales, v.age <= 12 AS held_out,
        arg_max(t.weekly_sales, t.date) AS naive,
        avg(t.weekly_sales) FILTER (weekofyear(t.date) = weekofyear(v.date)) - naive AS gap
    FROM aged v LEFT JOIN aged t
        ON v.store = t.store AND v.dept = t.dept AND t.age > if(v.age <= 12, 12, 24)
    WHERE v.age <= 24 GROUP BY v.store, v.dept, v.date, v.weekly_sales, v.age
),
weights AS (
    SELECT store, dept, sum(gap * (weekly_sales - naive)) / sum(gap * gap) AS best
    FROM estimates WHERE NOT held_out AND weekly_sales IS NOT NULL AND abs(gap) >= 1e-6 GROUP BY ALL
)
SELECT store, dept, date, weekly_sales,
    least(greatest(coalesce(best, 0.5), 0), 1) AS seasonal_weight,
    coalesce(naive + seasonal_weight * gap, naive, (FROM overall)) AS prediction
FROM estimates LEFT JOIN weights USING (store, dept) WHERE held_out
"""
