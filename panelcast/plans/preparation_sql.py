"""DuckDB reference queries for the preparation jobs."""

from panelcast.plans.inputs_sql import (
    COVARIATES,
    KEYS_NOT_NULL,
    PANEL,
    SALES_ROWS,
    SERIES_WINDOW,
    SPLIT,
)

SORTED_PANEL = f"""
WITH {PANEL}
SELECT *, row_number() OVER (ORDER BY store, dept, date) - 1 AS row_index FROM panel
"""

ENRICHED_PANEL = f"""
WITH {SALES_ROWS}, {COVARIATES}
SELECT sales.*, stores.* EXCLUDE (store), covariates.* EXCLUDE (store, date, isholiday),
    covariates.isholiday AS isholiday_store_week
FROM sales JOIN stores USING (store) LEFT JOIN covariates USING (store, date)
"""

TIME_SPLIT = f"""
WITH {PANEL}, {SPLIT},
sides AS (SELECT 'train' AS side, * FROM train UNION ALL SELECT 'validation', * FROM validation),
series AS (SELECT store, dept, count(DISTINCT side) AS n_sides FROM sides GROUP BY ALL)
SELECT side, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT (store, dept)) AS n_series,
    count(DISTINCT (store, dept)) FILTER (n_sides = 1) AS series_only_here
FROM sides JOIN series USING (store, dept) GROUP BY side
"""

GAP_FILLED_PANEL = f"""
WITH {PANEL},
weeks AS (
    SELECT store, dept, date + (5 - isodow(date))::INT AS friday, weekly_sales, true AS present
    FROM panel QUALIFY row_number() OVER (PARTITION BY store, dept, friday ORDER BY date DESC) = 1
),
known AS (SELECT * FROM weeks WHERE weekly_sales IS NOT NULL),
grid AS (
    SELECT store, dept,
        unnest(generate_series(min(friday), max(friday), INTERVAL 7 DAY))::DATE AS friday
    FROM weeks GROUP BY store, dept
)
SELECT g.store, g.dept, g.friday AS date, w.weekly_sales,
    coalesce(
        w.weekly_sales,
        b.weekly_sales
            + (a.weekly_sales - b.weekly_sales) * (g.friday - b.friday) / (a.friday - b.friday),
        b.weekly_sales,
        a.weekly_sales
    ) AS filled_sales,
    w.present IS NULL AS is_added
FROM grid g
LEFT JOIN weeks w ON g.store = w.store AND g.dept = w.dept AND g.friday = w.friday
ASOF LEFT JOIN known b ON g.store = b.store AND g.dept = b.dept AND g.friday > b.friday
ASOF LEFT JOIN known a ON g.store = a.store AND g.dept = a.dept AND g.friday < a.friday
"""

COVARIATES_AS_OF = f"""
WITH {COVARIATES},
selling AS (
    SELECT DISTINCT store, date FROM dept_sales WHERE store IS NOT NULL AND date IS NOT NULL
)
SELECT s.store, s.date,
    arg_max(temperature, c.date) AS temperature, arg_max(fuel_price, c.date) AS fuel_price,
    arg_max(cpi, c.date) AS cpi, arg_max(unemployment, c.date) AS unemployment,
    (s.date - max(c.date) FILTER (c.cpi IS NOT NULL))::INT AS cpi_age_days
FROM selling s LEFT JOIN covariates c ON s.store = c.store AND c.date <= s.date
GROUP BY s.store, s.date
"""

PANEL_QUALITY_AUDIT = f"""
WITH {SALES_ROWS},
conflicts AS (
    SELECT store FROM (SELECT DISTINCT store, dept, date, weekly_sales FROM sales WHERE {KEYS_NOT_NULL})
    GROUP BY store, dept, date HAVING count(*) > 1
)
SELECT store, count(*) AS n_rows,
    count(*) FILTER (NOT ({KEYS_NOT_NULL})) AS null_key_rows,
    count(*) FILTER ({KEYS_NOT_NULL}) - count(DISTINCT (dept, date)) FILTER ({KEYS_NOT_NULL}) AS surplus_rows,
    (SELECT count(*) FROM conflicts WHERE conflicts.store = sales.store) AS conflicting_keys,
    count(*) FILTER (weekly_sales IS NULL) AS null_sales_rows,
    count(*) FILTER (weekly_sales = 0) AS zero_sales_rows,
    count(*) FILTER (weekly_sales < 0) AS negative_sales_rows,
    count(*) FILTER (isodow(date) <> 5) AS off_friday_rows
FROM sales GROUP BY store
"""

SERIES_COVERAGE = f"""
WITH {PANEL},
steps AS (SELECT *, date - lag(date) OVER ({SERIES_WINDOW}) AS step FROM panel),
runs AS (SELECT *, count(*) FILTER (step <> 7) OVER ({SERIES_WINDOW}) AS run FROM steps),
sized AS (SELECT *, count(*) OVER (PARTITION BY store, dept, run) AS run_rows FROM runs)
SELECT store, dept, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
    count(*) - count(weekly_sales) AS null_sales_rows,
    count(*) FILTER (step <> 7) AS irregular_steps, max(step)::INT AS longest_step_days,
    max(run_rows) AS longest_run_rows, max(date) = (SELECT max(date) FROM panel) AS is_current
FROM sized GROUP BY store, dept
"""

JOIN_COVERAGE = """
WITH weeks AS (SELECT DISTINCT store, date FROM store_weeks),
uncovered AS (SELECT store FROM dept_sales ANTI JOIN weeks USING (store, date)),
unsold AS (SELECT store FROM weeks ANTI JOIN dept_sales USING (store, date)),
known AS (SELECT store FROM dept_sales UNION SELECT store FROM stores UNION SELECT store FROM weeks)
SELECT store, store IN (SELECT store FROM stores) AS in_stores,
    (SELECT count(*) FROM dept_sales WHERE store = known.store) AS sales_rows,
    (SELECT count(*) FROM uncovered WHERE store = known.store) AS rows_without_covariates,
    (SELECT count(*) FROM weeks WHERE store = known.store) AS covariate_weeks,
    (SELECT count(*) FROM unsold WHERE store = known.store) AS weeks_without_sales
FROM known WHERE store IS NOT NULL
"""

SALES_ANOMALIES = f"""
WITH {PANEL}
SELECT store, dept, date, weekly_sales,
    avg(weekly_sales) OVER history AS rolling_mean_26,
    stddev_samp(weekly_sales) OVER history AS rolling_std_26,
    (weekly_sales - rolling_mean_26) / greatest(rolling_std_26, 1) AS score
FROM panel WINDOW history AS ({SERIES_WINDOW} ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)
QUALIFY count(weekly_sales) OVER history >= 12 AND abs(score) > 4
"""
