"""DuckDB reference queries for the exploration jobs."""

from panelcast.plans.inputs_sql import (
    COVARIATES,
    LISTED_SALES,
    PANEL,
    SALES_ROWS,
    growth,
)
from panelcast.plans.preparation_sql import ENRICHED_PANEL

PANEL_PROFILE = f"""
WITH {LISTED_SALES}
SELECT count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT store) AS n_stores, count(DISTINCT dept) AS n_depts
FROM listed
"""

PANEL_PREVIEW = (
    f"SELECT * FROM ({ENRICHED_PANEL}) ORDER BY store, dept, date, row_id LIMIT 5"
)

WEEKLY_TREND = f"""
WITH {LISTED_SALES}
SELECT date, coalesce(sum(weekly_sales), 0) AS total_sales, total_sales / 1e6 AS total_millions
FROM listed WHERE date IS NOT NULL GROUP BY date
"""

MONTHLY_SEASONALITY = f"""
WITH {LISTED_SALES}
SELECT month(date)::INT AS month, avg(weekly_sales) AS mean_sales, count(weekly_sales) AS n_values
FROM listed WHERE date IS NOT NULL GROUP BY ALL
"""

HOLIDAY_UPLIFT = f"""
WITH {LISTED_SALES}
SELECT avg(weekly_sales) FILTER (isholiday) AS holiday_mean,
    avg(weekly_sales) FILTER (NOT isholiday) AS other_mean,
    round((holiday_mean / nullif(other_mean, 0) - 1) * 100, 1) AS uplift_pct
FROM listed
"""

STORE_RANKING = f"""
WITH {LISTED_SALES}
SELECT store, count(weekly_sales) AS n_values, avg(weekly_sales) AS mean_sales,
    stddev_samp(weekly_sales) AS std_sales,
    row_number() OVER (ORDER BY mean_sales DESC NULLS LAST, store) AS sales_rank
FROM listed GROUP BY store
"""

HOLIDAY_UPLIFT_BY_DEPT = f"""
WITH {LISTED_SALES},
dated AS (FROM listed WHERE dept IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL),
holidays AS (
    SELECT dept, weekofyear(date)::INT AS week_of_year, count(*) AS n_values,
        avg(weekly_sales) AS holiday_mean
    FROM dated WHERE isholiday GROUP BY ALL
),
ordinary AS (
    SELECT dept, avg(weekly_sales) AS other_mean FROM dated WHERE NOT isholiday GROUP BY ALL
)
SELECT *, (holiday_mean / nullif(other_mean, 0) - 1) * 100 AS uplift_pct
FROM holidays LEFT JOIN ordinary USING (dept)
"""

MARKDOWN_UPLIFT = f"""
WITH {SALES_ROWS}, {COVARIATES},
flagged AS (
    SELECT dept, weekly_sales, coalesce(
        markdown1 > 0 OR markdown2 > 0 OR markdown3 > 0 OR markdown4 > 0 OR markdown5 > 0, false
    ) AS marked_down
    FROM sales JOIN covariates USING (store, date)
    WHERE dept IS NOT NULL AND weekly_sales IS NOT NULL
)
SELECT dept, count(*) FILTER (marked_down) AS markdown_rows,
    count(*) FILTER (NOT marked_down) AS regular_rows,
    avg(weekly_sales) FILTER (marked_down) AS markdown_mean,
    avg(weekly_sales) FILTER (NOT marked_down) AS regular_mean,
    (markdown_mean / nullif(regular_mean, 0) - 1) * 100 AS uplift_pct
FROM flagged GROUP BY dept
"""

COVARIATE_CORRELATION = f"""
WITH {SALES_ROWS}, {COVARIATES},
totals AS (
    SELECT store, date, fsum(weekly_sales) AS total FROM sales
    WHERE store IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT store, total,
        unnest(['temperature', 'fuel_price', 'cpi', 'unemployment']) AS covariate,
        unnest([temperature, fuel_price, cpi, unemployment]) AS measure
    FROM totals LEFT JOIN covariates USING (store, date)
)
SELECT store, covariate, count(measure) AS n_weeks,
    CASE WHEN n_weeks >= 3 AND count(DISTINCT measure) > 1
        AND count(DISTINCT total) FILTER (measure IS NOT NULL) > 1
    THEN corr(total, measure) END AS correlation
FROM pairs GROUP BY store, covariate
"""

SALES_ROLLUP = f"""
WITH {SALES_ROWS},
facts AS (
    SELECT year(date)::INT AS year, quarter(date)::INT AS quarter, region, store, weekly_sales
    FROM sales JOIN stores USING (store) WHERE date IS NOT NULL AND weekly_sales IS NOT NULL
),
units AS (
    SELECT ['store', 'region', 'chain'][1 + grouping(region) + grouping(store)] AS level,
        year, quarter, region, store, sum(weekly_sales) AS total_sales
    FROM facts GROUP BY year, quarter, ROLLUP (region, store)
)
SELECT *, CASE WHEN level <> 'chain' THEN total_sales / nullif(
    sum(total_sales) OVER (PARTITION BY level, year, quarter, if(level = 'store', region, NULL)), 0
) END AS share
FROM units
"""

LIKE_FOR_LIKE_GROWTH = f"""
WITH {PANEL}
SELECT p.store, date_trunc('month', p.date)::DATE AS month_start, count(*) AS n_rows,
    sum(p.weekly_sales) AS current_sales, sum(earlier.weekly_sales) AS prior_sales,
    {growth("current_sales", "prior_sales")} AS growth
FROM panel p JOIN panel earlier
    ON p.store = earlier.store AND p.dept = earlier.dept AND p.date = earlier.date + 364
WHERE p.weekly_sales IS NOT NULL AND earlier.weekly_sales IS NOT NULL
GROUP BY p.store, month_start
"""
