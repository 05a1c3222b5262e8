"""DuckDB reference queries for the refresh jobs."""

from panelcast.plans.features_sql import HISTORY_COLUMNS
from panelcast.plans.inputs_sql import MERGED

PANEL_UPSERT = f"""
WITH {MERGED}
SELECT m.*,
    CASE WHEN w.date IS NULL THEN 'kept' WHEN p.date IS NULL THEN 'inserted' ELSE 'updated' END
        AS origin
FROM merged m
LEFT JOIN winners w USING (store, dept, date) LEFT JOIN panel p USING (store, dept, date)
"""

FEATURE_REFRESH = f"""
WITH {MERGED},
touched AS (SELECT store, dept, min(date) AS since FROM winners GROUP BY ALL),
featured AS (SELECT store, dept, date, weekly_sales, {HISTORY_COLUMNS} FROM merged)
SELECT featured.* FROM featured JOIN touched USING (store, dept) WHERE date >= since
"""

SEASONAL_PROFILE_REFRESH = f"""
WITH {MERGED},
mentions AS (
    SELECT store, dept, date, true AS touched FROM winners
    UNION ALL BY NAME SELECT store, dept, date, weekly_sales AS old_sales FROM panel
    UNION ALL BY NAME SELECT store, dept, date, weekly_sales AS new_sales FROM merged
)
SELECT store, dept, weekofyear(date)::INT AS week_of_year,
    count(old_sales) AS old_n, avg(old_sales) AS old_mean,
    count(new_sales) AS new_n, avg(new_sales) AS new_mean
FROM mentions GROUP BY store, dept, week_of_year HAVING bool_or(touched)
"""
