"""DuckDB reference queries for the feed streams' output after all messages are processed."""

from panelcast.plans.inputs_sql import (
    PANEL,
    SERIES_WINDOW,
    LATEST_MESSAGES,
    error_metric_exprs,
    growth,
)

_LIVE = f"{LATEST_MESSAGES}, live AS (FROM winners WHERE NOT retracted)"

STREAM_PANEL_UPSERT = f"""
WITH {_LIVE} SELECT store, dept, date, weekly_sales, isholiday, message_id FROM live
"""

STREAM_WEEKLY_TOTALS = f"""
WITH {_LIVE}
SELECT store, date, count(*) AS n_depts, coalesce(sum(weekly_sales), 0) AS total_sales
FROM live GROUP BY store, date
"""

STREAM_SERIES_FEATURES = f"""
WITH {_LIVE}
SELECT store, dept, date, weekly_sales, lag(weekly_sales, 1) OVER in_order AS lag_1,
    lag(weekly_sales, 2) OVER in_order AS lag_2, lag(weekly_sales, 4) OVER in_order AS lag_4,
    avg(weekly_sales) OVER ({SERIES_WINDOW} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
    {growth("weekly_sales", "lag_1")} AS wow_growth
FROM live WINDOW in_order AS ({SERIES_WINDOW}) QUALIFY date = max(date) OVER (PARTITION BY store, dept)
"""

STREAM_FORECAST_MONITOR = f"""
WITH {PANEL}, {_LIVE},
forecasts AS (
    SELECT l.date, l.weekly_sales,
        coalesce(avg(p.weekly_sales), (SELECT avg(weekly_sales) FROM panel)) AS prediction
    FROM live l LEFT JOIN panel p
        ON l.store = p.store AND l.dept = p.dept AND weekofyear(l.date) = weekofyear(p.date)
    WHERE l.weekly_sales IS NOT NULL AND l.date > (SELECT max(date) FROM panel)
    GROUP BY l.store, l.dept, l.date, l.weekly_sales
)
SELECT date, count(*) AS scored_rows, {error_metric_exprs()} FROM forecasts GROUP BY date
"""

STREAM_REPORTING_DELAY = """
WITH messages AS (
    SELECT DISTINCT message_id, store, retracted,
        sent_at::DATE AS sent_day, sent_day - date AS delay
    FROM sales_feed WHERE store IS NOT NULL AND date IS NOT NULL
)
SELECT store, sent_day, count(*) AS n_messages, count(*) FILTER (delay > 7) AS n_late,
    count(*) FILTER (retracted) AS n_retractions, max(delay)::INT AS max_delay_days
FROM messages GROUP BY store, sent_day
"""
