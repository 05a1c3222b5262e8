"""DuckDB reference queries for the feature jobs."""

from panelcast.plans.inputs_sql import PANEL, SERIES_WINDOW, SPLIT, growth

_LAG_OFFSETS = (1, 2, 4, 8, 12, 26, 52)
_WINDOW_SIZES = (4, 8, 12, 26)
_ROLLING_AGGREGATES = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def _lag_expr(offset: int) -> str:
    return f"lag(weekly_sales, {offset}) OVER ({SERIES_WINDOW})"


_CALENDAR_COLUMNS = """
    year(date)::INT AS year, month(date)::INT AS month, (isodow(date) - 1)::INT AS day_of_week,
    day(date)::INT AS day_of_month, weekofyear(date)::INT AS week_of_year,
    (isodow(date) >= 6)::INT AS is_weekend, (day(date) = 1)::INT AS is_month_start,
    (day(date + 1) = 1)::INT AS is_month_end, quarter(date)::INT AS quarter,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos"""

_LAG_COLUMNS = ", ".join(
    f"{_lag_expr(offset)} AS lag_{offset}" for offset in _LAG_OFFSETS
)

_ROLLING_COLUMNS = ", ".join(
    f"{agg_func}(weekly_sales) OVER ({SERIES_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    f" AS rolling_{name}_{window_size}"
    for window_size in _WINDOW_SIZES
    for name, agg_func in _ROLLING_AGGREGATES.items()
)

_GROWTH_COLUMNS = f"""
    {growth("weekly_sales", _lag_expr(1))} AS wow_growth,
    {growth("weekly_sales", _lag_expr(52))} AS yoy_growth"""

HISTORY_COLUMNS = f"{_LAG_COLUMNS}, {_ROLLING_COLUMNS}, {_GROWTH_COLUMNS}"


def _model_inputs_cte(table: str) -> str:
    return f"""
inputs AS (
    SELECT * EXCLUDE (wow_growth, yoy_growth),
        lag(wow_growth) OVER ({SERIES_WINDOW}) AS prev_wow_growth,
        lag(yoy_growth) OVER ({SERIES_WINDOW}) AS prev_yoy_growth
    FROM (SELECT store, dept, date, weekly_sales, {_CALENDAR_COLUMNS}, {HISTORY_COLUMNS} FROM {table})
)"""


FEATURE_PANEL = (
    f"WITH {PANEL} SELECT *, {_CALENDAR_COLUMNS}, {HISTORY_COLUMNS} FROM panel"
)

FEATURE_MATRIX = f"""
WITH {PANEL}, {SPLIT}, {_model_inputs_cte("panel")}
SELECT store, dept, date, if(age > 12, 'train', 'validation') AS side, weekly_sales AS label,
    inputs.* EXCLUDE (store, dept, date, weekly_sales)
FROM inputs JOIN calendar USING (date) WHERE weekly_sales IS NOT NULL
"""

CALENDAR_FEATURES = f"SELECT row_id, date, {_CALENDAR_COLUMNS} FROM dept_sales"

LAG_FEATURES = (
    f"WITH {PANEL} SELECT store, dept, date, weekly_sales, {_LAG_COLUMNS} FROM panel"
)

ROLLING_FEATURES = (
    f"WITH {PANEL} SELECT store, dept, date, {_ROLLING_COLUMNS} FROM panel"
)

_PANEL_SCOPE_COLUMNS = ", ".join(
    f"{agg_func}(shifted) OVER (ORDER BY store, dept, date ROWS {window_size - 1} PRECEDING)"
    f" AS rolling_{name}_{window_size}"
    for window_size in _WINDOW_SIZES
    for name, agg_func in _ROLLING_AGGREGATES.items()
)

ROLLING_PANEL_SCOPE = f"""
WITH {PANEL}
SELECT store, dept, date, {_PANEL_SCOPE_COLUMNS} FROM (SELECT *, {_lag_expr(1)} AS shifted FROM panel)
"""

GROWTH_FEATURES = f"""
WITH {PANEL} SELECT store, dept, date, weekly_sales, {_GROWTH_COLUMNS} FROM panel
"""

_CALENDAR_LAG_COLUMNS = ", ".join(
    [
        f"max(e.weekly_sales) FILTER (p.date - e.date = {7 * k}) AS week_lag_{k}"
        for k in _LAG_OFFSETS
    ]
    + [
        f"avg(e.weekly_sales) FILTER (p.date - e.date <= {7 * w}) AS week_mean_{w}"
        for w in _WINDOW_SIZES
    ]
)

CALENDAR_LAG_FEATURES = f"""
WITH {PANEL}
SELECT p.store, p.dept, p.date, {_CALENDAR_LAG_COLUMNS}
FROM panel p LEFT JOIN panel e
    ON p.store = e.store AND p.dept = e.dept AND e.date < p.date AND e.date >= p.date - 364
GROUP BY ALL
"""

STORE_LEVEL_FEATURES = f"""
WITH {PANEL},
totals AS (SELECT store, date, sum(weekly_sales) AS store_sales FROM panel GROUP BY ALL)
SELECT *, lag(store_sales) OVER in_order AS lag_1, lag(store_sales, 52) OVER in_order AS lag_52,
    avg(store_sales) OVER recent AS rolling_mean_12,
    stddev_samp(store_sales) OVER recent AS rolling_std_12,
    {growth("store_sales", "lag_1")} AS wow_growth, {growth("store_sales", "lag_52")} AS yoy_growth
FROM totals
WINDOW in_order AS (PARTITION BY store ORDER BY date),
    recent AS (PARTITION BY store ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
"""

PEER_CONTEXT_FEATURES = f"""
WITH {PANEL},
earlier AS (SELECT store, dept, date + 7 AS date, weekly_sales FROM panel)
SELECT store, dept, date,
    (SELECT sum(weekly_sales) FROM earlier WHERE store = p.store AND date = p.date)
        AS store_prev_total,
    (
        SELECT sum(if(dept = p.dept, weekly_sales, NULL)) / nullif(sum(weekly_sales), 0)
        FROM earlier WHERE store = p.store AND date = p.date
    ) AS prev_store_share,
    (
        SELECT avg(weekly_sales) FROM earlier
        WHERE dept = p.dept AND date = p.date AND store <> p.store
    ) AS dept_prev_mean
FROM panel p
"""

NEXT_WEEK_FEATURES = f"""
WITH {PANEL},
coming AS (
    SELECT store, dept, date + 7 AS date FROM panel WHERE panel.date = (SELECT max(date) FROM panel)
),
extended AS (FROM panel UNION ALL BY NAME FROM coming), {_model_inputs_cte("extended")}
SELECT * EXCLUDE (weekly_sales) FROM inputs SEMI JOIN coming USING (store, dept, date)
"""

FEATURE_DRIFT = f"""
WITH {PANEL}, {SPLIT},
featured AS (SELECT age > 12 AS training, {HISTORY_COLUMNS} FROM panel JOIN calendar USING (date))
SELECT feature,
    avg((amount IS NULL)::INT) FILTER (training) AS train_null_share,
    avg((amount IS NULL)::INT) FILTER (NOT training) AS validation_null_share,
    avg(amount) FILTER (training) AS train_mean,
    avg(amount) FILTER (NOT training) AS validation_mean,
    stddev_samp(amount) FILTER (training) AS train_std,
    (validation_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM featured UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (training))))
GROUP BY feature
"""
