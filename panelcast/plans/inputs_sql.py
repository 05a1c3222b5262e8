"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

Each query defines the expected output of the job with the same name, using views named after the
source tables. Tests compare job output against these queries, which are not designed to scale.
"""


def finite_or_null(column: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def error_metric_exprs(
    prediction: str = "prediction", decimals: int | None = None
) -> str:
    """Return SELECT expressions for the RMSE, MAE and MAPE of a ``weekly_sales`` prediction."""
    error = f"({prediction} - weekly_sales)"
    metrics = {
        "rmse": f"sqrt(avg({error} * {error}))",
        "mae": f"avg(abs({error}))",
        "mape": f"100 * avg(abs({error} / nullif(weekly_sales, 0)))",
    }
    return ", ".join(
        (
            f"{expr} AS {name}"
            if decimals is None
            else f"round({expr}, {decimals}) AS {name}"
        )
        for name, expr in metrics.items()
    )


def growth(value: str, base: str) -> str:
    """Return SQL for the change relative to ``abs(base)``, with the denominator floored at 1."""
    return f"({value} - {base}) / greatest(abs({base}), 1)"


KEYS_NOT_NULL = "store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL"

SERIES_WINDOW = "PARTITION BY store, dept ORDER BY date"

SALES_ROWS = f"""
sales AS (SELECT * REPLACE ({finite_or_null("weekly_sales")} AS weekly_sales) FROM dept_sales)"""

LISTED_SALES = f"""{SALES_ROWS},
listed AS (SELECT * FROM sales WHERE store IN (SELECT store FROM stores))"""

COVARIATES = f"""
covariates AS (
    SELECT DISTINCT store, date,
        {finite_or_null("temperature")} AS temperature, {finite_or_null("fuel_price")} AS fuel_price,
        {", ".join(finite_or_null(f"markdown{n}") + f" AS markdown{n}" for n in range(1, 6))},
        {finite_or_null("cpi")} AS cpi, {finite_or_null("unemployment")} AS unemployment, isholiday
    FROM store_weeks
)"""

PANEL = f"""{SALES_ROWS},
panel AS (
    SELECT store, dept, date, weekly_sales, isholiday FROM sales WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY store, dept, date ORDER BY row_id DESC) = 1
)"""

# SPLIT and BASELINES require a table or CTE named panel.
SPLIT = """
calendar AS (
    SELECT date, row_number() OVER (ORDER BY date DESC) AS age FROM panel GROUP BY date
),
train AS (SELECT panel.* FROM panel JOIN calendar USING (date) WHERE age > 12),
validation AS (SELECT panel.* FROM panel JOIN calendar USING (date) WHERE age <= 12),
overall AS (SELECT avg(weekly_sales) FROM train)"""

BASELINES = f"""{SPLIT},
last_values AS (
    SELECT store, dept, max(date) AS last_date, arg_max(weekly_sales, date) AS last_sales
    FROM train WHERE weekly_sales IS NOT NULL GROUP BY ALL
),
week_means AS (
    SELECT store, dept, weekofyear(date) AS week, avg(weekly_sales) AS mean_sales
    FROM train GROUP BY ALL
),
forecasts AS (
    SELECT store, dept, date, weekly_sales,
        coalesce(last_sales, (FROM overall)) AS naive, last_sales IS NULL AS naive_fallback,
        coalesce(mean_sales, (FROM overall)) AS seasonal, mean_sales IS NULL AS seasonal_fallback
    FROM (SELECT *, weekofyear(date) AS week FROM validation)
    LEFT JOIN last_values USING (store, dept) LEFT JOIN week_means USING (store, dept, week)
),
scored AS (
    SELECT *, 'naive' AS model, naive AS prediction FROM forecasts WHERE weekly_sales IS NOT NULL
    UNION ALL
    SELECT *, 'seasonal', seasonal FROM forecasts WHERE weekly_sales IS NOT NULL
)"""

LATEST_MESSAGES = f"""
winners AS (
    SELECT * REPLACE ({finite_or_null("weekly_sales")} AS weekly_sales) FROM sales_feed WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY store, dept, date ORDER BY sent_at DESC, message_id DESC
    ) = 1
)"""

MERGED = f"""{PANEL}, {LATEST_MESSAGES},
merged AS (
    SELECT * FROM panel ANTI JOIN winners USING (store, dept, date)
    UNION ALL
    SELECT store, dept, date, weekly_sales, isholiday FROM winners WHERE NOT retracted
)"""
