"""DuckDB reference queries for the accuracy jobs."""

from panelcast.plans.forecasts_sql import naive_intervals_cte
from panelcast.plans.inputs_sql import (
    BASELINES,
    KEYS_NOT_NULL,
    PANEL,
    SERIES_WINDOW,
    SPLIT,
    error_metric_exprs,
)

_VALID_PLANS = f"""
plans AS (FROM sales_plans WHERE {KEYS_NOT_NULL} AND isfinite(planned_sales) AND issued_on < date)"""

ERRORS_BY_STORE = f"""
WITH {PANEL}, {BASELINES}
SELECT store, model, count(*) AS scored_rows, {error_metric_exprs()}, avg(prediction - weekly_sales) AS bias
FROM scored GROUP BY store, model
"""

SCALED_ERRORS_BY_STORE = f"""
WITH {PANEL}, {BASELINES},
changes AS (SELECT *, abs(weekly_sales - lag(weekly_sales) OVER ({SERIES_WINDOW})) AS change FROM train),
steps AS (SELECT store, dept, nullif(avg(change), 0) AS step FROM changes GROUP BY ALL)
SELECT store, model, count(*) AS scored_rows,
    100 * sum(abs(prediction - weekly_sales)) / nullif(sum(abs(weekly_sales)), 0) AS wape,
    count(step) AS scaled_rows, avg(abs(prediction - weekly_sales) / step) AS mase
FROM scored LEFT JOIN steps USING (store, dept) GROUP BY store, model
"""

BASELINE_SIGNIFICANCE = f"""
WITH {PANEL}, {BASELINES},
leads AS (
    SELECT store, loss,
        pow(abs(naive - weekly_sales), power) - pow(abs(seasonal - weekly_sales), power) AS lead
    FROM (SELECT *, unnest(['absolute', 'squared']) AS loss, unnest([1, 2]) AS power FROM forecasts)
    WHERE weekly_sales IS NOT NULL
),
means AS (SELECT loss, count(*) AS scored_rows, avg(lead) AS mean_lead FROM leads GROUP BY loss),
luck AS (
    SELECT loss, store, sum(lead - mean_lead) AS excess
    FROM leads JOIN means USING (loss) GROUP BY ALL
)
SELECT loss, count(*) AS n_stores, scored_rows, mean_lead,
    sqrt(sum(excess * excess) * n_stores / nullif(n_stores - 1, 0)) / scored_rows AS standard_error,
    coalesce(abs(mean_lead) > 1.959964 * standard_error, false) AS is_clear
FROM luck JOIN means USING (loss) GROUP BY loss, scored_rows, mean_lead
"""

ERRORS_BY_HORIZON = f"""
WITH {PANEL}, {BASELINES}
SELECT date, model, (13 - age)::INT AS horizon, count(*) AS scored_rows, {error_metric_exprs()}
FROM scored JOIN calendar USING (date) GROUP BY date, model, age
"""

BEST_BASELINE_PER_SERIES = f"""
WITH {PANEL}, {BASELINES}
SELECT store, dept, count(*) AS scored_rows,
    sqrt(avg(pow(naive - weekly_sales, 2))) AS naive_rmse,
    sqrt(avg(pow(seasonal - weekly_sales, 2))) AS seasonal_rmse,
    if(seasonal_rmse < naive_rmse - 1e-6, 'seasonal', 'naive') AS best_model
FROM forecasts WHERE weekly_sales IS NOT NULL GROUP BY store, dept
"""

LARGEST_FORECAST_MISSES = f"""
WITH {PANEL}, {BASELINES}
SELECT store, row_number() OVER (
        PARTITION BY store ORDER BY round(abs(prediction - weekly_sales), 4) DESC, dept, date
    )::INT AS miss_rank,
    dept, date, weekly_sales, prediction, prediction - weekly_sales AS error
FROM scored WHERE model = 'seasonal' QUALIFY miss_rank <= 10
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {PANEL}, {SPLIT},
folds AS (
    SELECT date, ceil(age / 12)::INT AS fold, min(date) OVER (PARTITION BY fold) AS cutoff
    FROM calendar WHERE age <= 48
),
means AS (SELECT *, (SELECT avg(weekly_sales) FROM panel WHERE date < cutoff) AS mean FROM folds),
forecasts AS (
    SELECT fold, cutoff, v.weekly_sales,
        coalesce(arg_max(t.weekly_sales, t.date), mean) AS naive,
        coalesce(avg(t.weekly_sales) FILTER (weekofyear(t.date) = weekofyear(v.date)), mean)
            AS seasonal
    FROM panel v JOIN means USING (date)
    LEFT JOIN panel t ON t.store = v.store AND t.dept = v.dept AND t.date < cutoff
    WHERE v.weekly_sales IS NOT NULL AND mean IS NOT NULL
    GROUP BY v.store, v.dept, v.date, v.weekly_sales, fold, cutoff, mean
),
scored AS (
    SELECT *, unnest(['naive', 'seasonal']) AS model, unnest([naive, seasonal]) AS prediction
    FROM forecasts
)
SELECT fold, model, cutoff, count(*) AS scored_rows, {error_metric_exprs(decimals=2)}
FROM scored GROUP BY fold, model, cutoff
"""

ONE_STEP_COMPARISON = f"""
WITH {PANEL}, {SPLIT},
rules AS (
    SELECT date, weekly_sales, [
        lag(weekly_sales) OVER ({SERIES_WINDOW}),
        avg(weekly_sales) OVER ({SERIES_WINDOW} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
        lag(weekly_sales, 52) OVER ({SERIES_WINDOW})
    ] AS guesses
    FROM panel
),
stacked AS (
    SELECT weekly_sales, unnest(['previous_row', 'mean_of_4', 'previous_year']) AS model,
        unnest(guesses) AS guess
    FROM rules JOIN calendar USING (date) WHERE age <= 12 AND weekly_sales IS NOT NULL
)
SELECT model, count(*) AS scored_rows, {error_metric_exprs(decimals=2)}
FROM (SELECT *, coalesce(guess, (FROM overall)) AS prediction FROM stacked) GROUP BY model
"""

SCORE_SALES_PLANS = f"""
WITH {PANEL}, {_VALID_PLANS},
standing AS (
    FROM plans QUALIFY row_number() OVER (
        PARTITION BY planner, store, dept, date ORDER BY issued_on DESC, plan_id DESC
    ) = 1
)
SELECT planner, count(*) AS n_plans, count(weekly_sales) AS scored_rows,
    {error_metric_exprs("planned_sales", decimals=2)}
FROM standing LEFT JOIN panel USING (store, dept, date) GROUP BY planner
"""

PLAN_VALUE_ADDED = f"""
WITH {PANEL}, {_VALID_PLANS},
known AS (FROM panel WHERE weekly_sales IS NOT NULL),
paired AS (FROM plans JOIN known USING (store, dept, date))
SELECT planner, ceil((p.date - issued_on) / 7)::INT AS lead_weeks, count(*) AS scored_rows,
    avg(abs(planned_sales - p.weekly_sales)) AS plan_mae,
    avg(abs(b.weekly_sales - p.weekly_sales)) AS naive_mae, naive_mae - plan_mae AS value_added
FROM paired p ASOF JOIN known b ON p.store = b.store AND p.dept = b.dept AND issued_on > b.date
GROUP BY planner, lead_weeks
"""

HOLIDAY_WEIGHTED_ERRORS = f"""
WITH {PANEL}, {BASELINES},
misses AS (
    SELECT model, abs(prediction - scored.weekly_sales) AS miss, isholiday IS TRUE AS holiday
    FROM scored JOIN panel USING (store, dept, date)
)
SELECT model, count(*) AS scored_rows, count(*) FILTER (holiday) AS holiday_rows,
    avg(miss) FILTER (holiday) AS holiday_mae, avg(miss) FILTER (NOT holiday) AS other_mae,
    sum(miss * if(holiday, 5, 1)) / sum(if(holiday, 5, 1)) AS weighted_mae
FROM misses GROUP BY model
"""

INTERVAL_CALIBRATION = f"""
WITH {PANEL}, {SPLIT}, {naive_intervals_cte("train")},
outcomes AS (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) AS horizon FROM validation WHERE weekly_sales IS NOT NULL
)
SELECT horizon, count(*) AS scored_rows,
    avg((weekly_sales < lower_bound - 1e-6)::INT) AS share_below,
    avg((weekly_sales > upper_bound + 1e-6)::INT) AS share_above,
    1 - share_below - share_above AS coverage, avg(upper_bound - lower_bound) AS mean_width
FROM bands JOIN outcomes USING (store, dept, horizon) WHERE n_changes >= 10 GROUP BY horizon
"""
