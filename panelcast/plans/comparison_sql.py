"""DuckDB reference query for the baseline comparison job."""

from panelcast.plans.inputs_sql import BASELINES, PANEL, error_metric_exprs

# Requires a table or CTE named panel.
BASELINE_SCORES = f"""{BASELINES},
scores AS (
    SELECT if(model = 'naive', 'Naive (last value)', 'Seasonal (same week last year)') AS model,
        {error_metric_exprs(decimals=2)}, count(*) AS scored_rows
    FROM scored GROUP BY scored.model
)"""

BASELINE_COMPARISON = f"""
WITH {PANEL}, {BASELINE_SCORES}
SELECT *, row_number() OVER (ORDER BY rmse, model) = 1 AS is_best FROM scores
"""
