"""Analyse and forecast large panels of weekly time series on Apache Spark.

The top-level API covers the typical workflow from raw data to model comparison. Prebuilt jobs are
in ``panelcast.plans`` and ``panelcast.streaming``.
"""

from panelcast.operators.baselines import (
    forecast_holdout,
    naive_forecast,
    seasonal_forecast,
)
from panelcast.operators.features import (
    add_calendar_features,
    add_features,
    add_growth_features,
    add_lag_features,
    add_rolling_features,
    model_inputs,
)
from panelcast.operators.panel import clean_panel, validate_panel
from panelcast.operators.split import Holdout, find_holdout
from panelcast.session import build_session
from panelcast.sources.csv_tables import read_csv_table, read_panel_csv
from panelcast.sources.tables import OutputFolder
from panelcast.spec import SALES, PanelSpec

__all__ = [
    "SALES",
    "Holdout",
    "OutputFolder",
    "PanelSpec",
    "add_calendar_features",
    "add_features",
    "add_growth_features",
    "add_lag_features",
    "add_rolling_features",
    "build_session",
    "clean_panel",
    "find_holdout",
    "forecast_holdout",
    "model_inputs",
    "naive_forecast",
    "read_csv_table",
    "read_panel_csv",
    "seasonal_forecast",
    "validate_panel",
]
