"""Level-only forecasts from each series' observed values in date order, skipping nulls and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import ZERO_TOLERANCE, quantile_of_sorted
from panelcast.operators.panel import values_in_date_order
from panelcast.spec import SALES, PanelSpec

ALPHAS = tuple(tenths / 10 for tenths in range(1, 11))


def _collect_series_values(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    observed = panel.filter(F.col(spec.target).isNotNull())
    return observed.groupBy(*spec.keys).agg(values_in_date_order(spec).alias("values"))


def fit_exponential_smoothing(
    train: DataFrame, spec: PanelSpec = SALES, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Return ``alpha``, ``fit_rmse`` and a flat ``prediction`` per series with at least two values.

    The level starts at the first value and is updated by ``alpha`` times each one-step error. Ties
    in RMSE go to the smallest ``alpha``, as it gives the most stable forecast.
    """
    values = F.col("values")
    n_steps = F.size(values) - 1

    def fit(alpha: Column) -> Column:
        def update(state: Column, value: Column) -> Column:
            error = value - state["level"]
            return F.struct(
                (state["level"] + alpha * error).alias("level"),
                (state["squares"] + error * error).alias("squares"),
            )

        def finish(state: Column) -> Column:
            return F.struct(
                alpha.alias("alpha"),
                F.sqrt(state["squares"] / n_steps).alias("fit_rmse"),
                state["level"].alias("prediction"),
            )

        initial_state = F.struct(
            F.get(values, 0).alias("level"), F.lit(0.0).alias("squares")
        )
        return F.aggregate(F.slice(values, 2, n_steps), initial_state, update, finish)

    min_rmse = F.array_min("fits.fit_rmse")
    best_fits = F.filter("fits", lambda x: x["fit_rmse"] <= min_rmse + ZERO_TOLERANCE)
    return (
        _collect_series_values(train, spec)
        .filter(n_steps > 0)
        .withColumn("fits", F.transform(F.lit(sorted(alphas)), fit))
        .select(*spec.keys, F.inline(F.slice(best_fits, 1, 1)))
    )


def naive_intervals(
    panel: DataFrame,
    spec: PanelSpec = SALES,
    *,
    horizons: int = 12,
    quantiles: tuple[float, float] = (0.1, 0.9),
    min_changes: int = 10,
) -> DataFrame:
    """Return the last-value forecast and a prediction interval for each series and ``horizon``.

    The interval uses empirical quantiles of past ``horizon``-step changes, so it is
    distribution-free. It is null where fewer than ``min_changes`` changes were observed.
    """
    values = F.col("values")
    horizon = F.col("horizon")
    n_changes = F.greatest(F.size(values) - horizon, F.lit(0))
    changes = F.zip_with(
        F.slice(values, horizon + 1, n_changes),
        F.slice(values, 1, n_changes),
        lambda later, earlier: later - earlier,
    )
    prediction = F.element_at(values, -1)
    lower, upper = (
        F.when(
            n_changes >= min_changes,
            prediction + quantile_of_sorted(F.col("changes"), quantile),
        )
        for quantile in quantiles
    )
    return (
        _collect_series_values(panel, spec)
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons))))
        .withColumn("changes", F.sort_array(changes))
        .select(
            *spec.keys,
            horizon,
            prediction.alias("prediction"),
            n_changes.cast("bigint").alias("n_changes"),
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
        )
    )
