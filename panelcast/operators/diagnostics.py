"""Time series diagnostics: autocorrelation, seasonal decomposition and feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import correlation, zero_if_negligible
from panelcast.operators.context import DAY, days_around, with_day_number
from panelcast.operators.features import LAGS, add_lag_features
from panelcast.operators.split import TRAIN, VALIDATION, Holdout
from panelcast.spec import SALES, PanelSpec

HALF_YEAR_DAYS = 182


def autocorrelations(
    panel: DataFrame, spec: PanelSpec = SALES, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute the autocorrelation and the number of non-null pairs per series and lag."""
    lag_structs = F.array(
        *(
            F.struct(F.lit(lag).alias("lag_rows"), F.col(f"lag_{lag}").alias("past"))
            for lag in lags
        )
    )
    target = F.col(spec.target)
    lagged_target = F.col("past")
    return (
        add_lag_features(panel, spec, lags)
        .select(*spec.keys, target, F.inline(lag_structs))
        .groupBy(*spec.keys, "lag_rows")
        .agg(
            F.regr_count(target, lagged_target).alias("n_pairs"),
            correlation(target, lagged_target).alias("correlation"),
        )
    )


def decompose(panel: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``remainder``, which sum to the target.

    The trend is a centred one-year moving average, so it is null within half a year of either end
    of a series. The seasonal component is the series' mean detrended value for the same ISO week.
    """
    day, series_window = F.col(DAY), spec.series()
    days_to_edge = F.least(
        day - F.min(day).over(series_window), F.max(day).over(series_window) - day
    )
    yearly_mean = F.avg(spec.target).over(
        days_around(-HALF_YEAR_DAYS, HALF_YEAR_DAYS, spec)
    )
    detrended = F.col(spec.target) - F.col("trend")
    week_window = Window.partitionBy(*spec.keys, F.weekofyear(spec.date))
    return (
        with_day_number(panel, spec)
        .withColumn("trend", F.when(days_to_edge >= HALF_YEAR_DAYS, yearly_mean))
        .withColumn("seasonal", F.avg(detrended).over(week_window))
        .withColumn("remainder", detrended - F.col("seasonal"))
        .drop(DAY)
    )


def measure_drift(
    features_df: DataFrame, feature_cols: Sequence[str], holdout: Holdout
) -> DataFrame:
    """Compare each feature's null rate and mean between the training and validation splits.

    ``mean_shift`` is measured in training standard deviations. Values are grouped by feature
    index, which is cheaper to hash than the feature name.
    """
    split_stats_df = (
        features_df.filter(holdout.is_training() | holdout.is_validation())
        .select(
            holdout.is_training().alias("training"),
            F.posexplode(F.array(*feature_cols)),
        )
        .groupBy("pos", "training")
        .agg(
            ((F.count("*") - F.count("col")) / F.count("*")).alias("null_share"),
            F.avg("col").alias("mean"),
            F.stddev_samp("col").alias("std"),
        )
    )

    def get_split_stat(split: str, stat: str) -> Column:
        in_split = F.col("training") == (split == TRAIN)
        return F.max(F.when(in_split, F.col(stat))).alias(f"{split}_{stat}")

    mean_diff = F.col("validation_mean") - F.col("train_mean")
    return (
        split_stats_df.groupBy(F.get(F.lit(list(feature_cols)), "pos").alias("feature"))
        .agg(
            get_split_stat(TRAIN, "null_share"),
            get_split_stat(VALIDATION, "null_share"),
            get_split_stat(TRAIN, "mean"),
            get_split_stat(VALIDATION, "mean"),
            get_split_stat(TRAIN, "std"),
        )
        .withColumn(
            "mean_shift",
            F.try_divide(mean_diff, zero_if_negligible(F.col("train_std"))),
        )
    )
