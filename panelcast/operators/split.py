"""Time-based train/validation splits with a single cutoff for all series."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.panel import PanelStats, compute_panel_stats
from panelcast.spec import SALES, PanelSpec

HOLDOUT_DATES = 12
TRAIN, VALIDATION = "train", "validation"


@dataclass(frozen=True)
class Holdout:
    """Consecutive validation dates in ascending order. All earlier dates are used for training."""

    dates: tuple[dt.date, ...]
    column: str = SALES.date

    @property
    def cutoff(self) -> dt.date:
        """The first validation date."""
        return self.dates[0]

    def is_training(self) -> Column:
        """Return a predicate matching rows before the cutoff."""
        return F.col(self.column) < self.cutoff

    def is_validation(self) -> Column:
        """Return a predicate matching rows in the holdout period."""
        return F.col(self.column).between(self.cutoff, self.dates[-1])

    def side(self) -> Column:
        """Return the split label: ``train``, ``validation``, or null after the holdout period."""
        return F.when(self.is_training(), TRAIN).when(self.is_validation(), VALIDATION)

    def date_array(self) -> Column:
        """Return the holdout dates as an array literal."""
        return F.lit(list(self.dates))

    def horizon(self) -> Column:
        """Return the forecast horizon: the 1-based position of the row's date in the holdout."""
        return F.array_position(self.date_array(), F.col(self.column)).cast("int")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into training and validation sets. Compute features before splitting."""
        return df.filter(self.is_training()), df.filter(self.is_validation())


def find_holdout(
    data: DataFrame | PanelStats, length: int = HOLDOUT_DATES, spec: PanelSpec = SALES
) -> Holdout:
    """Hold out the latest ``length`` dates; raise ``ValueError`` if either split would be empty.

    Duplicates and null keys do not affect the result, so prefer passing the raw DataFrame or its
    ``PanelStats``.
    """
    return require_training_dates(
        build_rolling_holdouts(data, length, 2, spec), length
    )[0]


def build_rolling_holdouts(
    data: DataFrame | PanelStats, length: int, count: int, spec: PanelSpec = SALES
) -> list[Holdout]:
    """Split the latest dates into up to ``count`` holdouts of ``length`` dates, latest first.

    If there are too few dates, the earliest holdout is truncated or omitted.
    """
    if length < 1:
        raise ValueError(f"The holdout length must be at least 1, got {length}")
    stats = data if isinstance(data, PanelStats) else compute_panel_stats(data, spec)
    dates = stats.latest_dates(length * count)
    end_indices = range(len(dates), 0, -length)
    return [
        Holdout(tuple(dates[max(end - length, 0) : end]), spec.date)
        for end in end_indices
    ]


def require_training_dates(
    folds: list[Holdout], length: int, n_holdouts: int = 1
) -> list[Holdout]:
    """Return ``folds``, raising if holding out the latest ``n_holdouts`` leaves no training set."""
    if len(folds) <= n_holdouts:
        n_dates = sum(len(fold.dates) for fold in folds)
        raise ValueError(
            f"Holding out {length * n_holdouts} dates leaves nothing to train on: "
            f"the panel has {n_dates} distinct dates"
        )
    return folds


def summarise_split(
    panel: DataFrame, holdout: Holdout, spec: PanelSpec = SALES
) -> DataFrame:
    """Return each split's row count, date range, series count and count of series unique to it."""
    per_series = panel.groupBy(*spec.keys, holdout.side().alias("side")).agg(
        F.count("*").alias("n_rows"),
        F.min(spec.date).alias("first_date"),
        F.max(spec.date).alias("last_date"),
    )
    return (
        per_series.dropna(subset="side")
        .withColumn("sides", F.count("*").over(spec.series()))
        .groupBy("side")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("*").alias("n_series"),
            F.count_if(F.col("sides") == 1).alias("series_only_here"),
        )
    )
