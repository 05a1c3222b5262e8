"""Retail source tables and the cleaning steps shared by all jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import finite_or_null
from panelcast.operators.enrich import MEASURES, STORE, STORE_WEEK
from panelcast.operators.feed import MESSAGE_ORDER
from panelcast.operators.keyed import deduplicate_by_key
from panelcast.operators.panel import (
    PanelStats,
    clean_panel,
    drop_null_keys,
    compute_panel_stats,
)
from panelcast.operators.split import Holdout, find_holdout
from panelcast.spec import SALES, require_columns


class RetailData:
    """Lazy reader for a directory of Parquet tables named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    def table(self, name: str, required: Sequence[str] = ()) -> DataFrame:
        """Read a table, trimming and lowercasing its column names.

        Raises ``ValueError`` if a required column is missing.
        """
        raw_df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        df = raw_df.toDF(*(column.strip().lower() for column in raw_df.columns))
        require_columns(df, required, f"Table {name}")
        return df

    @cached_property
    def sales(self) -> DataFrame:
        """The sales history, including duplicates, with non-finite sales set to null."""
        df = self.table("dept_sales", ["row_id", *SALES.columns])
        return df.withColumn(SALES.target, finite_or_null(F.col(SALES.target)))

    @cached_property
    def outline(self) -> PanelStats:
        """Sales history statistics: its dates and whether any series is skewed by duplicates."""
        return compute_panel_stats(self.sales)

    @cached_property
    def panel(self) -> DataFrame:
        """The sales history deduplicated to the latest record per store, department and date."""
        return clean_panel(self.sales, crowded=self.outline.crowded)

    @cached_property
    def panel_in_ranges(self) -> DataFrame:
        """The panel range-partitioned by series key to avoid a second shuffle when sorting.

        Falls back to ``panel`` if the data is skewed by duplicates.
        """
        if self.outline.crowded:
            return self.panel
        return clean_panel(
            drop_null_keys(self.sales).repartitionByRange(*SALES.keys), crowded=False
        )

    def panel_where(self, condition: Column) -> DataFrame:
        """Filter the panel by a condition on its key columns, pushed down to the scan."""
        return clean_panel(self.sales.filter(condition), crowded=self.outline.crowded)

    def panel_spanning(self, df: DataFrame) -> DataFrame:
        """Filter the panel to the inclusive date range of ``df``."""
        min_date, max_date = df.agg(F.min(SALES.date), F.max(SALES.date)).first()
        return self.panel_where(F.col(SALES.date).between(min_date, max_date))

    @cached_property
    def latest_date(self) -> dt.date | None:
        """The latest date in the panel, or ``None`` if it is empty."""
        return next(iter(self.outline.latest_dates(1)), None)

    def holdout(self, num_dates: int) -> Holdout:
        """Return a holdout of the latest dates; raise ``ValueError`` if no training dates remain."""
        return find_holdout(self.outline, num_dates)

    @cached_property
    def stores(self) -> DataFrame:
        """The store dimension table."""
        return self.table("stores", STORE)

    @cached_property
    def listed(self) -> DataFrame:
        """The ``store`` key column of the store dimension table."""
        return self.stores.select(*STORE)

    @cached_property
    def covariate_rows(self) -> DataFrame:
        """The store-week covariates, including duplicates, with non-finite measures set to null."""
        df = self.table("store_weeks", [*STORE_WEEK, *MEASURES])
        return df.withColumns({name: finite_or_null(F.col(name)) for name in MEASURES})

    @cached_property
    def covariates(self) -> DataFrame:
        """The covariates deduplicated by store and date."""
        return deduplicate_by_key(self.covariate_rows, STORE_WEEK)

    @cached_property
    def requests(self) -> DataFrame:
        """The distinct, non-null keys to forecast."""
        df = self.table("forecast_requests", SALES.row_key)
        return drop_null_keys(df).select(*SALES.row_key).distinct()

    @cached_property
    def plans(self) -> DataFrame:
        """The sales estimates submitted by the planning teams."""
        plan_columns = ["plan_id", "planner", "issued_on", "planned_sales"]
        return self.table("sales_plans", [*SALES.row_key, *plan_columns])

    @cached_property
    def feed(self) -> DataFrame:
        """The change feed messages sent since the sales history was exported."""
        return self.table("sales_feed", [*SALES.columns, *MESSAGE_ORDER, "retracted"])
