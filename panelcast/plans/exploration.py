"""Exploratory data analysis jobs: sales trend, seasonality, holidays and stores."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import explore, trading
from panelcast.operators.enrich import enrich
from panelcast.operators.keyed import semi_join
from panelcast.plans.inputs import RetailData
from panelcast.plans.results import zero_out_float_noise
from panelcast.sources.csv_intake import load_csv_folder
from panelcast.sources.csv_layouts import COVARIATES_CSV, SALES_CSV, STORES_CSV
from panelcast.sources.tables import OutputFolder
from panelcast.spec import HOLIDAY_COLUMN
from panelcast.workspace import run_concurrently

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def exploration_report(
    spark: SparkSession, csv_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV files and report trend, seasonality, holiday and store metrics.

    ``csv_folder`` has the subfolders ``sales``, ``stores`` and ``covariates``. Besides the loaded
    tables, this writes ``enriched``, its ``profile`` and ``preview``, ``weekly_trend``,
    ``monthly_means``, ``holiday_means``, ``holiday_uplift`` and ``store_ranking``. Metrics are
    returned in long format (``section``, ``label``, ``value``) for charting. Unrecognised columns
    from the three sources are preserved in ``enriched`` in the map columns ``extra``,
    ``extra_store`` and ``extra_store_week``.
    """
    output = OutputFolder(spark, output_dir)
    sales, stores, covariates = run_concurrently(
        spark,
        lambda layout: load_csv_folder(
            spark, f"{csv_folder}/{layout.name}", layout, output
        ),
        [SALES_CSV, STORES_CSV, COVARIATES_CSV],
    )
    joined = enrich(
        sales.select("file_id", "line_no", *SALES_CSV.columns, "extra"),
        stores.select(*STORES_CSV.columns, "extra"),
        covariates.select(*COVARIATES_CSV.columns, "file_id", "extra"),
    )
    enriched = output.write("enriched", joined)
    marginals = explore.Margins(enriched, counted=["file_id_store_week"])
    matched_count = sum(
        row.n_file_id_store_week for row in marginals.by(HOLIDAY_COLUMN).collect()
    )
    preview_candidates = marginals.leading_rows(PREVIEW_ROWS)
    tables = {
        "profile": explore.profile(marginals).withColumns(
            {
                "n_columns": F.lit(len(enriched.columns)),
                "n_rows_with_covariates": F.lit(matched_count).cast("bigint"),
            }
        ),
        "preview": explore.first_rows(
            preview_candidates, PREVIEW_ROWS, "file_id", "line_no"
        ),
        "weekly_trend": explore.totals_by_date(marginals),
        "monthly_means": explore.means_by_month(marginals),
        "holiday_means": explore.level_and_spread(marginals, HOLIDAY_COLUMN),
        "holiday_uplift": explore.holiday_effect(marginals),
        "store_ranking": explore.rank_by_level(
            explore.level_and_spread(marginals, "store"), "store"
        ),
    }
    saved_tables = output.write_all(tables)
    log.info("The joined table has %s", saved_tables["profile"].first().asDict())
    for row in saved_tables["preview"].take(PREVIEW_ROWS):
        log.info("%s", row.asDict())
    return _combine_report_metrics(saved_tables)


def _combine_report_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    count_names = ("rows", "rows_with_covariates", "stores", "depts")
    profile_counts = tables["profile"].unpivot(
        [], [F.col(f"n_{name}").alias(name) for name in count_names], "counted", "count"
    )
    sections: dict[str, tuple[DataFrame, Column, str]] = {
        "profile": (profile_counts, F.col("counted"), "count"),
        "weekly_total": (tables["weekly_trend"], F.col("date"), "total_millions"),
        "month_mean": (tables["monthly_means"], F.col("month"), "mean_sales"),
        "holiday_mean": (tables["holiday_means"], F.col(HOLIDAY_COLUMN), "mean_sales"),
        "holiday_uplift": (tables["holiday_uplift"], F.lit("percent"), "uplift_pct"),
        "store_mean": (tables["store_ranking"], F.col("store"), "mean_sales"),
        "store_std": (tables["store_ranking"], F.col("store"), "std_sales"),
    }
    metric_dfs = (
        table.select(
            F.lit(section).alias("section"),
            label.cast("string").alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )
        for section, (table, label, value_col) in sections.items()
    )
    return reduce(DataFrame.unionByName, metric_dfs)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile known stores' sales: row count, date range, and store and department counts."""
    data = RetailData(spark, data_dir)
    return explore.profile(data.sales, within=data.listed)


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the enriched sales table to preview the join output."""
    data = RetailData(spark, data_dir)
    head = explore.first_rows(
        semi_join(data.sales, data.listed), PREVIEW_ROWS, "row_id"
    )
    return explore.first_rows(
        enrich(head, data.stores, data.covariates), PREVIEW_ROWS, "row_id"
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by date across known stores."""
    data = RetailData(spark, data_dir)
    return explore.totals_by_date(data.sales, within=data.listed)


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weekly department sales by calendar month across all years."""
    data = RetailData(spark, data_dir)
    return explore.means_by_month(data.sales, within=data.listed)


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales in holiday and non-holiday weeks."""
    data = RetailData(spark, data_dir)
    return explore.holiday_effect(data.sales, within=data.listed)


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known stores by mean weekly department sales and report their standard deviations."""
    data = RetailData(spark, data_dir)
    store_stats = semi_join(explore.level_and_spread(data.sales, "store"), data.listed)
    return explore.rank_by_level(store_stats, "store")


def holiday_uplift_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's sales uplift for each holiday week of the year."""
    data = RetailData(spark, data_dir)
    return zero_out_float_noise(
        trading.holiday_effect_by_dept(semi_join(data.sales, data.listed))
    )


def markdown_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's sales in weeks with and without markdowns."""
    data = RetailData(spark, data_dir)
    return zero_out_float_noise(trading.markdown_effect(data.sales, data.covariates))


def covariate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each store's total weekly sales with weather, prices and unemployment."""
    data = RetailData(spark, data_dir)
    return zero_out_float_noise(
        trading.correlate_with_conditions(data.sales, data.covariates)
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly sales by store, region and chain, with each row's share of its parent."""
    data = RetailData(spark, data_dir)
    return trading.quarterly_rollup(data.sales, data.stores)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY growth per store and month, excluding department openings and closures."""
    return zero_out_float_noise(
        trading.like_for_like(RetailData(spark, data_dir).panel)
    )


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store, department and series counts, monthly and overall, in one pass."""
    return explore.estimate_assortment(RetailData(spark, data_dir).sales)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each store's weekly department sales distribution with five estimated quantiles."""
    return explore.estimate_quantiles(RetailData(spark, data_dir).sales, "store")
