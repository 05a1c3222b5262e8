"""Jobs that run data quality checks on the sales history and prepare it for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.enrich import CONDITIONS, STORE, STORE_WEEK, enrich
from panelcast.operators.gaps import fill_weekly_gaps
from panelcast.operators.keyed import as_of_join
from panelcast.operators.ordering import number_rows
from panelcast.operators.panel import find_discarded_rows
from panelcast.operators.quality import (
    audit_joins,
    audit_raw_rows,
    describe_series,
    find_anomalies,
)
from panelcast.operators.split import HOLDOUT_DATES, TRAIN, VALIDATION, summarise_split
from panelcast.plans.inputs import RetailData
from panelcast.plans.results import zero_out_float_noise
from panelcast.sources.tables import OutputFolder
from panelcast.spec import SALES


def sorted_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated ``panel``, sorted and numbered by store, department and date.

    Rows with null keys and superseded duplicates are written to ``quarantine``.
    """
    data = RetailData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    tables = {
        "panel": number_rows(data.panel_in_ranges, SALES.row_key, "row_index"),
        "quarantine": find_discarded_rows(data.sales, crowded=data.outline.crowded),
    }
    return output.write_all(tables)["panel"]


def enriched_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich sales rows with store attributes and weekly covariates, dropping unknown stores.

    Writes the ``enriched`` table, sorted by store, department and date.
    """
    data = RetailData(spark, data_dir)
    enriched_df = enrich(data.sales, data.stores, data.covariates)
    # Including the unique row ID in the sort key lets Spark split a skewed key across tasks.
    sorted_df = enriched_df.orderBy(*map(F.asc_nulls_last, SALES.row_key), "row_id")
    return OutputFolder(spark, output_dir).write("enriched", sorted_df)


def time_split(
    spark: SparkSession,
    data_dir: str,
    holdout: int = HOLDOUT_DATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the panel at a cutoff date, write ``train`` and ``validation``, and summarise both."""
    data = RetailData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    split = data.holdout(holdout)
    split_filters = {TRAIN: split.is_training(), VALIDATION: split.is_validation()}
    tables = output.write_all(
        {name: data.panel_where(condition) for name, condition in split_filters.items()}
    )
    return summarise_split(tables[TRAIN].unionByName(tables[VALIDATION]), split)


def gap_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to consecutive Fridays and interpolate missing sales."""
    return zero_out_float_noise(fill_weekly_gaps(RetailData(spark, data_dir).panel))


def covariates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null covariates for each store as of each sales date.

    The as-of join handles missing weeks, unpublished values and weeks that do not end on Friday.
    ``cpi_age_days`` is the age of the CPI value in days.
    """
    data = RetailData(spark, data_dir)
    joined_df = as_of_join(data.sales, data.covariate_rows, STORE, "date", CONDITIONS)
    cpi_age = F.datediff("date", "cpi_date").alias("cpi_age_days")
    return joined_df.select(*STORE_WEEK, *CONDITIONS, cpi_age)


def panel_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or duplicate keys, non-Friday dates and null or non-positive sales per store."""
    return audit_raw_rows(RetailData(spark, data_dir).sales)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' date range, gaps and longest weekly run, to validate row-based lags."""
    data = RetailData(spark, data_dir)
    return describe_series(data.panel, data.latest_date)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per store that the store and covariate joins would drop or leave unmatched."""
    data = RetailData(spark, data_dir)
    return audit_joins(data.sales, data.stores, data.covariate_rows)


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales outliers to review before training.

    An outlier is over four standard deviations from the mean of its series' previous 26 rows.
    """
    return zero_out_float_noise(find_anomalies(RetailData(spark, data_dir).panel))
