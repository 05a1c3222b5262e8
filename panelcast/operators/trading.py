"""Retail analytics: holiday and markdown uplift, covariate correlations, rollups and growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import (
    correlation,
    relative_change,
    uplift_percent,
    zero_if_negligible,
)
from panelcast.operators.context import weeks_earlier, with_day_number
from panelcast.operators.enrich import CONDITIONS, MARKDOWNS, STORE_WEEK, join_stores
from panelcast.operators.keyed import lookup_join
from panelcast.operators.panel import all_not_null
from panelcast.spec import HOLIDAY_COLUMN, SALES
from panelcast.workspace import checkpoint


def holiday_effect_by_dept(sales: DataFrame) -> DataFrame:
    """Compare each department's mean sales per holiday week of year with its non-holiday mean."""
    holiday_week = F.when(F.col(HOLIDAY_COLUMN), F.weekofyear("date")).alias(
        "week_of_year"
    )
    means = (
        sales.filter(all_not_null(["dept", "date", HOLIDAY_COLUMN, SALES.target]))
        .groupBy("dept", holiday_week)
        .agg(F.count("*").alias("n_values"), F.avg(SALES.target).alias("holiday_mean"))
    )
    # Each window partition has at most 54 rows; the null-week row covers all non-holiday weeks.
    is_regular = F.col("week_of_year").isNull()
    regular_mean = F.max(F.when(is_regular, F.col("holiday_mean"))).over(
        Window.partitionBy("dept")
    )
    return (
        means.withColumn("other_mean", zero_if_negligible(regular_mean))
        .filter(~is_regular)
        .withColumn(
            "uplift_pct", uplift_percent(F.col("holiday_mean"), F.col("other_mean"))
        )
    )


def markdown_effect(sales: DataFrame, covariates: DataFrame) -> DataFrame:
    """Compare each department's mean sales in store-weeks with and without markdown spend."""
    has_markdown = F.coalesce(F.greatest(*MARKDOWNS) > 0, F.lit(False))
    flags = covariates.select(*STORE_WEEK, has_markdown.alias("marked_down"))
    df = lookup_join(
        sales.filter(all_not_null(["dept", SALES.target])), flags, STORE_WEEK, "inner"
    )
    marked_down = F.col("marked_down")
    target = F.col(SALES.target)
    return (
        df.groupBy("dept")
        .agg(
            F.count_if(marked_down).alias("markdown_rows"),
            F.count_if(~marked_down).alias("regular_rows"),
            F.avg(F.when(marked_down, target)).alias("markdown_mean"),
            zero_if_negligible(F.avg(F.when(~marked_down, target))).alias(
                "regular_mean"
            ),
        )
        .withColumn(
            "uplift_pct", uplift_percent(F.col("markdown_mean"), F.col("regular_mean"))
        )
    )


def correlate_with_conditions(
    sales: DataFrame, covariates: DataFrame, covariate_cols: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Compute the correlation between each covariate and total weekly sales, per store."""
    totals = (
        sales.filter(all_not_null([*STORE_WEEK, SALES.target]))
        .groupBy(*STORE_WEEK)
        .agg(F.sum(SALES.target).alias("total"))
    )
    return (
        totals.join(covariates, list(STORE_WEEK), "left")
        .unpivot(["store", "total"], list(covariate_cols), "covariate", "value")
        .groupBy("store", "covariate")
        .agg(
            F.count("value").alias("n_weeks"),
            correlation(F.col("total"), F.col("value")).alias("correlation"),
        )
    )


def quarterly_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up quarterly sales by store, region and chain, with each row's share of its parent.

    Sales are scanned once to compute store totals, from which the higher levels are aggregated.
    """
    period = ["year", "quarter"]
    per_store = (
        sales.filter(all_not_null(["date", SALES.target]))
        .groupBy(
            F.year("date").alias("year"), F.quarter("date").alias("quarter"), "store"
        )
        .agg(F.sum(SALES.target).alias("total_sales"))
    )
    # A struct makes the join key null-safe, so stores with a null region form their own region.
    store_regions = stores.select("store", F.struct("region").alias("area"))
    per_store = checkpoint(join_stores(per_store, store_regions))
    total = F.sum("total_sales").alias("total_sales")
    per_region = per_store.groupBy(*period, "area").agg(total)
    chain = per_region.groupBy(*period).agg(total)

    def with_share(
        level: str, df: DataFrame, parent_df: DataFrame, on: list[str]
    ) -> DataFrame:
        totals = parent_df.select(
            *on, zero_if_negligible(F.col("total_sales")).alias("whole")
        )
        return lookup_join(df, totals, on).withColumns(
            {"level": F.lit(level), "share": F.try_divide("total_sales", "whole")}
        )

    return (
        with_share("store", per_store, per_region, [*period, "area"])
        .unionByName(
            with_share("region", per_region, chain, period), allowMissingColumns=True
        )
        .unionByName(
            chain.withColumn("level", F.lit("chain")), allowMissingColumns=True
        )
        .select("level", *period, "area.region", "store", "total_sales", "share")
    )


def like_for_like(panel: DataFrame) -> DataFrame:
    """Compute growth per store and month from rows whose series also has sales 52 weeks earlier."""
    return (
        with_day_number(panel)
        .withColumn("prior", weeks_earlier(52))
        .filter(all_not_null([SALES.target, "prior"]))
        .groupBy("store", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(SALES.target).alias("current_sales"),
            F.sum("prior").alias("prior_sales"),
        )
        .withColumn(
            "growth", relative_change(F.col("current_sales"), F.col("prior_sales"))
        )
    )
