"""Enrich sales with store attributes and weekly covariates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.operators.keyed import lookup_join

STORE = ("store",)
STORE_WEEK = ("store", "date")

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
CONDITIONS = ("temperature", "fuel_price", "cpi", "unemployment")
MEASURES = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")


def join_stores(sales: DataFrame, stores: DataFrame, how: str = "inner") -> DataFrame:
    """Join store attributes to sales. By default, rows with no matching store are dropped.

    Store columns whose names conflict with sales columns get the suffix ``_store``.
    """
    return lookup_join(
        sales, _rename_conflicting_columns(stores, sales, STORE, "_store"), STORE, how
    )


def join_covariates(sales: DataFrame, covariates: DataFrame) -> DataFrame:
    """Left-join covariates, one row per store and date, on an exact match of both keys.

    Covariates whose names conflict with sales columns get the suffix ``_store_week``.
    """
    return lookup_join(
        sales,
        _rename_conflicting_columns(covariates, sales, STORE_WEEK, "_store_week"),
        STORE_WEEK,
    )


def enrich(sales: DataFrame, stores: DataFrame, covariates: DataFrame) -> DataFrame:
    """Add store attributes and weekly covariates, dropping sales with no matching store."""
    return join_covariates(join_stores(sales, stores), covariates)


def _rename_conflicting_columns(
    lookup_df: DataFrame, sales: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    conflicting_cols = (
        set(lookup_df.columns).intersection(sales.columns).difference(keys)
    )
    return lookup_df.withColumnsRenamed(
        {name: name + suffix for name in conflicting_cols}
    )
