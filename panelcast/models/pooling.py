"""Pooled forecasts: cold-start estimates from similar stores and top-down store allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.baselines import WEEK, fit_week_profile
from panelcast.operators.enrich import join_stores
from panelcast.operators.keyed import lookup_join
from panelcast.operators.panel import sum_series
from panelcast.operators.split import Holdout
from panelcast.spec import SALES, STORE_SALES
from panelcast.workspace import checkpoint


def forecast_new_series(
    panel: DataFrame, requests: DataFrame, stores: DataFrame
) -> DataFrame:
    """Forecast the distinct requests for series with no observed values, reporting the ``basis``.

    The forecast is the mean of the most granular pool with data: the department and ISO week in
    stores of the same ``store_type``, the same in any store (``dept``), or the ``overall`` panel.
    """
    store_types = stores.select("store", "store_type")
    week = F.weekofyear("date").alias(WEEK)
    observed = panel.filter(F.col(SALES.target).isNotNull())
    # Coarser pools are rolled up from the finest grain, so the panel is aggregated only once.
    pools = checkpoint(
        join_stores(observed, store_types, "left")
        .groupBy("dept", week, "store_type")
        .agg(F.sum(SALES.target).alias("total"), F.count("*").alias("values"))
    )
    mean = F.sum("total") / F.sum("values")
    cold_start = lookup_join(
        requests, observed.select(*SALES.keys).distinct(), SALES.keys, "left_anti"
    )
    rows = join_stores(cold_start.select(*SALES.row_key, week), store_types, "left")
    for basis, keys in {
        "store_type": ["dept", WEEK, "store_type"],
        "dept": ["dept", WEEK],
    }.items():
        rows = lookup_join(
            rows, pools.groupBy(*keys).agg(mean.alias(f"by_{basis}")), keys
        )
    return rows.select(
        *SALES.row_key,
        F.coalesce("by_store_type", "by_dept", pools.agg(mean).scalar()).alias(
            "prediction"
        ),
        F.when(F.col("by_store_type").isNotNull(), "store_type")
        .when(F.col("by_dept").isNotNull(), "dept")
        .otherwise("overall")
        .alias("basis"),
    )


def split_store_forecasts(
    panel: DataFrame, holdout: Holdout, recent: Holdout
) -> DataFrame:
    """Allocate seasonal forecasts of store totals by each department's ``recent`` sales share.

    Every series with positive sales on the recent dates gets a row for each held-out date, and
    the departments' predictions sum to ``store_prediction``.
    """
    sales = F.col(SALES.target)
    weights = (
        panel.filter(recent.is_validation() & (sales > 0))
        .groupBy(*SALES.keys)
        .agg(F.sum(sales).alias("weight"))
    )
    store_weights = weights.groupBy("store").agg(F.sum("weight").alias("store_weight"))
    totals = sum_series(panel.filter(holdout.is_training()), STORE_SALES)
    profile = fit_week_profile(totals, STORE_SALES).withColumnRenamed(
        "mean_sales", "store_prediction"
    )
    shares = (
        lookup_join(weights, store_weights, ["store"])
        .withColumn("share", F.col("weight") / F.col("store_weight"))
        .withColumn("date", F.explode(holdout.date_array()))
        .withColumn(WEEK, F.weekofyear("date"))
    )
    return lookup_join(shares, profile, ["store", WEEK]).select(
        *SALES.row_key,
        "share",
        "store_prediction",
        (F.col("share") * F.col("store_prediction")).alias("prediction"),
    )
