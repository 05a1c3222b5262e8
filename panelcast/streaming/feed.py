"""Streaming jobs that maintain tables from the stores' message feed.

Every job merges each batch into a state table of the messages still in effect. Jobs with a summary
then recompute only the affected groups from that state. Stored aggregates are never incremented or
decremented, so duplicate and out-of-order deliveries do not affect the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.baselines import (
    WEEK,
    forecast_from_profile,
    mean_of_profile,
    fit_week_profile,
)
from panelcast.operators.enrich import STORE_WEEK
from panelcast.operators.evaluation import score_models
from panelcast.operators.features import (
    add_growth_features,
    add_lag_features,
    add_rolling_features,
)
from panelcast.operators.feed import (
    MESSAGE_ORDER,
    find_null_key_messages,
    winning_messages,
)
from panelcast.operators.keyed import deduplicate_by_key
from panelcast.operators.panel import all_not_null
from panelcast.plans.inputs import RetailData
from panelcast.plans.results import zero_out_float_noise
from panelcast.sources.folders import escape_glob
from panelcast.sources.tables import DELETED, KeyedTable, OutputFolder
from panelcast.spec import HOLIDAY_COLUMN, SALES
from panelcast.streaming.runner import create_file_stream_reader, run_stream

FEED_SCHEMA = (
    "message_id bigint, sent_at timestamp_ntz, store bigint, dept bigint, date date, "
    "weekly_sales double, isholiday boolean, retracted boolean"
)

# A message is late if it is sent more than this many days after its week closed.
ON_TIME_DAYS = 7


class StateTable(NamedTuple):
    """A keyed state table and the function that converts a message batch into changes to it."""

    table: KeyedTable
    changes_of: Callable[[DataFrame], DataFrame]

    def record(self, messages_df: DataFrame) -> DataFrame:
        """Merge a batch and return its changes."""
        return self.table.merge(self.changes_of(messages_df))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sales_feed.parquet`` as a stream. As a pattern, the name may be a file or a folder."""
    pattern = f"{escape_glob(str(data_dir))}/{{sales_feed.parquet}}"
    return create_file_stream_reader(spark).schema(FEED_SCHEMA).parquet(pattern)


def _build_sales_state(
    output: OutputFolder,
    select_latest: Callable[[DataFrame], DataFrame] = winning_messages,
    bucket_by: Sequence[str] = (),
) -> StateTable:
    """Track the latest message per key, keeping retractions as tombstones to override older ones."""
    return StateTable(
        output.keyed_table("reported_sales", SALES.row_key, MESSAGE_ORDER, bucket_by),
        lambda messages_df: select_latest(messages_df).withColumnRenamed(
            "retracted", DELETED
        ),
    )


def _maintain_summary(
    feed_df: DataFrame,
    output: OutputFolder,
    state: StateTable,
    group_cols: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> DataFrame:
    """Keep ``summary`` in sync with the state table. ``summarise`` returns one row per group."""
    summary = output.keyed_table("summary", group_cols)

    def process_batch(messages_df: DataFrame) -> None:
        affected_df = state.record(messages_df).select(*group_cols).distinct()
        updated_df = zero_out_float_noise(
            summarise(state.table.read(within=affected_df))
        )
        summary.merge(
            affected_df.join(
                updated_df.withColumn(DELETED, F.lit(False)), list(group_cols), "left"
            ).fillna({DELETED: True})
        )

    run_stream(feed_df, output, process_batch, every)
    return summary.read()


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest report for each store, department and date into ``reported_sales``.

    Messages with a null key column go to ``quarantine``.
    """
    output = OutputFolder(spark, output_dir)
    state = _build_sales_state(output)
    quarantine = output.keyed_table("quarantine", ["message_id"])

    def process_batch(messages_df: DataFrame) -> None:
        quarantine.merge(find_null_key_messages(messages_df))
        state.record(messages_df)

    run_stream(_read_feed(spark, data_dir), output, process_batch, every)
    return state.table.read().select(*SALES.columns, HOLIDAY_COLUMN, "message_id")


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each store's weekly total as reports, corrections and retractions arrive."""

    def compute_totals(df: DataFrame) -> DataFrame:
        total = F.coalesce(F.sum(SALES.target), F.lit(0.0)).alias("total_sales")
        return df.groupBy(*STORE_WEEK).agg(F.count("*").alias("n_depts"), total)

    feed_df = _read_feed(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return _maintain_summary(
        feed_df, output, _build_sales_state(output), STORE_WEEK, compute_totals, every
    )


def stream_series_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest reported row of each series with its short-term forecasting features."""

    def compute_latest_features(df: DataFrame) -> DataFrame:
        return (
            df.transform(add_lag_features, lags=(1, 2, 4))
            .transform(add_rolling_features, widths=(4,))
            .transform(add_growth_features)
            .withColumn("is_newest", F.lead(SALES.date).over(SALES.timeline()).isNull())
            .filter("is_newest")
            .select(
                *SALES.columns,
                "lag_1",
                "lag_2",
                "lag_4",
                "rolling_mean_4",
                "wow_growth",
            )
        )

    feed_df = _read_feed(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    state = _build_sales_state(output, bucket_by=SALES.keys)
    return _maintain_summary(
        feed_df, output, state, SALES.keys, compute_latest_features, every
    )


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score the seasonal baseline per week as actual sales and corrections arrive.

    The baseline is fitted once on the sales history and stored as ``profile`` and ``fit``. Only
    weeks after that history are scored. Messages never change the forecasts, so each message's
    forecast is computed once, on arrival, and stored with it in the state table.
    """
    data = RetailData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    profile_table = output.table("profile")
    fit_table = output.table("fit")
    if not fit_table.exists():
        mean_df = mean_of_profile(profile_table.replace(fit_week_profile(data.panel)))
        fit_table.replace(
            mean_df.withColumn("last_date", F.lit(data.latest_date).cast("date"))
        )
    profile_df = profile_table.read()
    fit_df = fit_table.read()

    def add_forecasts(messages_df: DataFrame) -> DataFrame:
        weeks = messages_df.agg(F.collect_set(F.weekofyear(SALES.date))).first()[0]
        batch_profile_df = profile_df.filter(F.col(WEEK).isin(weeks))
        return forecast_from_profile(
            batch_profile_df, fit_df, winning_messages(messages_df)
        )

    def score_forecasts(df: DataFrame) -> DataFrame:
        return score_models(df, {"seasonal": "prediction"}, [SALES.date]).drop("model")

    feed_df = _read_feed(spark, data_dir).filter(
        F.col(SALES.date) > F.lit(fit_df.first().last_date)
    )
    state = _build_sales_state(output, add_forecasts)
    return _maintain_summary(
        feed_df, output, state, [SALES.date], score_forecasts, every
    )


def stream_reporting_delay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track daily message counts and delays per store, to help decide when a week is complete."""
    store_day_cols = ["store", "sent_day"]

    def compute_delays(messages_df: DataFrame) -> DataFrame:
        sent_day = F.col("sent_at").cast("date")
        delays_df = messages_df.filter(all_not_null(STORE_WEEK)).select(
            "message_id",
            "store",
            sent_day.alias("sent_day"),
            F.datediff(sent_day, SALES.date).alias("delay_days"),
            "retracted",
        )
        return deduplicate_by_key(delays_df, ["message_id"])

    def aggregate_delays(df: DataFrame) -> DataFrame:
        return df.groupBy(*store_day_cols).agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("delay_days") > ON_TIME_DAYS).alias("n_late"),
            F.count_if("retracted").alias("n_retractions"),
            F.max("delay_days").alias("max_delay_days"),
        )

    feed_df = _read_feed(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    state = StateTable(
        output.keyed_table("deliveries", [*store_day_cols, "message_id"]),
        compute_delays,
    )
    return _maintain_summary(
        feed_df, output, state, store_day_cols, aggregate_delays, every
    )
