"""Test helpers for building small panels and inspecting query results."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.workspace import create_local_df

PANEL_SCHEMA = "store bigint, dept bigint, date date, weekly_sales double"
FIRST_FRIDAY = dt.date(2019, 12, 6)


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def friday(week: int) -> dt.date:
    return FIRST_FRIDAY + dt.timedelta(weeks=week)


def make_panel(
    spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a panel from rows of store, dept, ISO date and sales, plus ``extra_ddl`` columns."""
    parsed_rows = [
        (store, dept, date and day(date), *rest) for store, dept, date, *rest in rows
    ]
    return create_local_df(
        spark,
        parsed_rows,
        f"{PANEL_SCHEMA}, {extra_ddl}" if extra_ddl else PANEL_SCHEMA,
    )


def make_weekly_panel(
    spark: SparkSession, series: Mapping[tuple[int, int], Sequence]
) -> DataFrame:
    """Build a panel with each series' values on consecutive Fridays."""
    rows = [
        (*key, friday(week), value)
        for key, values in series.items()
        for week, value in enumerate(values)
    ]
    return create_local_df(spark, rows, PANEL_SCHEMA)


def make_seasonal_series(
    count: int = 20, weeks: int = 156
) -> dict[tuple[int, int], list[float]]:
    """Generate series of widely varying scale, each with yearly seasonality and slight noise."""
    rng = random.Random(7)
    return {
        (index // 4, index % 4): [
            100
            * 1.3**index
            * (1 + 0.4 * math.sin(math.tau * week / 52) + rng.gauss(0, 0.02))
            for week in range(weeks)
        ]
        for index in range(count)
    }


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = table.select(*columns) if columns else table
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def collect_column(panel: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by store, dept and date."""
    return [row[-1] for row in rows_of(panel, "store", "dept", "date", column)]


def get_final_plan(table: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    table.collect()
    plan = table._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def count_shuffled_rows(table: DataFrame) -> int:
    """Run the query and return the total shuffle records written across all stages."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    table.collect()
    return sum_shuffle_records(
        table._jdf.queryExecution().executedPlan().executedPlan()
    )
