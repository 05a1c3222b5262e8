"""Tests for joining CSV tables without a predefined schema. All test data is synthetic."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from panelcast import OutputFolder, read_csv_table
from panelcast.plans.intake import open_schema_join
from panelcast.sources.tables import StoredTable
from tests.odd_tables import write_csv_deliveries
from tests.panels import rows_of

SALES_HEADER = "Store,Dept,Date,Weekly_Sales\n"
STORES_CSV = "Store,Type,Size\n1,A,9000000000000000000\n2,NA,NA\nNA,B,1\n"
COVARIATES_CSV = "Store,Date,Cpi,Markdown1\n1,2010-02-05,1.5,NA\n"


def _run_open_schema_join(spark, base_dir, sales: str):
    contents = {
        "sales": SALES_HEADER + sales,
        "stores": STORES_CSV,
        "covariates": COVARIATES_CSV,
    }
    paths = [
        write_csv_deliveries(base_dir / name, text) for name, text in contents.items()
    ]
    report = open_schema_join(spark, *paths, output_dir=str(base_dir / "out"))
    return {name: tuple(stats) for name, *stats in rows_of(report)}


def test_column_stats_are_computed_without_rescanning_output(
    spark, tmp_path, monkeypatch
):
    original_scan = StoredTable._scan
    fail_on_read = F.raise_error("read back").isNull()
    monkeypatch.setattr(
        StoredTable, "_scan", lambda *args: original_scan(*args).filter(fail_on_read)
    )
    column_stats = _run_open_schema_join(
        spark, tmp_path, "1,1,2010-02-05,10\n2,1,2010-02-05,30\n"
    )
    assert column_stats["weekly_sales"] == ("bigint", 2, 20, False)


def test_column_stats_include_duplicates_and_exclude_nulls(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sales = (
        "2,1,NA,NaN\n1,2,2010-02-05,10.5\n1,2,2010-02-05,10.5\n1,NA,2010-02-12,3\n"
        "NA,1,2010-02-05,99\n7,1,2010-02-05,99\n"
    )
    assert _run_open_schema_join(spark, tmp_path, sales) == {
        "store": ("bigint", 4, 1.25, False),
        "dept": ("bigint", 3, pytest.approx(5 / 3), False),
        "date": ("date", 3, None, False),
        "weekly_sales": ("double", 3, 8, False),
        "type": ("string", 3, None, False),
        "size": ("bigint", 3, 9e18, True),
        "cpi": ("double", 2, 1.5, True),
        "markdown1": ("double", 0, None, True),
    }
    assert OutputFolder(spark, str(tmp_path / "out")).read("joined").count() == 4


@pytest.mark.parametrize("sales", ["", "7,1,2010-02-05,1\n"])
def test_empty_join_reports_zero_counts_and_null_means(spark, tmp_path, sales):
    column_stats = _run_open_schema_join(spark, tmp_path, sales)
    assert [stats[1:3] for stats in column_stats.values()] == [(0, None)] * 8


def test_simple_header_is_read_once(spark, tmp_path):
    csv_dir = write_csv_deliveries(tmp_path, " Store ,CPI\n1,2\n")
    read_csv = DataFrameReader.csv
    with mock.patch.object(
        DataFrameReader, "csv", autospec=True, side_effect=read_csv
    ) as mock_csv:
        assert read_csv_table(spark, csv_dir).columns == ["store", "cpi"]
    assert mock_csv.call_count == 1


def test_column_names_with_index_suffix_are_not_treated_as_duplicates(spark, tmp_path):
    assert read_csv_table(
        spark, write_csv_deliveries(tmp_path / "a", "x0,x1\n1,2\n")
    ).columns == ["x0", "x1"]
    with pytest.raises(ValueError, match=r"more than one column named \['x'\]"):
        read_csv_table(spark, write_csv_deliveries(tmp_path / "b", "x,X\n1,2\n"))
