"""Tests for CSV ingestion. All test data, including the malformed files, is synthetic."""

from __future__ import annotations

import gzip

import pytest
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelcast import OutputFolder, read_csv_table, read_panel_csv
from panelcast.plans.exploration import exploration_report
from panelcast.plans.intake import (
    csv_column_types,
    load_covariates_csv,
    load_sales_csv,
    load_stores_csv,
    open_schema_join,
    weekly_panel_from_transactions,
)
from panelcast.sources import csv_tables
from tests.odd_tables import (
    BYTE_ORDER_MARK,
    SALES_FILES,
    write_csv_deliveries,
    write_table,
)
from tests.panels import day, rows_of

HEADER = "Store,Dept,Date,Weekly_Sales"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> OutputFolder:
    base_dir = tmp_path_factory.mktemp("csv")
    load_sales_csv(
        spark,
        write_csv_deliveries(base_dir / "landing", *SALES_FILES),
        str(base_dir / "out"),
    )
    return OutputFolder(spark, str(base_dir / "out"))


def test_columns_are_mapped_by_header_per_file(loaded):
    assert rows_of(loaded.read("sales").drop("file")) == [
        (1, 2, 1, 1, day("2020-01-03"), 10.5, True, None),
        (1, 4, 1, 1, day("2020-01-10"), None, None, None),
        (2, 2, 1, 2, day("2020-01-03"), -4.0, None, {"note": 'a, "b"'}),
        (2, 12, -7, 2, day("2020-02-21"), None, None, {"note": None}),
        (9, 2, 1, 1, day("2020-01-03"), 11.0, None, None),
        (9, 3, 1, 1, day("2020-01-03"), 12.0, None, None),
    ]


def test_rejected_lines_include_line_number_and_reason(loaded):
    rejected_df = loaded.read("sales_rejected_lines")
    assert rows_of(
        rejected_df.filter("reason != 'refused_file'"), "file_id", "line_no", "reason"
    ) == [
        (2, 3, "bad_date"),
        (2, 4, "bad_weekly_sales"),
        (2, 5, "bad_dept"),
        (2, 6, "bad_quoting"),
        (2, 7, "bad_store"),
        (2, 8, "bad_date"),
        (2, 9, "wrong_field_count"),
        (2, 10, "bad_weekly_sales"),
        (2, 11, "wrong_field_count"),
        (9, 4, "bad_store"),
    ]
    assert rows_of(rejected_df.filter("file_id = 4"), "reason", "line") == [
        ("refused_file", "1;1;2020-01-03;1")
    ]


def test_rejected_files_list_missing_and_found_columns(loaded):
    required_columns = "store,dept,date,weekly_sales"
    assert rows_of(loaded.read("sales_refused_files").drop("file")) == [
        (3, "missing_columns", "", required_columns),
        (4, "missing_columns", "store;dept;date;weekly_sales", required_columns),
        (5, "repeated_columns", "store,dept,date,weekly_sales,date", ""),
        (6, "missing_columns", "", required_columns),
        (7, "missing_columns", "", required_columns),
        (8, "repeated_columns", "store,,dept,date,weekly_sales,", ""),
    ]


def _make_long_csv(num_lines: int) -> str:
    """Build CSV text in which ``dept`` equals the line number and every tenth line is empty."""
    rows = (
        f"1,{line_no},2020-01-03,1" if line_no % 10 else ""
        for line_no in range(2, num_lines + 1)
    )
    return "\r\n".join([BYTE_ORDER_MARK + HEADER, *rows])


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    write_csv_deliveries(tmp_path, _make_long_csv(3000), _make_long_csv(500))
    (tmp_path / "unnumbered.csv.gz").write_bytes(
        gzip.compress(_make_long_csv(100).encode())
    )
    sales_df = load_sales_csv(spark, str(tmp_path))
    assert sales_df.filter("dept != line_no").isEmpty()
    assert rows_of(sales_df.groupBy("file_id").count()) == [
        (None, 89),
        (1, 2699),
        (2, 449),
    ]


_CSV_FRAGMENTS = [
    "\r",
    "\n",
    "\r\n",
    BYTE_ORDER_MARK,
    '"',
    "\n1,1,2020-01-03,5",
    '\n1,2,2020-01-03,"6"',
]
_CSV_FILE_STRATEGY = st.builds(
    lambda bom, header, fragments: "".join([bom, header, *fragments]),
    st.sampled_from(["", BYTE_ORDER_MARK]),
    st.sampled_from([HEADER, ""]),
    st.lists(st.sampled_from(_CSV_FRAGMENTS), max_size=8),
)


def test_infers_expected_column_types(spark, tmp_path):
    content = (
        ' Store ,"A,b",,Flag,Day,Day,Big\r\n1,2,NA,TRUE,2020-01-03,2020-02-30,1\r\n'
        '2,2.5,,false,2020-01-10,2020-01-03,99999999999999999999\r\nshort,line\n\n"bad,,,,,,\n'
    )
    files = [(1, content), (2, "\na\n"), (3, 'a"\n1\n'), (4, "only")]
    write_table(tmp_path / "csv_files.parquet", "file_id int64, content string", files)
    assert rows_of(csv_column_types(spark, str(tmp_path))) == [
        (1, 1, "store", "bigint", 2, 0, False),
        (1, 2, "a,b", "double", 2, 0, True),
        (1, 3, "", "double", 0, 2, True),
        (1, 4, "flag", "boolean", 2, 0, True),
        (1, 5, "day", "date", 2, 0, False),
        (1, 6, "day", "string", 2, 0, False),
        (1, 7, "big", "double", 2, 0, True),
        (4, 1, "only", "double", 0, 0, True),
    ]


def _write_open_schema_inputs(base_dir, sales_csv: str) -> list[str]:
    return [
        write_csv_deliveries(base_dir / "sales", sales_csv),
        write_csv_deliveries(
            base_dir / "stores", "Store,Type,Size\n1,NA,10\n2,?,2.5\n"
        ),
        write_csv_deliveries(
            base_dir / "weeks", "Store,Date,IsHoliday,Rain\n1,05/02/2010,true,?\n"
        ),
    ]


def test_open_schema_join_preserves_undeclared_columns_and_types(spark, tmp_path):
    sales_csv = (
        f"{HEADER},IsHoliday\n1,2,12/02/2010,1.0E1,?\n1,2,05/02/2010,20,false\n"
        "9,2,05/02/2010,7,true"
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    report = open_schema_join(
        spark,
        *_write_open_schema_inputs(tmp_path, sales_csv),
        "dd/MM/yyyy",
        "?",
        output.path,
    )
    assert [tuple(row) for row in report.collect()] == [
        ("store", "bigint", 2, 1, False),
        ("dept", "bigint", 2, 2, False),
        ("date", "date", 2, None, False),
        ("weekly_sales", "double", 2, 15, False),
        ("isholiday", "boolean", 1, None, False),
        ("type", "string", 2, None, False),
        ("size", "double", 2, 10, True),
        ("isholiday_store_week", "boolean", 1, None, True),
        ("rain", "double", 0, None, True),
    ]
    assert [row.weekly_sales for row in output.read("joined").collect()] == [20, 10]


@pytest.mark.parametrize(
    ("sales", "complaint"),
    [
        (
            "Store,Dept,Date\n1,1,05/02/2010\n",
            r"missing \['weekly_sales'\], found \['store'",
        ),
        (f"{HEADER}\n9,1,2010-02-05,1\n", "not a date of the form"),
        (f"{HEADER}\n1,1,05/02/2010 noon,1\n", "not a date of the form"),
    ],
)
def test_open_schema_join_fails_on_missing_columns_and_invalid_dates(
    spark, tmp_path, sales, complaint
):
    with pytest.raises((ValueError, PySparkException), match=complaint):
        open_schema_join(
            spark, *_write_open_schema_inputs(tmp_path, sales), "dd/MM/yyyy", "?"
        )


def test_empty_directory_loads_no_rows(spark, tmp_path):
    assert load_sales_csv(spark, str(tmp_path)).isEmpty()


def test_store_deduplication_keeps_entire_latest_record(spark, tmp_path):
    long_name = 'a""b, ' * 20_000
    older_csv = f'Store,Store_Name,Floor_Area\n1,Old,10\n2,"{long_name}",2.5\n3,Ünï  Côde,NA\nx,Bad,1\n'
    newer_csv = "REGION,store\nNorth,1\nSouth,1\n"
    stores = load_stores_csv(
        spark, write_csv_deliveries(tmp_path, older_csv, newer_csv, first_id=9)
    )
    assert rows_of(stores) == [
        (1, None, None, None, "South", 10),
        (2, ('a"b, ' * 20_000).strip(), None, None, None, 9),
        (3, "Ünï  Côde", None, None, None, 9),
    ]


def test_nulls_invalid_measures_and_rejects_lines_with_invalid_keys(spark, tmp_path):
    older_csv = (
        "Store,Date,CPI,Temperature\n1,2020-01-03,100,5\n1,2020-01-10,101,-0.5\n"
    )
    newer_csv = "Date,Store,CPI\n2020-01-03,1,tbd\n2020-13-01,1,99\n"
    covariates = load_covariates_csv(
        spark, write_csv_deliveries(tmp_path, older_csv, newer_csv)
    )
    assert rows_of(covariates, "date", "cpi", "temperature", "file_id") == [
        (day("2020-01-03"), None, None, 2),
        (day("2020-01-10"), 101.0, -0.5, 1),
    ]


def test_exploration_report_matches_expected_values(spark, tmp_path):
    write_csv_deliveries(
        tmp_path / "in" / "sales",
        f"{HEADER},IsHoliday\n1,1,2010-02-05,10,false\n1,2,2010-02-05,30,false\n"
        "1,1,2010-02-12,50,true\n2,1,2010-03-05,80,false\n3,1,2010-03-05,999,true\n",
    )
    write_csv_deliveries(tmp_path / "in" / "stores", "Store,Type,Size\n1,A,150\n2,B,\n")
    write_csv_deliveries(
        tmp_path / "in" / "covariates", "Store,Date,IsHoliday\n1,2010-02-05,true\n"
    )
    report = exploration_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows_of(report) == [
        ("holiday_mean", "false", 40),
        ("holiday_mean", "true", 50),
        ("holiday_uplift", "percent", 25),
        ("month_mean", "2", 30),
        ("month_mean", "3", 80),
        ("profile", "depts", 2),
        ("profile", "rows", 4),
        ("profile", "rows_with_covariates", 2),
        ("profile", "stores", 2),
        ("store_mean", "1", 30),
        ("store_mean", "2", 80),
        ("store_std", "1", 20),
        ("store_std", "2", None),
        ("weekly_total", "2010-02-05", 40e-6),
        ("weekly_total", "2010-02-12", 50e-6),
        ("weekly_total", "2010-03-05", 80e-6),
    ]
    output = OutputFolder(spark, str(tmp_path / "out"))
    assert rows_of(output.read("store_ranking"), "sales_rank", "store") == [
        (1, 2),
        (2, 1),
    ]
    first_row = output.read("preview").first()
    assert (first_row.dept, first_row.isholiday, first_row.isholiday_store_week) == (
        1,
        False,
        True,
    )
    assert (first_row.extra, first_row.extra_store) == (
        None,
        {"type": "A", "size": "150"},
    )


def test_strict_reader_normalises_names_and_infers_extra_columns(spark, tmp_path):
    text = " DATE ,Weekly_Sales,Dept,STORE,Price\n05/02/2010,NaN,toy,10,1.5\n12/02/2010,7,toy,9,NA"
    panel = read_panel_csv(
        spark, write_csv_deliveries(tmp_path, text), date_format="dd/MM/yyyy"
    )
    assert panel.columns == ["date", "weekly_sales", "dept", "store", "price"]
    assert rows_of(panel) == [
        (day("2010-02-05"), None, "toy", 10, 1.5),
        (day("2010-02-12"), 7.0, "toy", 9, None),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            "Store,Dept,Date\n1,1,2010-02-05\n",
            r"missing \['weekly_sales'\], found \['store'",
        ),
        (f"{HEADER},store\n1,1,2010-02-05,1,1\n", "more than one column"),
        (f"{HEADER}\n1,,2010-02-05,1\n", "complete and unique"),
        (f"{HEADER}\n1,1,2010-02-05,1\n1,1,2010-02-05,2\n", "complete and unique"),
    ],
)
def test_strict_reader_rejects_invalid_headers_and_keys(
    spark, tmp_path, text, complaint
):
    with pytest.raises(ValueError, match=complaint):
        read_panel_csv(spark, write_csv_deliveries(tmp_path, text))


@pytest.mark.parametrize(
    "contents",
    [
        [f"{HEADER}\n1,1,2010-02-30,1\n"],
        [f"{HEADER}\n1,1,2010-02-05,tbd\n"],
        [
            f"{HEADER}\n1,2,2010-02-05,1\n",
            "Dept,Store,Date,Weekly_Sales\n3,4,2010-02-05,1\n",
        ],
    ],
)
def test_strict_reader_fails_on_invalid_values_and_mismatched_headers(
    spark, tmp_path, contents
):
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_panel_csv(spark, write_csv_deliveries(tmp_path, *contents)).collect()


def test_panel_csv_export_round_trips(spark, odd_chain, tmp_path):
    panel = weekly_panel_from_transactions(spark, odd_chain, str(tmp_path))
    (export_dir,) = (tmp_path / "sales_csv").iterdir()
    assert next(export_dir.glob("*.csv")).read_text().startswith(f"{HEADER}\n")
    assert rows_of(read_csv_table(spark, str(export_dir))) == rows_of(
        panel.drop("n_lines")
    )


def test_type_inference_skips_types_ruled_out_by_initial_sample(
    spark, tmp_path, monkeypatch
):
    def never_matches(column):
        return F.when(column == "7", F.raise_error("tried again")).otherwise(False)

    monkeypatch.setitem(csv_tables.FIELD_TYPES, "boolean", never_matches)
    csv_dir = write_csv_deliveries(tmp_path, "\n".join(["count", *["1"] * 2000, "7"]))
    assert read_csv_table(spark, csv_dir).dtypes == [("count", "bigint")]


def test_type_inference_includes_last_row_of_large_file(spark, tmp_path):
    lines = [
        "a,b,c,d,e,f,g",
        *["1,1,1,true,NA,NA,2020-01-03"] * 2000,
        "2,2.5,x,1,false,NA,soon",
    ]
    df = read_csv_table(spark, write_csv_deliveries(tmp_path, "\n".join(lines)))
    expected = ["bigint", "double", "string", "string", "boolean", "double", "string"]
    assert [dtype for _, dtype in df.dtypes] == expected


@pytest.mark.parametrize("last", ["soon,1,1", "2020-01-03,soon,1"])
def test_declared_types_are_enforced_on_last_row_of_large_file(spark, tmp_path, last):
    csv_dir = write_csv_deliveries(
        tmp_path, "\n".join(["a,b,c", *["2020-01-03,1,1"] * 2000, last])
    )
    with pytest.raises(PySparkException, match="soon"):
        read_csv_table(spark, csv_dir, types={"a": "date", "b": "double"})
