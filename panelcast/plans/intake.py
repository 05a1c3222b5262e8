"""Ingestion jobs for raw franchise store CSV exports and transaction line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.csv_text import ISO_DATE
from panelcast.operators.enrich import STORE, STORE_WEEK, enrich
from panelcast.operators.features import model_inputs
from panelcast.operators.panel import roll_up_weeks
from panelcast.plans.inputs import RetailData
from panelcast.sources.csv_intake import (
    audit_contents,
    column_types_of_contents,
    load_csv_folder,
)
from panelcast.sources.csv_layouts import COVARIATES_CSV, SALES_CSV, STORES_CSV
from panelcast.sources.csv_tables import read_csv_table, write_csv_table
from panelcast.sources.tables import OutputFolder
from panelcast.spec import HOLIDAY_COLUMN, SALES
from panelcast.workspace import checkpoint, create_local_df


def load_sales_csv(
    spark: SparkSession, csv_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales CSVs into the typed ``sales`` table, quarantining invalid files and lines.

    All valid lines, including duplicates, are kept with their file ID and line number.
    """
    df = load_csv_folder(spark, csv_folder, SALES_CSV, OutputFolder(spark, output_dir))
    return df.select("file_id", F.col("line_no").cast("int"), *SALES_CSV.columns)


def load_stores_csv(
    spark: SparkSession, csv_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load store CSVs into the ``stores`` table, keeping the latest record per store."""
    df = load_csv_folder(spark, csv_folder, STORES_CSV, OutputFolder(spark, output_dir))
    return df.select(*STORES_CSV.columns, "file_id")


def load_covariates_csv(
    spark: SparkSession, csv_folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load overlapping CSVs into ``covariates``, keeping the latest record per store and date."""
    df = load_csv_folder(
        spark, csv_folder, COVARIATES_CSV, OutputFolder(spark, output_dir)
    )
    return df.select(*COVARIATES_CSV.columns, "file_id")


def sales_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header errors and loaded and rejected line counts for each archived sales file."""
    archive_df = RetailData(spark, data_dir).table(
        "csv_files", ["file_id", "kind", "content"]
    )
    return audit_contents(archive_df.filter(F.col("kind") == SALES_CSV.name), SALES_CSV)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived file's column types and flag the columns usable as model inputs.

    A single non-numeric value makes a numeric column ``string``, which helps locate bad data. Each
    file's schema is inferred independently, regardless of its kind and header.
    """
    archive_df = RetailData(spark, data_dir).table("csv_files", ["file_id", "content"])
    is_supported_type = F.col("column_type").isin("bigint", "double", "boolean")
    is_reserved = F.col("column_name").isin(*SALES.columns, HOLIDAY_COLUMN)
    return column_types_of_contents(archive_df).withColumn(
        "is_model_input", is_supported_type & ~is_reserved
    )


def open_schema_join(
    spark: SparkSession,
    sales_csv: str,
    stores_csv: str,
    covariates_csv: str,
    date_format: str = ISO_DATE,
    null_token: str = "NA",
    output_dir: str | None = None,
) -> DataFrame:
    """Join the sales, store and covariate CSVs using inferred schemas and profile each column.

    Only the key and sales columns are required. Other column names come from the headers, and types
    are inferred from the values. A missing required column or a date that does not match
    ``date_format`` raises an error. Writes ``joined``, sorted by store, department and date. Returns
    each column's type, non-null count, mean and whether it qualifies as a model input.
    """

    def read_csv(path: str, required: tuple[str, ...]) -> DataFrame:
        type_overrides = {SALES.date: "date"} if SALES.date in required else {}
        return read_csv_table(
            spark,
            path,
            required,
            types=type_overrides,
            date_format=date_format,
            null_token=null_token,
        )

    enriched_df = enrich(
        read_csv(sales_csv, SALES.columns),
        read_csv(stores_csv, STORE),
        read_csv(covariates_csv, STORE_WEEK),
    )
    # Checkpoint first: the sort samples its input, which would parse and join everything twice.
    sorted_df = checkpoint(enriched_df).orderBy(*SALES.row_key)
    metric_exprs = []
    for index, (_, dtype) in enumerate(sorted_df.dtypes):
        metric_exprs.append(F.count(sorted_df[index]).alias(f"count_{index}"))
        if dtype in ("bigint", "double"):
            metric_exprs.append(
                F.sum(sorted_df[index].cast("double")).alias(f"sum_{index}")
            )
    # Collect metrics during the write. Observe after the sort, or its sampling would count rows twice.
    observation = Observation()
    joined_df = OutputFolder(spark, output_dir).write(
        "joined", sorted_df.observe(observation, *metric_exprs)
    )
    metrics = observation.get
    feature_columns = model_inputs(joined_df)

    def profile_column(index: int, name: str, dtype: str) -> tuple:
        count = metrics[f"count_{index}"]
        total = metrics.get(f"sum_{index}")
        return (
            name,
            dtype,
            count,
            None if total is None else total / count,
            name in feature_columns,
        )

    return create_local_df(
        spark,
        [
            profile_column(index, *column)
            for index, column in enumerate(joined_df.dtypes)
        ],
        "column_name string, column_type string, n_values bigint, mean_value double, "
        "is_model_input boolean",
    )


def weekly_panel_from_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate order line items into a weekly panel of discounted revenue.

    Maps supplier nation to store and part type to department. Writes the ``panel`` table and a
    ``sales_csv`` export with the header Store, Dept, Date, Weekly_Sales.
    """
    data = RetailData(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    transactions_df = (
        data.table("lineitem")
        .join(data.table("supplier"), F.col("l_suppkey") == F.col("s_suppkey"))
        .join(data.table("part"), F.col("l_partkey") == F.col("p_partkey"))
        .select(
            F.col("s_nationkey").cast("bigint").alias("store"),
            F.col("p_type").alias("dept"),
            F.col("l_shipdate").alias("date"),
            (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias(SALES.target),
        )
    )
    panel_df = output.write("panel", roll_up_weeks(transactions_df))
    write_csv_table(output, "sales_csv", panel_df.select(*SALES.columns))
    return panel_df
