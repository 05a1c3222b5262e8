"""Strict reader and writer for well-formed CSV tables; any malformed input is an error.

Intended for exports from a single trusted system. For files from mixed sources, see ``csv_intake``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.csv_text import FIELD_TYPES, ISO_DATE, as_date, first_fitting
from panelcast.functions.numeric import finite_or_null
from panelcast.operators.panel import validate_panel
from panelcast.sources.tables import OutputFolder
from panelcast.spec import SALES, PanelSpec, require_columns

# Escape quotes by doubling and preserve whitespace so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Exported doubles may also use scientific notation or be NaN or infinity.
_DOUBLE_PATTERN = (
    r"(?i)\A[-+]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[-+]?[0-9]+)?|nan|inf|infinity)\z"
)

# Enough rows to rule out most types. The inferred type is still validated against every value.
INFERENCE_SAMPLE_ROWS = 1000


def read_csv_table(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    *,
    types: Mapping[str, str] | None = None,
    infer_types: bool = True,
    date_format: str = ISO_DATE,
    null_token: str = "NA",
) -> DataFrame:
    """Read CSV files that share a header, trimming and lowercasing the column names.

    ``types`` maps column names to Spark types. Other columns are inferred as the first of bigint,
    double, boolean, date and string that matches all values, or double if all are null. Inference
    costs one or two extra scans; with ``infer_types=False`` they stay strings. Non-finite numbers
    become null. Missing or duplicate column names raise ``ValueError``; a malformed line, a failed
    cast or a mismatched header fails the Spark job that reads it.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, nullValue=null_token, enforceSchema=False, mode="FAILFAST"
    )
    header = raw_df.columns
    # Spark appends the column index to blank or duplicate names, so check the raw header line.
    if any(name.endswith(str(i)) for i, name in enumerate(header)):
        header = spark.read.csv(path, escape='"').first() or ()
    names = [(name or f"_c{i}").strip().lower() for i, name in enumerate(header)]
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise ValueError(f"{path} has more than one column named {duplicate_names}")
    df = raw_df.toDF(*names)
    require_columns(df, [*dict.fromkeys([*required, *(types or ())])], path)

    types = dict(types or {})
    if infer_types and len(types) < len(names):
        types |= _infer_column_types(df, types, date_format)
    return df.select(
        *(_cast_column(name, types.get(name, "string"), date_format) for name in names)
    )


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _cast_column(name: str, dtype: str, date_format: str) -> Column:
    text = F.trim(_quoted_col(name))
    if dtype == "date":
        error_message = F.concat(
            F.lit(f"{name} is not a date of the form {date_format}: "), text
        )
        parsed_date = F.coalesce(
            as_date(text, date_format), F.raise_error(error_message)
        )
        return F.when(text.isNotNull(), parsed_date).alias(name)
    value = _quoted_col(name) if dtype == "string" else text.cast(dtype)
    return (finite_or_null(value) if dtype == "double" else value).alias(name)


def _infer_column_types(
    df: DataFrame, known_types: Mapping[str, str], date_format: str
) -> dict[str, str]:
    """Infer the types of undeclared columns, validating ``known_types`` in the same scan.

    A sample of the first rows narrows the candidate types. A full scan then checks only the first
    remaining candidate, and columns that fail it are rescanned for the other candidates.
    """
    all_candidates = {
        name: list(FIELD_TYPES) for name in df.columns if name not in known_types
    }
    sample_types = _find_compatible_types(
        df.limit(INFERENCE_SAMPLE_ROWS), all_candidates, {}, date_format
    )
    likely_types = all_candidates | {
        name: dtypes[:1] for name, dtypes in sample_types.items()
    }
    compatible = _find_compatible_types(df, likely_types, known_types, date_format)
    fallbacks = {
        name: dtypes[1:]
        for name, dtypes in sample_types.items()
        if dtypes[1:] and not compatible[name]
    }
    if fallbacks:
        compatible |= _find_compatible_types(df, fallbacks, {}, date_format)
    return {
        name: next(iter(compatible.get(name, ["double"])), "string")
        for name in all_candidates
    }


def _find_compatible_types(
    df: DataFrame,
    candidates: Mapping[str, Sequence[str]],
    known_types: Mapping[str, str],
    date_format: str,
) -> dict[str, list[str]]:
    """Return the candidate types that match every value in each column, omitting all-null columns.

    A value that cannot be cast to its type in ``known_types`` fails the job.
    """
    validators = FIELD_TYPES | {
        "double": lambda text: text.rlike(_DOUBLE_PATTERN),
        "date": lambda text: as_date(text, date_format).isNotNull(),
    }

    def build_type_mask(name: str) -> Column:
        text = F.trim(_quoted_col(name))
        bits = (
            validators[dtype](text).cast("int") * 2**i
            for i, dtype in enumerate(candidates[name])
        )
        return F.when(_quoted_col(name).isNotNull(), sum(bits, F.lit(0)))

    # Dates are slow to parse but low-cardinality, so group by one date column to parse each value once.
    date_cols = [name for name, dtype in known_types.items() if dtype == "date"][:1]
    casts = [
        _cast_column(name, dtype, date_format)
        for name, dtype in known_types.items()
        if name not in date_cols
    ]
    checks = [
        *map(build_type_mask, candidates),
        *(value.isNull().cast("int") for value in casts),
    ]
    by_date_df = df.groupBy(*map(_quoted_col, date_cols)).agg(
        F.array(*map(F.bit_and, checks)).alias("_fits")
    )
    masks = by_date_df.agg(
        *(F.bit_and(F.col("_fits")[i]) for i in range(len(checks))),
        *(F.count(_cast_column(name, "date", date_format)) for name in date_cols),
    ).first()
    return {
        name: [dtype for i, dtype in enumerate(dtypes) if mask & 2**i]
        for (name, dtypes), mask in zip(candidates.items(), masks)
        if mask is not None
    }


def read_panel_csv(
    spark: SparkSession,
    path: str,
    spec: PanelSpec = SALES,
    *,
    types: Mapping[str, str] | None = None,
    **options,
) -> DataFrame:
    """Read a panel with ``read_csv_table``, and check that its keys are complete and unique."""
    types = {spec.date: "date", spec.target: "double", **(types or {})}
    panel_df = read_csv_table(spark, path, spec.columns, types=types, **options)
    validate_panel(panel_df, spec)
    return panel_df


def write_csv_table(output: OutputFolder, name: str, df: DataFrame) -> str:
    """Write CSV with title-case headers such as ``Weekly_Sales`` and return the commit directory."""
    table = output.table(name, "csv", **_CSV_OPTIONS)
    table.replace(df.toDF(*(column.title() for column in df.columns)))
    return table.commits()[-1].path
