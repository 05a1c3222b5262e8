"""DuckDB reference queries for the ingestion jobs."""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def csv_lines_cte(kind: str, predicate: str | None = None) -> str:
    """Return CTEs parsing archived files into ``<kind>_headers`` and non-empty ``<kind>_lines``."""
    predicate = predicate or f"kind = '{kind}'"
    return f"""
{kind}_texts AS (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n')
                AS texts
        FROM csv_files WHERE {predicate}
    )
),
{kind}_fields AS (
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN [
        trim(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ' ')
        FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM {kind}_texts
),
{kind}_headers AS (
    SELECT file_id, coalesce([lower(field) FOR field IN fields], []) AS header
    FROM {kind}_fields WHERE line_no = 1
),
{kind}_lines AS (
    SELECT *, len(fields) = len(header) AND list_unique(header) = len(header) AS sound
    FROM {kind}_fields JOIN {kind}_headers USING (file_id) WHERE line_no > 1 AND line <> ''
)"""


def text(column: str) -> str:
    """Return SQL that extracts a field by column name, or null if absent or a null token."""
    return f"nullif(nullif(nullif(fields[list_position(header, '{column}')], ''), 'NA'), 'NaN')"


def try_cast_expr(column: str, sql_type: str) -> str:
    """Return a SELECT expression that casts a field to ``sql_type``, or null if malformed."""
    pattern = {
        "BIGINT": "-?[0-9]+",
        "DOUBLE": "-?[0-9]+([.][0-9]+)?",
        "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "BOOLEAN": "(?i)true|false",
    }[sql_type]
    value = text(column)
    matches_pattern = f"regexp_full_match({value}, '{pattern}')"
    return f"if({matches_pattern}, try_cast({value} AS {sql_type}), NULL) AS {column}"


LOADED_SALES = f"""{csv_lines_cte("sales")},
loaded_sales AS (
    SELECT * EXCLUDE (amount) FROM (
        SELECT file_id, line_no::INT AS line_no, {try_cast_expr("store", "BIGINT")},
            {try_cast_expr("dept", "BIGINT")}, {try_cast_expr("date", "DATE")}, {try_cast_expr("weekly_sales", "DOUBLE")},
            {try_cast_expr("isholiday", "BOOLEAN")}, {text("weekly_sales")} AS amount
        FROM sales_lines WHERE sound AND list_contains(header, 'weekly_sales')
    )
    WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
        AND (amount IS NULL OR weekly_sales IS NOT NULL)
)"""

SALES_CSV_AUDIT = f"""
WITH {LOADED_SALES},
files AS (
    SELECT file_id, header,
        [
            wanted FOR wanted IN ['store', 'dept', 'date', 'weekly_sales']
            IF NOT list_contains(header, wanted)
        ] AS missing,
        (SELECT count(*) FROM loaded_sales WHERE file_id = h.file_id) AS loaded_lines,
        (SELECT count(*) FROM sales_lines WHERE file_id = h.file_id) AS data_lines
    FROM sales_headers h
)
SELECT file_id,
    CASE WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN list_unique(header) < len(header) THEN 'repeated_columns' ELSE 'ok' END AS status,
    coalesce(array_to_string(header, ','), '') AS found_columns,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    loaded_lines, data_lines - loaded_lines AS rejected_lines
FROM files
"""

CSV_COLUMN_TYPES = f"""
WITH {csv_lines_cte("every", "true")},
names AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM every_headers
),
cells AS (
    SELECT *, nullif(nullif(nullif(field, ''), 'NA'), 'NaN') AS value FROM (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
        FROM every_lines WHERE len(fields) = len(header)
    )
),
typed AS (
    SELECT file_id, column_no, column_name,
        CASE WHEN count(value) = 0 THEN 'double'
            WHEN count(value) = count(try_cast(value AS BIGINT))
                AND bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            WHEN count(value) = count(try_cast(value AS DATE)) AND min(value) >= '0001'
                AND bool_and(regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
                THEN 'date'
            ELSE 'string' END AS column_type,
        count(value) AS n_values, count(field) - count(value) AS n_nulls
    FROM names LEFT JOIN cells USING (file_id, column_no) GROUP BY ALL
)
SELECT *, column_type IN ('bigint', 'double', 'boolean')
    AND column_name NOT IN ('store', 'dept', 'date', 'weekly_sales', 'isholiday') AS is_model_input
FROM typed
"""

WEEKLY_PANEL_FROM_TRANSACTIONS = """
SELECT s_nationkey::BIGINT AS store, p_type AS dept,
    l_shipdate::DATE + ((12 - isodow(l_shipdate)) % 7)::INT AS date,
    sum(l_extendedprice * (1 - l_discount))
        FILTER (isfinite(l_extendedprice) AND isfinite(l_discount)) AS weekly_sales,
    count(*) AS n_lines
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN part ON l_partkey = p_partkey
WHERE s_nationkey IS NOT NULL AND p_type IS NOT NULL AND l_shipdate IS NOT NULL
GROUP BY ALL
"""
