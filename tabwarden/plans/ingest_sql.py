"""DuckDB reference queries for the ingest jobs."""

from __future__ import annotations

from tabwarden.attrition import CODED_FEATURES, STAFF
from tabwarden.plans.shared_sql import FEATURES, NUMERIC, expand_template, out_of_range

_COLUMNS = ["employee_number", "attrition", *FEATURES]
_NUMBER_COLUMNS = ["employee_number", *NUMERIC, *CODED_FEATURES]
_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _cast_column_sql(column: str) -> str:
    field_expr = f"cells[list_position(header, '{column}')]"
    if column not in _NUMBER_COLUMNS:
        return f"{field_expr} AS {column}"
    if column in NUMERIC:
        pattern = r"-?[0-9]+(\.[0-9]+)?"
        cast_expr = f"try_cast({field_expr} AS DOUBLE)"
    else:
        int_type = "INTEGER" if column in CODED_FEATURES else "BIGINT"
        pattern = r"-?[0-9]+(\.0+)?"
        cast_expr = f"try_cast(split_part({field_expr}, '.', 1) AS {int_type})"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN {cast_expr} END AS {column}"


_FILES_CTES = rf"""
lines AS (
    SELECT file_name, line_no,
        regexp_replace(
            if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text), '\r$', ''
        ) AS line
    FROM export_lines
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)
        ] END AS fields
    FROM lines
), files AS (
    SELECT file_name,
        coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
        count(*) FILTER (line_no <> 1 AND line <> '') AS data_lines
    FROM split GROUP BY file_name
)"""

_IS_NUMBER = "(@ NOTNULL OR cells[list_position(header, '@')] ISNULL)"
HEADER_OK = f"list_has_all(header, {_COLUMNS})"
# Defines the CTEs ``files`` and ``loaded``.
PARSED_EXPORTS_CTES = f"""{_FILES_CTES}, records AS (
    SELECT file_name, line_no, header, [
        if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'None', 'null', 'NULL'), NULL, field)
        FOR field IN fields
    ] AS cells
    FROM split JOIN files USING (file_name)
    WHERE line_no <> 1 AND line <> '' AND {HEADER_OK} AND len(fields) = len(header)
), typed AS (
    SELECT *, {", ".join(map(_cast_column_sql, _COLUMNS))} FROM records
), loaded AS (
    SELECT * EXCLUDE (header, cells) FROM typed
    WHERE employee_number NOTNULL AND {expand_template(_IS_NUMBER, _NUMBER_COLUMNS, " AND ")}
)"""

LOAD_STAFF_EXPORTS = f"WITH {PARSED_EXPORTS_CTES} SELECT * FROM loaded"

EXPORT_REJECTION_SUMMARY = f"""
WITH {PARSED_EXPORTS_CTES}, judged AS (
    SELECT file_name, line_no,
        CASE
            WHEN NOT {HEADER_OK} THEN 'missing_columns'
            WHEN fields ISNULL THEN 'broken_quoting'
            WHEN len(fields) <> len(header) THEN 'wrong_field_count'
            {expand_template(f"WHEN NOT {_IS_NUMBER} THEN 'bad_number in @'", _NUMBER_COLUMNS, " ")}
            WHEN employee_number ISNULL THEN 'missing_key employee_number'
        END AS reason
    FROM split JOIN files USING (file_name)
    LEFT JOIN (SELECT * EXCLUDE (header) FROM typed) USING (file_name, line_no)
    WHERE line_no <> 1 AND line <> ''
)
SELECT file_name, reason, count(*) AS n_lines, min(line_no) AS first_line_no
FROM judged WHERE reason NOTNULL GROUP BY 1, 2
"""

VALIDATE_EXPORT_FILES = f"""
WITH {_FILES_CTES}
SELECT file_name,
    [feature FOR feature IN {FEATURES} IF NOT list_contains(header, feature)] AS missing_columns,
    data_lines,
    CASE
        WHEN len(missing_columns) > 0 THEN 'missing_columns'
        WHEN NOT list_contains(header, 'attrition') THEN 'missing_target'
        WHEN data_lines = 0 THEN 'empty'
        ELSE 'valid'
    END AS verdict
FROM files
"""

_RANGE_CHECKS = " UNION ALL ".join(
    f"SELECT 'range', '{name}', count(*) FILTER ({out_of_range(name)}) AS bad, bad = 0 FROM staff"
    for name in STAFF.ranges
)

ACCEPT_DATASET = f"""
WITH checks (check_name, column_name, bad_rows, passed) AS (
    SELECT 'present', expected, 0::BIGINT, expected IN (SELECT column_name FROM (DESCRIBE staff))
    FROM (SELECT unnest({list(STAFF.expected_columns)}) AS expected)
    UNION ALL
    SELECT 'allowed_values', 'attrition', count(*) FILTER (attrition NOT IN ('Yes', 'No')) AS bad,
        bad = 0 AND count(DISTINCT attrition) = 2
    FROM staff
    UNION ALL {_RANGE_CHECKS}
)
SELECT *, bool_and(passed) OVER () AS accepted FROM checks
"""
