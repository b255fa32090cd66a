"""DuckDB SQL reference implementations of this package's queries, used by the tests to verify results."""

from tillhouse.functions.sql import FIELDS, ROW_HASH, strip
from tillhouse.schema import DELIVERED_FIELDS

_DECLARED = str(list(DELIVERED_FIELDS))

# Assumes well-formed quoting: a record ends at any line end where the cumulative quote count is even.
_CSV_FILES = f"""
quotes AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes FROM feed_lines
), starts AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY source_file ORDER BY line_no) - quotes) % 2 = 0 AS starts FROM quotes
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY source_file ORDER BY line_no)::BIGINT AS source_line_no FROM starts
), texts AS (
    SELECT source_file, source_line_no,
        regexp_replace(string_agg(line_text, chr(10) ORDER BY line_no), '\\r$', '') AS text
    FROM numbered GROUP BY ALL
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
    FROM texts
), body AS (
    SELECT * FROM split WHERE source_line_no > 1 AND {strip("array_to_string(cells, '')")} <> ''
), headers AS (
    SELECT source_file, list_transform(cells, lambda cell: {strip("cell")}) AS names,
        list_filter({_DECLARED}, lambda name: NOT list_contains(names, name)) AS missing
    FROM split WHERE source_line_no = 1
)"""

CSV_HEADER_CHECK = f"""
WITH {_CSV_FILES}, sizes AS (
    SELECT source_file, sum(length(line_text) + 1) = 1 AS is_empty,
        source_file IN (SELECT source_file FROM body) AS has_data
    FROM feed_lines GROUP BY source_file
)
SELECT source_file,
    CASE WHEN is_empty THEN 'EMPTY_FILE' WHEN len(missing) > 0 THEN 'MISSING_COLUMNS'
        WHEN NOT has_data THEN 'NO_DATA_ROWS' ELSE 'OK' END AS verdict,
    verdict = 'OK' AS accepted,
    CASE WHEN NOT is_empty THEN coalesce(array_to_string(missing, ','), '') END AS missing_columns,
    CASE WHEN NOT is_empty THEN coalesce(
        array_to_string(list_filter(names, lambda name: NOT list_contains({_DECLARED}, name)), ','), '')
    END AS unexpected_columns
FROM headers JOIN sizes USING (source_file)
"""

_BY_NAME = ", ".join(
    f"nullif(cells[len(names) + 1 - list_position(list_reverse(names), '{name}')], '') AS {name}"
    for name in DELIVERED_FIELDS
)

CSV_READ_RECORDS = f"""
WITH {_CSV_FILES}
SELECT source_file, source_line_no, {_BY_NAME} FROM body JOIN headers USING (source_file) WHERE len(missing) = 0
"""


def deduplicate_records_query(source_table: str = "sales_raw") -> str:
    return f"""
    SELECT {ROW_HASH} AS row_hash, source_file, source_line_no, {FIELDS} FROM {source_table}
    QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY source_file, source_line_no) = 1
    """


RAW_DEDUP_BY_HASH = f"""
SELECT row_hash, source_file, source_line_no, transaction_id, copies, files
FROM ({deduplicate_records_query()}) JOIN (
    SELECT {ROW_HASH} AS row_hash, count(*) AS copies, count(DISTINCT source_file) AS files FROM sales_raw GROUP BY ALL
) USING (row_hash)
"""
