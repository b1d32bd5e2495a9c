"""DuckDB reference SQL for `queries.deliveries`, based on the archive tables."""

from tillhouse.functions.text import MISSING_MARKERS
from tillhouse.invoice import HEADERS
from tillhouse.queries.common_sql import (
    TEXT_COLUMNS,
    TOTALS_AFTER_EACH_LOAD,
    build_cleaning_ctes,
    build_merge_ctes,
    names,
)

_HEADERS = str(list(HEADERS))
_MARKERS = str(list(MISSING_MARKERS))
_BLANK_PATTERN = r"'[ \t\r\n\f\v]*'"


def _fields(line_col: str) -> str:
    return rf"""[
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            ',' || regexp_replace({line_col}, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)
    ]"""


PARSED_FILES = rf"""
    header_lines AS (
        SELECT file_id, regexp_replace(coalesce(header_line, ''), '^\x{{feff}}', '') AS line
        FROM csv_files
    ),
    headers AS (
        SELECT file_id, if(regexp_full_match(line, {_BLANK_PATTERN}), [], {_fields("line")}) AS header
        FROM header_lines
    ),
    records AS (
        SELECT file_id, line_no, header, {_fields("line_text")} AS fields,
            [if(f IN {_MARKERS}, '', f) FOR f IN fields] AS blanked,
            row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no
        FROM csv_lines JOIN headers USING (file_id)
        WHERE NOT regexp_full_match(line_text, {_BLANK_PATTERN})
    ),
    preflight AS (
        SELECT file_id, CAST(len(h.header) AS INT) AS header_cnt,
            coalesce(array_to_string([n FOR n IN {_HEADERS} IF n NOT IN h.header], ','), '')
                AS missing_headers,
            CAST(len([n FOR n IN h.header IF n NOT IN {_HEADERS}]) AS INT) AS extra_header_cnt,
            count(record_no) AS record_cnt,
            count(*) FILTER (len(fields) < len(h.header)) AS short_cnt,
            count(*) FILTER (len(fields) > len(h.header)) AS long_cnt
        FROM headers h LEFT JOIN records USING (file_id)
        GROUP BY file_id, h.header
    ),
    accepted AS (SELECT * FROM preflight WHERE missing_headers = '' AND long_cnt = 0)"""

RAW_FIELDS = ", ".join(
    f"coalesce(blanked[list_position(header, '{header}')], '') AS {name}"
    for header, name in zip(HEADERS, names(TEXT_COLUMNS), strict=True)
)

_INGESTED = f"""
    {PARSED_FILES},
    ingested AS (
        SELECT file_id, record_no AS raw_id, {RAW_FIELDS}
        FROM records
        WHERE file_id IN (SELECT file_id FROM accepted)
    )"""

_FILES_AS_LOADS = build_cleaning_ctes(
    "(SELECT file_id AS load_id, arrived_at FROM csv_files)",
    "(SELECT file_id AS load_id, * FROM ingested)",
)

INGEST_CSV_TO_RAW = f"WITH {_INGESTED} SELECT * FROM ingested"

CSV_TO_WAREHOUSE = (
    f"WITH {_INGESTED}, {_FILES_AS_LOADS}, {build_merge_ctes()} SELECT * FROM merged"
)

CSV_RUN_REPORTS = f"""
    WITH {_INGESTED}, {_FILES_AS_LOADS}, {build_merge_ctes()}, {TOTALS_AFTER_EACH_LOAD},
    staged_counts AS (SELECT load_id, count(*) AS staged_cnt FROM staged GROUP BY load_id)
    SELECT load_id AS file_id, load_order AS run_order,
        CASE
            WHEN record_cnt IS NULL THEN 'ingest_failed'
            WHEN verdict = 'pass' THEN 'loaded'
            ELSE 'transform_failed'
        END AS outcome,
        coalesce(last_value(record_cnt IGNORE NULLS) OVER so_far, 0) AS raw_cnt,
        coalesce(last_value(staged_cnt IGNORE NULLS) OVER so_far, 0) AS staging_cnt,
        dw_cnt, total_revenue
    FROM verdicts
    JOIN totals USING (load_order)
    LEFT JOIN staged_counts USING (load_id)
    LEFT JOIN accepted ON accepted.file_id = load_id
    WINDOW so_far AS (ORDER BY load_order)
"""

CSV_PREFLIGHT = f"""
    WITH {PARSED_FILES}
    SELECT *, file_id IN (SELECT file_id FROM accepted) AS would_ingest FROM preflight
"""

CSV_MALFORMED_RECORDS = f"""
    WITH {PARSED_FILES}
    SELECT file_id, record_no, CAST(len(fields) AS INT) AS field_cnt,
        CAST(len(header) AS INT) AS header_cnt,
        if(len(fields) < len(header), 'short', 'long') AS problem
    FROM records
    WHERE len(header) > 0 AND len(fields) <> len(header)
"""

CSV_MISSING_MARKERS = f"""
    WITH {PARSED_FILES},
    named AS (
        SELECT *, unnest({_HEADERS}) AS header_name FROM records
        WHERE file_id IN (SELECT file_id FROM accepted)
    )
    SELECT file_id, header_name, fields[list_position(header, header_name)] AS marker,
        count(*) AS field_cnt
    FROM named
    WHERE marker IN {_MARKERS}
    GROUP BY ALL
"""
