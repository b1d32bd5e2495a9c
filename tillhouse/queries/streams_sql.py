"""DuckDB SQL equivalents of the final results of `queries.streams`."""

from tillhouse.queries import backlog_sql
from tillhouse.queries.common_sql import CLEANED_RAW, money_sql, typed
from tillhouse.queries.deliveries_sql import PARSED_FILES, RAW_FIELDS

STREAM_CSV_INGEST = f"""
    WITH {PARSED_FILES}
    SELECT file_id, line_no, {RAW_FIELDS}
    FROM records JOIN preflight USING (file_id)
    WHERE missing_headers = '' AND len(fields) <= len(header)
"""

STREAM_UPSERT_FACT = backlog_sql.BACKFILL_FACT

STREAM_LATEST_INVOICE = f"""
    WITH {typed("sales_raw")}
    SELECT invoice_id, raw_id, count(*) OVER invoice AS row_cnt, date, total, is_valid
    FROM typed
    WHERE invoice_id IS NOT NULL
    WINDOW invoice AS (PARTITION BY invoice_id)
    QUALIFY raw_id = max(raw_id) OVER invoice
"""

STREAM_DAILY_REVENUE = f"""
    WITH {CLEANED_RAW}
    SELECT date, city, count(*) AS invoice_cnt, {money_sql("sum(total)")} AS revenue
    FROM last_rows
    WHERE is_valid
    GROUP BY date, city
"""

STREAM_QUALITY_COUNTS = f"""
    WITH {typed("backlog_raw")}
    SELECT load_id, count(*) AS raw_cnt, count(*) - count(invoice_id) AS missing_id_cnt,
        count(invoice_id) FILTER (impossible) AS impossible_cnt,
        count(invoice_id) FILTER (NOT impossible AND NOT is_valid) AS invalid_cnt,
        count(invoice_id) FILTER (NOT impossible AND is_valid) AS valid_cnt,
        impossible_cnt > 0 AS cast_alert
    FROM typed
    GROUP BY load_id
"""

STREAM_FAILURE_ALERTS = """
    SELECT step_name, date_trunc('hour', log_time) AS hour_start,
        count(DISTINCT run_id) FILTER (status = 'FAIL') AS failed_cnt,
        count(DISTINCT run_id) FILTER (status = 'SUCCESS') AS succeeded_cnt,
        failed_cnt >= 3 AS alert
    FROM etl_log
    WHERE step_name IN ('INGEST', 'PIPELINE') AND status IN ('SUCCESS', 'FAIL')
    GROUP BY step_name, hour_start
"""

STREAM_STALLED_INGESTS = """
    SELECT i.run_id, i.log_time AS ingested_at, min(p.log_time) AS published_at,
        min(p.log_time) IS NULL AS stalled
    FROM (FROM etl_log WHERE step_name = 'INGEST' AND status = 'SUCCESS') i
    LEFT JOIN (FROM etl_log WHERE step_name = 'PIPELINE' AND status = 'SUCCESS') p
        ON p.log_time BETWEEN i.log_time AND i.log_time + INTERVAL 10 MINUTES
    GROUP BY i.run_id, i.log_time
"""
