"""DuckDB SQL equivalents of `queries.run_log`."""

_LOADING_PATTERN = r"'^Loading CSV: ([^\r\n]+) rows=([0-9]{1,18})$'"
_INSERTED_PATTERN = "'^Inserted rows=([0-9]{1,18})$'"
_VALIDATED_PATTERN = "'^staging_cnt=([0-9]{1,18}), dw_cnt=([0-9]{1,18})$'"

_INGEST_EVENTS = f"""
    ingests AS (
        SELECT run_id, log_time, regexp_extract(message, {_LOADING_PATTERN}, 1) AS source_path,
            TRY_CAST(regexp_extract(message, {_LOADING_PATTERN}, 2) AS BIGINT) AS row_cnt
        FROM etl_log
        WHERE step_name = 'INGEST' AND status = 'START' AND regexp_matches(message, {_LOADING_PATTERN})
    )"""

RUN_OUTCOMES = f"""
    SELECT run_id, if(bool_or(step_name = 'INGEST'), 'ingest', 'transform') AS job,
        CASE
            WHEN bool_or(status = 'FAIL') THEN 'failed'
            WHEN bool_or(status = 'SUCCESS' AND step_name IN ('INGEST', 'PIPELINE'))
                THEN 'succeeded'
            ELSE 'unfinished'
        END AS outcome,
        min(log_time) AS started_at,
        max(TRY_CAST(regexp_extract(message, {_INSERTED_PATTERN}, 1) AS BIGINT))
            FILTER (step_name = 'INGEST' AND status = 'SUCCESS') AS raw_cnt,
        max(TRY_CAST(regexp_extract(message, {_VALIDATED_PATTERN}, 1) AS BIGINT))
            FILTER (step_name = 'VALIDATE' AND status = 'SUCCESS') AS staging_cnt,
        max(TRY_CAST(regexp_extract(message, {_VALIDATED_PATTERN}, 2) AS BIGINT))
            FILTER (step_name = 'VALIDATE' AND status = 'SUCCESS') AS dw_cnt
    FROM etl_log
    GROUP BY run_id
"""

FAILURE_CAUSES = """
    SELECT step_name,
        regexp_replace(split_part(coalesce(message, ''), chr(10), 1), '[0-9]+', '#', 'g') AS cause,
        count(DISTINCT run_id) AS run_cnt, min(log_time) AS first_at, max(log_time) AS last_at
    FROM etl_log
    WHERE status = 'FAIL'
    GROUP BY step_name, cause
"""

FAILURE_INCIDENTS = """
    SELECT f.step_name, min(f.log_time) AS started_at, max(f.log_time) AS last_failed_at,
        s.log_time AS recovered_at, count(DISTINCT f.run_id) AS run_cnt,
        (epoch_us(s.log_time) - epoch_us(min(f.log_time))) // 1000000 AS downtime_seconds
    FROM (FROM etl_log WHERE status = 'FAIL' AND step_name IN ('INGEST', 'PIPELINE')) f
    ASOF LEFT JOIN (FROM etl_log WHERE status = 'SUCCESS') s
        ON s.step_name = f.step_name AND f.log_time < s.log_time
    GROUP BY f.step_name, s.log_time
"""

REPEATED_FILE_LOADS = f"""
    WITH {_INGEST_EVENTS}
    SELECT source_path, count(DISTINCT run_id) AS run_cnt, min(log_time) AS first_at,
        max(log_time) AS last_at, min(row_cnt) AS min_rows, max(row_cnt) AS max_rows
    FROM ingests
    GROUP BY source_path
    HAVING run_cnt > 1
"""

FACT_LINEAGE = f"""
    WITH {_INGEST_EVENTS},
    files AS (SELECT log_time, min(source_path) AS source_path FROM ingests GROUP BY log_time),
    runs AS (
        SELECT log_time, min(run_id) AS run_id FROM etl_log
        WHERE step_name = 'LOAD' AND status = 'SUCCESS'
        GROUP BY log_time
    )
    SELECT invoice_id, loaded_at, run_id, source_path, files.log_time AS ingested_at
    FROM sales_fact
    LEFT JOIN runs ON runs.log_time = loaded_at
    ASOF LEFT JOIN files ON loaded_at >= files.log_time
"""
