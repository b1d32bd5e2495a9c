"""DuckDB reference SQL for `queries.loading`."""

from tillhouse.queries.common_sql import (
    BATCH_TIME,
    CLEANED_RAW,
    TYPED_COLUMNS,
    UPDATABLE_COLUMNS,
    build_merge_ctes,
    money_sql,
    names,
    typed,
)

_MERGED_STAGING = build_merge_ctes(
    f"(SELECT 1 AS load_order, *, {BATCH_TIME} AS loaded_at FROM sales_staging)"
)

TYPED_PROJECTION = (
    f"WITH {typed('sales_raw')} SELECT raw_id, {TYPED_COLUMNS} FROM typed"
)

FILTER_VALID_ROWS = f"{TYPED_PROJECTION} WHERE is_valid AND invoice_id IS NOT NULL"

DEDUP_KEEP_LAST = """
    SELECT * FROM sales_raw
    WHERE invoice_id_text <> ''
        AND raw_id IN (SELECT max(raw_id) FROM sales_raw GROUP BY invoice_id_text)
"""

BUILD_STAGING = f"WITH {CLEANED_RAW} SELECT {TYPED_COLUMNS} FROM staged"

UPSERT_FACT = f"WITH {_MERGED_STAGING} SELECT * FROM merged"

UPSERT_BUCKETED_FACT = UPSERT_FACT

CHECK_PUBLISH_GATES = f"""
    WITH {_MERGED_STAGING},
    repeated AS (SELECT invoice_id FROM merged GROUP BY invoice_id HAVING count(*) > 1)
    SELECT (SELECT count(*) FROM sales_staging) AS staging_cnt, count(*) AS dw_cnt,
        {money_sql("sum(total)")} AS total_revenue, (SELECT count(*) FROM repeated) AS repeated_key_cnt,
        EXISTS (FROM sales_staging) AND NOT EXISTS (FROM repeated) AS would_publish
    FROM merged
"""

TRANSFORM_LOAD_FACT = f"WITH {CLEANED_RAW}, {build_merge_ctes()} SELECT * FROM merged"

FIRST_LOAD_REPORT = f"""
    WITH {CLEANED_RAW}
    SELECT (SELECT count(*) FROM sales_raw) AS raw_cnt, count(*) AS staging_cnt,
        count(*) AS dw_cnt, {money_sql("sum(total)")} AS total_revenue
    FROM staged
"""

POST_RUN_REPORT = f"""
    SELECT (SELECT count(*) FROM sales_raw) AS raw_cnt, count(*) AS dw_cnt,
        {money_sql("sum(total)")} AS total_revenue
    FROM sales_fact
"""

RESTART_STOPPED_LOAD = f"""
    WITH {CLEANED_RAW}, {build_merge_ctes()},
    changed AS (SELECT {TYPED_COLUMNS} FROM merged EXCEPT SELECT {TYPED_COLUMNS} FROM sales_fact),
    marked AS (SELECT *, invoice_id IN (SELECT invoice_id FROM staged) AS is_staged FROM merged)
    SELECT 1 AS attempt, count(*) AS dw_cnt, {money_sql("sum(total)")} AS total_revenue,
        count(*) FILTER (loaded_at = {BATCH_TIME}) AS stamped_cnt, 0 AS changed_cnt
    FROM sales_fact
    UNION ALL
    SELECT 2, count(*), {money_sql("sum(total)")},
        count(*) FILTER (is_staged OR loaded_at = {BATCH_TIME} + INTERVAL 1 MINUTE),
        (SELECT count(*) FROM changed)
    FROM marked
    UNION ALL
    SELECT 3, count(*), {money_sql("sum(total)")},
        count(*) FILTER (is_staged OR loaded_at = {BATCH_TIME} + INTERVAL 2 MINUTE), 0
    FROM marked
"""

UPSERT_MONTHLY_FOLDERS = f"""
    WITH {_MERGED_STAGING},
    marked AS (
        SELECT *, invoice_id IN (SELECT invoice_id FROM sales_staging) AS is_staged,
            invoice_id IN (SELECT invoice_id FROM sales_fact) AS was_stored
        FROM merged
    )
    SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, count(*) AS invoice_cnt,
        {money_sql("sum(total)")} AS revenue, count(*) FILTER (NOT was_stored) AS inserted_cnt,
        count(*) FILTER (is_staged AND was_stored) AS updated_cnt
    FROM marked
    GROUP BY sale_month
"""

DAILY_REVENUE_REFRESH = f"""
    WITH {_MERGED_STAGING}
    SELECT date, city, count(*) AS invoice_cnt, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
        {money_sql("sum(total)")} AS revenue
    FROM merged
    GROUP BY date, city
"""

_CHANGED_NAMES = ", ".join(
    f"if(f.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
    for name in names(UPDATABLE_COLUMNS)
)

UPSERT_CHANGE_FEED = f"""
    WITH compared AS (
        SELECT s.invoice_id, f.invoice_id IS NULL AS is_new, f.total AS old_total,
            s.total AS new_total, concat_ws(',', {_CHANGED_NAMES}) AS changes
        FROM sales_staging s LEFT JOIN sales_fact f ON s.invoice_id = f.invoice_id
    )
    SELECT invoice_id,
        CASE WHEN is_new THEN 'insert' WHEN changes = '' THEN 'unchanged' ELSE 'update' END
            AS action,
        if(is_new, '', changes) AS changed_columns, old_total, new_total
    FROM compared
"""

IGNORED_CORRECTIONS = " UNION ALL ".join(f"""
    SELECT invoice_id, '{name}' AS column_name, CAST(f.{name} AS VARCHAR) AS stored_value,
        CAST(s.{name} AS VARCHAR) AS staged_value
    FROM sales_staging s JOIN sales_fact f USING (invoice_id)
    WHERE f.{name} IS DISTINCT FROM s.{name}
    """ for name in names(TYPED_COLUMNS)[1:] if name not in names(UPDATABLE_COLUMNS))
