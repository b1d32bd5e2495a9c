"""DuckDB reference SQL for `queries.backlog`."""

from tillhouse.queries.common_sql import (
    CLEANED_BACKLOG,
    TOTALS_AFTER_EACH_LOAD,
    TYPED_COLUMNS,
    UPDATABLE_COLUMNS,
    build_merge_ctes,
    money_sql,
)

BACKLOG_VERDICTS = f"""
    WITH {CLEANED_BACKLOG}
    SELECT load_id, load_order, verdict,
        (SELECT count(*) FROM backlog_raw r WHERE r.load_id = v.load_id) AS raw_cnt,
        (SELECT count(*) FROM staged s WHERE s.load_id = v.load_id) AS staging_cnt
    FROM verdicts v
"""

CLEANING_FUNNEL = f"""
    WITH {CLEANED_BACKLOG},
    fates AS (
        SELECT load_id, total,
            CASE
                WHEN invoice_id IS NULL THEN 'missing_id'
                WHEN raw_id < max(raw_id) OVER (PARTITION BY load_id, invoice_id) THEN 'superseded'
                WHEN is_valid THEN 'kept'
                ELSE 'invalid'
            END AS fate
        FROM typed
    )
    SELECT load_id, count(fate) AS raw_cnt,
        count(*) FILTER (fate = 'missing_id') AS missing_id_cnt,
        count(*) FILTER (fate = 'superseded') AS superseded_cnt,
        count(*) FILTER (fate = 'invalid') AS invalid_cnt,
        count(*) FILTER (fate = 'kept') AS kept_cnt,
        {money_sql("sum(total) FILTER (fate = 'kept')")} AS kept_revenue
    FROM backlog_loads LEFT JOIN fates USING (load_id)
    GROUP BY load_id
"""

LATE_ARRIVAL_PROFILE = f"""
    WITH {CLEANED_BACKLOG},
    lags AS (
        SELECT load_id, total, CAST(arrived_at AS DATE) - date AS days
        FROM kept JOIN backlog_loads USING (load_id)
    )
    SELECT load_id,
        CASE
            WHEN days < 0 THEN 'future' WHEN days <= 7 THEN '0-7' WHEN days <= 30 THEN '8-30'
            WHEN days <= 90 THEN '31-90' ELSE 'over_90'
        END AS lag_band,
        count(*) AS invoice_cnt, {money_sql("sum(total)")} AS revenue,
        CAST(max(days) AS INT) AS max_lag_days
    FROM lags
    GROUP BY load_id, lag_band
"""

REVENUE_BRIDGE = f"""
    WITH {CLEANED_BACKLOG}, {build_merge_ctes()}, {TOTALS_AFTER_EACH_LOAD},
    inserts AS (
        SELECT load_order, sum(total) AS revenue
        FROM (FROM versions QUALIFY load_order = min(load_order) OVER (PARTITION BY invoice_id))
        GROUP BY load_order
    )
    SELECT v.load_id, closing.dw_cnt - opening.dw_cnt AS inserted_cnt,
        (SELECT count(*) FROM staged s WHERE s.load_id = v.load_id) - inserted_cnt AS updated_cnt,
        closing.dw_cnt, opening.total_revenue AS opening_revenue,
        {money_sql("inserts.revenue")} AS inserted_revenue,
        closing.total_revenue - opening.total_revenue - inserted_revenue AS correction_revenue,
        closing.total_revenue AS closing_revenue
    FROM verdicts v
    JOIN totals closing ON closing.load_order = v.load_order
    JOIN totals opening ON opening.load_order = v.load_order - 1
    LEFT JOIN inserts ON inserts.load_order = v.load_order
"""

BACKFILL_FACT = f"WITH {CLEANED_BACKLOG}, {build_merge_ctes()} SELECT * FROM merged"

BACKFILL_WITH_QUARANTINE = f"""
    WITH {CLEANED_BACKLOG},
    sound AS (
        SELECT load_order, {TYPED_COLUMNS}, arrived_at AS loaded_at
        FROM kept JOIN verdicts USING (load_id)
        WHERE NOT impossible AND NOT too_wide AND length(invoice_id_text) <= 50
    ),
    {build_merge_ctes("sound")}
    SELECT * FROM merged
"""

RESTORE_FACT_AS_OF = f"""
    WITH {CLEANED_BACKLOG},
    early AS (SELECT * FROM staged WHERE loaded_at <= TIMESTAMP '2025-08-16 00:00:00'),
    {build_merge_ctes("early")}
    SELECT * FROM merged
"""

INVOICE_HISTORY = f"""
    WITH {CLEANED_BACKLOG}, {build_merge_ctes()},
    changes AS (
        SELECT * FROM (SELECT *, struct_pack({UPDATABLE_COLUMNS}) AS content FROM versions)
        QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY invoice_id ORDER BY load_order)
    )
    SELECT invoice_id, CAST(row_number() OVER invoice AS INT) AS version_no, load_id,
        loaded_at AS valid_from, lead(loaded_at) OVER invoice AS valid_to, {UPDATABLE_COLUMNS}
    FROM changes
    WINDOW invoice AS (PARTITION BY invoice_id ORDER BY load_order)
"""
