"""DuckDB SQL equivalents of `queries.raw_quality`."""

from tillhouse.queries.common_sql import (
    CLEANED_BACKLOG,
    CLEANED_RAW,
    FIELD_FORMATS,
    TEXT_COLUMNS,
    money_sql,
    names,
    typed,
)

_ROW_CONTENT = (
    "[" + ", ".join(f"coalesce({name}, '')" for name in names(TEXT_COLUMNS)) + "]"
)

# Unpivot `typed` to one row per record and numeric, date or time field.
_UNPIVOTED_FIELDS = " UNION ALL ".join(f"""
    SELECT load_id, raw_id, invoice_id, '{name}' AS column_name, {text_expr} AS value_text,
        CASE
            WHEN coalesce({text_expr}, '') = '' THEN 'empty'
            WHEN NOT regexp_full_match({text_expr}, '{pattern}') THEN 'misshapen'
            WHEN {name} IS NULL THEN 'impossible'
            ELSE 'parsed'
        END AS kind
    FROM typed
    """ for name, text_expr, pattern in FIELD_FORMATS)

DUPLICATE_KEYS = f"""
    SELECT invoice_id_text AS invoice_id, count(*) AS row_cnt,
        count(DISTINCT {_ROW_CONTENT}) AS version_cnt, min(raw_id) AS first_raw_id,
        max(raw_id) AS last_raw_id
    FROM sales_raw
    WHERE invoice_id_text <> ''
    GROUP BY invoice_id_text
    HAVING count(*) > 1
"""

_VIOLATIONS = {
    "unit_price_not_null": "unit_price IS NULL",
    "quantity_not_null": "quantity IS NULL",
    "total_not_null": "total IS NULL",
    "date_not_null": "date IS NULL",
    "unit_price_range": "unit_price < 0",
    "quantity_range": "quantity <= 0",
    "total_range": "total < 0",
    "payment_allowed": "payment NOT IN ('Cash', 'Credit card', 'Ewallet')",
}

CHECK_CONSTRAINTS = f"WITH {typed('sales_raw')} " + " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{rule}' AS rule_name, count(*) AS checked_cnt,
        count(*) FILTER ({violation}) AS violation_cnt
    FROM {table}
    """
    for layer, table in (("typed_raw", "typed"), ("fact", "sales_fact"))
    for rule, violation in _VIOLATIONS.items()
)

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS key_name, count(*) AS row_cnt, count(*) - count({key}) AS null_cnt,
        (SELECT count(k) FROM (SELECT {key} AS k FROM {table} GROUP BY k HAVING count(*) > 1))
            AS repeated_key_cnt,
        count({key}) - count(DISTINCT {key}) AS surplus_cnt,
        count(*) = count(DISTINCT {key}) AS passed
    FROM {table}
    """
    for table, column, key in (
        ("sales_raw", "raw_id", "raw_id"),
        ("sales_staging", "invoice_id", "invoice_id"),
        ("sales_fact", "invoice_id", "invoice_id"),
        ("sales_raw", "invoice_id_text", "nullif(invoice_id_text, '')"),
    )
)

CHECK_CAST_ERRORS = f"""
    WITH {typed("backlog_raw")}
    SELECT load_id, raw_id, column_name, value_text,
        if(column_name IN ('date', 'time'), 'bad_' || column_name, 'overflow') AS problem
    FROM ({_UNPIVOTED_FIELDS})
    WHERE kind = 'impossible' AND invoice_id IS NOT NULL
"""

_MAX_LENGTHS = {
    "invoice_id": 50,
    "branch": 1,
    "city": 100,
    "customer_type": 50,
    "gender": 10,
    "product_line": 100,
}

CHECK_TEXT_LENGTHS = f"WITH {CLEANED_BACKLOG} " + " UNION ALL ".join(f"""
    SELECT load_id, raw_id, '{name}' AS column_name,
        CAST(length(rtrim({name}, ' ')) AS INT) AS text_length, {max_length} AS max_length
    FROM last_rows
    WHERE is_valid AND text_length > {max_length}
    """ for name, max_length in _MAX_LENGTHS.items())

COLUMN_FORMAT_PROFILE = f"""
    WITH {typed("backlog_raw")}
    SELECT load_id, column_name, count(*) FILTER (kind = 'empty') AS empty_cnt,
        count(*) FILTER (kind = 'misshapen') AS misshapen_cnt,
        count(*) FILTER (kind = 'impossible') AS impossible_cnt,
        count(*) FILTER (kind = 'parsed') AS parsed_cnt
    FROM ({_UNPIVOTED_FIELDS})
    GROUP BY load_id, column_name
"""

MALFORMED_VALUE_PATTERNS = f"""
    WITH {CLEANED_RAW}
    SELECT column_name,
        regexp_replace(regexp_replace(value_text, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g')
            AS pattern,
        count(*) AS value_cnt, arg_min(value_text, raw_id) AS example_text
    FROM ({_UNPIVOTED_FIELDS})
    WHERE kind = 'misshapen'
    GROUP BY ALL
"""

REJECTED_ROWS_QUARANTINE = f"""
    WITH {CLEANED_RAW},
    judged AS (
        SELECT *,
            CASE
                WHEN invoice_id IS NULL THEN 'missing_id'
                WHEN raw_id NOT IN (SELECT raw_id FROM last_rows) THEN 'superseded'
                WHEN date IS NULL THEN 'bad_date'
                WHEN coalesce(quantity, 0) = 0 THEN 'bad_quantity'
                WHEN unit_price IS NULL THEN 'bad_unit_price'
                WHEN total IS NULL THEN 'bad_total'
                WHEN NOT is_valid THEN 'bad_payment'
            END AS reason
        FROM typed
    )
    SELECT raw_id, reason, {TEXT_COLUMNS} FROM judged WHERE reason IS NOT NULL
"""

LOST_INVOICES = f"""
    WITH {CLEANED_RAW},
    last_valid AS (
        SELECT * FROM typed WHERE is_valid
        QUALIFY raw_id = max(raw_id) OVER (PARTITION BY invoice_id)
    )
    SELECT invoice_id, l.raw_id AS last_raw_id, v.raw_id AS valid_raw_id, v.total AS valid_total,
        invoice_id IN (SELECT invoice_id FROM sales_fact) AS in_fact
    FROM last_rows l JOIN last_valid v USING (invoice_id)
    WHERE NOT l.is_valid
"""

RAW_FACT_RECONCILIATION = f"""
    WITH {CLEANED_RAW},
    sizes AS (SELECT invoice_id, count(*) AS row_cnt FROM typed GROUP BY invoice_id),
    batch AS (SELECT * FROM last_rows JOIN sizes USING (invoice_id))
    SELECT
        CASE WHEN b.invoice_id IS NULL THEN 'absent' WHEN is_valid THEN 'valid' ELSE 'invalid' END
            AS batch_state,
        f.invoice_id IS NOT NULL AS in_fact, count(*) AS invoice_cnt,
        CAST(coalesce(sum(row_cnt), 0) AS BIGINT) AS raw_cnt,
        {money_sql("sum(f.total)")} AS fact_revenue, {money_sql("sum(b.total)")} AS batch_revenue
    FROM batch b FULL JOIN sales_fact f ON b.invoice_id = f.invoice_id
    GROUP BY batch_state, in_fact
"""

DUPLICATE_LOADS = f"""
    WITH contents AS (SELECT DISTINCT load_id, {_ROW_CONTENT} AS content FROM backlog_raw),
    sized AS (SELECT *, count(*) OVER (PARTITION BY load_id) AS size FROM contents)
    SELECT a.load_id AS load_a, b.load_id AS load_b, a.size AS content_cnt_a,
        b.size AS content_cnt_b, count(*) AS shared_cnt,
        count(*) / (a.size + b.size - count(*)) AS overlap,
        count(*) = a.size AND count(*) = b.size AS is_resend
    FROM sized a JOIN sized b ON a.content = b.content AND a.load_id < b.load_id
    GROUP BY a.load_id, b.load_id, a.size, b.size
"""

CATEGORY_DRIFT = f"WITH {typed('backlog_raw')} " + " UNION ALL ".join(f"""(
    WITH stored AS (
        SELECT {name} AS value, count(*) / sum(count(*)) OVER () AS share
        FROM sales_fact GROUP BY value
    ),
    sides AS (
        SELECT load_id, {name} AS value, count(*) AS row_cnt, false AS is_stored,
            count(*) / sum(count(*)) OVER (PARTITION BY load_id) AS share
        FROM typed GROUP BY load_id, value
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT load_id) FROM typed)), value, 0, true, -share
        FROM stored
    ),
    gaps AS (
        SELECT load_id, abs(sum(share)) AS gap, if(bool_or(is_stored), 0, sum(row_cnt)) AS unseen
        FROM sides GROUP BY load_id, value
    )
    SELECT load_id, '{name}' AS column_name,
        if(EXISTS (FROM sales_fact), sum(gap) / 2, NULL) AS distance,
        CAST(sum(unseen) AS BIGINT) AS unseen_cnt
    FROM gaps GROUP BY load_id
    )""" for name in ("city", "customer_type", "gender", "product_line", "payment"))

LINKED_INVOICE_CLUSTERS = """
    WITH RECURSIVE sales AS (
        SELECT DISTINCT invoice_id_text AS id,
            min(invoice_id_text) OVER
                (PARTITION BY city_text, date_text, time_text, product_line_text, total_text) AS hub
        FROM sales_raw
        WHERE invoice_id_text <> '' AND city_text <> '' AND date_text <> '' AND time_text <> ''
            AND product_line_text <> '' AND total_text <> ''
    ),
    links AS (
        SELECT id AS here, hub AS there FROM sales WHERE id <> hub
        UNION SELECT hub, id FROM sales WHERE id <> hub
    ),
    reach AS (
        SELECT here AS invoice_id, here AS origin FROM links GROUP BY here HAVING here < min(there)
        UNION
        SELECT there, origin FROM reach JOIN links ON here = invoice_id WHERE origin < there
    ),
    clusters AS (SELECT invoice_id, min(origin) AS cluster_id FROM reach GROUP BY invoice_id)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""
