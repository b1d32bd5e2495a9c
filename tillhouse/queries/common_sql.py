"""Shared CTEs for the DuckDB reference SQL: type casting, cleaning and merging.

They implement the business rules independently of `tillhouse.invoice`, so they also verify it.
"""

TEXT_COLUMNS = """
    invoice_id_text, branch_text, city_text, customer_type_text, gender_text, product_line_text,
    unit_price_text, quantity_text, tax_text, total_text, date_text, time_text, payment_text,
    cogs_text, gross_margin_text, gross_income_text, rating_text
"""

TYPED_COLUMNS = """
    invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
    tax_5_percent, total, date, time, payment, cogs, gross_margin_percentage, gross_income, rating
"""

UPDATABLE_COLUMNS = "branch, city, customer_type, product_line, unit_price, quantity, total, payment, rating"

_DECIMAL_PATTERN = r"[0-9]*\.?[0-9]+"
_SLASH_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# (typed column, raw column, regex pattern) for each numeric, date and time field.
FIELD_FORMATS = (
    ("unit_price", "unit_price_text", _DECIMAL_PATTERN),
    ("quantity", "quantity_text", "[0-9]+"),
    ("tax_5_percent", "tax_text", _DECIMAL_PATTERN),
    ("total", "total_text", _DECIMAL_PATTERN),
    ("date", "date_text", f"{_SLASH_DATE_PATTERN}|{_ISO_DATE_PATTERN}"),
    ("time", "time_text", "[0-9]{2}:[0-9]{2}"),
    ("cogs", "cogs_text", _DECIMAL_PATTERN),
    ("gross_margin_percentage", "gross_margin_text", _DECIMAL_PATTERN),
    ("gross_income", "gross_income_text", _DECIMAL_PATTERN),
    ("rating", "rating_text", _DECIMAL_PATTERN),
)


def names(columns: str) -> list[str]:
    """Split a comma-separated column list into column names."""
    return [name.strip() for name in columns.split(",")]


def money_sql(expr: str) -> str:
    """Build SQL that casts an amount to the decimal type used in reports, treating null as 0."""
    return f"CAST(coalesce({expr}, 0) AS DECIMAL(38, 4))"


def _parse_decimal_sql(raw_col: str, precision_scale: str) -> str:
    return f"if(regexp_full_match({raw_col}, '{_DECIMAL_PATTERN}'), TRY_CAST({raw_col} AS DECIMAL({precision_scale})), NULL)"


def typed(source: str) -> str:
    """Build the `typed` CTE: source rows plus typed columns, `is_valid` and `impossible`."""
    cast_failure_condition = " OR ".join(
        f"({typed_col} IS NULL AND regexp_full_match({raw_col}, '{pattern}'))"
        for typed_col, raw_col, pattern in FIELD_FORMATS
    )
    return f"""
    parsed AS (
        SELECT *,
            nullif(invoice_id_text, '') AS invoice_id,
            upper(replace(trim(branch_text, ' '), 'ß', 'SS')) AS branch,
            nullif(city_text, '') AS city,
            nullif(customer_type_text, '') AS customer_type,
            nullif(gender_text, '') AS gender,
            nullif(product_line_text, '') AS product_line,
            {_parse_decimal_sql("unit_price_text", "10, 2")} AS unit_price,
            if(regexp_full_match(quantity_text, '[0-9]+'), TRY_CAST(quantity_text AS INT), NULL)
                AS quantity,
            {_parse_decimal_sql("tax_text", "10, 4")} AS tax_5_percent,
            {_parse_decimal_sql("total_text", "10, 4")} AS total,
            CASE
                WHEN regexp_full_match(date_text, '{_SLASH_DATE_PATTERN}') AND date_text[-4:] <> '0000'
                    THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE)
                WHEN regexp_full_match(date_text, '{_ISO_DATE_PATTERN}') AND date_text[:4] <> '0000'
                    THEN TRY_CAST(date_text AS DATE)
            END AS date,
            if(regexp_full_match(time_text, '[0-9][0-9]:[0-5][0-9]') AND time_text <= '24:00',
               time_text || ':00', NULL) AS time,
            trim(payment_text, ' ') AS payment,
            {_parse_decimal_sql("cogs_text", "10, 2")} AS cogs,
            {_parse_decimal_sql("gross_margin_text", "10, 6")} AS gross_margin_percentage,
            {_parse_decimal_sql("gross_income_text", "10, 4")} AS gross_income,
            {_parse_decimal_sql("rating_text", "3, 1")} AS rating
        FROM {source}
    ),
    typed AS MATERIALIZED (
        SELECT *,
            coalesce(date IS NOT NULL AND unit_price IS NOT NULL AND total IS NOT NULL
                AND quantity > 0 AND payment IN ('Cash', 'Credit card', 'Ewallet'), false)
                AS is_valid,
            coalesce({cast_failure_condition}, false) AS impossible
        FROM parsed
    )"""


def build_cleaning_ctes(loads_table: str, raw_table: str) -> str:
    """Build the `typed`, `last_rows`, `verdicts` and `staged` CTEs from loads and raw rows."""
    return f"""
    {typed(raw_table)},
    last_rows AS (
        SELECT *,
            coalesce(length(rtrim(invoice_id, ' ')) > 50 OR length(rtrim(branch, ' ')) > 1
                OR length(rtrim(city, ' ')) > 100 OR length(rtrim(customer_type, ' ')) > 50
                OR length(rtrim(gender, ' ')) > 10 OR length(rtrim(product_line, ' ')) > 100,
                false) AS too_wide
        FROM typed
        WHERE invoice_id IS NOT NULL
        QUALIFY raw_id = max(raw_id) OVER (PARTITION BY load_id, invoice_id)
    ),
    kept AS (
        SELECT * REPLACE (
            left(invoice_id, 50) AS invoice_id, rpad(branch, 1, ' ') AS branch,
            left(city, 100) AS city, left(customer_type, 50) AS customer_type,
            left(gender, 10) AS gender, left(product_line, 100) AS product_line)
        FROM last_rows
        WHERE is_valid
    ),
    verdicts AS (
        SELECT load_id, arrived_at,
            CAST(row_number() OVER (ORDER BY arrived_at, load_id) AS INT) AS load_order,
            CASE
                WHEN load_id IN (SELECT load_id FROM typed WHERE impossible AND invoice_id NOTNULL)
                    THEN 'impossible_value'
                WHEN load_id IN (SELECT load_id FROM kept WHERE too_wide) THEN 'too_wide'
                WHEN load_id IN
                    (SELECT load_id FROM kept GROUP BY load_id, invoice_id HAVING count(*) > 1)
                    THEN 'duplicate_key'
                WHEN load_id NOT IN (SELECT load_id FROM kept) THEN 'no_valid_rows'
                ELSE 'pass'
            END AS verdict
        FROM {loads_table}
    ),
    staged AS (
        SELECT load_id, load_order, {TYPED_COLUMNS}, arrived_at AS loaded_at
        FROM kept JOIN verdicts USING (load_id)
        WHERE verdict = 'pass'
    )"""


def build_merge_ctes(staging_table: str = "staged") -> str:
    """Build the `versions` and `merged` CTEs, which upsert staged rows into sales_fact in order."""
    update_columns = [*names(UPDATABLE_COLUMNS), "loaded_at"]
    select_list = ", ".join(
        f"{'newest' if name in update_columns else 'oldest'}.{name}"
        for name in (*names(TYPED_COLUMNS), "loaded_at")
    )
    return f"""
    versions AS (
        SELECT CAST(NULL AS BIGINT) AS load_id, 0 AS load_order, * FROM sales_fact
        UNION ALL BY NAME SELECT * FROM {staging_table}
    ),
    merged AS (
        SELECT {select_list}
        FROM (FROM versions QUALIFY load_order = min(load_order) OVER (PARTITION BY invoice_id))
            AS oldest
        JOIN (FROM versions QUALIFY load_order = max(load_order) OVER (PARTITION BY invoice_id))
            AS newest USING (invoice_id)
    )"""


# The `totals` CTE: fact row count and revenue after each load. Load 0 is the initial state.
TOTALS_AFTER_EACH_LOAD = f"""
    spans AS (
        SELECT invoice_id, total, load_order AS since,
            lead(load_order) OVER (PARTITION BY invoice_id ORDER BY load_order) AS until
        FROM versions
    ),
    totals AS (
        SELECT load_order, count(invoice_id) AS dw_cnt, {money_sql("sum(total)")} AS total_revenue
        FROM (SELECT load_order FROM verdicts UNION SELECT 0)
        LEFT JOIN spans ON since <= load_order AND load_order < coalesce(until, 2147483647)
        GROUP BY load_order
    )"""

BATCH_TIME = "TIMESTAMP '2025-10-01 00:00:00'"

CLEANED_RAW = build_cleaning_ctes(
    f"(SELECT 1 AS load_id, {BATCH_TIME} AS arrived_at)",
    "(SELECT 1 AS load_id, * FROM sales_raw)",
)
CLEANED_BACKLOG = build_cleaning_ctes("backlog_loads", "backlog_raw")
