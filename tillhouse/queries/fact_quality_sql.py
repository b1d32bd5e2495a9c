"""DuckDB reference SQL for `queries.fact_quality`."""

from tillhouse.queries.common_sql import FIELD_FORMATS, TYPED_COLUMNS, money_sql, names

_NUMERIC_COLUMNS = {name for name, _, _ in FIELD_FORMATS} - {"date", "time"}
_STRING_COLUMNS = set(names(TYPED_COLUMNS)) - _NUMERIC_COLUMNS - {"date"}

FACT_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_cnt, count(*) - count({name}) AS null_cnt,
        count(DISTINCT {name}) AS distinct_cnt,
        CAST({f"min({name})" if name in _NUMERIC_COLUMNS else "NULL"} AS DECIMAL(18, 6)) AS min_number,
        CAST({f"max({name})" if name in _NUMERIC_COLUMNS else "NULL"} AS DECIMAL(18, 6)) AS max_number,
        CAST({f"max(length({name}))" if name in _STRING_COLUMNS else "NULL"} AS INT) AS max_length
    FROM sales_fact
    """ for name in (*names(TYPED_COLUMNS), "loaded_at"))

AMOUNT_CONSISTENCY_AUDIT = """
    SELECT invoice_id,
        CAST(CAST(unit_price AS DECIMAL(24, 2)) * quantity - cogs AS DECIMAL(24, 4)) AS cogs_gap,
        CAST(0.05 * cogs - tax_5_percent AS DECIMAL(24, 4)) AS tax_gap,
        CAST(total - cogs - tax_5_percent AS DECIMAL(24, 4)) AS total_gap
    FROM sales_fact
    WHERE abs(cogs_gap) > 0.01 OR abs(tax_gap) > 0.01 OR abs(total_gap) > 0.01
"""

INVOICE_ID_VARIANTS = """
    WITH folded AS (
        SELECT *,
            translate(trim(invoice_id, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz',
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_id
        FROM sales_fact
    )
    SELECT invoice_id, normal_id, count(*) OVER (PARTITION BY normal_id) AS variant_cnt,
        row_number() OVER (PARTITION BY normal_id ORDER BY loaded_at DESC NULLS LAST, invoice_id)
            = 1 AS is_latest
    FROM folded
    QUALIFY variant_cnt > 1
"""

DOUBLE_BOOKED_SALES = f"""
    SELECT min(invoice_id) AS first_invoice_id, city, branch, date, count(*) AS invoice_cnt,
        {money_sql("sum(total) - total")} AS excess_revenue
    FROM sales_fact
    WHERE COLUMNS(['city', 'branch', 'date', 'time', 'product_line', 'quantity', 'total']) NOTNULL
    GROUP BY city, branch, date, time, product_line, quantity, total
    HAVING count(*) > 1
"""

LABEL_SPELLING_MAP = """
    WITH counted AS (
        SELECT column_name, spelling, count(*) AS invoice_cnt
        FROM sales_fact
            UNPIVOT (spelling FOR column_name IN (city, customer_type, gender, product_line))
        GROUP BY column_name, spelling
    )
    SELECT *,
        first_value(spelling) OVER (
            PARTITION BY column_name, lower(trim(spelling, ' ' || chr(9) || chr(160)))
            ORDER BY invoice_cnt DESC, spelling) AS standard_spelling
    FROM counted
"""

PRICE_OUTLIERS = """
    WITH centred AS (
        SELECT invoice_id, product_line, unit_price,
            quantile_disc(unit_price, 0.5) OVER (PARTITION BY product_line) AS median_price
        FROM sales_fact
        WHERE product_line IS NOT NULL AND unit_price IS NOT NULL
    )
    SELECT *,
        CAST(quantile_disc(abs(unit_price - median_price), 0.5) OVER (PARTITION BY product_line)
            AS DECIMAL(10, 2)) AS median_deviation
    FROM centred
    QUALIFY median_deviation > 0 AND abs(unit_price - median_price) > 6 * median_deviation
"""

MISSING_SALES_DAYS = """
    WITH days AS (SELECT DISTINCT city, date FROM sales_fact WHERE city NOTNULL AND date NOTNULL)
    SELECT city, lag(date) OVER sales + 1 AS gap_start, date - 1 AS gap_end,
        CAST(date - lag(date) OVER sales - 1 AS INT) AS day_cnt
    FROM days
    WINDOW sales AS (PARTITION BY city ORDER BY date)
    QUALIFY day_cnt > 0
"""
