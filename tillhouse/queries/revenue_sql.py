"""DuckDB SQL equivalents of `queries.revenue`."""

from tillhouse.queries.common_sql import money_sql

_SALES_WITH_MONTH = (
    "(SELECT *, CAST(date_trunc('month', date) AS DATE) AS sale_month FROM sales_fact)"
)

REVENUE_ROLLUP = f"""
    SELECT CAST(3 - grouping(sale_month) - grouping(city) - grouping(branch) AS INT) AS depth,
        sale_month, city, branch, count(*) AS invoice_cnt,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, {money_sql("sum(total)")} AS revenue,
        {money_sql("sum(gross_income)")} AS gross_income
    FROM {_SALES_WITH_MONTH}
    GROUP BY ROLLUP (sale_month, city, branch)
"""

DAILY_REVENUE_TREND = f"""
    WITH days AS (
        SELECT city, date, sale_month, count(*) AS invoice_cnt, {money_sql("sum(total)")} AS revenue
        FROM {_SALES_WITH_MONTH}
        WHERE date IS NOT NULL
        GROUP BY city, date, sale_month
    )
    SELECT city, date, invoice_cnt, revenue,
        sum(revenue) OVER (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
            AS revenue_7d,
        sum(revenue) OVER (PARTITION BY city, sale_month ORDER BY date) AS revenue_mtd
    FROM days
"""

TOP_PRODUCT_LINES = f"""
    WITH lines AS (
        SELECT city, sale_month, product_line, {money_sql("sum(total)")} AS revenue
        FROM {_SALES_WITH_MONTH}
        WHERE city IS NOT NULL AND date IS NOT NULL AND product_line IS NOT NULL
        GROUP BY city, sale_month, product_line
    )
    SELECT city, sale_month,
        CAST(row_number() OVER (market ORDER BY revenue DESC, product_line) AS INT) AS revenue_rank,
        product_line, revenue,
        CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER market, 0) AS revenue_share
    FROM lines
    WINDOW market AS (PARTITION BY city, sale_month)
    QUALIFY revenue_rank <= 3
"""

CUSTOMER_PAYMENT_MIX = f"""
    SELECT customer_type, gender, payment, count(*) AS invoice_cnt,
        count(*) / sum(count(*)) OVER (PARTITION BY customer_type, gender) AS payment_share,
        {money_sql("sum(total)")} AS revenue, avg(total) AS avg_total, avg(rating) AS avg_rating
    FROM sales_fact
    GROUP BY customer_type, gender, payment
"""

HOURLY_TRAFFIC = f"""
    WITH timed AS (
        SELECT *, date + to_hours(TRY_CAST(time[:2] AS INT)) AS sold_at
        FROM sales_fact
        WHERE date IS NOT NULL AND time <= '24:00:00'
            AND regexp_full_match(time, '[0-9][0-9]:[0-5][0-9]:[0-5][0-9]')
    )
    SELECT city, CAST(isodow(sold_at) AS INT) AS iso_weekday,
        CAST(hour(sold_at) AS INT) AS sale_hour, count(*) AS invoice_cnt,
        {money_sql("sum(total)")} AS revenue
    FROM timed
    GROUP BY city, iso_weekday, sale_hour
"""
