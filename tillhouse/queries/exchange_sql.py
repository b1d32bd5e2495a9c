"""DuckDB reference SQL for `queries.exchange`."""

from tillhouse.queries import loading_sql
from tillhouse.queries.common_sql import TEXT_COLUMNS, TYPED_COLUMNS, names

_AS_TEXT = ", ".join(
    f"coalesce(CAST({typed_col} AS VARCHAR), '') AS {raw_col}"
    for typed_col, raw_col in zip(
        names(TYPED_COLUMNS), names(TEXT_COLUMNS), strict=True
    )
)

FACT_CSV_EXPORT = f"""
    SELECT {_AS_TEXT} FROM (SELECT * REPLACE (left(time, 5) AS time) FROM sales_fact)
"""

DATABASE_ROUND_TRIP = "SELECT * FROM sales_fact"

DATABASE_UPSERT = loading_sql.UPSERT_FACT
