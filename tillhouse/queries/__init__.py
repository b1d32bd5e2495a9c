"""Named queries. Each takes a session and a `<table>.parquet` directory and returns a DataFrame.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL for the queries that can be
expressed in SQL. The tests compare the results of the two implementations.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    backlog,
    deliveries,
    fact_quality,
    loading,
    raw_quality,
    revenue,
    run_log,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    deliveries,
    backlog,
    raw_quality,
    fact_quality,
    revenue,
    run_log,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions defined in `MODULES`), keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
