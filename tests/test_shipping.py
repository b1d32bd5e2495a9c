"""Tests for shipping Python packages to the executors."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

from pyspark.sql.functions import udf

from tillhouse.sources.shipping import ship_package


def test_concurrent_calls_ship_one_archive(spark, tmp_path):
    package_dir = tmp_path / "greetings"
    package_dir.mkdir()
    (package_dir / "__init__.py").write_text("WORD = 'hello'\n")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(ship_package, [spark] * 8, [package_dir] * 8))

    assert sum("greetings" in path for path in spark.sparkContext.listFiles) == 1
    greeting_udf = udf(lambda: import_module("greetings").WORD)
    assert spark.range(1).select(greeting_udf()).first()[0] == "hello"
