"""Distribute the package to Python workers on clusters where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.sources.files import FileSystemClient
from tillhouse.sources.scratch import create_app_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parent.parent

# Executors fail every task once they receive two different files with the same name.
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession, package: Path = _PACKAGE_DIR) -> None:
    """Distribute the package's code to current and future executors, once per application.

    This function is thread-safe. A package imported from an archive is skipped, since it was
    already distributed with `--py-files`.
    """
    sc = spark.sparkContext
    zip_name = f"{package.name}-code.zip"
    with _shipping_lock:
        if not package.is_dir() or any(
            path.endswith(f"/{zip_name}") for path in sc.listFiles
        ):
            return
        path = f"{create_app_scratch_dir(spark)}/{zip_name}"
        FileSystemClient(spark).create(path, _zip_package(package))
        sc.addPyFile(path)


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
