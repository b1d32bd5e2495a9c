"""Read lines from plain or compressed text files. Lines end with LF, CRLF or a bare CR."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from pathlib import PurePosixPath
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    instr,
    is_valid_utf8,
    length,
    lit,
    posexplode_outer,
    rtrim,
    size,
    split,
    when,
)

from tillhouse.sources.files import FileSystemClient, literal_path, plain_path
from tillhouse.sources.shipping import ship_package

# Spark streams gzip natively, but a corrupt file fails the whole job, which must then be rerun
# without it. The native reader is therefore used only for files too large to hold in memory.
# Both readers produce the same lines.
STREAMED_GZIP_BYTES = 64 * 1024 * 1024

_CHARS_PER_BATCH = 4 * 1024 * 1024
_DAMAGE = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def _open_zip(packed: IO[bytes]) -> IO[bytes]:
    archive = zipfile.ZipFile(packed)
    (only_member,) = archive.infolist()
    return archive.open(only_member)


_OPENERS = {".gz": gzip.open, ".zip": _open_zip, ".xz": lzma.open, ".bz2": bz2.open}


def read_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read lines from one or more files as `uri`, `split_start`, `text` and `has_line_feed`.

    Lines within an input split are contiguous and in order. `text` retains a trailing CR. The last
    `text` is null for a compressed file that is corrupt or not UTF-8, or a zip archive without
    exactly one member. Compressed files are not splittable and, except for large gzip files, a
    task holds all of a file's compressed bytes in memory.
    """
    fs = FileSystemClient(spark)

    def uses_python_codec(path: str) -> bool:
        is_streamed = path.endswith(".gz") and fs.size(path) > STREAMED_GZIP_BYTES
        return _suffix(path) in _OPENERS and not is_streamed

    by_reader = {_read_text: [], _read_compressed: []}
    for path in dict.fromkeys(map(plain_path, uris)):
        by_reader[_read_compressed if uses_python_codec(path) else _read_text].append(
            literal_path(path)
        )
    dfs = [reader(spark, paths) for reader, paths in by_reader.items() if paths]
    return reduce(DataFrame.unionByName, dfs)


def parse_unreadable_path(error: Exception) -> str | None:
    """Return the file path from a Spark `FAILED_READ_FILE` error, or None for other errors."""
    match = re.search(
        r"\[FAILED_READ_FILE[^]]*\] [A-Za-z ]+ file (\S+)\.\s", str(error)
    )
    return plain_path(match[1]) if match else None


def _suffix(path: str) -> str:
    return PurePosixPath(path).suffix.lower()


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    value = col("value")
    has_bare_cr = value.contains("\r") & (instr(value, "\r") < length(value))
    split_on_cr = when(
        has_bare_cr & is_valid_utf8(value), split(value, r"(?<=\r)(?!\z)")
    )
    return (
        spark.read.text(list(paths), lineSep="\n")
        .select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split_start"),
            split_on_cr.otherwise(array(value)).alias("parts"),
        )
        .select("*", posexplode_outer("parts").alias("part", "text"))
        .withColumn("has_line_feed", col("part") == size("parts") - 1)
        .drop("parts", "part")
    )


def _read_compressed(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    ship_package(spark)
    line = col("line")
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(col("_metadata.file_path").alias("uri"), "content")
        .mapInArrow(_decompress_batches, "uri string, line string")
        .select(
            "uri",
            lit(0).cast("bigint").alias("split_start"),
            rtrim(line, lit("\n")).alias("text"),
            line.endswith("\n").alias("has_line_feed"),
        )
    )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, content in zip(batch["uri"], batch["content"], strict=True):
            for lines in _iter_decompressed_lines(
                _suffix(uri.as_py()), content.as_py()
            ):
                uris = pa.repeat(uri, len(lines))
                yield pa.record_batch(
                    {"uri": uris, "line": pa.array(lines, pa.string())}
                )


def _iter_decompressed_lines(suffix: str, content: bytes) -> Iterator[list[str | None]]:
    try:
        decompressed = _OPENERS[suffix](io.BytesIO(content))
        with io.TextIOWrapper(decompressed, "utf-8-sig", newline="") as text_stream:
            while lines := text_stream.readlines(_CHARS_PER_BATCH):
                yield lines
    except _DAMAGE:
        yield [None]
