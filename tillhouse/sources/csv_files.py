"""Read and write CSV files on shared storage. Reads are parallel and number records in order.

In multi-line mode, Spark's built-in CSV reader assigns each file to a single task, and it does not
number records. `read_records` lets Spark split the files as plain text instead, and then
reconstructs the record boundaries.

Whether a line starts inside a quoted field depends on all preceding text. Each split is therefore
scanned locally for both possible start states (inside and outside quotes), and one-row summaries
of a file's splits resolve the actual state of each. Only lines of multi-line records are shuffled.

A folder whose name ends in `PARTS_SUFFIX` is one logical file split at line boundaries. Its part
files are ordered by the first number in their names, and only the first has the header.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_first,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    first,
    last,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.csv_text import (
    count_fields,
    is_blank,
    opens_quote,
    stays_in_quote,
)
from tillhouse.functions.logic import first_true_name, holds
from tillhouse.operators.joins import join_lookup, get_shuffle_partitions
from tillhouse.sources.files import (
    EMPTY_AUTHORITY_PATTERN,
    FileSystemClient,
    group_files_by_path,
    literal_path,
    plain_path,
)
from tillhouse.sources.parquet import create_local_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_package
from tillhouse.sources.text_lines import read_lines

PARTS_SUFFIX = ".pieces"
RECORDS_PER_FILE = 1_000_000

NO_HEADER_MESSAGE = "the file has no header"
CORRUPT_FILE_MESSAGE = "the file is damaged, or is not one packed UTF-8 text"

_PART_FILE_PATTERN = rf"(?<={re.escape(PARTS_SUFFIX)})/[^/0-9]*([0-9]*)[^/]*$"

# Per split start state: whether the line starts inside quotes, and the running record count.
_QUOTE_STATE_SCHEMA = (
    "line bigint, inside_if_outside boolean, begun_if_outside bigint, "
    "inside_if_inside boolean, begun_if_inside bigint"
)


def list_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, dict[str, int]]:
    """List the file URIs for each existing path, recursing into folders.

    Each URI maps to the `file_id` that `read_records` assigns it. A folder's files are in natural
    sort order, with numbers compared by value.
    """
    fs = FileSystemClient(spark)
    qualified_paths = {path: fs.qualify(path) for path in paths if fs.exists(path)}
    if not qualified_paths:
        return {}
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    uris = reader.load([*map(literal_path, set(qualified_paths.values()))]).inputFiles()
    uris_df = create_local_df(spark, zip(uris), "uri string")
    file_ids = dict(uris_df.select("uri", _file_id(col("uri"))).collect())
    uris_by_root = group_files_by_path(
        qualified_paths.values(), sorted(uris, key=_natural_sort_key)
    )
    return {
        path: {uri: file_ids[uri] for uri in uris_by_root[root]}
        for path, root in qualified_paths.items()
    }


def read_records(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read UTF-8 CSV records as `file_id`, `line_no`, `line_text` and `field_cnt`.

    The header starts on a file's first line, has `line_no` 0 and also appears in `header_line`.
    Data records are numbered consecutively from 1, skipping blank lines. `line_text` and
    `field_cnt` are null if a record has invalid UTF-8 or an unclosed quoted field. `file_fault` is
    `CORRUPT_FILE_MESSAGE`, `NO_HEADER_MESSAGE` or null.
    """
    ship_package(spark)
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    # Split boundaries depend on the available executors, so materialize to scan the files once.
    scanned_df = materialize(
        _add_quote_states(read_lines(spark, uris).coalesce(num_partitions))
    )
    lines_df = _assign_record_numbers(
        scanned_df, materialize(_resolve_split_states(scanned_df))
    )

    keys = ["file_id", "file_fault", "line_no"]
    is_multiline = col("begins_inside") | col("ends_inside")
    single_line_df = lines_df.filter(~is_multiline & ~col("blank")).select(
        *keys, "text", "field_cnt", "opening"
    )
    records_df = single_line_df.unionByName(
        materialize(_assemble_multiline_records(lines_df.filter(is_multiline), keys))
    )
    header_line = when(col("line_no") == 0, col("opening")).alias("header_line")
    return records_df.select(
        *keys, col("text").alias("line_text"), "field_cnt", header_line
    )


def write_archived_files(
    files_df: DataFrame, lines_df: DataFrame, output_dir: str
) -> None:
    """Write archived deliveries back to CSV, each at its `archived_file_path`.

    Large deliveries are range-partitioned into similarly sized part files, so that no single task
    has to write all of one.
    """
    headers_df = files_df.select("file_id", col("header_line").alias("line_text"))
    sort_cols = [col("delivery"), asc_nulls_first("line_no")]
    (
        headers_df.unionByName(lines_df, allowMissingColumns=True)
        .withColumn(
            "delivery", concat(col("file_id").cast("string"), lit(PARTS_SUFFIX))
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("delivery", "line_text")
        .write.partitionBy("delivery")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def archived_file_path(output_dir: str, file_id: int) -> str:
    """Return the path where `write_archived_files` writes a delivery."""
    return f"{output_dir}/delivery={file_id}{PARTS_SUFFIX}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write string columns as RFC 4180 files, each with a header and a capped record count."""
    df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv` as strings, in no particular order.

    These files are small and well formed, so Spark's built-in reader is sufficient.
    """
    reader = spark.read.schema(schema).options(
        escape='"', charToEscapeQuoteEscaping='"'
    )
    return reader.csv(
        literal_path(path), header=True, multiLine=True, lineSep="\n"
    ).fillna("")


def _file_id(uri: Column) -> Column:
    return xxhash64(
        regexp_replace(
            regexp_replace(uri, EMPTY_AUTHORITY_PATTERN, "$1/"), _PART_FILE_PATTERN, ""
        )
    )


def _natural_sort_key(uri: str) -> list[str | int]:
    chunks = re.split(r"([0-9]+)", plain_path(uri))
    return [int(chunk) if index % 2 else chunk for index, chunk in enumerate(chunks)]


def _ends_in_quotes(starts_in_quotes: Column) -> Column:
    """Return a line's or split's end state: `stays` if it starts inside quotes, else `opens`."""
    return when(starts_in_quotes, col("stays")).otherwise(col("opens"))


def _add_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add quote flags, a field count and the `_QUOTE_STATE_SCHEMA` columns to each line.

    Only the split id and flags are passed to the UDF; the text stays in the JVM.
    """
    text = col("text")
    flagged_df = lines_df.withColumns(
        {
            "split": xxhash64("uri", "split_start"),
            "opens": holds(opens_quote(text)),
            "stays": text.isNull() | stays_in_quote(text),
            "blank": holds(is_blank(text)),
            "is_damage": text.isNull(),
            "text": try_validate_utf8(text),
        }
    )
    scan_udf = arrow_udf(
        _scan_partition_quotes, _QUOTE_STATE_SCHEMA
    ).asNondeterministic()
    scanned_df = flagged_df.withColumn(
        "trace", scan_udf(struct("split", "opens", "stays", "blank"))
    )
    uri = col("uri")
    is_first_line = col("line") == 0
    return (
        scanned_df.select(*flagged_df.columns, "trace.*")
        .withColumns(
            {
                "field_cnt": count_fields(text),
                "opening": when(is_first_line, text),
                "opens_file": when(is_first_line, _file_id(uri)),
                "piece": when(
                    is_first_line,
                    regexp_extract(uri, _PART_FILE_PATTERN, 1).try_cast("bigint"),
                ),
            }
        )
        .drop("uri")
    )


def _scan_partition_quotes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute quote states over a partition's lines in order, avoiding a window's shuffle."""
    current_split = None
    for batch in filter(len, batches):
        split_ids, opens, stays, blank = (
            field.to_numpy(zero_copy_only=False) for field in batch.flatten()
        )
        split_results = []
        for bounds in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(batch)]
        ):
            row_slice = slice(*bounds)
            if split_ids[row_slice.start] != current_split:
                current_split = split_ids[row_slice.start]
                line_cnt = 0
                scan_states = [(False, 0), (True, 0)]
            columns = [line_cnt + np.arange(row_slice.stop - row_slice.start)]
            for start_state, (in_quotes, record_cnt) in enumerate(scan_states):
                quote_states = _compute_quote_states(
                    in_quotes, opens[row_slice], stays[row_slice]
                )
                columns += [
                    quote_states[:-1],
                    record_cnt + np.cumsum(~quote_states[:-1] & ~blank[row_slice]),
                ]
                scan_states[start_state] = quote_states[-1], columns[-1][-1]
            line_cnt += len(columns[0])
            split_results.append(columns)
        field_names = [field.split()[0] for field in _QUOTE_STATE_SCHEMA.split(",")]
        yield pa.StructArray.from_arrays(
            [*map(np.concatenate, zip(*split_results, strict=True))], field_names
        )


def _compute_quote_states(
    initial_state: bool, opens: np.ndarray, stays: np.ndarray
) -> np.ndarray:
    """Return whether the text is inside quotes before each transition and after the last.

    A transition preserves the state, toggles it, or resets it to a fixed value. Each state is
    therefore the value of the latest reset XOR the parity of the toggles since.
    """
    opens = np.append(initial_state, opens)
    stays = np.append(initial_state, stays)
    parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    return (opens != parity)[last_reset_index] != parity


def _resolve_split_states(scanned_df: DataFrame) -> DataFrame:
    """Resolve each split's start state and record offset, and flag bad files or unclosed quotes."""
    splits_df = scanned_df.groupBy("split", "split_start").agg(
        F.max("opens_file").alias("file_id"),
        F.max("piece").alias("piece"),
        max_by(_ends_in_quotes(col("inside_if_outside")), "line").alias("opens"),
        max_by(_ends_in_quotes(col("inside_if_inside")), "line").alias("stays"),
        F.max("begun_if_outside").alias("begun_if_outside"),
        F.max("begun_if_inside").alias("begun_if_inside"),
        min_by("blank", "line").alias("begins_blank"),
        bool_or("is_damage").alias("is_damaged"),
    )
    file_window = Window.partitionBy("file_id").orderBy("piece", "split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Same algorithm as `_compute_quote_states`, with one transition per split.
    opens, stays, parity, starts_in_quotes = map(
        col, ("opens", "stays", "flipped", "split_inside")
    )
    last_reset = last(when(opens == stays, opens != parity), ignorenulls=True).over(
        preceding_window
    )
    record_cnt = _select_by_start_state("begun")
    error_conditions = {
        CORRUPT_FILE_MESSAGE: bool_or("is_damaged").over(full_window),
        NO_HEADER_MESSAGE: first("begins_blank").over(full_window),
    }
    has_unclosed_quote = last(_ends_in_quotes(starts_in_quotes)).over(full_window)
    return (
        splits_df.withColumn(
            "flipped", count_if(opens & ~stays).over(preceding_window) % 2 == 1
        )
        .withColumn("split_inside", holds(last_reset) != parity)
        .select(
            "split",
            "file_id",
            "split_inside",
            row_number().over(file_window).alias("split_no"),
            zeroifnull(F.sum(record_cnt).over(preceding_window)).alias("begun_before"),
            when(has_unclosed_quote, F.sum(record_cnt).over(full_window) - 1).alias(
                "unclosed_no"
            ),
            first_true_name(error_conditions).alias("file_fault"),
        )
    )


def _select_by_start_state(prefix: str) -> Column:
    """Select the column variant that matches the split's resolved start state."""
    if_inside = col(f"{prefix}_if_inside")
    if_outside = col(f"{prefix}_if_outside")
    return when(col("split_inside"), if_inside).otherwise(if_outside)


def _assign_record_numbers(scanned_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Assign each line its record number within the file."""
    return join_lookup(scanned_df, splits_df, ["split"]).withColumns(
        {
            "line_no": col("begun_before") + _select_by_start_state("begun") - 1,
            "begins_inside": _select_by_start_state("inside"),
            "ends_inside": _ends_in_quotes(_select_by_start_state("inside")),
        }
    )


def _assemble_multiline_records(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate lines into multi-line records, skipping lines after an unclosed quote."""
    text = col("text")
    follows_unclosed_quote = col("begins_inside") & col("line_no").eqNullSafe(
        col("unclosed_no")
    )
    line_end = when(col("ends_inside") & col("has_line_feed"), "\n").otherwise("")
    record_lines = collect_list(
        struct("split_no", "line", concat(text, line_end).alias("text"))
    )
    is_readable = ~bool_and("ends_inside") & bool_and(text.isNotNull())
    return (
        lines_df.filter(~follows_unclosed_quote)
        .groupBy(*keys)
        .agg(
            when(is_readable, array_join(sort_array(record_lines)["text"], "")).alias(
                "text"
            )
        )
        .withColumns(
            {
                "field_cnt": count_fields(text),
                "opening": when(col("line_no") == 0, text),
            }
        )
    )
