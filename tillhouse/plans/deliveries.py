"""Parse delivered CSV files into raw rows and validate their headers and records.

`files` has `file_id` and `header_line`; `lines` has `file_id`, `line_no` and `line_text`, with one
row per record or blank line. Both can come from archive tables, a stream, or the files themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    substring,
    when,
)

from tillhouse import invoice
from tillhouse.functions.amounts import sum_counts
from tillhouse.functions.csv_text import (
    count_fields,
    is_blank,
    split_fields,
    strip_byte_order_mark,
)
from tillhouse.functions.logic import holds
from tillhouse.functions.text import is_missing_marker, missing_to_empty
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.reshape import melt
from tillhouse.operators.running import with_row_number

# The 1-based position of each field in a file's records; 0 if it is missing from the header.
POSITION_COLUMNS = tuple(f"{name}_at" for name in invoice.COLUMNS)


def parse_headers(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each file's header into `POSITION_COLUMNS` and report missing and extra columns.

    Names must match exactly but can be in any order. Duplicate names use the first occurrence.
    """
    header = strip_byte_order_mark(col("header_line"))
    names = col("names")
    required = lit(list(invoice.HEADERS))
    headers = files.withColumn(
        "names", when(~is_blank(header), split_fields(header)).otherwise(array())
    )
    return headers.select(
        "file_id",
        *keep,
        size(names).alias("header_cnt"),
        array_join(array_except(required, names), ",").alias("missing_headers"),
        size(F.filter(names, lambda name: ~name.isin(*invoice.HEADERS))).alias(
            "extra_header_cnt"
        ),
        *[
            array_position(names, name).cast("int").alias(position)
            for name, position in zip(invoice.HEADERS, POSITION_COLUMNS, strict=True)
        ],
    )


def records(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add `field_cnt`, which is null for unparseable records."""
    text = col("line_text")
    return lines.filter(~holds(is_blank(text))).withColumn(
        "field_cnt", count_fields(text)
    )


def extract_raw_rows(
    records_with_layout: DataFrame, keep: Sequence[Column | str]
) -> DataFrame:
    """Return `keep` and the 17 raw columns from records joined with a complete header layout.

    Missing-value markers and fields absent from short records become empty strings.
    """
    return records_with_layout.withColumn(
        "fields", split_fields(col("line_text"))
    ).select(
        *keep,
        *[
            missing_to_empty(get("fields", col(position) - 1)).alias(name)
            for name, position in zip(
                invoice.RAW_COLUMNS, POSITION_COLUMNS, strict=True
            )
        ],
    )


def summarize_records(file_records: DataFrame) -> DataFrame:
    """Return each file's layout, `file_fault` and record counts from `csv_files.read_records`.

    Reads only the header text, not the record text.
    """
    is_record = (col("line_no") > 0).alias("is_record")
    bucket = when(col("is_record"), struct("field_cnt", "count"))
    files = (
        file_records.groupBy(
            "file_id", "file_fault", "header_line", "field_cnt", is_record
        )
        .count()
        .groupBy("file_id", "file_fault")
        .agg(
            F.max("header_line").alias("header_line"),
            collect_list(bucket).alias("shapes"),
        )
    )

    def count_records(predicate: Callable[[Column], Column]) -> Column:
        matching_counts = F.filter(
            "shapes", lambda bucket: predicate(bucket.field_cnt)
        )["count"]
        return aggregate(matching_counts, lit(0).cast("bigint"), lambda acc, x: acc + x)

    counts = {
        "record_cnt": count_records(lambda field_cnt: lit(True)),
        "long_cnt": count_records(lambda field_cnt: field_cnt > col("header_cnt")),
        "unreadable_cnt": count_records(isnull),
    }
    return (
        parse_headers(files, keep=["file_fault", "shapes"])
        .withColumns(counts)
        .drop("shapes")
    )


def inspect_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's layout with its total, short, long and unparseable record counts."""
    layout = parse_headers(files)
    field_cnt = col("field_cnt")
    header_cnt = col("header_cnt")
    count = col("count")
    field_cnt_histogram = records(lines).groupBy("file_id", "field_cnt").count()
    return (
        layout.join(field_cnt_histogram, "file_id", "left")
        .groupBy(layout.columns)
        .agg(
            sum_counts(count).alias("record_cnt"),
            sum_counts(when(field_cnt < header_cnt, count)).alias("short_cnt"),
            sum_counts(when(field_cnt > header_cnt, count)).alias("long_cnt"),
            sum_counts(when(field_cnt.isNull(), count)).alias("unreadable_cnt"),
        )
    )


def preflight(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each file's header and records, and report whether ingest would accept it."""
    has_valid_records = col("long_cnt") + col("unreadable_cnt") == 0
    return (
        inspect_files(files, lines)
        .withColumn("would_ingest", (col("missing_headers") == "") & has_valid_records)
        .drop("unreadable_cnt", *POSITION_COLUMNS)
    )


def find_malformed_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header's, by file and record number."""
    counts = records(lines).select("file_id", "line_no", "field_cnt")
    numbered = with_row_number(
        counts, by=["file_id"], position=col("line_no"), name="record_no"
    )
    headers = (
        parse_headers(files)
        .filter(col("header_cnt") > 0)
        .select("file_id", "header_cnt")
    )
    is_short = col("field_cnt") < col("header_cnt")
    return (
        join_lookup(numbered, headers, ["file_id"])
        .filter(col("field_cnt") != col("header_cnt"))
        .select("file_id", "record_no", "field_cnt", "header_cnt")
        .withColumn("problem", when(is_short, "short").otherwise("long"))
    )


def count_missing_markers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the fields that ingest blanks, per ingestible file, header and missing-value marker."""
    parsed = records(lines).select(
        "file_id", split_fields(col("line_text")).alias("fields")
    )
    fields = parsed.withColumn("width", size("fields")).select(
        "file_id", "width", posexplode("fields").alias("index", "text")
    )
    marker = when(is_missing_marker(col("text")), col("text"))
    # Include every record's first field so the same scan detects records with too many fields.
    counts = (
        fields.filter(marker.isNotNull() | (col("index") == 0))
        .groupBy(
            "file_id", (col("index") + 1).alias("position"), marker.alias("marker")
        )
        .agg(F.count("*").alias("field_cnt"), F.max("width").alias("width"))
        .withColumn("width", F.max("width").over(Window.partitionBy("file_id")))
    )
    header_positions = melt(
        parse_headers(files).filter(col("missing_headers") == ""),
        ["file_id", "header_cnt"],
        "header_name",
        "position",
        dict(zip(invoice.HEADERS, map(col, POSITION_COLUMNS), strict=True)),
    )
    return (
        counts.join(header_positions, ["file_id", "position"])
        .filter(col("marker").isNotNull() & (col("width") <= col("header_cnt")))
        .select("file_id", "header_name", "marker", "field_cnt")
    )


def format_for_csv(invoices: DataFrame) -> DataFrame:
    """Format typed invoices as strings that cleaning can parse, aliased to their CSV headers."""
    text = {name: col(name).cast("string") for name in invoice.COLUMNS}
    text["time"] = substring("time", 1, len("HH:MM"))
    return invoices.select(
        [text[field.name].alias(field.header) for field in invoice.FIELDS]
    )
