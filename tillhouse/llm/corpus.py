"""Shared Spark helpers for corpus tables, document keys, holdout splits and labels.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Operators select the
columns they need before adding their own, so extra input columns cannot cause name collisions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.files import literal_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes documents even if an id is null or shared by different texts.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(
        literal_path(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def document_key() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def is_held_out(one_in: int) -> Column:
    """Return whether a row's `doc_id` is in the holdout set. Null ids are never held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % one_in == 0, lit(False))


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results` to `docs`, nesting each original row in a `document` struct.

    `results` must be materialized and have at most one row per `DOCUMENT_KEY`. It should list
    only flagged documents, as a table small enough to broadcast avoids shuffling the texts.
    """
    keyed_docs = docs.select(*document_key(), struct("*").alias("document"))
    return join_lookup(keyed_docs, results, DOCUMENT_KEY, "left")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by hash, returning `doc_id`, `label` and `text`.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the highest label
    and the first text in sort order.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
