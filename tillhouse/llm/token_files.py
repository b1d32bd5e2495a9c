"""Stores token ids in Parquet files laid out for selective reads.

    <folder>/tokens   one row per document: doc_id, shard, shard_offset, n_tokens, token_ids
    <folder>/shards   one row per file: start offset, token count, max document length, doc id range

Files are range-partitioned and sorted by `doc_id`. Token ids are a list column with dictionary or
delta encoding, and the other columns are delta encoded. Row groups and pages are small and have
page indexes, so a filter on a document or a token position decodes only the pages that it needs,
and a read without `token_ids` skips that column entirely. `shards` is written last: a folder
without it is an incomplete write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    min_by,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm.texts import lengths_to_offsets, chunks, list_array, prepare_workers
from tillhouse.llm.tokenizer import CHUNK_BYTES, Vocabulary
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.running import SUM, with_running_aggregate
from tillhouse.sources.parquet import read_paths

_TOKENS_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
_SHARDS_SCHEMA = (
    "shard int, shard_start bigint, shard_tokens bigint, longest bigint, "
    "first_doc_id bigint, last_doc_id bigint"
)


@dataclass(frozen=True)
class Layout:
    """Parquet sizing and encoding settings. A page is the smallest unit a reader has to decode."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the Spark writer options. Parquet v2 delta-encodes non-dictionary columns."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        layout: Layout = Layout(),
    ) -> None:
        """Encode each text in full, append `end_id`, and write the token ids sorted by `doc_id`.

        Texts are range-partitioned in one shuffle before encoding, since token ids take more space.
        A null or empty text yields only `end_id`. Rows with duplicate ids are all written, ordered
        by text hash; null ids sort last. Empty input gives empty tables. The folder must be new.
        """
        prepare_workers(self.spark)
        # The last key is only a salt, so that heavily duplicated rows can span several files.
        sort_keys = [asc_nulls_last("doc_id"), col("text_hash"), col("origin")]
        (
            docs.select(col("doc_id").cast("bigint"), "text")
            .withColumns(
                {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(partial(_encode_shard, vocabulary, end_id), _TOKENS_SCHEMA)
            .write.options(**layout.options())
            .parquet(f"{self.folder}/tokens")
        )
        shards = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.sum("n_tokens").alias("shard_tokens"),
                F.max("n_tokens").alias("longest"),
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
            )
        )
        with_running_aggregate(
            shards,
            SUM,
            col("shard_tokens"),
            by=[],
            position=col("shard"),
            name="shard_start",
        ).write.parquet(f"{self.folder}/shards")

    def shards(self) -> DataFrame:
        """Read the shard index."""
        return read_paths(self.spark, [f"{self.folder}/shards"], _SHARDS_SCHEMA)

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

        Supports predicate pushdown on `doc_id` and column pruning.
        """
        return self._positioned(self._tokens())

    def between(self, start: int, stop: int) -> DataFrame:
        """Like `documents`, but sliced to the global token range `[start, stop)`."""
        shard = col("shard")
        shard_start = col("shard_start")
        offset = col("shard_offset")
        first_shard, last_shard, lower_bound, upper_bound = (
            self.shards()
            .filter((shard_start < stop) & (shard_start + col("shard_tokens") > start))
            .agg(
                F.min(shard),
                F.max(shard),
                min_by(start - shard_start - col("longest"), shard),
                stop - F.max(shard_start),
            )
            .first()
        )
        tokens = self._tokens().filter(
            ((shard > first_shard) | ((shard == first_shard) & (offset > lower_bound)))
            & ((shard < last_shard) | ((shard == last_shard) & (offset < upper_bound)))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        sliced_columns = {"start": slice_start, "n_tokens": length, "token_ids": ids}
        return self._positioned(tokens).filter(length > 0).withColumns(sliced_columns)

    def checksums(self) -> DataFrame:
        """Like `documents`, but replace `token_ids` with `ids_crc32` (over little-endian int32)."""
        prepare_workers(self.spark)
        checksum = arrow_udf(_crc32, "bigint")("token_ids")
        return self.documents().withColumn("ids_crc32", checksum).drop("token_ids")

    def _tokens(self) -> DataFrame:
        return read_paths(self.spark, [f"{self.folder}/tokens"], _TOKENS_SCHEMA)

    def _positioned(self, tokens: DataFrame) -> DataFrame:
        joined = join_lookup(
            tokens, self.shards().select("shard", "shard_start"), ["shard"]
        )
        start = (col("shard_start") + col("shard_offset")).alias("start")
        return joined.select("doc_id", start, "n_tokens", "token_ids")


def _encode_shard(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    shard_offset = 0
    for batch in batches:
        for row_slice, texts in chunks(batch["text"], CHUNK_BYTES):
            encoded = vocabulary.encode(texts)
            ids = np.insert(encoded.ids, encoded.bounds[1:], end_id)
            offsets = encoded.bounds + np.arange(len(texts) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": np.full(len(texts), shard, np.int32),
                    "shard_offset": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": list_array(ids, offsets),
                }
            )
            shard_offset += len(ids)


def _crc32(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
