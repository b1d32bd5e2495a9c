"""Shared executor-side utilities: text batches stored as bytes and split into words with NumPy.

Batches are processed in chunks of a few megabytes, so a task's memory scales with the chunk size
or its longest text, whichever is larger. Texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.sources.shipping import ship_package

CHUNK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    A task holds several copies of a batch outside the JVM heap. The setting must not be restored
    afterwards, because the plans that need it are evaluated lazily.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def make_byte_mask(predicate: Callable[[int], bool]) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `predicate` to 1 and others to 0."""
    return bytes(predicate(value) for value in range(256))


WORD_BYTES = make_byte_mask(lambda value: value not in WHITE_SPACE)
CODE_POINT_STARTS = make_byte_mask(lambda value: not 0x80 <= value < 0xC0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Given list lengths, return the index of the parent list of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data`, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from `values`, split at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TextSpans:
    """Words or lines of a `TextBatch`: their bytes, byte offsets and index range for each text."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class TextBatch:
    """Texts in one contiguous UTF-8 buffer. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> TextBatch:
        """Build a batch from an Arrow array, treating nulls as empty texts."""
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> TextBatch:
        """Return the texts at the given indices."""
        return TextBatch.of(binary_array(self.data, self.bounds).take(indices))

    def lowered(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.bounds)

    def mask(self, byte_mask: bytes) -> np.ndarray:
        """Return whether each byte matches `byte_mask`, a table from `make_byte_mask`."""
        return np.frombuffer(self.data.translate(byte_mask), np.bool_)

    def code_points_before(self) -> np.ndarray:
        """Count the code points that start before each byte offset, including the end offset."""
        return lengths_to_offsets(self.mask(CODE_POINT_STARTS))

    def runs(self, byte_mask: bytes = WORD_BYTES) -> TextSpans:
        """Find the maximal runs of bytes matching `byte_mask` within each text."""
        is_match = self.mask(byte_mask)
        continues_run = np.zeros(len(is_match) + 1, np.bool_)
        continues_run[1:-1] = is_match[1:] & is_match[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(is_match & ~continues_run[:-1])
        ends = np.flatnonzero(is_match & ~continues_run[1:]) + 1
        delimiters = bytes(value for value in range(256) if not byte_mask[value])
        values = binary_array(
            self.data.translate(None, delimiters), lengths_to_offsets(ends - starts)
        )
        return TextSpans(values, starts, ends, np.searchsorted(starts, self.bounds))


def chunks(
    array: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, texts) chunks of about `chunk_bytes`. A longer text gets its own chunk."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(array), 0).to_numpy())
    start = 0
    while start < len(array):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield slice(start, stop), TextBatch.of(array[start:stop])
        start = stop
    # Arrow's allocator would otherwise retain freed memory, doubling the worker's footprint.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., Mapping[str, object]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column, plus any extra columns, to a `schema` struct.

    `compute` takes a chunk's `TextBatch` and the extra columns' Arrow arrays, and returns a mapping
    from field name to values.
    """
    prepare_workers(spark)
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice, texts in chunks(columns[0], chunk_bytes):
            values = compute(texts, *[column[row_slice] for column in columns[1:]])
            arrays = [pa.array(values[field.name], field.type) for field in arrow_type]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, result_type)
