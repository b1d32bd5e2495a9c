"""Shared streaming utilities: a Parquet file source and an exactly-once warehouse sink."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.files import literal_path
from tillhouse.sources.warehouse import Draft, Warehouse
from tillhouse.tables import Table

# Use RocksDB because streaming state is never evicted and would outgrow the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, *, max_files: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files under `path` as a stream.

    `max_files` limits the files per micro-batch. By default, each reads all available files.
    """
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Late data is always accepted, so effectively disable the file age limit.
    return reader.option("maxFileAge", "36500d").parquet(literal_path(str(path)))


def publish_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch in its own transaction.

    Each commit also records the batch ID. Spark may replay a micro-batch after a restart, but
    batches that were already committed are skipped, so each takes effect exactly once.

    With a trigger `interval` such as "1 minute", the query runs indefinitely. Without one, it
    processes all available data and stops; the next run resumes from the checkpoint.
    """
    batch_id_key = f"stream.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.draft() as txn:
            if batch_id > txn.notes.get(batch_id_key, -1):
                process_batch(txn, batch_df)
                txn.notes[batch_id_key] = batch_id
            else:
                # Spark commits streaming state only when the batch's rows are consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default queries started in this block to RocksDB state, respecting existing session config."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
