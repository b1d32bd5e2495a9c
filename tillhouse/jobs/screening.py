"""Optional steps between ingest and transform: quarantine, repair and new-invoice detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tillhouse import invoice
from tillhouse.operators import bloom
from tillhouse.plans.raw_profile import rejected_rows
from tillhouse.plans.repair import repair_rows, rekey_placeholders
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import FACT, RAW, RAW_COLUMNS_DDL, Table

REJECTED_ROWS = Table(
    "etl", "rejected_rows", f"raw_id bigint, reason string, {RAW_COLUMNS_DDL}"
)
QUARANTINED_PLACEHOLDER_ROWS = Table("etl", "set_aside_rows", REJECTED_ROWS.schema)
KEY_FILTER = Table("dw", "invoice_key_filter", bloom.SCHEMA)

_FILTER_METADATA_KEY = f"{KEY_FILTER}.source"


def quarantine_rejected_rows(warehouse: Warehouse) -> None:
    """Write the raw rows that cleaning drops to `REJECTED_ROWS`, with their rejection reasons."""
    with warehouse.draft() as txn:
        txn.replace(REJECTED_ROWS, rejected_rows(txn.read(RAW)))


def repair_raw(
    warehouse: Warehouse, placeholders: Sequence[str] = invoice.PLACEHOLDER_IDS
) -> None:
    """Repair malformed fields in the raw table and replace placeholder ids with generated ones.

    Placeholder rows that would fail the batch go to `QUARANTINED_PLACEHOLDER_ROWS` instead, so a
    valid batch stays valid. The original rows remain available in the previous snapshot.
    """
    with warehouse.draft() as txn:
        repaired_df = repair_rows(txn.read(RAW)).drop("mended_columns")
        target_table = when(isnull("reason"), RAW.name).otherwise(
            QUARANTINED_PLACEHOLDER_ROWS.name
        )
        rekeyed_df = rekey_placeholders(repaired_df, placeholders).withColumn(
            "table", target_table
        )
        folders = warehouse.write_split(RAW, rekeyed_df, "table")
        txn.point(RAW, [folders[RAW.name]] if RAW.name in folders else [])
        if QUARANTINED_PLACEHOLDER_ROWS.name in folders:
            txn.accrue(
                QUARANTINED_PLACEHOLDER_ROWS, folders[QUARANTINED_PLACEHOLDER_ROWS.name]
            )


def refresh_key_filter(warehouse: Warehouse) -> None:
    """Rebuild the Bloom filter of the fact table's invoice ids if it is missing or stale."""
    with warehouse.draft() as txn:
        if txn.notes.get(_FILTER_METADATA_KEY, {}).get("built_from") != txn.folders(
            FACT
        ):
            fact_df = txn.read(FACT)
            block_cnt = bloom.required_block_count(fact_df.count())
            txn.replace(KEY_FILTER, bloom.build(fact_df, "invoice_id", block_cnt))
            txn.notes[_FILTER_METADATA_KEY] = {
                "built_from": txn.folders(FACT),
                "block_cnt": block_cnt,
            }


def flag_known_invoices(warehouse: Warehouse) -> DataFrame:
    """Flag each raw row that has an id with `maybe_known`. False means it is definitely new.

    The lookup uses only the Bloom filter, which takes about 1.5 bytes per stored invoice.
    """
    refresh_key_filter(warehouse)
    snapshot = warehouse.current()
    raw_df = snapshot.read(RAW).filter(invoice.has_id())
    ids_df = raw_df.select("raw_id", col("invoice_id_text").alias("invoice_id"))
    block_cnt = snapshot.notes[_FILTER_METADATA_KEY]["block_cnt"]
    return bloom.probe(
        ids_df, "invoice_id", snapshot.read(KEY_FILTER), block_cnt, "maybe_known"
    )
