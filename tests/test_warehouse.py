"""Tests for publishing warehouse releases and storing intermediate results."""

from __future__ import annotations

import shutil

import pytest

from tests.support import collect_by_key, make_dataframe, overwrite_table, write_parquet
from tillhouse.errors import ConcurrentPublishError, TableNotFoundError
from tillhouse.jobs import layouts
from tillhouse.sources.data_folder import read_table
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import FACT, LOG, STAGING


def invoices(*ids: str) -> list[dict]:
    return [{"invoice_id": invoice_id} for invoice_id in ids]


def test_multi_table_publish_is_atomic(spark, warehouse):
    overwrite_table(warehouse, FACT, invoices("old"))
    with pytest.raises(InterruptedError), warehouse.draft() as draft:
        draft.replace(STAGING, make_dataframe(spark, STAGING, invoices("new")))
        draft.append(FACT, make_dataframe(spark, FACT, invoices("new")))
        raise InterruptedError
    assert [*collect_by_key(warehouse.read(FACT))] == ["old"]
    with pytest.raises(TableNotFoundError):
        read_table(spark, warehouse.root, STAGING)


def test_reader_snapshot_is_isolated_from_later_publishes(spark, warehouse):
    overwrite_table(warehouse, FACT, invoices("old"))
    snapshot_df = warehouse.read(FACT)
    overwrite_table(warehouse, FACT, invoices("new"))
    assert [*collect_by_key(snapshot_df)] == ["old"]
    assert [*collect_by_key(read_table(spark, warehouse.root, FACT))] == ["new"]


def test_concurrent_publish_rejects_stale_draft(warehouse):
    with pytest.raises(ConcurrentPublishError), warehouse.draft() as stale_draft:
        stale_draft.create(LOG)
        overwrite_table(warehouse, FACT, invoices("faster"))
    assert warehouse.current().has(FACT) and not warehouse.current().has(LOG)


def test_copied_warehouse_reads_its_own_files(spark, tmp_path):
    overwrite_table(Warehouse(spark, tmp_path / "original"), FACT, invoices("a"))
    shutil.copytree(tmp_path / "original", tmp_path / "duplicate")
    files = Warehouse(spark, tmp_path / "duplicate").read(FACT).inputFiles()
    assert files and all("/duplicate/" in file for file in files)


def test_compaction_limits_folder_count_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.FOLDERS_PER_COMPACTION", 3)
    folder_counts = []
    for invoice_id in "abcdefghij":
        with warehouse.draft() as draft:
            draft.accrue(
                FACT,
                warehouse.write(
                    FACT, make_dataframe(spark, FACT, invoices(invoice_id))
                ),
            )
        folder_counts.append(len(warehouse.current().folders(FACT)))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_by_key(warehouse.read(FACT)).keys() == {*"abcdefghij"}


def test_unused_folders_excludes_retained_releases(warehouse):
    overwrite_table(warehouse, FACT, invoices("a"))
    old_folders = warehouse.current().folders(FACT)
    layouts.change_layout(warehouse, layouts.Monthly())
    assert warehouse.unused_folders(kept_releases=1) == old_folders
    assert warehouse.unused_folders(kept_releases=2) == []


def test_registering_external_data_resets_table_layout(warehouse, tmp_path):
    layouts.change_layout(warehouse, layouts.Bucketed(2))
    warehouse.adopt(
        {FACT: [write_parquet(tmp_path / "fact.parquet", FACT, invoices("a"))]}
    )
    assert layouts.get_layout(warehouse.current()) == layouts.Plain()
    with pytest.raises(FileNotFoundError):
        warehouse.adopt({FACT: [str(tmp_path / "absent")]})


def test_temporary_results_use_checkpoint_dir_and_are_deleted_on_exit(spark, warehouse):
    retained_df = materialize(spark.range(3))
    with temporary_results():
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert warehouse.files.qualify(file).startswith(
            warehouse.files.qualify(checkpoint_dir)
        )
    assert not warehouse.files.exists(file)
    assert retained_df.count() == 3
