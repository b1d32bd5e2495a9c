"""Tests for star schema surrogate keys, merging and validation."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import (
    assert_same_table,
    collect_by_key,
    collect_dicts,
    overwrite_table,
    run_sql,
)
from tillhouse.errors import ValidationError
from tillhouse.jobs import star
from tillhouse.queries import loading, loading_sql
from tillhouse.tables import FACT, STAGING

KEYS = [dimension.key for dimension in star.DIMENSIONS]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_star_schema_matches_flat_upsert_excluding_surrogate_keys(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    merged_df = loading.build_star_schema(spark, data_dir)
    assert_same_table(merged_df.drop(*KEYS), run_sql(data_dir, loading_sql.UPSERT_FACT))
    rows = collect_dicts(merged_df)
    for dimension in star.DIMENSIONS:
        pairs = {
            (row[dimension.key], tuple(map(row.get, dimension.labels))) for row in rows
        }
        assert len(pairs) == len(dict(pairs)) == len({member for _, member in pairs})
        assert all(key > 0 for key, _ in pairs)


def test_surrogate_keys_are_stable_and_duplicate_dimension_key_aborts_merge(warehouse):
    # Synthetic invoices. The merge yields a combination of customer attributes in neither table.
    overwrite_table(
        warehouse,
        FACT,
        [{"invoice_id": "a", "customer_type": "Normal", "gender": None}],
    )
    overwrite_table(
        warehouse,
        STAGING,
        [{"invoice_id": "a", "customer_type": "Member", "gender": "Male"}],
    )
    star.build_star(warehouse)
    (original_member,) = collect_dicts(warehouse.read(star.CUSTOMER.table))
    star.merge_into_star(warehouse, datetime(2025, 1, 1))
    members = collect_by_key(warehouse.read(star.CUSTOMER.table), "customer_type")
    assert members["Normal"] == original_member and members["Member"]["gender"] is None
    assert members["Member"]["customer_key"] > original_member["customer_key"]

    overwrite_table(
        warehouse,
        star.CUSTOMER.table,
        [original_member, original_member, members["Member"]],
    )
    release_before_merge = warehouse.current().number
    with pytest.raises(ValidationError, match="names 2 members"):
        star.merge_into_star(warehouse)
    assert warehouse.current().number == release_before_merge
