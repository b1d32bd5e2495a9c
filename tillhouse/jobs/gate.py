"""Post-merge quality gate that checks the fact table for duplicate invoice ids.

A successful validation is recorded in the snapshot metadata. A later merge retains only files that
contain none of the merged ids, so duplicates can only occur in the newly written files and checking
those is sufficient. A full scan is needed only on the first run or after an unvalidated change.
"""

from __future__ import annotations

import json
from decimal import Decimal
from hashlib import sha256
from typing import NamedTuple

from tillhouse.errors import ValidationError
from tillhouse.jobs.layouts import get_layout
from tillhouse.plans import checks
from tillhouse.plans.revenue import layer_report
from tillhouse.sources.files import plain_path
from tillhouse.sources.parquet import read_paths
from tillhouse.sources.warehouse import Draft, Release
from tillhouse.tables import FACT

_GATE_METADATA_KEY = f"{FACT}.passed_gate"


class FactTotals(NamedTuple):
    """Row count and total revenue of the fact table."""

    dw_cnt: int
    total_revenue: Decimal


def validate_fact_table(base_snapshot: Release, txn: Draft) -> FactTotals:
    """Validate the transaction's fact table after one merge into `base_snapshot`; return totals.

    Raises `ValidationError` if it contains duplicate invoice ids.
    """
    unvalidated_df = get_layout(txn).read(txn)
    totals = FactTotals(0, Decimal(0))
    if base_totals := _get_validated_totals(base_snapshot):
        old_files = _list_fact_files(base_snapshot)
        new_files = _list_fact_files(txn)
        if old_files & new_files:
            unvalidated_df = read_paths(
                txn.spark, sorted(new_files - old_files), FACT.schema
            )
            removed_totals = layer_report(
                read_paths(txn.spark, sorted(old_files - new_files), FACT.schema)
            ).first()
            totals = FactTotals(
                base_totals.dw_cnt - removed_totals.dw_cnt,
                base_totals.total_revenue - removed_totals.total_revenue,
            )

    metrics = checks.compute_publish_metrics(unvalidated_df).first()
    if metrics.repeated_key_cnt:
        raise ValidationError(
            f"the merged fact table repeats {metrics.repeated_key_cnt} invoice ids"
        )
    totals = FactTotals(
        totals.dw_cnt + metrics.dw_cnt, totals.total_revenue + metrics.total_revenue
    )
    txn.notes[_GATE_METADATA_KEY] = [
        _hash_fact_paths(txn),
        totals.dw_cnt,
        str(totals.total_revenue),
    ]
    return totals


def inherit_validation(txn: Draft, source_snapshot: Release) -> None:
    """Copy the validation metadata for a fact table restored from an earlier snapshot."""
    txn.notes[_GATE_METADATA_KEY] = source_snapshot.notes.get(_GATE_METADATA_KEY)


def _get_validated_totals(snapshot: Release) -> FactTotals | None:
    """Return the recorded totals if this exact fact table version passed validation, else None."""
    digest, dw_cnt, revenue = snapshot.notes.get(_GATE_METADATA_KEY) or (None, 0, 0)
    return (
        FactTotals(dw_cnt, Decimal(revenue))
        if digest == _hash_fact_paths(snapshot)
        else None
    )


def _hash_fact_paths(snapshot: Release) -> str:
    paths = [*map(snapshot.warehouse.relative, snapshot.folders(FACT))]
    return sha256(json.dumps(paths).encode()).hexdigest()


def _list_fact_files(snapshot: Release) -> set[str]:
    return set(map(plain_path, snapshot.read(FACT).inputFiles()))
