"""Star schema for reporting: four dimensions and an invoice fact table with surrogate keys.

A member is a distinct combination of its dimension's attributes, treating null as a regular value.
Members are never rekeyed or deleted, and new members get keys greater than all existing keys.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse import invoice
from tillhouse.errors import ValidationError
from tillhouse.functions.moments import timestamp_literal, utc_now
from tillhouse.jobs.file_merge import upsert_files
from tillhouse.operators.joins import (
    join_lookup,
    measure,
    prefilter,
    get_shuffle_partitions,
)
from tillhouse.operators.reshape import labelled_union
from tillhouse.plans.merging import REFRESHED_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Draft, Release, Warehouse
from tillhouse.tables import FACT, STAGING, Table, typed_ddl


class Dimension(NamedTuple):
    """A dimension's name and the attribute columns (`labels`) that form its natural key."""

    name: str
    labels: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def table(self) -> Table:
        """The dimension table definition."""
        return Table(
            "star", f"dim_{self.name}", f"{self.key} bigint, {typed_ddl(self.labels)}"
        )


CUSTOMER = Dimension("customer", ("customer_type", "gender"))
DIMENSIONS = (
    Dimension("shop", ("city", "branch")),
    CUSTOMER,
    Dimension("product", ("product_line",)),
    Dimension("payment", ("payment",)),
)

_SURROGATE_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
_DIMENSION_ATTRIBUTES = tuple(
    attribute for dimension in DIMENSIONS for attribute in dimension.labels
)
_FACT_COLUMNS = tuple(
    name for name in invoice.COLUMNS if name not in _DIMENSION_ATTRIBUTES
)

STAR_FACT = Table(
    "star",
    "fact_sales",
    ", ".join([typed_ddl(_FACT_COLUMNS), *[f"{key} bigint" for key in _SURROGATE_KEYS]])
    + ", loaded_at timestamp_ntz",
)


def build_star(warehouse: Warehouse) -> None:
    """Build the star schema from the flat fact table. Rebuilds preserve existing surrogate keys."""
    with warehouse.draft() as txn:
        txn.replace(STAR_FACT, _assign_surrogate_keys(txn, txn.read(FACT)))
        _check_keys(txn)


def merge_into_star(warehouse: Warehouse, batch_time: datetime | None = None) -> None:
    """Upsert the staging table into the star schema, using the flat fact table's merge rules.

    Dimensions and facts are committed atomically. Raises `ValidationError` and commits nothing
    unless every surrogate key resolves to exactly one dimension member.
    """
    with warehouse.draft() as txn:
        staged_df = txn.read(STAGING).withColumn(
            "loaded_at", timestamp_literal(batch_time or utc_now())
        )
        batch_df = materialize(
            _assign_surrogate_keys(
                txn, materialize(_with_stored_gender(txn, staged_df))
            )
        )
        update_columns = [
            *_SURROGATE_KEYS,
            *[name for name in REFRESHED_COLUMNS if name not in _DIMENSION_ATTRIBUTES],
        ]
        upsert_files(
            txn, STAR_FACT, batch_df, measure(batch_df), "invoice_id", update_columns
        )
        _check_keys(txn)


def read_star(snapshot: Release) -> DataFrame:
    """Return every invoice with its surrogate keys and joined dimension attributes."""
    df = snapshot.read(STAR_FACT)
    for dimension in DIMENSIONS:
        df = join_lookup(df, snapshot.read(dimension.table), [dimension.key])
    return df.select("invoice_id", *_SURROGATE_KEYS, *invoice.COLUMNS[1:], "loaded_at")


def _with_stored_gender(snapshot: Release, staged_df: DataFrame) -> DataFrame:
    """Preserve the stored gender of existing invoices, since their customer key depends on it."""
    existing_df = snapshot.read(STAR_FACT).select("invoice_id", CUSTOMER.key)
    joined_df = staged_df.join(
        prefilter(existing_df, staged_df, "invoice_id"), "invoice_id", "left"
    )
    genders_df = snapshot.read(CUSTOMER.table).select(
        CUSTOMER.key, col("gender").alias("kept")
    )
    gender = when(isnull(CUSTOMER.key), col("gender")).otherwise(col("kept"))
    resolved_df = join_lookup(joined_df, genders_df, [CUSTOMER.key], "left").withColumn(
        "gender", gender
    )
    return resolved_df.select(staged_df.columns)


def _assign_surrogate_keys(txn: Draft, invoices_df: DataFrame) -> DataFrame:
    """Insert missing dimension members, then replace dimension attributes with surrogate keys."""
    attributes_df = materialize(invoices_df.select(*_DIMENSION_ATTRIBUTES).distinct())
    for dimension in DIMENSIONS:
        _add_members(txn, dimension, attributes_df)
        invoices_df = join_lookup(
            invoices_df, txn.read(dimension.table), dimension.labels
        )
    return invoices_df.drop(*_DIMENSION_ATTRIBUTES)


def _add_members(txn: Draft, dimension: Dimension, attributes_df: DataFrame) -> None:
    """Insert new members, interleaving keys across hash partitions to avoid a global window."""
    members_df = txn.read_or_empty(dimension.table)
    max_key = members_df.agg(zeroifnull(F.max(dimension.key))).scalar()
    partition_cnt = get_shuffle_partitions(txn.spark)
    partition_id = pmod(xxhash64(*dimension.labels), lit(partition_cnt))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(partition_id).orderBy(*dimension.labels))
        .cast("bigint")
    )
    new_members_df = attributes_df.select(*dimension.labels).subtract(
        members_df.select(*dimension.labels)
    )
    keyed_df = new_members_df.withColumn(
        dimension.key, max_key + (row_number - 1) * partition_cnt + partition_id + 1
    )
    txn.accrue(dimension.table, txn.warehouse.write(dimension.table, keyed_df))


def _check_keys(snapshot: Release) -> None:
    foreign_keys_df = snapshot.read(STAR_FACT).unpivot(
        [], list(_SURROGATE_KEYS), "dimension", "key"
    )
    keys_by_dimension = {
        dim.key: snapshot.read(dim.table).select(dim.key).toDF("key")
        for dim in DIMENSIONS
    }
    members_df = labelled_union("dimension", keys_by_dimension).withColumn(
        "is_member", lit(True)
    )
    violation = (
        foreign_keys_df.unionByName(members_df, allowMissingColumns=True)
        .groupBy("dimension", "key")
        .agg(count("is_member").alias("member_cnt"))
        .filter(col("member_cnt") != 1)
        .first()
    )
    if violation:
        raise ValidationError(
            f"{violation.dimension} {violation.key} names {violation.member_cnt} members"
        )
