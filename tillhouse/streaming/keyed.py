"""Tables with one current row per key and upserts cheap enough to run on every micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import filter_by_keys
from tillhouse.sources.warehouse import Draft, Release
from tillhouse.tables import Table

# Compact a table after this many upserts to remove superseded row versions.
UPDATES_PER_REWRITE = 32


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts are appended, and reads return the latest row per key."""

    table: Table
    keys: tuple[str, ...]

    @property
    def stored(self) -> Table:
        """The physical table, with the snapshot version that wrote each row in `release`."""
        schema = f"{self.table.schema}, release bigint"
        return Table(
            self.table.namespace, self.table.name, schema, lookup_key=self.keys[0]
        )

    def read(self, snapshot: Release) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame before the first upsert."""
        return self._newest(snapshot, snapshot.read_or_empty(self.stored)).drop(
            "release"
        )

    def read_keys(self, snapshot: Release, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows that match `keys_df` on the first key column.

        For a small set of keys, Bloom filters let the scan skip non-matching row groups.
        """
        versions_df = filter_by_keys(
            snapshot.read_or_empty(self.stored), keys_df, self.keys[0]
        )
        return self._newest(snapshot, versions_df).drop("release")

    def update(self, txn: Draft, rows: DataFrame) -> DataFrame:
        """Upsert rows, which must be unique by key, and return them read back from storage."""
        versioned_df = rows.withColumn("release", lit(txn.number).cast("bigint"))
        appended_df = txn.append(self.stored, versioned_df)
        if len(txn.folders(self.stored)) > UPDATES_PER_REWRITE:
            txn.replace(self.stored, self._newest(txn, txn.read(self.stored)))
        return appended_df.drop("release")

    def _newest(self, snapshot: Release, versions_df: DataFrame) -> DataFrame:
        if len(snapshot.folders(self.stored)) <= 1:
            return versions_df
        return keep_last(versions_df, self.keys, ["release"])
