"""Tables that write each version to a new folder, so that a failed write cannot corrupt them.

Superseded versions are not deleted; cleanup is left to the storage retention policy.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import takewhile
from operator import le

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerscore.errors import MissingInputError
from offerscore.primitives.changes import (
    DELETE,
    INSERT,
    UPDATE,
    DiffPredicate,
    any_difference,
    diff_tables,
)
from offerscore.primitives.staging import checkpoint_with_metrics
from offerscore.sources.folders import Folder, empty_table

# Number of change sets in one tier of a keyed table that triggers compaction.
CHANGE_SETS_PER_MERGE = 16
# With three tiers, a table is fully rewritten once every 4,096 micro-batches.
STREAM_TIERS = 3


class VersionedTable:
    """A table that is fully replaced on each write. Readers see the latest committed version."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def version_folder(self, version: int) -> Folder:
        return self.folder / f"version={version}"

    def versions(self, before: int | None = None) -> Iterator[int]:
        """Yield the committed versions, newest first."""
        for version in sorted(
            map(int, self.folder.partition_values("version")), reverse=True
        ):
            if (before is None or version < before) and self.version_folder(
                version
            ).is_finished():
                yield version

    def latest(self, before: int | None = None) -> int | None:
        return next(self.versions(before), None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state before a given version; empty if not yet written."""
        latest = self.latest(before)
        return self.read_versions([] if latest is None else [latest]).drop("version")

    def require(self, version: int) -> DataFrame:
        """Read a specific version, raising ``MissingInputError`` if it is not committed."""
        if not self.version_folder(version).is_finished():
            raise MissingInputError(f"{self.version_folder(version).path} is missing")
        return self.read(before=version + 1)

    def read_versions(self, versions: list[int]) -> DataFrame:
        """Read several versions into one DataFrame with a ``version`` column."""
        spark = self.folder.spark
        schema = f"{self.schema}, version bigint"
        if not versions:
            return empty_table(spark, schema)
        paths = [self.version_folder(version).path for version in versions]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write the rows as the given version (default: the next version)."""
        target = self.version_folder(
            _next_version(self.latest()) if version is None else version
        )
        rows.select(*self.columns).write.parquet(target.path, "overwrite")
        target.mark_finished()


class KeyedTable:
    """A merge-on-read table with one row per key; upserts and deletes write only the changed rows.

    It consists of a full snapshot plus subsequent change sets. Writers that may retry, such as
    streams, pass a version for idempotency: an already committed version is not applied again.
    Change sets are compacted tier by tier, and the last tier into a new snapshot, which limits
    the number of folders a reader has to open.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: list[str],
        num_tiers: int = 1,
        compaction_threshold: int = CHANGE_SETS_PER_MERGE,
    ):
        self.key = key
        self._sets_per_merge = compaction_threshold
        self._copies = VersionedTable(folder / "rows", schema)
        names = ["changes", *[f"merged_changes_{tier}" for tier in range(1, num_tiers)]]
        self._tiers = [
            VersionedTable(folder / name, f"{schema}, action string") for name in names
        ]

    def latest(self) -> int | None:
        """Return the latest committed version, or None if nothing has been written."""
        latest_versions = [table.latest() for table in (self._copies, *self._tiers)]
        return max(
            (version for version in latest_versions if version is not None),
            default=None,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state before a given version; empty if not yet written."""
        snapshot = self._copies.read(before)
        pending = self._pending(before).items()
        change_sets = [
            tier.read_versions(versions) for tier, versions in pending if versions
        ]
        if not change_sets:
            return snapshot
        changes = reduce(DataFrame.unionByName, change_sets)
        upserts = changes.filter(F.col("action") != DELETE).drop("action")
        rows = (
            snapshot.withColumn("version", F.lit(-1)).unionByName(upserts).alias("row")
        )
        updates_and_deletes = changes.filter(F.col("action") != INSERT).alias("later")
        same_key = [F.col(f"row.{name}") == F.col(f"later.{name}") for name in self.key]
        is_superseded = [*same_key, F.col("row.version") < F.col("later.version")]
        return rows.join(updates_and_deletes, is_superseded, "left_anti").drop(
            "version"
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the entire table with ``rows``."""
        self._copies.write(rows, _next_version(self.latest()))

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert the rows, replacing existing rows with the same key."""
        self.apply(rows.withColumn("action", F.lit(UPDATE)), version)

    def apply(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply at most one insert, update or delete per key, as given by the ``action`` column."""
        latest = self.latest()
        version = _next_version(latest) if version is None else version
        if latest is None:
            self._copies.write(changes.filter(F.col("action") != DELETE), version)
        elif version > latest:
            self._tiers[0].write(changes, version)
            self._merge_full_tiers(version)

    def bring_to(
        self, desired_df: DataFrame, diff_predicate: DiffPredicate = any_difference
    ) -> DataFrame:
        """Sync the table to ``desired_df`` by writing only the changes, and return them."""
        diff_df = diff_tables(self.read(), desired_df, self.key, diff_predicate)
        changes, metrics = checkpoint_with_metrics(diff_df, count=F.count("*"))
        if metrics["count"]:
            self.apply(changes)
        return changes

    def _pending(self, before: int | None = None) -> dict[VersionedTable, list[int]]:
        """Return each tier's versions not yet compacted into the snapshot or a higher tier."""
        min_version = _next_version(self._copies.latest(before))
        pending = {}
        for tier in reversed(self._tiers):
            pending[tier] = list(
                takewhile(partial(le, min_version), tier.versions(before))
            )
            min_version = max(pending[tier], default=min_version - 1) + 1
        return pending

    def _merge_full_tiers(self, version: int) -> None:
        for tier, next_tier in zip(self._tiers, [*self._tiers[1:], None], strict=True):
            versions = self._pending()[tier]
            if len(versions) < self._sets_per_merge:
                return
            if next_tier is None:
                self._copies.write(self.read(), version)
            else:
                next_tier.write(
                    self._last_changes(tier.read_versions(versions)), version
                )

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        latest_change = F.max_by(F.struct("*"), "version").alias("last")
        compacted = changes.groupBy(*self.key).agg(
            latest_change, F.count("*").alias("_changes")
        )
        # An insert after a delete becomes an update, so that it still supersedes the deleted row.
        is_reinsert = (F.col("action") == INSERT) & (F.col("_changes") > 1)
        action = F.when(is_reinsert, UPDATE).otherwise(F.col("action"))
        return compacted.select("last.*", "_changes").withColumn("action", action)


def _next_version(version: int | None) -> int:
    return 0 if version is None else version + 1
