"""A merge-on-read Parquet table that supports upserts and deletes."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearwatch.operators.frames import with_columns, select_columns
from wearwatch.sources.folders import list_committed_writes, remove_owned_folder
from wearwatch.sources.tables import small_table, write_table

COMPACT_AFTER = 100


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table, stored as one Parquet directory per versioned change set.

    Each commit writes only the changed rows and becomes visible once Spark writes its success
    marker, so an interrupted job leaves the table unchanged. Reads return the latest row per key.
    Concurrent writers are not supported.

    Every ``compact_after`` commits (default ``COMPACT_AFTER``), the table is compacted into a full
    snapshot. Directories superseded by the previous snapshot are then deleted if this instance
    wrote them. Superseded directories from earlier runs are no longer read and can be expired.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    compact_after: int | None = None
    _written: set[tuple[int, str]] = field(
        default_factory=set, init=False, compare=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, keys: Sequence[str]
    ) -> "UpsertTable":
        """Open an existing table for reading, inferring its schema with partition columns last."""
        folders = cls(spark, folder, "", keys)._live_folders()
        if not folders:
            raise ValueError(f"{folder} holds no completed change")
        version, kind = folders[0]
        stored_df = spark.read.parquet(f"{folder}/{kind}/table_version={version}")
        return cls(spark, folder, stored_df.drop("_deleted").schema.toDDL(), keys)

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((version for version, _ in self._live_folders()), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to ``before``, a recent version."""
        folders = self._live_folders(before)
        df = self._scan(folders[:1])
        if len(folders) > 1:
            # The oldest directory holds most of the data, so anti-join it instead of ranking it.
            changes_df = self._scan(folders[1:])
            unchanged_df = df.join(
                select_columns(changes_df, self.keys), list(self.keys), "left_anti"
            )
            df = unchanged_df.unionByName(
                self._newest(changes_df) if len(folders) > 2 else changes_df
            )
        return select_columns(df.filter("NOT _deleted"), self._columns())

    def every_row(self, before: int | None = None) -> DataFrame:
        """Return all stored rows, including superseded ones. Unlike ``read``, needs no shuffle.

        Sufficient for columns that are immutable once their key has been written.
        """
        return self.every_version(before).drop("table_version")

    def every_version(self, before: int | None = None) -> DataFrame:
        """Like ``every_row``, with a ``table_version`` that is higher for a key's newer rows."""
        folders = self._live_folders(before)
        df = self._scan(folders[:1]).unionByName(self._scan(folders[1:]))
        return select_columns(
            df.filter("NOT _deleted"), [*self._columns(), "table_version"]
        )

    def write(
        self,
        upserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Commit one change set, in which each key must occur at most once.

        Uses the next version unless ``version`` is given. Writing an already committed version is
        a no-op, so retrying an interrupted step is idempotent.
        """
        folders = self._live_folders()
        latest_version = folders[-1][0] if folders else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        changes_df = with_columns(
            select_columns(upserts_df, self._columns()), _deleted="false"
        )
        if deletes_df is not None:
            tombstones_df = with_columns(
                select_columns(deletes_df, self.keys), _deleted="true"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._store(changes_df, "changes", version)
        if len(folders) >= (self.compact_after or COMPACT_AFTER):
            self.compact(self.read())

    def compact(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new snapshot, unless nothing has changed since the last one.

        Each file is sorted by key so that selective lookups can skip most Parquet pages.
        """
        version, kind = self._live_folders()[-1]
        if kind == "snapshots":
            return
        previous_snapshot = max(self._completed("snapshots"), default=(-1, ""))
        sorted_df = select_columns(rows, self._columns()).sortWithinPartitions(
            *self.partition_by, *self.keys
        )
        self._store(with_columns(sorted_df, _deleted="false"), "snapshots", version)
        # A change set sorts before the snapshot of the same version, which includes it.
        for superseded in [
            commit for commit in self._written if commit < previous_snapshot
        ]:
            remove_owned_folder(self.spark, self._path(*superseded))
            self._written.remove(superseded)

    def _store(self, rows: DataFrame, kind: str, version: int) -> None:
        write_table(rows, self._path(version, kind), self.partition_by)
        self._written.add((version, kind))

    def _path(self, version: int, kind: str) -> str:
        return f"{self.folder}/{kind}/table_version={version}"

    def _completed(self, kind: str, before: int | None = None) -> list[tuple[int, str]]:
        names = list_committed_writes(self.spark, f"{self.folder}/{kind}")
        versions = sorted(int(name.partition("=")[2]) for name in names)
        return [
            (version, kind)
            for version in versions
            if before is None or version < before
        ]

    def _live_folders(self, before: int | None = None) -> list[tuple[int, str]]:
        """Return the latest snapshot and later change sets as ascending (version, kind) pairs."""
        snapshot = self._completed("snapshots", before)[-1:]
        base_version = snapshot[0][0] if snapshot else -1
        return snapshot + [
            commit
            for commit in self._completed("changes", before)
            if commit[0] > base_version
        ]

    def _scan(self, folders: Sequence[tuple[int, str]]) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, table_version bigint"
        if not folders:
            return small_table(self.spark, [], schema)
        base_path = f"{self.folder}/{folders[0][1]}"
        paths = [f"{base_path}/table_version={version}" for version, _ in folders]
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY table_version DESC"
        return (
            with_columns(changes_df, _age=f"row_number() OVER ({window})")
            .filter("_age = 1")
            .drop("_age")
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
