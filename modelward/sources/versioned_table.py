"""A versioned Parquet table with atomic appends and upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelward.operators.joins import union_by_name
from modelward.sources.folders import list_completed_folders
from modelward.sources.sinks import replace_folder
from modelward.sources.tables import InputError

# Folder name suffixes, chosen so that a version's snapshot sorts after its change set.
_SNAPSHOT, _CHANGES = "snapshot", "changes"


class VersionedTable:
    """A single-writer table stored as numbered folders, each a full snapshot or a change set.

    A folder is visible only once Spark has marked it complete, so readers never see a partial
    version and an interrupted write can be retried. A read applies ``merge`` to the latest snapshot
    plus later change sets. ``merge`` deduplicates rows by key and must accept its own output;
    without it the table is append-only.

    The cost of a commit is proportional to its changes. Every ``snapshot_every``-th commit writes a
    merged snapshot instead, which keeps reads cheap. Old versions are never deleted here; see
    ``superseded``.

    With ``partition_by``, each version is partitioned by those integer columns. ``schema`` is then
    required, because an empty version has no file to infer it from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 16,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.merge = merge
        self.snapshot_every = snapshot_every
        self.partition_by = partition_by
        self._schema: StructType | str | None = schema
        self._folders = sorted(list_completed_folders(spark, path))

    @property
    def next_version(self) -> int:
        """The version number following the latest commit, or 0 for a new table."""
        return int(self._folders[-1].split("-")[0]) + 1 if self._folders else 0

    @property
    def n_changes(self) -> int:
        """The number of change sets committed since the latest snapshot."""
        return sum(name.endswith(_CHANGES) for name in self._live())

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        active = self._live()
        if not active:
            raise InputError(f"nothing has been committed to {self.path}")
        df = self._scan(active)
        return (
            df
            if self.merge is None or active[-1].endswith(_SNAPSHOT)
            else self.merge(df)
        )

    def commit(self, changes: DataFrame, version: int | None = None) -> bool:
        """Commit ``changes`` as ``version`` (default: next); return False if already committed."""
        version = self.next_version if version is None else version
        if version < self.next_version:
            return False
        active = self._live()
        if self.merge is None or self.n_changes + 1 < self.snapshot_every:
            self._write(changes, version, _CHANGES)
        else:
            combined_df = changes.unionByName(self._scan(active)) if active else changes
            self._write(self.merge(combined_df), version, _SNAPSHOT)
        return True

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Atomically overwrite the table with ``rows``."""
        self._write(rows, max(version or 0, self.next_version), _SNAPSHOT)

    def compact(self) -> None:
        """Write the current version as a snapshot that any Parquet reader can read directly."""
        if self.n_changes:
            self._write(self.read(), self.next_version - 1, _SNAPSHOT)

    def superseded(self) -> list[str]:
        """List the folders needed only to read older versions, for a retention job to expire."""
        obsolete = self._folders[: len(self._folders) - len(self._live())]
        return [f"{self.path}/{name}" for name in obsolete]

    def _live(self) -> list[str]:
        snapshot_indices = (
            i for i, name in enumerate(self._folders) if name.endswith(_SNAPSHOT)
        )
        return self._folders[max(snapshot_indices, default=0) :]

    def _scan(self, names: list[str]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        paths = [f"{self.path}/{name}" for name in names]
        if self.partition_by:
            # Spark's partition discovery supports only one base path per read.
            return union_by_name(*map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        name = f"{version:010d}-{kind}"
        replace_folder(rows, f"{self.path}/{name}", partition_by=self.partition_by)
        self._folders.append(name)
        self._schema = rows.schema
