"""Merge-on-read Parquet tables that support inserts and upserts without rewriting existing data.

Each commit writes only its own rows to a new folder under ``data/``, along with a manifest listing the active
folders of each partition. It then creates an empty commit marker under ``log/``. Readers use the latest marker, so
they never see a partial commit.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastelab.sources.storage import create_marker, list_names, read_text, write_text

_PARTITION_PREFIX = "_partition="


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    name: str


class _Manifest(NamedTuple):
    schema: str | None
    partition: str | None
    folders: list[str]


def hash_bucket_expr(num_buckets: int, *key_cols: str) -> str:
    """Return a ``partition`` expression that hashes keys evenly into ``num_buckets`` partitions."""
    return f"pmod(xxhash64({', '.join(key_cols)}), {num_buckets})"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as a sequence of versioned commits. Concurrent writers are not supported.

    Without a ``key``, commits append. With one, they upsert: a commit replaces all existing rows for each of its
    keys, unless those rows have greater values in the ``recency`` columns. If a ``schema`` is given, the table
    reads as empty before its first commit.

    ``partition`` is an integer SQL expression over the key, such as a day number or a ``hash_bucket_expr``.
    Partitions are read and compacted independently: a partition with more than ``compact_after`` folders is
    compacted into one. Cleanup of superseded folders is left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    recency: tuple[str, ...] = ()
    schema: str | None = None
    partition: str | None = None
    compact_after: int = 20

    def versions(self) -> list[int]:
        """Return all committed versions in ascending order."""
        return [commit.version for commit in self._log() if not commit.is_snapshot]

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max(self.versions(), default=-1)

    def initialize(self, df: DataFrame) -> None:
        """Commit the initial rows as version 0, unless the table already has a commit."""
        self.commit(df, version=0)

    def commit(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
        all_new: bool = False,
    ) -> None:
        """Atomically write ``df`` and delete the keys in ``removed``.

        A ``version`` at or below the latest one is skipped, which makes replays idempotent. Set ``all_new`` only
        if none of the keys exist in the table; it lets readers skip deduplication.
        """
        latest_version = self.version()
        if version is not None and version <= latest_version:
            return
        if (existing_partitioning := self._manifest().partition) != self.partition:
            raise ValueError(
                f"Table {self.path} is partitioned by {existing_partitioning}, not by {self.partition}."
            )
        version = latest_version + 1 if version is None else version
        changes = self._as_declared(df).withColumn("_removed", F.lit(False))
        if removed is not None:
            changes = changes.unionByName(
                removed.withColumn("_removed", F.lit(True)), allowMissingColumns=True
            )
        commit_type = "inserts" if all_new and removed is None else "changes"
        folders = self._publish(
            changes.withColumn("_version", F.lit(version).cast("bigint")),
            version,
            commit_type,
        )
        folder_counts = Counter(map(_parse_partition_number, folders))
        if to_compact := {
            partition
            for partition, count in folder_counts.items()
            if count > self.compact_after
        }:
            self._publish(
                self._current_rows(to_compact), version, "snapshot", replaced=to_compact
            )

    def read(
        self,
        version_column: str | None = None,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions`` and with each row's commit version."""
        df = self._current_rows(partitions).drop("_removed")
        return (
            df.withColumnRenamed("_version", version_column)
            if version_column
            else df.drop("_version")
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, scanning only the partitions those keys map to."""
        partitions = None
        if self.partition:
            partitions = {
                row[0]
                for row in keys_df.selectExpr(self.partition).distinct().collect()
            }
        return self.read(partitions=partitions).join(
            keys_df, list(self.key), "left_semi"
        )

    def written_after(self, version: int, up_to: float = math.inf) -> DataFrame:
        """Return the rows committed after ``version`` through ``up_to``, for incrementally updating derived tables."""
        commits = [
            commit
            for commit in self._log()
            if version < commit.version <= up_to and not commit.is_snapshot
        ]
        folders = [
            folder for commit in commits for folder in self._folders_of(commit.name)
        ]
        return (
            self._scan(self._manifest(), folders)
            .filter("NOT _removed")
            .drop("_removed", "_version")
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema, if there is one, filling missing columns with null."""
        if not self.schema:
            return df
        target_schema = StructType.fromDDL(self.schema)
        df = df.withColumns(
            {
                name: F.lit(None)
                for name in target_schema.names
                if name not in df.columns
            }
        )
        return df.select(
            [F.col(field.name).cast(field.dataType) for field in target_schema]
        )

    def _current_rows(self, partitions: Container[int] | None) -> DataFrame:
        manifest = self._manifest()
        folders = [
            name
            for name in manifest.folders
            if partitions is None or _parse_partition_number(name) in partitions
        ]
        df = self._scan(manifest, folders)
        if self.key and _may_replace_rows(folders):
            recency_window = Window.partitionBy(*self.key).orderBy(
                *map(F.desc, (*self.recency, "_version"))
            )
            df = (
                df.withColumn("_age", F.rank().over(recency_window))
                .filter("_age = 1")
                .drop("_age")
            )
        return df.filter("NOT _removed")

    def _publish(
        self,
        df: DataFrame,
        version: int,
        commit_type: str,
        replaced: Container[int] = (),
    ) -> list[str]:
        commit_name = f"{version:012d}-{commit_type}-{uuid.uuid4().hex}"
        partitioned_df = df.withColumn("_partition", F.expr(self.partition or "0"))
        if self.partition:
            partitioned_df = partitioned_df.hint("rebalance", "_partition")
        partitioned_df.write.partitionBy("_partition").parquet(
            f"{self.path}/data/{commit_name}"
        )
        retained = [
            folder
            for folder in self._manifest().folders
            if _parse_partition_number(folder) not in replaced
        ]
        manifest = _Manifest(
            df.schema.toDDL(), self.partition, retained + self._folders_of(commit_name)
        )
        write_text(
            self.spark,
            f"{self.path}/data/{commit_name}/_manifest.json",
            json.dumps(manifest._asdict()),
        )
        create_marker(self.spark, f"{self.path}/log/{commit_name}")
        return manifest.folders

    def _scan(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        if not manifest.schema:
            raise FileNotFoundError(f"Table {self.path} has no commits to read.")
        return self.spark.read.schema(manifest.schema).parquet(
            *[f"{self.path}/data/{name}" for name in folders]
        )

    def _folders_of(self, commit_name: str) -> list[str]:
        names = list_names(self.spark, f"{self.path}/data/{commit_name}")
        return [
            f"{commit_name}/{name}"
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]

    def _manifest(self) -> _Manifest:
        if commits := self._log():
            return _Manifest(
                **json.loads(
                    read_text(
                        self.spark,
                        f"{self.path}/data/{commits[-1].name}/_manifest.json",
                    )
                )
            )
        return _Manifest(
            self.schema and f"{self.schema}, _removed boolean, _version bigint",
            self.partition,
            [],
        )

    def _log(self) -> list[_Commit]:
        names = list_names(self.spark, f"{self.path}/log")
        return sorted(
            _Commit(int(name.split("-")[0]), "-snapshot-" in name, name)
            for name in names
        )


def _may_replace_rows(folders: list[str]) -> bool:
    """Return whether any folder, other than the oldest in its partition, may contain updates or deletes."""
    oldest = {_parse_partition_number(folder): folder for folder in reversed(folders)}
    return any(
        "-inserts-" not in folder and folder != oldest[_parse_partition_number(folder)]
        for folder in folders
    )


def _parse_partition_number(folder: str) -> int:
    return int(folder.rpartition(_PARTITION_PREFIX)[2])
