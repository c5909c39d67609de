"""A versioned Parquet table with upsert support, used by the incremental jobs."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farerank import settings
from farerank.operators.frames import create_local_dataframe
from farerank.operators.lookups import Lookup
from farerank.sources import storage

# A bucket is compacted once reading it would require merging this many directories.
COMPACTION_INTERVAL = 20

_CHANGES = "changes"
_COMPACTED = "compacted"
_COMMIT = "commit"
_VERSION, _BUCKET = "_version", "bucket"


class _Commit(NamedTuple):
    """The manifest of a table version, listing the data directories of each bucket."""

    version: int
    folders: list[list[str]]

    def paths(self, buckets: Iterable[int]) -> list[str]:
        return [
            f"{dir_name}/{_BUCKET}={bucket}"
            for bucket in buckets
            for dir_name in self.folders[bucket]
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one directory of changed rows per version. Reads return the latest row per key.

    Rows are hash-bucketed by the ``placed_by`` columns (default: the keys), whose values must never change for a key.
    Lookups on those columns scan only the matching buckets, and each bucket is compacted independently once it has
    accumulated enough changes. The bucket count is taken from ``spark.farerank.tableBuckets`` at the first write.

    Storage is append-only, and a version becomes visible only once its commit is marked complete. A failed writer
    therefore leaves the previous version intact, and rewriting a version is idempotent.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    placed_by: Sequence[str] = ()

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Commit ``df``, which must have unique keys, as the changes of ``version``, and return the written rows."""
        commit = _Commit(version, self._commit(before=version).folders)
        changes_dir, changed_buckets = self._write(df, _CHANGES, commit)
        for bucket in changed_buckets:
            commit.folders[bucket].append(changes_dir)
        if buckets_to_compact := [
            bucket
            for bucket in changed_buckets
            if len(commit.folders[bucket]) >= COMPACTION_INTERVAL
        ]:
            compacted_dir, _ = self._write(
                self._current(commit, buckets_to_compact), _COMPACTED, commit
            )
            for bucket in buckets_to_compact:
                commit.folders[bucket] = [compacted_dir]

        commit_path = self._new_path(_COMMIT, version)
        storage.write_json(self.spark, f"{commit_path}/commit.json", commit._asdict())
        storage.mark_complete(self.spark, commit_path)
        return self._scan(
            [f"{changes_dir}/{_BUCKET}={bucket}" for bucket in changed_buckets]
        ).drop(_VERSION)

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest snapshot, or the last snapshot preceding version ``before``.

        If ``matching`` is given, return only the rows that match one of its rows on the bucketing columns.
        """
        commit = self._commit(before)
        if matching is None or not any(commit.folders):
            return self._current(commit, range(len(commit.folders)))
        key_lookup = Lookup.of(matching.select(*self._placing).distinct())
        buckets = [
            row[0]
            for row in key_lookup.table.select(self._bucket(commit))
            .distinct()
            .collect()
        ]
        return self._current(commit, buckets, key_lookup)

    def next_version(self) -> int:
        """Return the latest committed version plus one."""
        return self._commit().version + 1

    def obsolete_folders(self) -> list[str]:
        """List directories superseded by compaction or left by incomplete writes, for external cleanup.

        Directories referenced by the previous version are excluded, as they are needed to replay the latest one.
        """
        previous_commit = self._commit(before=self._commit().version)
        older_dirs = [
            name
            for name in self._names()
            if _parse_version(name) < previous_commit.version
        ]
        candidate_paths = {
            path for name in older_dirs for path in self._bucket_folders(name) or [name]
        }
        return [
            f"{self.folder}/{path}"
            for path in sorted(
                candidate_paths
                - set(previous_commit.paths(range(len(previous_commit.folders))))
            )
        ]

    @property
    def _placing(self) -> list[Column]:
        fields = StructType.fromDDL(self.schema)
        return [
            F.col(name).cast(fields[name].dataType)
            for name in self.placed_by or self.keys
        ]

    def _bucket(self, commit: _Commit) -> Column:
        return F.pmod(F.xxhash64(*self._placing), F.lit(len(commit.folders)))

    def _current(
        self,
        commit: _Commit,
        buckets: Collection[int],
        key_lookup: Lookup | None = None,
    ) -> DataFrame:
        df = self._scan(commit.paths(buckets))
        if key_lookup:
            df = key_lookup.join(df, key_lookup.table.columns, "left_semi")
        if any(len(commit.folders[bucket]) > 1 for bucket in buckets):
            version_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
            )
            df = (
                df.withColumn("_age", version_rank)
                .filter(F.col("_age") == 1)
                .drop("_age")
            )
        return df.drop(_VERSION)

    def _write(
        self, df: DataFrame, kind: str, commit: _Commit
    ) -> tuple[str, list[int]]:
        """Write ``df`` to a new directory partitioned by bucket, and return its name and the buckets written."""
        path = self._new_path(kind, commit.version)
        typed_df = df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )
        bucketed_df = typed_df.withColumns(
            {
                _VERSION: F.lit(commit.version).cast("bigint"),
                _BUCKET: self._bucket(commit),
            }
        )
        # Rebalancing produces one file per bucket, or several if the bucket is skewed by a very large search.
        bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        name = path.rpartition("/")[2]
        return name, [
            int(bucket_dir.rpartition("=")[2])
            for bucket_dir in self._bucket_folders(name)
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {_VERSION} bigint"
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    def _new_path(self, kind: str, version: int) -> str:
        return storage.unique_path(self.folder, f"{version:012d}-{kind}")

    def _names(self) -> list[str]:
        return [
            name
            for name in storage.list_entry_names(self.spark, self.folder)
            if name.partition("-")[0].isdigit()
        ]

    def _bucket_folders(self, name: str) -> list[str]:
        entries = storage.list_entry_names(self.spark, f"{self.folder}/{name}")
        return [
            f"{name}/{entry}" for entry in entries if entry.startswith(f"{_BUCKET}=")
        ]

    def _commit(self, before: int | None = None) -> _Commit:
        for name in reversed(self._names()):
            is_candidate = f"-{_COMMIT}-" in name and (
                before is None or _parse_version(name) < before
            )
            if is_candidate and storage.is_write_complete(
                self.spark, f"{self.folder}/{name}"
            ):
                return _Commit(
                    **storage.read_json(self.spark, f"{self.folder}/{name}/commit.json")
                )
        return _Commit(-1, [[] for _ in range(settings.table_buckets(self.spark))])


def _parse_version(name: str) -> int:
    return int(name.partition("-")[0])
