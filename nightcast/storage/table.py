"""A Parquet table with atomic, idempotent appends and overwrites."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcast.operators.columns import create_literal_df
from nightcast.operators.dedup import require_unique_keys
from nightcast.storage.commits import (
    iter_commits,
    parse_load_id,
    new_commit,
    next_commit_number,
)
from nightcast.storage.files import Folder, escape_glob
from nightcast.storage.scratch import cached

_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"
_MANIFEST_FILE = "_manifest.json"
_IDS_PER_WRITE = 2**40

# Partition values for rows with a null date and for the single partition of an unpartitioned table.
_UNDATED, _WHOLE = "undated", "all"

# Distributes rows across write tasks. Receives the DataFrame and the name of its partition column.
WriteLayout = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table into one folder per ``night`` or ``month`` of a date column.

    Keyed state tables have no date to partition by, so they are hash-partitioned into ``buckets`` instead.
    """

    unit: str
    column: str = "occupancy_date"
    buckets: int | None = None

    def name(self) -> Column:
        """Return the partition value expression: the partition's start date or the bucket number."""
        if self.buckets:
            return F.pmod(F.xxhash64(self.column), self.buckets).cast("string")
        start_date = (
            F.col(self.column)
            if self.unit == "night"
            else F.trunc(self.column, self.unit)
        )
        return F.coalesce(start_date.cast("string"), F.lit(_UNDATED))


BY_NIGHT = PartitionSpec("night")
BY_MONTH = PartitionSpec("month")


@dataclass(frozen=True)
class Manifest:
    """A table snapshot as of one commit: the schema, the partition spec and each partition's commits."""

    schema: StructType | None
    stored_by: PartitionSpec | None
    holders: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def read(cls, commit: Folder) -> "Manifest":
        """Read the manifest of a completed commit."""
        metadata = json.loads(commit.read_text(_MANIFEST_FILE))
        partition_spec = metadata["stored_by"] and PartitionSpec(
            **metadata["stored_by"]
        )
        return cls(
            StructType.fromJson(metadata["schema"]), partition_spec, metadata["holders"]
        )

    def write(self, commit: Folder) -> None:
        """Write this manifest to a pending commit."""
        commit.write_text(
            _MANIFEST_FILE,
            json.dumps(asdict(self) | {"schema": self.schema.jsonValue()}),
        )

    def parts(
        self, partitions: Collection[str] | None = None, load: str | None = None
    ) -> dict[str, str]:
        """Map table-relative data paths to partition values, optionally filtered by partition or load ID."""
        unit = self.stored_by.unit if self.stored_by else "period"
        return {
            f"{commit}/{unit}={partition}": partition
            for partition, commits in self.holders.items()
            for commit in commits
            if (partitions is None or partition in partitions)
            and load in (None, parse_load_id(commit))
        }


class Table:
    """A folder of commits, read as one table through the latest commit's manifest.

    A write may pass a ``load`` ID that identifies, for example, a run or a micro-batch. Loads that are already
    committed are skipped, which makes reruns and replays idempotent; the write methods return whether they wrote.
    The schema and partition spec are stored with the table and enforced for every writer. ``schema`` and
    ``stored_by`` declare them up front. Methods that refer to a "period" operate on a table partition.
    """

    def __init__(
        self,
        home: Folder,
        schema: StructType | None = None,
        stored_by: PartitionSpec | None = None,
    ) -> None:
        self.home = home
        self._declared = Manifest(schema, stored_by)

    @property
    def name(self) -> str:
        """The name of the table's folder."""
        return self.home.name

    @property
    def schema(self) -> StructType | None:
        """The stored schema, or the declared schema before the first write."""
        return self._manifest().schema

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return any(iter_commits(self.home))

    def has_load(self, load: str) -> bool:
        """Return whether ``load`` has been committed."""
        return any(iter_commits(self.home, load))

    def read(
        self, partitions: Collection[str] | None = None, load: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to the files of the given partitions or load."""
        manifest = self._manifest()
        return self._scan(manifest.parts(partitions, load), manifest.schema)

    def periods(self, load: str | None = None) -> list[str]:
        """Return the sorted values of the partitions that contain rows, optionally for a single load."""
        return sorted(set(self._manifest().parts(load=load).values()))

    def period(self) -> Column:
        """Return an expression for a row's partition value in this table."""
        partition_spec = self._manifest().stored_by
        return (partition_spec.name() if partition_spec else F.lit(_WHOLE)).alias(
            "period"
        )

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. The date range or bucket count bounds the result size."""
        return [
            partition for (partition,) in df.select(self.period()).distinct().collect()
        ]

    def latest_date(self, until: date = date.max) -> date | None:
        """Return the max date in the last partition starting on or before ``until``, scanning only that partition."""
        partitions = [
            partition for partition in self.periods() if partition <= until.isoformat()
        ]
        return (
            self.read(partitions[-1:])
            .agg(F.max(self._manifest().stored_by.column))
            .first()[0]
            if partitions
            else None
        )

    def id_floor(self) -> int:
        """Return the starting row ID for the next write. Each write gets a disjoint ID range."""
        return next_commit_number(self.home) * _IDS_PER_WRITE

    def append(
        self, df: DataFrame, load: str = "", arrange: WriteLayout | None = None
    ) -> bool:
        """Append ``df``, creating the table if needed."""
        return self._write(df, _APPEND, load, arrange=arrange)

    def replace(
        self, df: DataFrame, load: str = "", unique: Sequence[str] = ()
    ) -> bool:
        """Overwrite the table with ``df``. A duplicate ``unique`` key aborts the write and keeps the old data."""
        return self._write(df, _REPLACE, load, unique)

    def replace_periods(
        self, df: DataFrame, load: str = "", arrange: WriteLayout | None = None
    ) -> bool:
        """Overwrite the partitions present in ``df``. Each task from ``arrange`` writes one file per partition."""
        return self._write(df, _PATCH, load, arrange=arrange)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: str = "",
    ) -> bool:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        with cached(updates_df):
            return self.replace_periods(
                merge_fn(self.read(self.periods_of(updates_df)), updates_df), load
            )

    def expire(self, versions: int = 1) -> None:
        """Delete data written by this run that none of the last ``versions`` commits references.

        Data from other runs is never deleted. ``superseded_paths`` lists it for the storage retention policy.
        """
        retained_commits = islice(iter_commits(self.home), versions)
        live_paths = {
            self.home.child(path).path
            for commit in retained_commits
            for path in Manifest.read(commit).parts()
        }
        for folder in self.home.claimed_within():
            if folder.path not in live_paths:
                folder.remove()

    def superseded_paths(self) -> list[str]:
        """Return the data folders that later writes have superseded."""
        commit_names = {commit.name for commit in iter_commits(self.home)}
        live_paths = self._manifest().parts()
        committed_paths = (
            path
            for path in self.home.find("*/*=*")
            if path.split("/")[0] in commit_names
        )
        return [
            self.home.child(path).path
            for path in committed_paths
            if path not in live_paths
        ]

    def _manifest(self) -> Manifest:
        latest_commit = next(iter_commits(self.home), None)
        manifest = Manifest.read(latest_commit) if latest_commit else self._declared
        if self._declared.stored_by not in (None, manifest.stored_by):
            raise ValueError(
                f"{self.home.path} is not stored by {self._declared.stored_by.unit} as declared"
            )
        return manifest

    def _write(
        self,
        df: DataFrame,
        action: str,
        load: str,
        unique: Sequence[str] = (),
        arrange: WriteLayout | None = None,
    ) -> bool:
        if load and self.has_load(load):
            return False
        old_manifest = self._manifest()
        schema = (
            (self._declared if action == _REPLACE else old_manifest).schema or df.schema
        ).toNullable()
        schema_diff = set(df.dtypes) ^ {
            (column.name, column.dataType.simpleString()) for column in schema
        }
        if schema_diff:
            raise ValueError(
                f"the rows and {self.home.path} differ in the columns {sorted(schema_diff)}"
            )
        with new_commit(self.home, action, load) as commit:
            partition_commits = {} if action == _REPLACE else dict(old_manifest.holders)
            for partition in _write_partitions(
                df, commit, old_manifest.stored_by, arrange
            ):
                partition_commits[partition] = [
                    *(
                        partition_commits.get(partition, [])
                        if action == _APPEND
                        else []
                    ),
                    commit.name,
                ]
            new_manifest = Manifest(schema, old_manifest.stored_by, partition_commits)
            if unique:
                require_unique_keys(self._scan(new_manifest.parts(), schema), unique)
            new_manifest.write(commit)
        return True

    def _scan(self, paths: Collection[str], schema: StructType | None) -> DataFrame:
        spark = self.home.spark
        if paths:
            return spark.read.schema(schema).parquet(
                *sorted(escape_glob(self.home.child(path).path) for path in paths)
            )
        if schema is None:
            raise FileNotFoundError(
                f"{self.home.path} holds no rows, and no schema is declared for it"
            )
        return create_literal_df(spark, [], schema).filter(F.lit(False))


def _write_partitions(
    df: DataFrame,
    commit: Folder,
    stored_by: PartitionSpec | None,
    arrange: WriteLayout | None,
) -> list[str]:
    """Write one data folder per partition of ``df`` and return the partition values."""
    if stored_by is None:
        output_df = (
            arrange(df.withColumn("_period", F.lit(_WHOLE)), "_period").drop("_period")
            if arrange
            else df
        )
        output_df.write.parquet(commit.child(f"period={_WHOLE}").path)
    else:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        partition_col = stored_by.unit
        with_partition_df = df.withColumn(stored_by.unit, stored_by.name())
        output_df = (
            arrange(with_partition_df, partition_col)
            if arrange
            else with_partition_df.hint("rebalance", partition_col)
        )
        output_df.write.partitionBy(partition_col).parquet(commit.path)
    partition_dirs = commit.find("*=*")
    for dir_name in partition_dirs:
        commit.child(dir_name).claim()
    return [dir_name.split("=")[1] for dir_name in partition_dirs]
