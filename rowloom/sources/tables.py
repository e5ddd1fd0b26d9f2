"""Parquet tables with atomic commits, for jobs that maintain a stored result.

A table is a set of immutable partition directories (*parts*). A small manifest lists the current ones.
An update writes its new partitions and then commits the next manifest, so readers always see a consistent
snapshot and an interrupted update has no effect. The manifest's `notes` metadata records what has been
applied, which makes updates idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rowloom.cluster.files import HadoopPath
from rowloom.errors import InputError
from rowloom.limits import BUCKET_ROWS
from rowloom.operators.adding import add_cells
from rowloom.operators.local import create_empty_df
from rowloom.operators.versions import get_latest_records, newest_rows

PART = "part"
# A writer expires its own old versions, but retains this many for in-flight readers.
_KEPT_VERSIONS = 3
_MIN_BUCKET_ROWS = 1000
_MAX_PENDING_SHARE = 0.1
_MAX_PENDING_PARTS = 100

# Reduces a DataFrame to one row per combination of the given key columns. Must accept its own output as input.
Combine = Callable[[DataFrame, list[str]], DataFrame]


class MergeRule(str, Enum):
    """`ADD` sums `value` per key and deletes keys that sum to zero. `NEWEST` keeps the latest row per key."""

    ADD = "add"
    NEWEST = "newest"


_COMBINERS: dict[str, Combine] = {
    MergeRule.ADD: add_cells,
    MergeRule.NEWEST: newest_rows,
}


class SnapshotTable:
    """The latest snapshot of the table at `path`. If `schema` is given, a missing table is created empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self._root = HadoopPath(spark, path)
        self._own_versions: deque[dict] = deque()
        self._own_folders: set[str] = set()
        manifest_names = [
            name
            for name in (self._root / "versions").child_names()
            if name.endswith(".json")
        ]
        if manifest_names:
            self._manifest = json.loads(
                (self._root / f"versions/{manifest_names[-1]}").read_bytes()
            )
        elif schema is None:
            raise InputError(f"{path} holds no table")
        else:
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(
                {
                    "version": 0,
                    "schema": table_schema.jsonValue(),
                    "parts": {},
                    "notes": {},
                }
            )

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def parts(self) -> Mapping[str, str]:
        """The directory of each partition, relative to the table root."""
        return self._manifest["parts"]

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._manifest["notes"]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, skipping any that do not exist."""
        part_dirs = [
            self.parts[part]
            for part in (self.parts if parts is None else parts)
            if part in self.parts
        ]
        schema = StructType.fromJson(self._manifest["schema"])
        if not part_dirs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self._root.uri}/{part_dir}" for part_dir in part_dirs)
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with `df`."""
        self.replace_parts(df.withColumn(PART, lit(0)), self.parts, **notes)

    def replace_parts(
        self, df: DataFrame, stale_parts: Iterable[str], **notes: Any
    ) -> None:
        """Drop `stale_parts` and write `df`, partitioned by its integer `part` column. Keep all other partitions."""
        version, stale_parts = self.version + 1, set(stale_parts)
        version_dir = f"data/{version}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(PART).parquet(f"{self._root.uri}/{version_dir}")
        dir_names = [
            name
            for name in (self._root / version_dir).child_names()
            if name.startswith(f"{PART}=")
        ]
        written = {
            name.removeprefix(f"{PART}="): f"{version_dir}/{name}" for name in dir_names
        }
        retained = {
            part: location
            for part, location in self.parts.items()
            if part not in stale_parts
        }
        self._own_folders.update([version_dir, *written.values()])
        self._publish(
            {
                **self._manifest,
                "version": version,
                "parts": retained | written,
                "notes": {**self.notes, **notes},
            }
        )

    def unused_folders(self) -> list[str]:
        """List orphaned partition directories. These are safe to delete while no job is using the table."""
        data_dir = self._root / "data"
        all_paths = (
            f"data/{subdir}/{name}"
            for subdir in data_dir.child_names()
            for name in (data_dir / subdir).child_names()
        )
        orphaned_dirs = {path for path in all_paths if f"/{PART}=" in path} - set(
            self.parts.values()
        )
        return [f"{self._root.uri}/{part_dir}" for part_dir in sorted(orphaned_dirs)]

    def _publish(self, manifest: dict) -> None:
        temp_path = self._root / f"versions/draft-{uuid.uuid4().hex}"
        temp_path.write_bytes(json.dumps(manifest).encode())
        temp_path.move_to(self._manifest_path(manifest))
        self._manifest = manifest
        self._own_versions.append(manifest)
        if len(self._own_versions) > _KEPT_VERSIONS:
            self._remove_own_leftovers(self._own_versions.popleft())

    def _remove_own_leftovers(self, expired_manifest: dict) -> None:
        """Delete files this instance wrote that no retained version references. Files from earlier runs are kept."""
        self._manifest_path(expired_manifest).remove()
        referenced_dirs = {
            part_dir
            for manifest in self._own_versions
            for part_dir in manifest["parts"].values()
        }
        referenced_dirs |= {part_dir.rpartition("/")[0] for part_dir in referenced_dirs}
        for directory in self._own_folders - referenced_dirs:
            (self._root / directory).remove()
        self._own_folders &= referenced_dirs

    def _manifest_path(self, manifest: dict) -> HadoopPath:
        return self._root / f"versions/{manifest['version']:012d}.json"


class KeyedTable(SnapshotTable):
    """A table with one row per key, hash-bucketed so that an update rewrites only the affected buckets.

    The bucket count grows with the row count, so a single task can always rewrite a bucket. However, even a
    small batch affects most buckets. Once a rewrite needs more than one wave of tasks, merges are therefore
    staged in *pending* partitions and merged on read, until enough accumulate to justify compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._keys: list[str] = self.notes.get("keys", list(keys))

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        df = super().read(parts)
        return (
            _COMBINERS[self.notes["rule"]](df, self._keys)
            if parts is None and self._pending
            else df
        )

    def merge(self, records: DataFrame, rule: MergeRule, **notes: Any) -> None:
        """Merge `records` into the table by key, inserting, updating and deleting rows according to `rule`.

        The records are pre-aggregated by key, so a hot key sends only one row to its bucket.
        """
        combine = _COMBINERS[rule]
        stored_count = self.notes.get("rows", 0)
        changes_df = combine(records, self._keys)
        notes = {**notes, "keys": self._keys, "rule": rule}
        if (
            not self._pending
            and stored_count <= BUCKET_ROWS.of(self.spark) * self._cores
        ):
            self._rewrite(changes_df, combine, notes)
            return
        self._add_pending(changes_df, [], notes)
        pending_df = self.read(self._pending)
        if pending_df.count() >= _MAX_PENDING_SHARE * stored_count:
            self._rewrite(combine(pending_df, self._keys), combine, {})
        elif len(self._pending) > _MAX_PENDING_PARTS:
            self._add_pending(combine(pending_df, self._keys), self._pending, {})

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows`, which must have unique keys. Do not use on tables that are updated with `merge`."""

        def prefer_new(combined_df: DataFrame, keys: list[str]) -> DataFrame:
            return get_latest_records(combined_df, keys, ["_is_new"])

        self._rewrite(rows.withColumn("_is_new", lit(True)), prefer_new, {})

    @property
    def _buckets(self) -> int:
        return self.notes.get("buckets", 1)

    @property
    def _pending(self) -> list[str]:
        return [part for part in self.parts if int(part) < 0]

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._keys), lit(buckets)).cast("int")

    def _add_pending(
        self, changes_df: DataFrame, stale_parts: list[str], notes: Mapping[str, Any]
    ) -> None:
        self.replace_parts(
            changes_df.withColumn(PART, lit(-1 - self.version)), stale_parts, **notes
        )

    def _rewrite(
        self, changes_df: DataFrame, combine: Combine, notes: Mapping[str, Any]
    ) -> None:
        """Merge `changes_df`, which must include all pending changes, into the affected buckets."""
        changes_df.persist()
        try:
            total_rows, buckets, affected_parts = self._plan(changes_df)
            existing_df = self.read(affected_parts)
            combined_df = existing_df.unionByName(changes_df, allowMissingColumns=True)
            combined_df = combined_df.withColumn(
                PART, self._bucket(buckets)
            ).repartitionById(buckets, PART)
            merged_df = (
                combine(combined_df, [PART, *self._keys]) if self.parts else combined_df
            ).select(PART, *existing_df.columns)
            self.replace_parts(
                merged_df,
                affected_parts + self._pending,
                **notes,
                buckets=buckets,
                rows=total_rows,
            )
        finally:
            changes_df.unpersist()

    def _plan(self, changes_df: DataFrame) -> tuple[int, int, list[str]]:
        """Return the estimated row count after the update, the bucket count and the partitions to rewrite."""
        counts_by_bucket = dict(
            changes_df.groupBy(self._bucket(self._buckets)).count().collect()
        )
        affected_parts = [str(bucket) for bucket in counts_by_bucket]
        # Hashing distributes rows evenly, so the table size can be extrapolated from the affected buckets.
        stored_count = (
            self.read(affected_parts).count() * self._buckets // len(affected_parts)
            if affected_parts and self.parts
            else 0
        )
        total_rows = stored_count + sum(counts_by_bucket.values())
        target_buckets = max(
            min(self._cores, total_rows // _MIN_BUCKET_ROWS),
            math.ceil(total_rows / BUCKET_ROWS.of(self.spark)),
        )
        if target_buckets < 2 * self._buckets:
            return total_rows, self._buckets, affected_parts
        return (
            total_rows,
            target_buckets,
            [str(bucket) for bucket in range(self._buckets)],
        )


def is_table(spark: SparkSession, path: str) -> bool:
    root = HadoopPath(spark, path)
    return not root.is_file() and (root / "versions").exists()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a table maintained by a job."""
    table = SnapshotTable(spark, path)
    return (KeyedTable(spark, path) if "rule" in table.notes else table).read()
