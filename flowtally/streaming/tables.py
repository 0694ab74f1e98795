"""File-based tables with exactly-once batch writes.

Spark may replay a batch after a failure. All three table types therefore write a batch to a hidden
staging directory and commit it by renaming that to ``batch_id=N``: readers see only complete
batches, and a batch that is already committed is skipped. Like Spark's checkpoints, this requires a
file system with atomic renames.

Batch ids are unique only within one checkpoint, so a table is owned by the first streaming query
that writes to it, and any other writer is rejected.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    pmod,
    rank,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from flowtally.operators.joins import null_safe_semi_join
from flowtally.paths import SharedPath

COMPACT_EVERY = 16
HASH_PARTITIONS = 32

# Metadata files, which also identify the type of table stored in a directory.
_LOG_FILE = "_log.json"
_SNAPSHOT_FILE = "_snapshot"
_KEYS_FILE = "_keys.json"
_OWNER_FILE = "_stream.json"
_PARTS_FILE = "_parts.json"


class WriterConflictError(RuntimeError):
    """Raised when a batch id could collide with those of another writer to the same table."""


def current_query_id(spark: SparkSession) -> str | None:
    """Return this thread's streaming query id, which is stable for the life of the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def read_output(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of any of the three table types, or of a plain Parquet directory."""
    root = SharedPath(spark, location)
    if (root / _KEYS_FILE).exists():
        return KeyedTable(
            spark, root, json.loads((root / _KEYS_FILE).read_text())
        ).read()
    if (root / _SNAPSHOT_FILE).exists():
        return SnapshotTable(spark, root).read()
    if (root / _LOG_FILE).exists():
        return BatchLog(spark, root).read()
    return spark.read.parquet(location)


class BatchLog:
    """An append-only table with one directory per batch, readable by any Spark reader."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | SharedPath,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = SharedPath(spark, location)
        self._format = file_format
        self._partition_by = list(partition_by)
        self._written_here: set[int] = set()
        self._owner: list | None = None

    def declare(self, schema: StructType) -> None:
        """Store the schema if none is set, making the table readable before its first batch."""
        metadata = {"format": self._format, "schema": schema.jsonValue()}
        (self._root / _LOG_FILE).keep_first(json.dumps(metadata))

    def folder(self, batch_id: int) -> SharedPath:
        return self._root / f"batch_id={batch_id}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        all_ids = [
            int(path.name.partition("=")[2]) for path in self._root.glob("batch_id=*")
        ]
        return sorted(
            batch_id for batch_id in all_ids if before is None or batch_id < before
        )

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        sidecar_files: Mapping[str, str] | None = None,
    ) -> None:
        """Commit a batch unless it exists, along with the small text files in ``sidecar_files``."""
        self._admit(batch_id)
        if self.folder(batch_id).exists():
            # A stateful query commits its state only if the batch's rows are consumed.
            df.write.format("noop").mode("append").save()
            return
        self.declare(df.schema)
        staging_dir = self._new_draft()
        df.write.save(str(staging_dir), self._format, partitionBy=self._partition_by)
        for name, text in (sidecar_files or {}).items():
            (staging_dir / name).create_text(text)
        staging_dir.rename(self.folder(batch_id))
        self._written_here.add(batch_id)

    def append_diverting(
        self, df: DataFrame, batch_id: int, condition: Column, other: "BatchLog"
    ) -> None:
        """Append rows matching ``condition`` to ``other`` and the rest to this log, in one pass.

        Both logs must already be declared, each with the subset of columns it should expose.
        """
        routed_df = df.withColumn("diverted", condition.eqNullSafe(True))
        self.append_routed(
            routed_df, batch_id, "diverted", {"false": self, "true": other}
        )

    @staticmethod
    def append_routed(
        df: DataFrame, batch_id: int, route_col: str, logs: Mapping[str, "BatchLog"]
    ) -> None:
        """Append each row of a batch to the log in ``logs`` named by its ``route_col`` value.

        The batch is written in one pass, so the files of all logs share a format and schema. Each
        log must already be declared with the subset of columns it should expose.
        """
        for log in logs.values():
            log._admit(batch_id)
        first_log = next(iter(logs.values()))
        staging_dir = first_log._new_draft()
        df.write.save(str(staging_dir), first_log._format, partitionBy=route_col)
        for name, log in logs.items():
            route_dir = staging_dir / f"{route_col}={name}"
            if batch_id == 0 and not route_dir.exists():
                # Schema inference needs at least one file, even while the log is empty.
                log.read().drop("batch_id").limit(0).write.save(
                    str(route_dir), log._format
                )
            if not log.folder(batch_id).exists():
                route_dir.make_folder().rename(log.folder(batch_id))
        staging_dir.remove()

    def read(
        self, batch_ids: Sequence[int] | None = None, extra: StructType | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), including a ``batch_id`` column.

        ``extra`` adds columns to the declared schema. They are null in batches that lack them.
        """
        paths = [self._root] if batch_ids is None else map(self.folder, batch_ids)
        return self.read_folders(paths, extra)

    def read_folders(
        self, paths: Iterable[SharedPath], extra: StructType | None = None
    ) -> DataFrame:
        metadata = json.loads((self._root / _LOG_FILE).read_text())
        declared_schema = StructType.fromJson(metadata["schema"])
        schema = StructType([*declared_schema, *(extra or ())]).add("batch_id", "long")
        reader = self._spark.read.schema(schema).option("basePath", str(self._root))
        return reader.load([*map(str, paths)], metadata["format"]).select(*schema.names)

    def wrote(self, batch_id: int) -> bool:
        """Return whether this instance wrote the batch and is therefore allowed to delete it."""
        return batch_id in self._written_here

    def expire(self, before: int, keep: Iterable[int] = ()) -> None:
        """Delete batches older than ``before`` that this instance wrote, except for ``keep``."""
        for batch_id in [
            bid for bid in self._written_here.difference(keep) if bid < before
        ]:
            self.folder(batch_id).remove()
            self._written_here.remove(batch_id)

    def _admit(self, batch_id: int) -> None:
        """Claim or verify ownership. A query owns the batch ids unused as of its first write."""
        query_id = current_query_id(self._spark)
        path = self._root / _OWNER_FILE
        if self._owner is None and (query_id or path.exists()):
            self._owner = json.loads(
                path.keep_first(json.dumps([query_id, self.next_batch_id()]))
            )
        owner_id, first_batch_id = self._owner or (None, batch_id)
        if query_id != owner_id or batch_id < first_batch_id:
            raise WriterConflictError(
                f"batch {batch_id} of {self._root} belongs to another writer"
            )

    def _new_draft(self) -> SharedPath:
        return self._root / f"_draft-{uuid4().hex}"


class SnapshotTable:
    """A table that is overwritten in full. The previous version is kept for in-flight readers."""

    def __init__(self, spark: SparkSession, location: str | SharedPath):
        self._root = SharedPath(spark, location)
        self._versions = BatchLog(spark, location)

    def declare(self, schema: StructType) -> None:
        (self._root / _SNAPSHOT_FILE).keep_first("")
        self._versions.declare(schema)

    def version(self, before: int | None = None) -> int | None:
        """Return the batch id of the current snapshot, or None if there is none yet."""
        return max(self._versions.batch_ids(before), default=None)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is None:
            batch_id = self._versions.next_batch_id()
        self.declare(df.schema)
        self._versions.append(df, batch_id)
        previous_version = self.version(before=batch_id)
        if previous_version is not None:
            self._versions.expire(before=previous_version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one prior to batch ``before``."""
        return self._versions.read(self._versions.batch_ids(before)[-1:]).drop(
            "batch_id"
        )


class KeyedTable:
    """A merge-on-read table in which a batch replaces all rows for the keys it contains.

    A batch writes only its own rows, and readers select the latest batch for each key. Every
    ``COMPACT_EVERY`` batches, the changes are compacted into the base table, which is partitioned
    by day on the first date or timestamp key, or otherwise by a hash of the first key. Compaction
    rewrites only the affected partitions, and lookups read only the partitions they need.
    Superseded data is deleted after two compactions, but change batches are retained if
    ``keep_changes`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | SharedPath,
        keys: Sequence[str],
        *,
        keep_changes: bool = False,
    ):
        self._root = SharedPath(spark, location)
        self._changes = BatchLog(spark, self._root / "changes")
        self._base = BatchLog(spark, self._root / "base", partition_by=["part"])
        self._keys = list(keys)
        self._keep_changes = keep_changes

    def declare(self, schema: StructType) -> None:
        stored_keys = json.loads(
            (self._root / _KEYS_FILE).keep_first(json.dumps(self._keys))
        )
        if stored_keys != self._keys:
            raise ValueError(
                f"{self._root} is keyed by {stored_keys}, not by {self._keys}"
            )
        self._changes.declare(StructType(list(schema)).add("_deleted", "boolean"))

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no batches, or none prior to batch ``before``."""
        return not self._changes.batch_ids(before) and not self._base.batch_ids(before)

    def next_batch_id(self) -> int:
        return self._changes.next_batch_id()

    def upsert(
        self, df: DataFrame, batch_id: int, delete_flag: str | None = None
    ) -> None:
        """Upsert ``df`` by key, deleting the keys for which column ``delete_flag`` is true."""
        self.declare(
            StructType([field for field in df.schema if field.name != delete_flag])
        )
        if delete_flag is None:
            self._changes.append(df.withColumn("_deleted", lit(False)), batch_id)
        else:
            self._changes.append(
                df.withColumnRenamed(delete_flag, "_deleted"), batch_id
            )
        base_id, change_ids = self._segments()
        if len(change_ids) >= COMPACT_EVERY:
            self._merge(base_id, change_ids)

    def changes(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Return the change log: the rows upserted by each batch, with their ``batch_id``."""
        return self._changes.read(batch_ids).filter(~col("_deleted")).drop("_deleted")

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table's state prior to batch ``before``.

        ``matching`` contains a subset of the key columns and filters the table to their values.
        ``within`` contains the partition key and prunes the read to the partitions of its values.
        """
        base_id, change_ids = self._segments(before)
        df = self._changes.read(change_ids)
        partition_key, partition_expr = self._partitioning(df)
        manifest = self._homes(base_id)
        if (
            within is None
            and manifest
            and matching is not None
            and partition_key in matching.columns
        ):
            within = matching
        if within is not None:
            part_ids = {
                row.part for row in within.select(partition_expr).distinct().collect()
            }
            manifest = {
                part: version for part, version in manifest.items() if part in part_ids
            }
            part_ids_array = from_json(lit(json.dumps([*part_ids])), "array<bigint>")
            df = df.filter(array_contains(part_ids_array, partition_expr))
        if manifest:
            base_df = self._base.read_folders(
                map(self._part_folder, manifest, manifest.values())
            )
            df = df.unionByName(base_df.drop("part").withColumn("_deleted", lit(False)))
        if matching is not None:
            df = null_safe_semi_join(df, matching)
        if len(change_ids) + bool(manifest) > 1:
            latest_first = Window.partitionBy(*self._keys).orderBy(desc("batch_id"))
            df = df.withColumn("_age", rank().over(latest_first)).filter(
                col("_age") == 1
            )
        return df.filter(~col("_deleted")).drop("_age", "_deleted", "batch_id")

    def with_stored(
        self,
        df: DataFrame,
        batch_id: int,
        matching: DataFrame | None = None,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Union ``df`` with the stored rows for its keys, or for ``matching`` if given.

        The ``stored`` column distinguishes the two. The table is read as it was before this batch,
        so a replayed batch produces the same result.
        """
        new_df = df.withColumn("stored", lit(False))
        if self.is_new(before=batch_id):
            return new_df
        lookup_keys = df.select(*self._keys) if matching is None else matching
        stored_df = self.read(batch_id, lookup_keys, within)
        return new_df.unionByName(
            stored_df.withColumn("stored", lit(True)), allowMissingColumns=True
        )

    def overlaid(self, df: DataFrame, batch_id: int, matching: DataFrame) -> DataFrame:
        """Like ``with_stored``, but exclude the stored rows that ``df`` is about to replace."""
        combined_df = self.with_stored(df, batch_id, matching)
        if self.is_new(before=batch_id):
            return combined_df
        new_rows_first = Window.partitionBy(*self._keys).orderBy("stored")
        ranked_df = combined_df.withColumn("_age", rank().over(new_rows_first))
        return ranked_df.filter(col("_age") == 1).drop("_age")

    def _merge(self, base_id: int | None, change_ids: list[int]) -> None:
        changes_df = self._changes.read(change_ids)
        new_base_id = change_ids[-1]
        _, partition_expr = self._partitioning(changes_df)
        affected = {
            row.part for row in changes_df.select(partition_expr).distinct().collect()
        }
        merged_df = self.read(within=changes_df).select("*", partition_expr)
        prev_manifest = self._homes(base_id)
        manifest = {
            part: version
            for part, version in prev_manifest.items()
            if part not in affected
        }
        manifest |= {
            row.part: new_base_id
            for row in merged_df.select("part").distinct().collect()
        }
        sorted_df = merged_df.hint("rebalance", "part").sortWithinPartitions(
            "part", *self._keys
        )
        self._base.append(
            sorted_df, new_base_id, {_PARTS_FILE: json.dumps([*manifest.items()])}
        )

        if base_id is not None:
            expired_manifest = self._homes(
                max(self._base.batch_ids(base_id), default=None)
            )
            for part, version in expired_manifest.items() - prev_manifest.items():
                if self._base.wrote(version):
                    self._part_folder(part, version).remove()
            self._base.expire(before=base_id, keep=prev_manifest.values())
            if not self._keep_changes:
                self._changes.expire(before=base_id + 1)

    def _partitioning(self, df: DataFrame) -> tuple[str, Column]:
        """Return the base table's partition key and the expression that computes ``part``."""
        dtypes = dict(df.dtypes)
        for key in self._keys:
            if dtypes[key] in ("date", "timestamp_ntz"):
                epoch_day = coalesce(unix_date(col(key).cast("date")), lit(0))
                return key, epoch_day.cast("long").alias("part")
        key = self._keys[0]
        return key, pmod(xxhash64(key), lit(HASH_PARTITIONS)).alias("part")

    def _homes(self, base_id: int | None) -> dict[int, int]:
        """Read the manifest of ``base_id``: each partition and the version that last wrote it."""
        if base_id is None:
            return {}
        return dict(json.loads((self._base.folder(base_id) / _PARTS_FILE).read_text()))

    def _part_folder(self, part: int, version: int) -> SharedPath:
        return self._base.folder(version) / f"part={part}"

    def _segments(self, before: int | None = None) -> tuple[int | None, list[int]]:
        """Return the latest base id, if any, and the ids of the change batches written after it."""
        base_id = max(self._base.batch_ids(before), default=None)
        all_ids = self._changes.batch_ids(before)
        return base_id, [
            batch_id for batch_id in all_ids if base_id is None or batch_id > base_id
        ]
