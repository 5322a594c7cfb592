"""Parquet output tables with writes that are safe to retry after a failure.

Every write atomically adds one new ``batch=...`` directory. Existing files are never modified or
deleted, so a failed write leaves the table unchanged. Concurrent writers are not supported.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corkboard.sources.folders import Folder


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


class BatchTable:
    """An append-only table whose writes are idempotent per batch ID.

    If ``schema`` is given, reading a table with no batches returns an empty DataFrame. ``options``
    are storage options.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.folder = Folder(spark, location, options)
        self.schema = schema
        self._options = options or {}

    def batches(self) -> list[str]:
        return sorted(self.folder.added("batch"))

    def batch_numbers(self) -> list[int]:
        return sorted(
            int(batch_id) for batch_id in self.batches() if batch_id.isdigit()
        )

    def next_number(self) -> int:
        return max(self.batch_numbers(), default=-1) + 1

    def append(
        self,
        df: DataFrame,
        batch_id: int | str | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Write ``df`` as ``batch_id`` (default: the next number). Return False if it exists."""
        if batch_id is None:
            batch_id = self.next_number()
        writer = df.write.options(**self._options).partitionBy(*partition_by)
        return self.folder.add_once(f"batch={batch_id}", writer.parquet)

    def read(
        self,
        batch_ids: Iterable[int | str] | None = None,
        with_partitions: bool = False,
    ) -> DataFrame:
        """Read the given batches, or all batches by default.

        ``with_partitions`` adds ``batch`` and the partition columns, enabling partition pruning.
        """
        spark = self.folder.spark
        location = self.folder.location
        batch_paths = self.folder.added("batch")
        paths = [
            batch_paths[str(b)]
            for b in (batch_paths if batch_ids is None else batch_ids)
        ]
        if batch_ids is None and self.folder.exists() and not self.folder.has_markers():
            paths = [location]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {location}")
            return empty_dataframe(spark, self.schema)
        path_options = (
            {"basePath": location} if with_partitions else {"recursiveFileLookup": True}
        )
        return spark.read.load(
            paths, "parquet", self.schema, **path_options, **self._options
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads merge the changes into the latest snapshot. Every ``check_every`` upserts, the table is
    compacted into a new snapshot if the changes have at least as many rows as the current one. This
    bounds read cost and snapshot storage overhead. Null is treated as a regular key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        check_every: int = 32,
    ):
        self.keys = list(keys)
        self.check_every = check_every
        self._snapshots = BatchTable(spark, f"{location}/snapshots")
        self._changes = BatchTable(spark, f"{location}/changes")

    def version(self) -> int | None:
        """Return the version of the latest upsert, or None if nothing has been written."""
        return max(
            self._snapshots.batch_numbers() + self._changes.batch_numbers(),
            default=None,
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert ``df`` (one row per key). Return False if ``version`` was already applied."""
        current_version = self.version()
        if current_version is None:
            return self._snapshots.append(df, version)
        if version <= current_version:
            return False
        self._changes.append(df, version)
        if version % self.check_every == 0:
            snapshot, changes = self._snapshot_and_changes()
            if changes.count() >= snapshot.count():
                self._snapshots.append(self.read(), version)
        return True

    def read_first(self) -> DataFrame:
        """Read the initial snapshot."""
        return self._snapshots.read(self._snapshots.batch_numbers()[:1])

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot, changes = self._snapshot_and_changes()
        if changes is None:
            return snapshot
        key = F.struct(*self.keys).alias("_key")
        latest_row = F.max_by(F.struct(*snapshot.columns), "batch").alias("row")
        updates = changes.groupBy(key).agg(latest_row)
        unchanged_rows = snapshot.select("*", key).join(
            updates.select("_key"), "_key", "left_anti"
        )
        return unchanged_rows.drop("_key").unionByName(updates.select("row.*"))

    def _snapshot_and_changes(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and any later changes, versioned by the ``batch`` column."""
        snapshot_ids = self._snapshots.batch_numbers()[-1:]
        snapshot = self._snapshots.read(snapshot_ids)
        new_ids = [
            version
            for version in self._changes.batch_numbers()
            if version > snapshot_ids[0]
        ]
        return snapshot, (
            self._changes.read(new_ids, with_partitions=True) if new_ids else None
        )


class DailyTable:
    """A date-partitioned table whose partitions can be read or overwritten individually.

    Each partition is read from the latest batch that contains it.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, day_column: str
    ):
        self.schema = schema
        self.day_column = day_column
        self._batches = BatchTable(spark, location)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite every date partition present in ``df``."""
        # Rebalance to avoid small files while still splitting a skewed partition across tasks.
        rebalanced_df = df.hint("rebalance", self.day_column)
        self._batches.append(rebalanced_df, partition_by=[self.day_column])

    def replace_day(self, df: DataFrame, day: date) -> None:
        """Overwrite the ``day`` partition with the matching rows of ``df``, even if none match."""
        day_df = (
            df.filter(F.col(self.day_column) == day)
            .drop(self.day_column)
            .hint("rebalance")
        )
        batch_id = self._batches.next_number()
        self._batches.folder.add_once(
            f"batch={batch_id}",
            lambda path: day_df.write.parquet(f"{path}/{self.day_column}={day}"),
        )

    def day_folders(self) -> dict[date, str]:
        """Return the current partition path for each date."""
        paths, root = {}, self._batches.folder
        batch_paths = root.added("batch")
        for batch_id in sorted(batch_paths, key=int):
            batch_folder = Folder(root.spark, batch_paths[batch_id])
            for day in batch_folder.partition_values(self.day_column):
                paths[date.fromisoformat(day)] = (
                    f"{batch_folder.location}/{self.day_column}={day}"
                )
        return paths

    def read(self, day: date | None = None) -> DataFrame:
        """Read the whole table, or scan only the partition for ``day``."""
        root = self._batches.folder
        paths = [
            path
            for path_day, path in self.day_folders().items()
            if day in (None, path_day)
        ]
        if not paths:
            return empty_dataframe(root.spark, self.schema)
        df = root.spark.read.load(paths, "parquet", self.schema, basePath=root.location)
        return df.select(*self.schema.names)
