"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, yet links must never be visible without the masters they reference.
So every write goes to a new folder, and a numbered commit file then lists the folders of each table::

    <location>/commits/00000007.json
    <location>/tables/master/<random name>/part-....parquet

Nothing is overwritten or deleted. A failed job leaves only unreferenced folders behind, and a reader keeps
a consistent snapshot for as long as it needs one. Only one job may write to a location at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onefold.execution import run_concurrently
from onefold.functions.frames import quoted, union_all
from onefold.operators.joins import upsert
from onefold.sources.files import Folder

MOST_PATCHES = 8
REWRITE_SHARE = 0.25

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows. Equivalent to committing a plain DataFrame."""

    rows: DataFrame
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Append:
    """Add these rows to an append-only table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert these rows, replacing all stored rows with the same key. Key comparison is null-safe.

    Only these rows are written, as a patch that is merged on read. Patches are compacted periodically. Every full
    write sorts the table by the ``order`` expressions, so that lookups benefit from Parquet data skipping.
    """

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...] = ()

    def in_order(self, table: DataFrame) -> DataFrame:
        return (
            table.orderBy(*map(F.expr, dict.fromkeys((*self.order, *self.key))))
            if self.order
            else table
        )


@dataclass(frozen=True)
class StoredTable:
    """A table's file locations, and its ``key`` if it is maintained by upserts.

    Committing it under another name renames the table without copying data.
    """

    schema: dict
    folders: list[str]
    partition_by: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


Change = DataFrame | Replace | Append | Upsert | StoredTable | None


@dataclass(frozen=True)
class Snapshot:
    """The tables as of one commit, and the commit number of each named step applied so far."""

    spark: SparkSession
    location: str
    number: int = 0
    steps: Mapping[str, int] = field(default_factory=dict)
    tables: Mapping[str, StoredTable] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise LookupError(f"no table {name} has been published in {self.location}")
        table = self.tables[name]
        base_df = self._scan(table, table.folders)
        return (
            upsert(base_df, self.patched_rows(name), table.key)
            if table.patches
            else base_df
        )

    def patched_rows(self, name: str) -> DataFrame:
        """Return the rows from the latest patch of each key. The table must have patches."""
        table = self.tables[name]
        patches_df = union_all(
            self._scan(table, [folder]).withColumn("_patch", F.lit(patch_index))
            for patch_index, folder in enumerate(table.patches)
        )
        if len(table.patches) > 1:
            latest_patch_window = Window.partitionBy(*table.key).orderBy(
                F.desc("_patch")
            )
            patches_df = patches_df.withColumn(
                "_age", F.rank().over(latest_patch_window)
            ).filter("_age = 1")
        return patches_df.drop("_patch", "_age")

    def _scan(self, table: StoredTable, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        )
        return df.selectExpr(*map(quoted, schema.names))


class TableStore:
    """Publishes tables in a folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits = Folder(spark, f"{self.location}/commits")

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot at the given commit, by default the latest. It is empty before the first commit."""
        number = self._latest_commit() if number is None else number
        if number == 0:
            return Snapshot(self.spark, self.location)
        commit = json.loads(self._commits.read_text(_commit_file(number)))
        tables = {
            name: StoredTable(**table) for name, table in commit["tables"].items()
        }
        return Snapshot(self.spark, self.location, number, commit["steps"], tables)

    def commit(
        self,
        changes: Mapping[str, Change],
        step: str | None = None,
        forget: str | None = None,
    ) -> Snapshot:
        """Write the changes and publish them atomically; a change of None drops the table.

        A named ``step`` is applied at most once, which makes retries idempotent. Pass an earlier step that can never
        be retried as ``forget`` to stop tracking it, so that a long series retains only its last step.
        """
        before = self.snapshot()
        if step in before.steps:
            return before
        write_tasks = [
            partial(self._apply, before, name, change)
            for name, change in changes.items()
        ]
        changed_tables = dict(
            zip(changes, run_concurrently(self.spark, *write_tasks), strict=True)
        )
        tables = {
            name: table
            for name, table in {**before.tables, **changed_tables}.items()
            if table
        }
        steps = {
            name: number for name, number in before.steps.items() if name != forget
        }
        if step:
            steps[step] = before.number + 1
        commit = {
            "steps": steps,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        self._commits.create_text(_commit_file(before.number + 1), json.dumps(commit))
        written_names = [name for name in changes if name in tables]
        _log.info(
            "commit %d in %s (step %s): %s",
            before.number + 1,
            self.location,
            step,
            ", ".join(written_names),
        )
        return Snapshot(self.spark, self.location, before.number + 1, steps, tables)

    def publish(
        self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the committed data."""
        return self.commit({name: Replace(rows, partition_by)}).read(name)

    def unchanged_since(self, marker: str, names: Sequence[str]) -> bool:
        """Return whether the named tables are unchanged since the table ``marker`` was last written."""
        latest = self.snapshot()
        for earlier in map(
            self.snapshot, range(latest.number - 1, 0, -1) if marker in latest else ()
        ):
            if earlier.tables.get(marker) != latest.tables[marker]:
                break
            if any(
                earlier.tables.get(name) != latest.tables.get(name) for name in names
            ):
                return False
        return marker in latest

    def unlisted_folders(self, keep_commits: int = 1) -> list[str]:
        """Return data folders not referenced by the latest commits. They can be deleted while no job is writing."""
        retained_snapshots = map(
            self.snapshot, range(self._latest_commit(), 0, -1)[: max(keep_commits, 1)]
        )
        tables = [
            table
            for snapshot in retained_snapshots
            for table in snapshot.tables.values()
        ]
        referenced_folders = {
            folder for table in tables for folder in table.folders + table.patches
        }
        all_folders = Folder(self.spark, self.location).find("tables/*/*")
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _latest_commit(self) -> int:
        """Find the latest commit number. Numbers are contiguous, so a binary search avoids a directory listing."""
        low, high = 0, 1
        while self._commits.contains(_commit_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._commits.contains(_commit_file(mid)):
                low = mid
            else:
                high = mid
        return low

    def _apply(self, before: Snapshot, name: str, change: Change) -> StoredTable | None:
        if change is None or isinstance(change, StoredTable):
            return change
        if isinstance(change, DataFrame):
            return self._write(name, change)
        if isinstance(change, Replace):
            return self._write(name, change.rows, change.partition_by)
        existing = before.tables.get(name)
        if isinstance(change, Append):
            appended = self._write(name, change.rows)
            return (
                replace(existing, folders=existing.folders + appended.folders)
                if existing
                else appended
            )
        table = (
            self._patch(before, name, change)
            if existing
            else self._write(name, change.in_order(change.rows))
        )
        return replace(table, key=list(change.key))

    def _patch(self, before: Snapshot, name: str, change: Upsert) -> StoredTable:
        """Write a patch. Compact too many patches into one, or into the base table at ``REWRITE_SHARE`` of its size."""
        existing = before.tables[name]
        write_metrics = Observation()
        patch = self._write(
            name, change.rows.observe(write_metrics, F.count("*").alias("rows"))
        )
        if not write_metrics.get["rows"]:
            return existing
        table = replace(
            existing, patches=existing.patches + patch.folders, key=list(change.key)
        )
        if len(table.patches) <= MOST_PATCHES:
            return table
        after = replace(before, tables={name: table})
        folder_size = Folder(self.spark, self.location).size
        if sum(map(folder_size, table.patches)) < REWRITE_SHARE * sum(
            map(folder_size, table.folders)
        ):
            return replace(
                table, patches=self._write(name, after.patched_rows(name)).folders
            )
        return self._write(name, change.in_order(after.read(name)), table.partition_by)

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        folder = f"tables/{name.rpartition('/')[2]}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.location}/{folder}")
        return StoredTable(rows.schema.jsonValue(), [folder], list(partition_by))


def _commit_file(number: int) -> str:
    return f"{number:08d}.json"
