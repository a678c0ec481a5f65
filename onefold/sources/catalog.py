"""Look up input tables and their views by the names used in configuration."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property, partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onefold.execution import run_concurrently, materialize_all
from onefold.functions.casts import exact_cast
from onefold.functions.frames import create_literal_df, quoted, union_all
from onefold.operators.snapshot import select_latest_columns, get_latest_snapshot
from onefold.sources.files import Folder, list_file_metadata, path_of, verbatim
from onefold.sources.footers import FileSchemas
from onefold.sources.store import Snapshot, TableStore
from onefold.specs import ConfigError, Source, Table

VIEW_PREFIX = "view_"
DEFAULT_EXTRACT_KEY = ("id",)
MAX_FILES_IN_ERROR = 5


def read_extract(spark: SparkSession, location: str | None, table: Table) -> DataFrame:
    """Read a table and cast it to its declared schema.

    The table is read from ``<location>/<name>.parquet``, or from the session catalog if there is no location.
    A namespace in the name maps to a subfolder or a database.

    All Parquet footers are validated eagerly, and a file missing a declared column raises an error naming that file.
    Files may differ in column order and types, and may have extra columns; each schema is cast separately with
    :func:`cast_to_declared_schema`. Without a declared schema, all files must have the same columns and types.
    """
    return union_all(
        scan.declared for scan in _scan_parquet_files(spark, location, table)
    )


def validate_files(spark: SparkSession, paths: Collection[str], table: Table) -> None:
    """Check that each file is Parquet and has all declared columns, raising an error that names invalid files."""
    for group in (
        _validated_file_groups(
            FileSchemas(create_literal_df(spark, zip(paths), "path string")), table
        )
        if paths
        else ()
    ):
        cast_to_declared_schema(spark.read.parquet(verbatim(group[0])), table, group)


def missing_columns(df: DataFrame, table: Table) -> list[str]:
    """Return the declared columns missing from ``df``, comparing names case-insensitively."""
    actual_names = {name.lower() for name in df.columns}
    return [
        name
        for name in StructType.fromDDL(table.schema).names
        if name.lower() not in actual_names
    ]


def cast_to_declared_schema(
    df: DataFrame, table: Table, files: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the table's declared columns, or return ``df`` unchanged if no schema is declared.

    A missing column raises immediately, with the input ``files`` listed in the error. A value that cannot be cast
    losslessly raises when it is read.
    """
    if not table.schema:
        return df
    if missing := missing_columns(df, table):
        raise ConfigError(
            f"table {table.name} lacks the columns {missing}{_format_file_list(files or df.inputFiles())}"
        )
    declared = StructType.fromDDL(table.schema)
    actual = {column.name.lower(): column for column in df.schema}
    return df.selectExpr(
        *(
            f"{exact_cast(actual[c.name.lower()], c.dataType, table.name)} AS {quoted(c.name)}"
            for c in declared
        )
    )


class _Scan(NamedTuple):
    """Part of a table in both its stored and declared schemas. For plain files, ``folder`` is the table's base path."""

    stored: DataFrame
    declared: DataFrame
    folder: str | None = None

    def paths(self) -> set[str]:
        return set(map(path_of, self.stored.inputFiles()))


def _scan_parquet_files(
    spark: SparkSession, location: str | None, table: Table
) -> list[_Scan]:
    if location is None:
        df = spark.table(table.name)
        return [_Scan(df, cast_to_declared_schema(df, table))]
    table_path = f"{location}/{_file_name(table)}"
    root_folder = Folder(spark, location)
    df = spark.read.parquet(table_path)
    if not root_folder.is_folder(_file_name(table)):
        return [_Scan(df, cast_to_declared_schema(df, table))]
    # With a single file, the inferred schema already comes from its footer, so there is nothing to compare.
    if (
        len(df._jdf.inputFiles()) < 2
        or (file_schemas := FileSchemas(list_file_metadata(spark, [table_path]))).agree
    ):
        return [_Scan(df, cast_to_declared_schema(df, table), table_path)]

    scans = []
    for paths in _validated_file_groups(file_schemas, table):
        group_df = spark.read.option("basePath", table_path).parquet(
            *map(verbatim, paths)
        )
        if not table.schema and (
            schema_diff := sorted(set(group_df.dtypes) ^ set(df.dtypes))
        ):
            raise ConfigError(
                f"table {table.name} is not declared, and differs by {schema_diff}{_format_file_list(paths)}"
            )
        scans.append(
            _Scan(group_df, cast_to_declared_schema(group_df, table, paths), table_path)
        )
    return scans


def _validated_file_groups(file_schemas: FileSchemas, table: Table) -> list[list[str]]:
    groups, unreadable_paths = file_schemas.groups()
    if unreadable_paths:
        raise ConfigError(
            f"table {table.name} has no Parquet footer{_format_file_list(unreadable_paths)}"
        )
    return groups


def _format_file_list(paths: Sequence[str]) -> str:
    suffix = (
        f" and {len(paths) - MAX_FILES_IN_ERROR} more files"
        if len(paths) > MAX_FILES_IN_ERROR
        else ""
    )
    return f" in {', '.join(paths[:MAX_FILES_IN_ERROR])}{suffix}" if paths else ""


def _file_name(table: Table) -> str:
    return f"{table.name.replace('.', '/')}.parquet"


def current_table_name(table: Table) -> str:
    """Return the store table name for an extract's merged current rows. Any history uses the original table name."""
    return f"{table.name}_current"


def view_name(table: Table) -> str:
    """Return the name that jobs use to read a table: ``view_x`` for the current rows of extract ``x``."""
    namespace, dot, base_name = table.name.rpartition(".")
    return namespace + dot + VIEW_PREFIX + base_name if table.key else table.name


def is_in_scope(source: Source) -> Column:
    """Build a predicate matching the rows that belong to ``source`` in a table that several sources may share."""
    return reduce(
        and_,
        (F.col(column) == value for column, value in source.scope.items()),
        F.lit(True),
    )


def filter_to_source(df: DataFrame, source: Source) -> DataFrame:
    """Filter a table shared by several sources to the rows that belong to ``source``."""
    return df.filter(is_in_scope(source)) if source.scope else df


@dataclass(frozen=True)
class Catalog:
    """The input tables and views of a job.

    Attributes:
        location: Root path of the plain files (see :func:`read_extract`) and of the store that loaders write to.
        tables: Declared tables. Undeclared tables can also be read, with the schema inferred from their files.
        views: DataFrames that override the views of the same names.
        before: If set, only rows that arrived before this time are visible.
    """

    spark: SparkSession
    location: str | None
    tables: tuple[Table, ...] = ()
    views: Mapping[str, DataFrame] = field(default_factory=dict)
    before: datetime | None = None

    @cached_property
    def _published(self) -> Snapshot:
        return (
            TableStore(self.spark, self.location).snapshot()
            if self.location
            else Snapshot(self.spark, "")
        )

    @cached_property
    def _scans(self) -> dict[str, dict[str, _Scan]]:
        return {}

    def describe(self, name: str) -> Table:
        """Return the table spec for a table or view name. The key is set only for current-row views."""
        namespace, dot, base_name = name.rpartition(".")
        table_name = namespace + dot + base_name.removeprefix(VIEW_PREFIX)
        table = next(
            (table for table in self.tables if table.name == table_name),
            Table(table_name),
        )
        return replace(
            table, key=(table.key or DEFAULT_EXTRACT_KEY) if name != table_name else ()
        )

    def table(self, name: str) -> DataFrame:
        """Return all rows for a table or view name, including superseded versions."""
        if name in self.views:
            return self.views[name]
        table = self.describe(name)
        df = union_all(scan.declared for scan in self._parts(table).values())
        if self.before is None:
            return df
        if current_table_name(table) in self._published:
            raise ConfigError(
                f"cannot see {table.name} as it was before {self.before}: merged rows have no history"
            )
        return df.filter(
            F.col(table.arrival) < F.lit(self.before.isoformat()).cast("timestamp_ntz")
        )

    def stored_schemas(self, name: str) -> list[StructType]:
        """Return the schema of each stored part of a table, before casting."""
        return (
            []
            if name in self.views
            else [
                scan.stored.schema for scan in self._parts(self.describe(name)).values()
            ]
        )

    def open(self, names: Iterable[str]) -> None:
        """List files and validate columns for several tables concurrently, instead of lazily on first use."""
        tables = {
            table.name: table
            for table in map(self.describe, sorted(set(names) - set(self.views)))
        }
        if unopened := [
            table for name, table in tables.items() if name not in self._scans
        ]:
            snapshot_catalog = self.with_views({})
            run_concurrently(
                self.spark,
                *(partial(snapshot_catalog._parts, table) for table in unopened),
            )

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        if name in self.views:
            return True
        table = self.describe(name)
        return (
            self._has_plain(table)
            or table.name in self._published
            or current_table_name(table) in self._published
        )

    def view(
        self,
        name: str,
        columns: Collection[str] | None = None,
        versions: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows of extract ``x`` for ``view_x``, or any other table unchanged.

        If ``columns`` is given, other columns may be pruned. To read a subset of keys, pass all of their
        ``versions`` from :meth:`table`.
        """
        table = self.describe(name)
        df = self.table(name) if versions is None else versions
        if self.holds_old_versions(name):
            return (
                get_latest_snapshot(df, table)
                if columns is None
                else select_latest_columns(df, table, columns)
            )
        return df.drop(table.arrival) if table.key else df

    def paths(self, name: str) -> set[str] | None:
        """Return the file paths of a table or view, or None if its contents depend on more than a list of files."""
        if self.location is None or self.before or name in self.views:
            return None
        return {
            path
            for scan in self._parts(self.describe(name)).values()
            for path in scan.paths()
        }

    def rows_in(self, name: str, paths: set[str]) -> DataFrame:
        """Read all rows from a subset of the table's :meth:`paths`, cast to the declared schema."""
        table = self.describe(name)
        dfs = [self.table(name).limit(0)]
        for scan in self._parts(table).values():
            if matching_paths := sorted(scan.paths() & paths):
                reader = self.spark.read.schema(scan.stored.schema)
                reader = (
                    reader.option("basePath", scan.folder) if scan.folder else reader
                )
                dfs.append(
                    cast_to_declared_schema(
                        reader.parquet(*map(verbatim, matching_paths)), table
                    )
                )
        return union_all(dfs)

    def as_stored(self) -> Catalog:
        """Return a copy of this catalog in which already opened tables use their stored schemas, without casting."""
        catalog = self.with_views({})
        vars(catalog)["_scans"] = {
            table_name: {
                name: scan._replace(declared=scan.stored)
                for name, scan in scans.items()
            }
            for table_name, scans in self._scans.items()
        }
        return catalog

    def _has_plain(self, table: Table) -> bool:
        if self.location is None:
            return self.spark.catalog.tableExists(table.name)
        return Folder(self.spark, self.location).contains(_file_name(table))

    def _read_plain(self, table: Table) -> list[_Scan]:
        return _scan_parquet_files(self.spark, self.location, table)

    def _parts(self, table: Table) -> dict[str, _Scan]:
        """Return memoized scans of all the table's data at the location: loaded rows, merged rows and plain Parquet."""
        if table.name not in self._scans:
            names = [
                name
                for name in (table.name, current_table_name(table))
                if name in self._published
            ]
            published = {name: self._published.read(name) for name in names}
            scans = {
                name: _Scan(df, cast_to_declared_schema(df, table))
                for name, df in published.items()
            }
            if not scans or self._has_plain(table):
                scans |= {
                    f"{_file_name(table)}/{index}": scan
                    for index, scan in enumerate(self._read_plain(table))
                }
            self._scans[table.name] = scans
        return self._scans[table.name]

    def holds_old_versions(self, name: str) -> bool:
        """Return whether a view's underlying data may contain superseded versions and needs deduplication.

        An extract consisting only of merged batches is already deduplicated and can be read without a shuffle.
        """
        table = self.describe(name)
        if not table.key or name in self.views:
            return False
        merged_name = current_table_name(table)
        return list(self._parts(table)) != [merged_name] or self._published.tables[
            merged_name
        ].key != list(table.key)

    def root(self, source: Source) -> DataFrame:
        """Return the source's root view, filtered to that source's rows."""
        return filter_to_source(self.view(source.view), source)

    def has_one_row_per_uid(self, source: Source) -> bool:
        """Return whether the configuration alone guarantees that a source's root rows are unique by uid."""
        key = self.describe(source.view).key
        return bool(key) and set(key) <= {source.uid, *source.scope}

    def with_views(self, views: Mapping[str, DataFrame]) -> Catalog:
        """Return a copy of this catalog with additional view overrides. It reads the same commit and files."""
        catalog = replace(self, views={**self.views, **views})
        vars(catalog).update(_published=self._published, _scans=self._scans)
        return catalog

    def pinned(self, names: Iterable[str]) -> Catalog:
        """Return a copy with the named current-row views materialized, for jobs that read them repeatedly."""
        view_names = sorted({name for name in names if self.holds_old_versions(name)})
        return self.with_views(
            dict(
                zip(
                    view_names,
                    materialize_all(*map(self.view, view_names)),
                    strict=True,
                )
            )
        )


class LandingCatalog(Catalog):
    """Streaming job inputs for validating configuration: plain tables plus one landing folder per streamed table.

    A declared table does not need to have any files yet. Undeclared tables infer their schema from existing files.
    """

    def _read_plain(self, table: Table) -> list[_Scan]:
        if table.schema:
            df = create_literal_df(self.spark, [], table.schema)
        elif self._has_plain(table):
            return super()._read_plain(table)
        else:
            df = self.spark.read.parquet(f"{self.location}/{table.name}")
        return [_Scan(df, df)]
