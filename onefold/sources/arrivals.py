"""Detect input rows added since a previous run.

Timestamps are unreliable for this because rows can arrive late or without one. Instead, each run stores a manifest of
its input files, which the next run compares with its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onefold.functions.frames import create_literal_df, union_all
from onefold.operators.snapshot import compare_with_history
from onefold.sources.catalog import Catalog
from onefold.sources.files import FILE_LISTING_SCHEMA, list_file_metadata

SEEN_FILES = "seen_files"


def seen_files(catalog: Catalog, views: Iterable[str], settings: object) -> DataFrame:
    """Build a manifest of each view's files in the catalog, with a hash of the ``settings`` used to read them.

    Each view also gets a marker row with a null path, unless its contents depend on more than its files.
    """
    view_paths = {
        view: paths
        for view in dict.fromkeys(views)
        if (paths := catalog.paths(view)) is not None
    }
    dfs = [
        create_literal_df(
            catalog.spark,
            [(view, None, None, None) for view in view_paths],
            f"view string, {FILE_LISTING_SCHEMA}",
        )
    ]
    for view in filter(view_paths.get, view_paths):
        dfs.append(
            list_file_metadata(catalog.spark, view_paths[view]).withColumn(
                "view", F.lit(view)
            )
        )
    return union_all(dfs).withColumn(
        "settings", F.lit(sha256(repr(settings).encode()).hexdigest())
    )


class Arrivals:
    """The diff between two :func:`seen_files` manifests, where ``later`` lists the catalog's current files."""

    def __init__(self, catalog: Catalog, earlier: DataFrame, later: DataFrame) -> None:
        self._catalog = catalog
        manifests = union_all(
            [earlier.withColumn("side", F.lit(-1)), later.withColumn("side", F.lit(1))]
        )
        diff_df = manifests.groupBy(*later.columns).agg(F.sum("side").alias("balance"))
        self._tracked = set()
        self._rewritten = set()
        self._new_paths = defaultdict(set)
        for entry in diff_df.filter("balance != 0 OR path IS NULL").toLocalIterator():
            if entry.balance == 0:
                self._tracked.add(entry.view)
            elif entry.balance < 0:
                self._rewritten.add(entry.view)
            else:
                self._new_paths[entry.view].add(entry.path)

    def only_grew(self, views: Iterable[str]) -> bool:
        """Return whether the views were append-only: all previously seen files and the settings are unchanged."""
        return set(views) <= self._tracked - self._rewritten

    def touched(self, view: str) -> list[DataFrame]:
        """Return the rows added to an append-only view (see :meth:`only_grew`) and the current rows they superseded.

        Versions that are older than the current one, or duplicates of it, are excluded from both.
        """
        catalog = self._catalog
        table = self._catalog.describe(view)
        new_paths = self._new_paths.get(view)
        if not new_paths:
            return []
        new_df = catalog.rows_in(view, new_paths)
        if not table.key:
            return [new_df]
        return list(
            compare_with_history(
                catalog.rows_in(view, catalog.paths(view) - new_paths), new_df, table
            )
        )
