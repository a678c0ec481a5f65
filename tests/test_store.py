"""Tests for publishing tables and resolving the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from onefold import ConfigError, TableStore
from onefold.execution import make_temp_path, get_checkpoint_dir
from onefold.functions.frames import create_literal_df
from onefold.sources import store as store_module
from onefold.sources.files import Folder
from onefold.sources.store import Append, Replace, Upsert
from tests.helpers import row_multiset


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def rows(spark, *values):
    return create_literal_df(spark, values, "key int, value string")


def test_multi_table_commit_is_atomic(spark, store):
    store.commit({"a": rows(spark, (1, "old")), "b": rows(spark, (1, "old"))})
    failing_df = spark.range(1).selectExpr(
        "int(id) AS key", "string(raise_error('made-up failure')) AS value"
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.commit({"a": rows(spark, (1, "new")), "b": failing_df})
    assert row_multiset(store.snapshot().read("a")) == row_multiset([(1, "old")])


def test_earlier_snapshots_remain_readable(spark, store):
    for version in range(1, 6):
        store.publish("a", rows(spark, (version, None)))
    assert store.snapshot().number == 5
    assert [store.snapshot(version).read("a").first().key for version in (1, 3, 5)] == [
        1,
        3,
        5,
    ]


def test_lists_folders_unreferenced_by_recent_commits(spark, store):
    assert store.unlisted_folders() == []
    store.publish("a", rows(spark, (1, "first")))
    store.publish("a", rows(spark, (1, "second")))
    store.commit({"a": Upsert(rows(spark, (2, "patch")), ("key",))})
    [unreferenced_path] = store.unlisted_folders()
    assert row_multiset(spark.read.parquet(unreferenced_path)) == row_multiset(
        [(1, "first")]
    )
    assert store.unlisted_folders(keep_commits=3) == []


def test_commit_is_idempotent_per_step_name(spark, store):
    for step in ("one", "two", "one"):
        snapshot = store.commit({"a": Append(rows(spark, (1, step)))}, step)
    assert row_multiset(snapshot.read("a")) == row_multiset([(1, "one"), (1, "two")])


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_PATCHES", 2)
    expected = [(1, "a"), (1, "b"), (None, "a"), (2, "a")]
    store.commit({"a": Replace(rows(spark, *expected), partition_by=("value",))})
    for patch in (
        [(1, "c"), (1, "d"), (None, "c")],
        [(1, "e"), (3, "e")],
        [(None, "f")],
        [],
    ):
        snapshot = store.commit({"a": Upsert(rows(spark, *patch), ("key",))})
        expected = [row for row in expected if row[0] not in dict(patch)] + patch
        assert row_multiset(snapshot.read("a")) == row_multiset(expected)
        assert len(snapshot.tables["a"].patches) <= 2


def test_empty_and_small_upserts_do_not_rewrite_large_table(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_PATCHES", 2)
    base_snapshot = store.commit(
        {
            "a": spark.range(20_000).selectExpr(
                "int(id) AS key", "md5(string(id)) AS value"
            )
        }
    )
    assert store.commit({"a": Upsert(rows(spark), ("key",))}).tables["a"].patches == []
    for key, value in ((1, "a"), (2, "b"), (1, "c")):
        snapshot = store.commit({"a": Upsert(rows(spark, (key, value)), ("key",))})
    assert (
        snapshot.tables["a"].folders == base_snapshot.tables["a"].folders
        and len(snapshot.tables["a"].patches) == 1
    )
    assert row_multiset(snapshot.read("a").filter("key IN (1, 2)")) == row_multiset(
        [(1, "c"), (2, "b")]
    )


def test_empty_partitioned_table_is_readable(spark, store):
    assert store.publish("a", rows(spark), partition_by=("key",)).collect() == []


def test_reading_unpublished_table_raises(store):
    with pytest.raises(LookupError, match="no table master"):
        store.snapshot().read("master")


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_temp_path_uses_configured_checkpoint_dir(spark):
    assert make_temp_path(spark, "output").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def session_without_checkpoint_folder(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_local_mode_defaults_to_temp_checkpoint_dir():
    assert Path(
        get_checkpoint_dir(session_without_checkpoint_folder("local[2]"))
    ).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoint_folder(master))
