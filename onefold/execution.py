"""Helpers for truncating lineage, running Spark actions concurrently and shipping code to executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path
from threading import Lock
from typing import Any
from zipfile import ZipFile

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from onefold.specs import ConfigError

PACKAGE_DIR = Path(__file__).parent

_CHECKPOINT_SETUP_LOCK = Lock()
_SHIP_PACKAGE_LOCK = Lock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="onefold-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must survive executor loss.

    Uses ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory. Only local mode may leave
    both unset; it falls back to a temporary directory that lasts until the process exits.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def make_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint and return it with its lineage truncated."""
    sc = df.sparkSession.sparkContext
    with _CHECKPOINT_SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize_as_table(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but via a Parquet table in the checkpoint directory. The table is not cleaned up.

    A checkpoint inherits its plan's size estimate. In a loop with many-to-many joins, these estimates compound
    until query planning stalls, whereas a Parquet table reports its actual size.
    """
    path = make_temp_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return (
        run_concurrently(dfs[0].sparkSession, *(partial(materialize, df) for df in dfs))
        if dfs
        else []
    )


def materialize_with_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate the named aggregate expressions in the same job."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    return materialize(observed_df), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so none waits on another's stragglers, and return their results."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` across all cores before compute-heavy work on a small input.

    Without an explicit partition count, AQE would coalesce the small partitions into a single task.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *key_cols)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{PACKAGE_DIR.name}-tasks.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if archive_path.exists() or not PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w") as archive:
            for module_path in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))
