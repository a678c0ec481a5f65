"""Materialization and cleanup of an operator's intermediate tables in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.execution import make_temp_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Context manager that writes tables to new directories and deletes them on exit, except those from :meth:`keep`.

    A materialized table survives executor loss and lets Spark clean up its upstream shuffle files. Only one step's
    shuffle files are on disk at a time, and losing an executor recomputes at most the current step.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._locations: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._locations)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = make_temp_path(self._spark, name)
        conf = self._spark.conf
        previous_setting = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._locations[table] = path
        return table

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` like :meth:`table`, but skip cleanup. Use for tables that the operator's result reads."""
        table = self.table(df, name)
        del self._locations[table]
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`table`. They must not be read afterwards."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(
                self._locations.pop(table)
            )
            path.getFileSystem(
                self._spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)
