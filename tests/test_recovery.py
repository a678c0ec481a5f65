"""Tests that results are unchanged when shuffle files are lost mid-job, as happens on executor loss."""

from contextlib import contextmanager
from threading import Event, Thread

from onefold.queries import matching, matching_sql
from tests.helpers import assert_equals_sql


@contextmanager
def losing_shuffle_files(spark, times=3, pause_seconds=0.9):
    """Periodically unregister all map outputs. Keep `times` below Spark's stage attempt limit."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def remove_map_outputs():
        for _ in range(times):
            if not stop_event.wait(pause_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_match_cascade_returns_same_links_and_ids_after_shuffle_loss(
    spark, data_dir, duck, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
    with losing_shuffle_files(spark):
        assert_equals_sql(
            matching.resolve_batch(spark, data_dir), duck, matching_sql.RESOLVE_BATCH
        )
