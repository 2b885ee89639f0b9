"""Fault injection helpers for simulating mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.sources.batches import BatchLog


@contextmanager
def failing_rows(spark: SparkSession, name: str) -> Iterator[DataFrame]:
    """Yield a DataFrame with one string column that fails on its last row; expect the block to raise."""
    failing_col = F.when(F.col("id") < 7, "fine").otherwise(
        F.raise_error("failed by the test")
    )
    with pytest.raises(SparkRuntimeException, match="by the test"):
        yield spark.range(8).select(failing_col.alias(name))


@contextmanager
def stopped_at_write(
    number: int, folder: Path, committed: bool = False
) -> Iterator[None]:
    """Inject a failure after the n-th batch write and expect the block to raise.

    The batch's data files stay on disk. Any ``_SUCCESS`` marker that the write added under
    ``folder`` is removed unless ``committed`` is true.
    """
    original_write = BatchLog.write
    write_counter = count(1)

    def write_and_interrupt(*args: object) -> None:
        existing_markers = set(folder.rglob("_SUCCESS"))
        original_write(*args)
        if next(write_counter) == number:
            for marker in (
                [] if committed else set(folder.rglob("_SUCCESS")) - existing_markers
            ):
                marker.unlink()
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(BatchLog, "write", write_and_interrupt)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate node loss by unregistering all shuffle output once a second, up to 20 times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()
    host = spark_env.blockManager().blockManagerId().host()

    def unregister_shuffle_outputs() -> None:
        for _ in range(20):
            if not stop_event.wait(1):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = Thread(target=unregister_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
