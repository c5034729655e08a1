"""Fault injection helpers that simulate a crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from spotwatt.sources.files import Location


@contextmanager
def stopped_before_write(table: str) -> Iterator[None]:
    """Inject and expect a failure after the table writes new files but before it commits them."""
    original_move_to = Location.move_to

    def failing_move_to(location: Location, target: Location) -> None:
        if f"/{table}/" in f"{target}/":
            raise RuntimeError("stopped for the test")
        original_move_to(location, target)

    with patch.object(Location, "move_to", failing_move_to):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def drop_last_log_entry(log_dir: Path) -> None:
    """Delete the last entry of a checkpoint log to simulate a crash before it was written."""
    last_batch_id = max(
        int(entry.name) for entry in log_dir.iterdir() if entry.name.isdigit()
    )
    (log_dir / str(last_batch_id)).unlink()
    (log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as if the executors were lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
