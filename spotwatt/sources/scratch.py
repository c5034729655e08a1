"""Storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spotwatt.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting. It gets a temporary folder,
    which is removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        local_temp_root = Location(spark, f"file:{tempfile.gettempdir()}")
        folder = str(local_temp_root.make_temporary_folder("spotwatt"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder. It is deleted when the application exits."""
    return str(Location(spark, get_shared_folder(spark)).make_temporary_folder(prefix))


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
