"""Append-only Parquet tables with idempotent batch writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.sources.files import Location
from spotwatt.sources.layout import TableLayout


@dataclass(frozen=True)
class BatchFolder:
    """A table stored in ``<path>/part=<day>/batch=<id>/``. Reads are empty until a batch has rows.

    Each batch is written to a staging folder, then renamed into each of its partitions unless it
    already exists there.
    """

    spark: SparkSession
    path: str
    layout: TableLayout

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        return self._scan(set(self._root().names()))

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the days in ``df``, without listing files in other partitions."""
        existing = set(self._root().names())
        return self._scan(
            existing and existing & {f"part={p}" for p in self.layout.parts_of(df)}
        )

    def append(self, df: DataFrame, batch_id: object) -> None:
        """Append rows. ``batch_id`` must be unique per batch and stable across retries."""
        root = self._root()
        with root.working_folder("_draft") as staging:
            batch_df = self.layout.arrange(df).withColumn("batch", F.lit(str(batch_id)))
            batch_df.write.mode("append").partitionBy("part", "batch").parquet(
                str(staging)
            )
            existing = set(root.names())
            for partition in filter(_is_partition_folder, staging.names()):
                rel_path = (
                    f"{partition}/{(staging / partition).names()[0]}"
                    if partition in existing
                    else partition
                )
                if not (root / rel_path).exists():
                    (staging / rel_path).move_to(root / rel_path)

    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _scan(self, names: set[str]) -> DataFrame:
        paths = [
            f"{self.path}/{name}"
            for name in sorted(filter(_is_partition_folder, names))
        ]
        return self.layout.scan(self.spark, paths)


def _is_partition_folder(name: str) -> bool:
    return name.startswith("part=")
