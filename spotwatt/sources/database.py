"""JDBC access to SQL database tables. The JDBC driver JAR must be on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that can be used in place of a folder of Parquet files.

    Attributes:
        url: The JDBC URL of the database.
        name: The table name. The table is created on the first write if it does not exist.
        split_on: The timestamp or numeric column used to range-partition parallel reads.
        connections: The maximum number of concurrent connections that Spark opens.
        options: Additional JDBC options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str
    name: str
    split_on: str = "ingested_at"
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, batch_id: object) -> None:
        """Insert rows. Tasks commit independently, so a retried batch may insert duplicates."""
        df.write.format("jdbc").options(**self._options()).mode("append").save()

    def read(self) -> DataFrame:
        """Read all rows."""
        reader = self.spark.read.format("jdbc").options(**self._options())
        column = self.split_on
        bounds_query = (
            f'SELECT min("{column}") AS low, max("{column}") AS high FROM {self.name}'
        )
        bounds_df = reader.load(dbtable=f"({bounds_query}) span")
        low, high = bounds_df.select(
            *(bounds_df[name].cast("string") for name in bounds_df.columns)
        ).first()
        if low is not None:
            reader = reader.options(
                partitionColumn=column, lowerBound=low, upperBound=high
            )
        return reader.load(dbtable=self.name)

    def _options(self) -> dict[str, str]:
        defaults = {
            "url": self.url,
            "dbtable": self.name,
            "numPartitions": str(self.connections),
        }
        if self.url.startswith("jdbc:postgresql:"):
            # Without this, PostgreSQL rejects string values for uuid and jsonb columns.
            defaults["stringtype"] = "unspecified"
        return {**defaults, **self.options}
