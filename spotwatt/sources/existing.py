"""Externally defined record tables, in a database or in files, with their own column names."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotwatt import schemas
from spotwatt.sources.database import DatabaseTable
from spotwatt.sources.files import Location


@dataclass(frozen=True)
class ParquetFolder:
    """An unpartitioned, append-only folder of Parquet files."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        return self.spark.read.parquet(str(self.path))

    def append(self, df: DataFrame, batch_id: object) -> None:
        """Append rows idempotently using the existing schema, filling missing columns with null.

        The batch is first written in full to a hidden staging folder, then its files are moved into
        the table one by one. That folder is kept, so a retry moves only the remaining files.
        """
        root = Location(self.spark, self.path)
        staging = root / "_batches" / str(batch_id)
        if not staging.exists():
            target_df = self.read().limit(0)
            aligned_df = df.unionByName(
                target_df.drop(*df.columns), allowMissingColumns=True
            )
            if unknown_cols := set(df.columns) - set(target_df.columns):
                raise ValueError(
                    f"{self.path} has no column {', '.join(sorted(unknown_cols))}"
                )
            with (root / "_batches").working_folder("draft") as temp_folder:
                schemas.conform_to_schema(
                    aligned_df, target_df.schema.toDDL()
                ).write.parquet(str(temp_folder / "rows"))
                (temp_folder / "rows").move_to(staging)
        for name in staging.names():
            if name.endswith(".parquet"):
                (staging / name).move_to(root / name)


@dataclass(frozen=True)
class ExistingTable:
    """An adapter that reads and appends records without changing an existing table's schema.

    Attributes:
        store: The underlying Parquet folder or database table.
        names: Maps record columns to the table's column names where they differ, or to None if
            the table lacks the column: ``{"ingested_at": "timestamp", "hour_utc": None}``.
    """

    store: ParquetFolder | DatabaseTable
    names: Mapping[str, str | None] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table using the record schema, filling missing columns with null."""
        columns = (
            (F.col(f"`{table_col}`") if table_col else F.lit(None)).alias(record_col)
            for record_col, table_col in self._all_names().items()
        )
        return schemas.conform_to_schema(
            self.store.read().select(*columns), schemas.MARKET_RECORDS
        )

    def append(self, df: DataFrame, batch_id: object) -> None:
        """Append records, dropping the columns that the table lacks."""
        df = schemas.conform_to_schema(df, schemas.MARKET_RECORDS)
        mapping = {
            record_col: table_col
            for record_col, table_col in self._all_names().items()
            if table_col
        }
        self.store.append(df.select(*mapping).toDF(*mapping.values()), batch_id)

    def _all_names(self) -> dict[str, str | None]:
        record_cols = StructType.fromDDL(schemas.MARKET_RECORDS).names
        if unknown_cols := self.names.keys() - record_cols:
            raise ValueError(
                f"Records have no column {', '.join(sorted(unknown_cols))}"
            )
        return {name: self.names.get(name, name) for name in record_cols}
