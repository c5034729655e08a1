"""Table partitioning and the sort order within partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from spotwatt.functions.times import utc_date
from spotwatt.scaling.shuffles import repartition_by_key
from spotwatt.schemas import conform_to_schema

UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class TableLayout:
    """The schema, partitioning and sort order of a table.

    Attributes:
        schema: The schema, as a DDL string.
        by_day_of: The date or timestamp column whose UTC date determines a row's partition.
        monthly: Whether to partition by month, naming each partition after its first day.
        by_hash_of: A column hashed to split each day, or the table, into ``n_buckets`` partitions.
        newest_first: A column by which files are sorted, descending.
        then_by: Additional sort columns, ascending.
        small_parts: Whether each partition holds aggregates that always fit one task and one file.
    """

    schema: str
    by_day_of: str | None = None
    monthly: bool = False
    by_hash_of: str | None = None
    n_buckets: int = 1
    newest_first: str | None = None
    then_by: tuple[str, ...] = ()
    small_parts: bool = False

    def part(self) -> Column:
        """Return a row's partition value, such as "2022-05-01", "2022-05-01.7" or "undated"."""
        day, time_col = F.lit(None), self.by_day_of
        if time_col is not None:
            is_date = isinstance(
                StructType.fromDDL(self.schema)[time_col].dataType, DateType
            )
            day = F.col(time_col) if is_date else utc_date(time_col)
            day = F.trunc(day, "month") if self.monthly else day
        day = F.coalesce(day.cast("string"), F.lit(UNDATED_PARTITION))
        if self.by_hash_of is None:
            return day
        return F.concat_ws(
            ".", day, F.pmod(F.xxhash64(self.by_hash_of), F.lit(self.n_buckets))
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``, at most one per date and bucket."""
        if not (self.by_day_of or self.by_hash_of):
            return [UNDATED_PARTITION]
        return [
            partition for (partition,) in df.select(self.part()).distinct().collect()
        ]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the ``part`` column, then partition and sort the rows for writing."""
        df = conform_to_schema(df, self.schema).withColumn("part", self.part())
        if self.small_parts:
            df = repartition_by_key(df, "part")
        elif self.by_day_of or self.by_hash_of:
            # Unlike repartition, rebalance splits a partition that is too large for one task.
            df = df.hint("rebalance", "part")
        descending_cols = [F.desc(self.newest_first)] if self.newest_first else []
        sort_cols = [*descending_cols, *self.then_by]
        return df.sortWithinPartitions("part", *sort_cols) if sort_cols else df

    def scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read ``paths`` recursively, or return an empty DataFrame if there are none."""
        schema = StructType.fromDDL(self.schema)
        if paths:
            return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(1).select(*null_cols).where(F.lit(False))
