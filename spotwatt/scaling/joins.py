"""Joins that handle data skew on the join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.columns import null_safe_join_condition
from spotwatt.scaling.shuffles import get_shuffle_partitions
from spotwatt.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024


class Lookup:
    """A lookup table, such as one row per area or day, to join to a larger DataFrame.

    It is materialized once and its size is measured. Up to ``broadcast_bytes`` it is broadcast to
    avoid shuffling the larger side. Otherwise, keys with more rows than an average partition are
    salted.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ) -> None:
        self.rows = materialize(df)
        self.key = list(key)
        size_bytes = self.rows.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        self.is_small = (size_bytes or 0) <= broadcast_bytes

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, with the lookup table."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.key, how)
        hot_keys_df = F.broadcast(self._hot_keys(df))
        n_salts = F.coalesce("n_salts", F.lit(1))
        # Unlike a row hash, this salt also spreads exact duplicates. It is stable across retries.
        salt = F.spark_partition_id() % n_salts
        salted_df = df.join(hot_keys_df, self.key, "left").withColumn("salt", salt)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        replicated_df = self.rows.join(hot_keys_df, self.key, "left").withColumn(
            "salt", all_salts
        )
        return salted_df.join(replicated_df, [*self.key, "salt"], how).drop(
            "salt", "n_salts"
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys that need salting. There are fewer of them than shuffle partitions."""
        counts_df = df.groupBy(*self.key).agg(F.count("*").alias("n_rows"))
        rows_per_task = counts_df.agg(
            F.sum("n_rows") / get_shuffle_partitions(df)
        ).scalar()
        salts_df = counts_df.select(
            *self.key, F.ceil(F.col("n_rows") / rows_per_task).alias("n_salts")
        )
        return materialize(salts_df.where(F.col("n_salts") > 1))


def anti_join_null_safe(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, treating nulls as equal."""
    keys_df = existing_df.select(*key).alias("known")
    return df.alias("offered").join(
        keys_df, null_safe_join_condition("offered", "known", key), "left_anti"
    )
