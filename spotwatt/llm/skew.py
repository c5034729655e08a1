"""Joins and row numbering that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.scaling.shuffles import get_shuffle_partitions
from spotwatt.sources.scratch import materialize

SMALLEST_SHARE = 64


def checkpoint_and_clean_shuffle(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared scratch folder and delete its upstream shuffle files.

    These files are often as large as the corpus and would otherwise remain until garbage collection.
    """
    checkpointed = materialize(frame)
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def sort_partitions_deterministically(df: DataFrame, *key: str) -> DataFrame:
    """Sort each partition ahead of a step that combines adjacent rows before a shuffle.

    A retried task must send every row to the same partition as its first attempt.
    """
    return df.sortWithinPartitions(*key)


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a per-key summary, salting only the hot keys.

    ``summary`` has one row per join key, with its approximate row count in ``n_rows``. A key that
    exceeds the target rows per task is salted by the hash of ``salt_by``. There are fewer hot keys
    than shuffle partitions, so they can be broadcast.
    """
    summary = checkpoint_and_clean_shuffle(summary)
    total_rows = summary.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_task = max(total_rows / get_shuffle_partitions(df), SMALLEST_SHARE)
    n_salts = F.greatest(F.ceil(F.col("n_rows") / rows_per_task), F.lit(1))
    hot_keys = summary.select(*key, n_salts.alias("n_salts")).where("n_salts > 1")
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("n_salts", F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), list(key), "left").withColumn("salt", salt)
    replicated = summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.drop("n_rows"), [*key, "salt"], how).drop(
        "salt", "n_salts"
    )


def salted_row_number(
    df: DataFrame, key: str, id_cols: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per key, in an order determined by ``id_cols``.

    Each key's rows are bucketed by hash range. Each bucket is numbered by one task and offset by
    the sizes of the preceding buckets, so the result is independent of the bucket count. ``df`` is
    read twice and should be checkpointed.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*id_cols), 32)
    bucketed = df.withColumn(
        "lane", F.shiftright(row_hash * get_shuffle_partitions(df), 32)
    )
    n_preceding = F.sum("count").over(Window.partitionBy(key).orderBy("lane")) - F.col(
        "count"
    )
    offsets = (
        bucketed.groupBy(key, "lane")
        .count()
        .select(key, "lane", n_preceding.alias("shift"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(key, "lane").orderBy(row_hash, *id_cols)
    )
    ranked = bucketed.join(offsets, [key, "lane"]).withColumn(
        name, F.col("shift") + row_number - 1
    )
    return ranked.drop("lane", "shift")
