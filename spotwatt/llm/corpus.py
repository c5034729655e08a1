"""Column expressions and DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.scaling.shuffles import repartition_small_scan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory, with enough partitions to use all cores."""
    return repartition_small_scan(spark.read.parquet(f"{directory}/{name}.parquet"))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, truncated to its first 16 bytes."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning ``digest``, ``n_rows``, ``first_id`` (min ID), binary ``text``."""
    return docs.groupBy(text_digest().alias("digest")).agg(
        F.count("*").alias("n_rows"),
        F.min("doc_id").alias("first_id"),
        F.first(text_or_empty().cast("binary")).alias("text"),
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null IDs are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def once(expr: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated only once per row.

    The optimiser inlines plain column expressions into filters and lambda bodies, where they would
    be re-evaluated for every array element. It never inlines a generator's expression.
    """
    return F.explode(F.array(expr))


class PassthroughFrame:
    """A DataFrame wrapper that gives temporary aliases to the columns an operator does not use.

    This prevents name collisions between input columns and the operator's intermediate columns.
    """

    def __init__(self, frame: DataFrame, *used_cols: str) -> None:
        self._names = frame.columns
        self.rows = frame.toDF(
            *(
                name if name in used_cols else f"carried_{i}"
                for i, name in enumerate(self._names)
            )
        )

    def __getitem__(self, name: str) -> Column:
        """Look up an input column by its original name."""
        return F.col(self.rows.columns[self._names.index(name)])

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the remaining input columns under their original names, then the result columns."""
        available_cols = set(df.columns)
        alias_pairs = (
            pair
            for pair in zip(self.rows.columns, self._names)
            if pair[0] in available_cols
        )
        restored_cols = (
            F.col(alias).alias(name)
            for alias, name in alias_pairs
            if name.lower() not in result_cols
        )
        return df.select(*restored_cols, *result_cols)
