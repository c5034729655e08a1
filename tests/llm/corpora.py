"""Small test corpora. All text is synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

SYLLABLES = "ka lo mi nu pe ra si tu vé wo xa yi zö bre cha dri".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "x",
    "Ünï cödé 日本語 😀",
    "a\x00b\x0bc\x1fd",
    "x",
    None,
]
# Column names that operators use internally, or that need quoting.
CONFLICTING_COLUMNS = (
    "digest",
    "salt",
    "n_rows",
    "words",
    "node",
    "lane",
    "rank",
    "start",
    "id",
    "row",
    "host",
    "label",
    "document",
    "starts",
    "carried_0",
    "odd.name `x`",
)


class TextGenerator:
    """A seeded generator of random text in which phrases rarely repeat."""

    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)

    def words(self, n: int) -> list[str]:
        """Generate ``n`` words of two to four syllables."""
        syllable_counts = (self.random.randint(2, 4) for _ in range(n))
        return [
            "".join(self.random.choices(SYLLABLES, k=count))
            for count in syllable_counts
        ]

    def __call__(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with up to ``n_edits`` words replaced, inserted or deleted."""
        words = text.split()
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            words[pos : pos + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def corpus(
    spark: SparkSession, docs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` tuples."""
    return frame(spark, "doc_id long, text string", docs).repartition(3)


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Enumerate the texts and edge-case texts, then add a duplicate row, a duplicate id and null ids."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*docs, docs[0], (1, TextGenerator(-1)(70)), (None, texts[-1]), (None, None)]


def with_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_cols``, each set to the literal "mine"."""
    return docs.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    table = result.toArrow()
    assert len(set(map(str.lower, result.columns))) == len(result.columns)
    assert all(set(table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def write_corpus(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write a corpus directory. Omitted tables are empty."""
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "benchmark": "item_id long, text string",
        "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string",
    }
    for name, schema in schemas.items():
        frame(spark, schema, tables.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)
