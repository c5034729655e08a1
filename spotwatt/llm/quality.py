"""Quality rules: strip the lines that a host repeats, and reject what is too thin or repetitive.

Menus, footers and licence notices recur across the documents of one host. They are found by
counting, for every normalised line, the different documents of the host that hold it. Everything
here is built-in expressions, and only line hashes are shuffled to find those lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.corpus import (
    WORD_PATTERN,
    PassthroughFrame,
    once,
    text_digest,
    text_or_empty,
    split_words,
)
from spotwatt.llm.skew import salted_join, checkpoint_and_clean_shuffle

SYMBOL = r"[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """The limits of :func:`apply_quality_rules`.

    A line is boilerplate if more than ``max_line_documents`` documents of a host hold it, and
    these are also more than ``max_line_share`` of the host's documents. A document is depleted if
    less than ``min_share_left`` of its words, or fewer than ``min_words_left``, are outside such
    lines. It fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in three-word windows that it repeats.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_share_left: float = 0.5
    min_words_left: int = 25
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Judge every document, and give its text without boilerplate lines as ``clean_text``.

    Adds the :data:`STATISTICS` of the original text, ``base_failed``, ``kept``, ``depleted``,
    ``n_lines_removed`` and ``n_words_removed``. Lines are compared without regard to case, spacing
    and the values of numbers; blank lines always stay. Equal texts of a host count as one
    document, so copies do not wipe each other out. Rows without a host form one host. A null or
    empty text has no words and is rejected.
    """
    carried = PassthroughFrame(docs, "doc_id", "text")
    rows = carried.rows.withColumns(
        {"host": F.xxhash64(carried[host]), "digest": text_digest()}
    )
    removals = _boilerplate_by_document(_hash_lines(rows), rules)
    rows = salted_join(
        _add_statistics(rows), removals, ["host", "digest"], "doc_id", "left"
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_words_removed", F.lit(0))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    least_left = F.greatest(n_words * rules.min_share_left, F.lit(rules.min_words_left))
    base_failed = (n_words < rules.min_words) | too_repetitive
    depleted = (n_removed > 0) & (n_words - n_removed < least_left)
    verdict = {
        "base_failed": base_failed,
        "kept": ~(base_failed | depleted),
        "depleted": depleted,
        "n_lines_removed": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        "n_words_removed": n_removed,
        "clean_text": _remove_lines(F.col("text"), F.col("removed")),
    }
    return carried.restore(rows.withColumns(verdict), *STATISTICS, *verdict)


def _hash_lines(rows: DataFrame) -> DataFrame:
    """One row for each line with words of each different text of a host."""
    normalised = split_words(F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    lines = (
        rows.select(
            "host",
            "digest",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("words", once(normalised))
        .withColumns({"line": F.xxhash64("words"), "n_words": F.size("words")})
        .where("n_words > 0")
    )
    alike = lines.groupBy("host", "digest", "line_no", "line", "n_words")
    return checkpoint_and_clean_shuffle(alike.agg(F.count("*").alias("n_copies")))


def _boilerplate_by_document(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """For each text with boilerplate, the numbers of those lines and their count of words."""
    hosts = lines.groupBy("host").agg(
        F.count_distinct("digest").alias("host_documents")
    )
    recurring = (
        lines.groupBy("host", "line")
        .agg(
            F.count_distinct("digest").alias("documents"), F.count("*").alias("n_rows")
        )
        .where(F.col("documents") > rules.max_line_documents)
    )
    boilerplate = (
        salted_join(
            recurring,
            hosts.withColumn("n_rows", F.col("host_documents")),
            ["host"],
            "line",
        )
        .where(F.col("documents") > rules.max_line_share * F.col("host_documents"))
        .select("host", "line", "n_rows")
    )
    return (
        salted_join(lines, boilerplate, ["host", "line"], "digest")
        .groupBy("host", "digest")
        .agg(
            F.collect_list("line_no").alias("removed"),
            F.sum("n_words").alias("n_words_removed"),
            F.max("n_copies").alias("n_rows"),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_others(lines: Column) -> Column:
        others = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(others, lambda number: lines[number]), "\n")

    # As a lambda's argument, the text is split once rather than once per line.
    rejoined = F.transform(F.array(F.split(text, "\n")), join_others)[0]
    return F.when(line_numbers.isNull(), text).otherwise(rejoined)


def _add_statistics(rows: DataFrame) -> DataFrame:
    """Count within each text, without a shuffle.

    Repeated windows are found by sorting. A first sort of plain numbers, each a window's hash
    with its position in the low bits, leaves few suspects. These are then compared as text.
    """
    words = F.col("words")
    position_bits = F.col("position_bits")

    def window_at(start: Column) -> list[Column]:
        return [words[start + step] for step in range(WINDOW_WORDS)]

    def hash_and_position(_: Column, start: Column) -> Column:
        return (
            F.xxhash64(*window_at(start)).bitwiseOR(position_bits)
            - position_bits
            + start
        )

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(position_bits).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_at(start)).alias("words"), start.alias("start")
        )

    def positions(window: Column) -> Column:
        return F.sequence(window["start"], window["start"] + WINDOW_WORDS - 1)

    starts = F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))
    suspects = _filter_duplicated(
        F.col("hashes"), lambda packed: packed.bitwiseOR(position_bits)
    )
    repeated = _filter_duplicated(F.col("suspects"), lambda window: window["words"])
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(
            F.array_distinct(F.flatten(F.transform(repeated, positions)))
        ),
    }
    return (
        rows.withColumn("words", once(split_words(text_or_empty())))
        .withColumn(
            "position_bits", once(F.expr("shiftleft(1L, length(bin(size(words)))) - 1"))
        )
        .withColumn("hashes", once(F.transform(starts, hash_and_position)))
        .withColumn("hashes", once(F.sort_array("hashes")))
        .withColumn("suspects", once(F.sort_array(F.transform(suspects, spelled_out))))
        .withColumn("lines", once(lines))
        .select(
            *rows.columns,
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
    )


def _filter_duplicated(ordered: Column, key) -> Column:
    """The elements of a sorted array whose key equals a neighbour's."""

    def has_twin(element: Column, index: Column) -> Column:
        own = key(element)
        return (own == key(F.get(ordered, index - 1))) | (
            own == key(F.get(ordered, index + 1))
        )

    return F.filter(ordered, has_twin)
