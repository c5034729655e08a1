"""Find benchmark items in documents, even when their numbers, names and units were changed.

Texts are reduced to templates: "Ada walks 3 km" and "Bob walks 12 miles" both become
``<name> walks <number> <unit>``. Windows of template tokens are joined by their hash. A match
counts only if its slots are filled consistently: whoever stands in for Ada must do so throughout,
and for nobody else. A window that is mostly slots, such as a title or a row of figures, would fit
almost anything, so it is widened until it holds enough other words. At its own width it matches
only word for word. Everything here is built-in expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.corpus import PassthroughFrame, once, text_or_empty
from spotwatt.llm.skew import checkpoint_and_clean_shuffle
from spotwatt.scaling.joins import Lookup

# Numbers that are written as words.
NUMBER_WORDS = """
    two three four five six seven eight nine ten eleven twelve fifteen twenty thirty forty fifty
    sixty seventy eighty ninety hundred thousand million
""".split()
# Units of length, mass, volume, time, speed, energy, money and proportion, in the singular.
UNITS = """
    mm cm m km meter metre kilometer kilometre inch inches foot feet ft yard mile
    mg g kg gram kilogram ton tonne ounce oz pound lb
    ml l liter litre gallon cup
    ms s sec second min minute h hr hour day week month year
    mph kph w kw mw kwh mwh
    cent dollar euro usd eur gbp dkk
    percent degree
""".split()

TOKEN = r"[\p{L}\p{M}]+|\p{Nd}++(?:[.,]\p{Nd}++){0,8}"
# These patterns run over tokens that each have a space before and after them.
NUMBER = rf" (?:\p{{Nd}}[^ ]*|(?i:{'|'.join(NUMBER_WORDS)}))(?= )"
UNIT = rf"<number> (?i:(?:{'|'.join(UNITS)})s?)(?= )"
NAME = r" \p{Lu}\p{M}*\p{Ll}[^ ]*"

BROADCAST_HASHES = 8_000_000
DOCUMENT = ("doc_id", "text_hash")
WINDOW_KEY = ("window_hash", "wording_hash")


@dataclass(frozen=True)
class MatchRules:
    """What makes a match, and how much of an item a contaminated document holds.

    Windows have ``window`` tokens, and an item with fewer is one window. Its slots may be filled
    anew if at least ``min_literals`` of its tokens are not placeholders, and it is widened until
    they are. An item with fewer literals in all matches only word for word. A stretch of matching
    windows is accepted if at least ``min_consistency`` of its slots agree. A document is
    contaminated if accepted stretches cover ``min_coverage`` of an item, or ``min_tokens`` of it.
    """

    window: int = 8
    min_literals: int = 4
    min_consistency: float = 0.9
    min_coverage: float = 0.5
    min_tokens: int = 13


def tokenize(text: Column) -> Column:
    """The words and numbers of a text, as they are written."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def build_template(tokens: Column, names: bool = True) -> Column:
    """The tokens in lower case, with ``<number>``, ``<unit>`` or ``<name>`` for each slot.

    A unit follows a number. Any capitalised word passes for a name, even the first of a sentence.
    """
    spaced = F.concat(F.lit(" "), F.concat_ws(" ", tokens), F.lit(" "))
    typed = F.regexp_replace(
        F.regexp_replace(spaced, NUMBER, " <number>"), UNIT, "<number> <unit>"
    )
    if names:
        typed = F.regexp_replace(typed, NAME, " <name>")
    return F.split(F.lower(F.trim(typed)), " ")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) that it holds.

    Gives ``doc_id``, ``text_hash`` (which tells apart texts that share an id), ``item_id``,
    ``n_tokens_matched``, ``coverage``, and whether any slot was filled anew, ``reparameterised``.
    An item of fewer than ``rules.min_literals`` tokens is too short, and matches nothing.
    """
    index = _benchmark_windows(benchmark, rules)
    hits = Lookup(index, WINDOW_KEY).attach_to(_document_windows(docs, index, rules))
    stretches = _score_alignments(
        hits.where(F.col("template") == F.col("item_template"))
    )
    n_matched = F.size(F.array_distinct(F.flatten(F.collect_set("positions"))))
    enough = F.least(rules.min_coverage * F.col("item_length"), F.lit(rules.min_tokens))
    return (
        stretches.where(F.col("consistency") >= rules.min_consistency)
        .groupBy(*DOCUMENT, "item_id", "item_hash", "item_length")
        .agg(
            n_matched.alias("n_tokens_matched"),
            F.max("changed").alias("reparameterised"),
        )
        .where(F.col("n_tokens_matched") >= enough)
        .withColumn("coverage", F.col("n_tokens_matched") / F.col("item_length"))
        .select(*DOCUMENT, "item_id", "n_tokens_matched", "coverage", "reparameterised")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids``, their best ``coverage``, ``reparameterised``.

    Null and empty texts match nothing, on either side, and repeated items count once. An item
    without an id contaminates like any other, but is missing from ``item_ids``.
    """
    carried = PassthroughFrame(docs, "doc_id", "text")
    leaks = find_contamination(carried.rows, benchmark, rules)
    found = leaks.groupBy(F.struct(*DOCUMENT).alias("document")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    document = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    flags = {
        "contaminated": F.col("coverage").isNotNull(),
        "item_ids": F.coalesce("item_ids", F.array()),
        "coverage": F.coalesce("coverage", F.lit(0.0)),
        "reparameterised": F.coalesce("reparameterised", F.lit(False)),
    }
    joined = carried.rows.withColumn("document", document).join(
        checkpoint_and_clean_shuffle(found), "document", "left"
    )
    return carried.restore(joined.withColumns(flags), *flags)


def _benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Every item's windows, with names typed and also untyped, for copies in a single case."""
    readings = F.array(
        build_template(F.col("tokens")), build_template(F.col("tokens"), names=False)
    )
    width = F.least(F.size("tokens"), F.lit(rules.window))
    places = (
        benchmark.select("item_id", once(tokenize(text_or_empty())).alias("tokens"))
        .where(F.size("tokens") >= max(rules.min_literals, 1))
        .withColumn("template", F.explode(readings))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("tokens") - width + 1))
        )
        .withColumn("width", width)
        .withColumns(
            {"item_hash": F.xxhash64("tokens"), "item_length": F.size("tokens")}
        )
    )
    windows = _extract_windows(
        places, rules, F.size("tokens"), "item_id", "item_hash", "item_length"
    )
    names = {name: f"item_{name}" for name in ("start", "template", "tokens")}
    return checkpoint_and_clean_shuffle(windows.withColumnsRenamed(names).distinct())


def _extract_windows(
    places: DataFrame, rules: MatchRules, widest: Column, *kept: str
) -> DataFrame:
    """The ``start``, ``template``, ``tokens`` and key of the window at each start and ``width``.

    A window with too few literals is keyed by its own words. It also comes widened to the right
    and widened to the left, each if that finds enough literals within ``widest`` tokens.
    """

    def cut(begin: Column, length: Column) -> list[Column]:
        return [
            F.slice(name, begin, length).alias(name) for name in ("template", "tokens")
        ]

    def span(begin: Column, end: Column) -> Column:
        return F.struct(begin.alias("begin"), (end - begin + 1).alias("length"))

    def far_enough(origin: Column, limit: Column) -> Column:
        way = F.sequence(origin, limit)
        literals = F.filter(way, lambda i: ~F.element_at("template", i).startswith("<"))
        return F.get(literals, rules.min_literals - 1)

    start, width, margin, lead, begin = map(
        F.col, ("start", "width", "margin", "lead", "begin")
    )
    vague = _has_too_few_literals(F.slice("template", start, width), rules)
    first, last = lead + 1, lead + width
    own = span(first, last)
    rightward = span(first, far_enough(first, F.size("template")))
    leftward = span(far_enough(last, F.lit(1)), last)
    spans = F.when(margin > 0, F.array(own, rightward, leftward)).otherwise(
        F.array(own)
    )
    wording = F.xxhash64(F.lower(F.concat_ws(" ", "tokens")))
    wording_hash = F.when(
        _has_too_few_literals(F.col("template"), rules), wording
    ).otherwise(0)
    # The surroundings are cut out first, or the whole text would be copied for every window.
    surroundings = cut(start - lead, lead + width + margin)
    return (
        places.withColumn("margin", F.when(vague, widest - width).otherwise(0))
        .withColumn("lead", F.least(margin, start - 1))
        .select(*kept, start, width, margin, lead, *surroundings)
        .select("*", F.inline(spans))
        .where(F.col("length").isNotNull())
        .select(
            *kept, (start + begin - first).alias("start"), *cut(begin, F.col("length"))
        )
        .withColumns(dict(zip(WINDOW_KEY, (F.xxhash64("template"), wording_hash))))
    )


def _has_too_few_literals(template: Column, rules: MatchRules) -> Column:
    """Whether a window has too few literals to go by."""
    n_literals = F.size(template) - F.regexp_count(
        F.concat_ws("", template), F.lit("<")
    )
    return n_literals < rules.min_literals


def _document_windows(
    docs: DataFrame, index: DataFrame, rules: MatchRules
) -> DataFrame:
    """The documents' windows, in every width that the benchmark has.

    If the benchmark's hashes are few enough to broadcast, windows without a partner end in the
    scan, and the corpus is not shuffled.
    """
    n_windows, widths = index.agg(
        F.count("*"), F.collect_set(F.size("item_template"))
    ).first()
    widths = widths or [rules.window]
    unwidened = sorted({min(width, rules.window) for width in widths})
    starts = F.sequence(F.lit(1), F.size("tokens") - F.col("width") + 1)
    windows = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .withColumn("tokens", once(tokenize(text_or_empty())))
        .withColumn("template", once(build_template(F.col("tokens"))))
        .withColumn("width", F.explode(F.lit(unwidened)))
        .where(F.size("tokens") >= F.col("width"))
        .withColumn("start", F.explode(starts))
        .withColumn("window_hash", F.xxhash64(F.slice("template", "start", "width")))
    )
    if n_windows <= BROADCAST_HASHES:
        windows = windows.join(
            F.broadcast(index.select("window_hash")), "window_hash", "left_semi"
        )
    return _extract_windows(windows, rules, F.lit(max(widths)), *DOCUMENT)


def _score_alignments(hits: DataFrame) -> DataFrame:
    """Join the windows that lie at the same shift between item and document, and check the slots.

    An item's value that is replaced in two ways is one conflict. So are two names that merge into
    one; numbers and units may coincide. ``consistency`` is the share of slots without a conflict.
    """

    def aligned(kind: Column, i: Column) -> Column:
        return F.struct(
            (F.col("item_start") + i).alias("position"),
            kind.alias("kind"),
            F.lower(F.col("item_tokens")[i]).alias("old"),
            F.lower(F.col("tokens")[i]).alias("new"),
        )

    def n_different(slots: Column, *fields: str) -> Column:
        values = F.transform(
            slots, lambda slot: F.concat_ws(" ", *(slot[f] for f in fields))
        )
        return F.size(F.array_distinct(values))

    token, slots = F.col("token"), F.col("slots")
    names = F.filter(slots, lambda slot: slot["kind"] == "<name>")
    split = n_different(slots, "kind", "old", "new") - n_different(slots, "kind", "old")
    merged = n_different(names, "old", "new") - n_different(names, "new")
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    return (
        hits.withColumn("token", F.explode(F.transform("template", aligned)))
        .groupBy(*DOCUMENT, "item_id", "item_hash", "item_length", shift)
        .agg(
            F.collect_set(token["position"]).alias("positions"),
            F.collect_set(F.when(token["kind"].startswith("<"), token)).alias("slots"),
        )
        .withColumn(
            "consistency", 1 - (split + merged) / F.greatest(F.size(slots), F.lit(1))
        )
        .withColumn("changed", F.exists(slots, lambda slot: slot["old"] != slot["new"]))
    )
