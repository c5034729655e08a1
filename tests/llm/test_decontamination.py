"""Test detection of verbatim and reparameterised benchmark items. The questions are synthetic."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spotwatt.llm import decontamination, queries
from spotwatt.llm.decontamination import flag_contamination, build_template, tokenize
from tests.builders import frame
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, corpus

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and {b} cycles {y} {unit} to the harbour. "
    "How much further does {c} travel than {d}, if each of the {z} {other} takes equally long?"
)
DEFAULT_QUESTION_PARAMS = {
    "a": "Ada",
    "b": "Bob",
    "c": "Bob",
    "d": "Ada",
    "x": 3,
    "y": 12,
    "z": 3,
}
DEFAULT_QUESTION_PARAMS |= {"unit": "km", "other": "km"}
SHORT_QUESTION = "name the longest river here"


def make_question(**overrides):
    return QUESTION_TEMPLATE.format(**DEFAULT_QUESTION_PARAMS | overrides)


def benchmark(spark):
    items = [
        (1, make_question()),
        (1, make_question()),
        (2, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (5, "7 + 8 km"),
    ]
    return frame(spark, "item_id long, text string", items)


def test_numbers_names_and_units_become_typed_placeholders(spark):
    text = F.lit("Zoë ran 1,250.5 Miles, then twelve kg; USA has 5kg of miles, m'kay?")
    quantity = "<number> <unit>"
    expected = (
        f"<name> ran {quantity} then {quantity} usa has {quantity} of miles m kay"
    )
    assert (
        spark.range(1).select(build_template(tokenize(text))).first()[0]
        == expected.split()
    )


def test_flags_consistent_substitutions_but_not_inconsistent_ones(spark):
    text_gen = TextGenerator()
    name_overrides = {"a": "Émile", "d": "Émile", "b": "Noor", "c": "Noor"}
    cases = [
        (make_question(), [1], False),
        (make_question().upper(), [1], False),
        (make_question().lower().replace(" ", "\n  "), [1], False),
        (
            make_question(
                x=7.5, z=7.5, y="twenty", unit="miles", other="miles", **name_overrides
            ),
            [1],
            True,
        ),
        (make_question(x=5, y=5, z=5), [1], True),
        (" ".join(make_question().split()[:16]), [1], False),
        (SHORT_QUESTION, [2], False),
        (
            make_question(a="Eve", b="Max", c="Ida", d="Tom", x=1, z=2, other="hours"),
            [],
            False,
        ),
        (" ".join(make_question().split()[:9]), [], False),
        ("7 + 8 km", [], False),
    ]
    docs = [
        (i, f"{text_gen(30)} {case[0]} {text_gen(30)}") for i, case in enumerate(cases)
    ]
    flagged = flag_contamination(corpus(spark, docs), benchmark(spark))
    assert_same_rows(
        flagged.select("doc_id", "contaminated", "item_ids", "reparameterised"),
        [
            (i, bool(ids), ids, reparameterised)
            for i, (_, ids, reparameterised) in enumerate(cases)
        ],
    )


def test_items_that_are_mostly_placeholders_match_only_verbatim(spark):
    text_gen = TextGenerator()
    items = [
        "Which River Runs Through The Old Town Of Tarn",
        "continue 1 1 2 3 5 8 13 21 34",
    ]
    unrelated_texts = [
        "Top Ten Ways To Make The Most Of Rain",
        "continue 2 2 4 6 7 9 14 22 35",
    ]
    docs = [
        (i, f"{text_gen(9)} {text} {text_gen(9)}")
        for i, text in enumerate(items + unrelated_texts)
    ]
    benchmark_df = frame(spark, "item_id long, text string", enumerate(items))
    flagged = flag_contamination(corpus(spark, docs), benchmark_df)
    assert_same_rows(
        flagged.select("doc_id", "item_ids"), [(0, [0]), (1, [1]), (2, []), (3, [])]
    )


def test_flags_reparameterised_items_with_many_placeholders(spark):
    text_gen = TextGenerator()
    format_race = "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?".format
    format_series = "{} add them up then {} and halve {}".format
    old_values, new_values = (
        [" ".join(map(str, range(n, n + 14))) for n in (k, 2 * k, 3 * k)]
        for k in (20, 90)
    )
    items = [format_race("Tom", 5, 30, "Anna", 8, 40), format_series(*old_values)]
    cases = [
        (items[0], [0], 1.0, False),
        (format_race("Max", 7, 35, "Ida", 9, 50), [0], 1.0, True),
        (
            format_race("Max", 7, 35, "Ida", 9, 50).replace("runs", "rows"),
            [],
            0.0,
            False,
        ),
        (format_series(*new_values), [1], 1.0, True),
        (old_values[1], [1], 14 / 48, False),
        (new_values[1], [], 0.0, False),
    ]
    docs = [
        (i, f"{text_gen(9)} {case[0]} {text_gen(9)}") for i, case in enumerate(cases)
    ]
    docs += [(i, case[0]) for i, case in enumerate(cases)]
    benchmark_df = frame(spark, "item_id long, text string", enumerate(items))
    flagged = flag_contamination(corpus(spark, docs), benchmark_df)
    assert_same_rows(
        flagged.select("doc_id", "item_ids", "coverage", "reparameterised"),
        [(i, *cases[i][1:]) for i, _ in docs],
    )


def test_flags_edge_case_rows_independently_with_and_without_broadcast(
    spark, monkeypatch
):
    text_gen = TextGenerator()
    texts = [
        make_question(),
        make_question(x=9, z=9),
        text_gen(50),
        f"{text_gen(40_000)} {make_question()}",
    ]
    docs = corpora.with_edge_case_rows(texts)
    expected = [(doc_id, text, "harbour" in (text or "")) for doc_id, text in docs]
    for broadcast_threshold in (decontamination.BROADCAST_HASHES, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_HASHES", broadcast_threshold)
        input_df = corpora.with_conflicting_columns(corpus(spark, docs), "coverage")
        flagged = flag_contamination(input_df, benchmark(spark))
        assert_same_rows(flagged.select("doc_id", "text", "contaminated"), expected)
    corpora.assert_conflicting_columns_preserved(flagged)


def test_empty_benchmark_flags_no_documents(spark):
    flagged = flag_contamination(
        corpus(spark, [(1, make_question())]), benchmark(spark).limit(0)
    )
    assert rows(flagged, "contaminated", "coverage") == [(False, 0.0)]


def test_flags_corpus_documents_containing_benchmark_items(spark, folder, documents):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    verbatim_matches = {
        (i,)
        for i, text in documents
        if any(item.lower() in text.lower() for item in items)
    }
    flagged = set(
        rows(queries.benchmark_leaks(spark, folder).where("contaminated"), "doc_id")
    )
    assert (
        verbatim_matches
        and verbatim_matches <= flagged
        and len(flagged) <= len(verbatim_matches) + 2
    )
