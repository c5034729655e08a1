"""Test quality rules against reference statistics and on hosts with known boilerplate."""

from collections import Counter

from spotwatt.llm import queries
from spotwatt.llm.quality import STATISTICS, QualityRules, apply_quality_rules
from tests.builders import frame
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, split_words

SCHEMA = "doc_id long, text string, source string"


def reference_quality_stats(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_corpus_statistics_match_reference(spark, folder, documents):
    results = queries.quality_verdicts(spark, folder).toArrow()
    expected = [(doc_id, *reference_quality_stats(text)) for doc_id, text in documents]
    assert_same_rows(rows(results, "doc_id", *STATISTICS, "base_failed"), expected)
    outcomes = Counter(rows(results, "base_failed", "kept"))
    assert outcomes[True, True] == 0 and outcomes[False, False] < 0.01 * len(documents)


def test_edge_case_statistics_match_reference(spark):
    text_gen = TextGenerator()
    repeated_passage = text_gen(15)
    texts = [
        "a a a a",
        "a b c\na b c\r\n\n \n \na b c #<>|",
        f"{repeated_passage} {text_gen(30)} {repeated_passage}",
        f"{repeated_passage} {text_gen(29)} {repeated_passage}",
        text_gen(49),
        "spam " * 60_000,
        text_gen(60_000),
    ]
    docs = [(*doc, None) for doc in corpora.with_edge_case_rows(texts)]
    result_df = apply_quality_rules(
        corpora.with_conflicting_columns(frame(spark, SCHEMA, docs), "Kept")
    )
    expected = [(doc_id, *reference_quality_stats(text)) for doc_id, text, _ in docs]
    assert_same_rows(result_df.select("doc_id", *STATISTICS, "base_failed"), expected)
    corpora.assert_conflicting_columns_preserved(result_df.where("kept"))


def test_boilerplate_lines_are_removed_per_host(spark):
    text_gen = TextGenerator()
    bodies = [text_gen(60) for _ in range(11)]
    docs = [(i, f"Page  {i * 7} of HOME\n{bodies[i]}\n\n", "busy") for i in range(5)]
    docs.append((5, f"page 1 of home\n{bodies[5]}\n\n\n\tpage 22 of home ", "busy"))
    docs += [(i, f"page 1 of home\n{bodies[i]}", "quiet") for i in range(6, 11)]
    result_df = apply_quality_rules(frame(spark, SCHEMA, docs))
    expected = [(i, f"{bodies[i]}\n\n", 1, 4, True) for i in range(5)]
    expected.append((5, f"{bodies[5]}\n\n", 2, 8, True))
    expected += [(i, text, 0, 0, True) for i, text, _ in docs[6:]]
    columns = ("doc_id", "clean_text", "n_lines_removed", "n_words_removed", "kept")
    assert_same_rows(result_df.select(*columns), expected)


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    text_gen = TextGenerator()
    boilerplate = text_gen(40)
    duplicate_text = text_gen(60)
    docs = [
        (n_body_words, f"{boilerplate}\n{text_gen(n_body_words)}", None)
        for n_body_words in (20, 39, 40, 41, 80, 200)
    ]
    docs += [(1000 + i, duplicate_text, None) for i in range(300)]
    result_df = apply_quality_rules(frame(spark, SCHEMA, docs))
    assert_same_rows(
        result_df.where("not kept").select("doc_id", "depleted"),
        [(20, True), (39, True)],
    )
    assert result_df.count() == len(docs)


def test_line_is_removed_only_above_max_line_share(spark):
    text_gen = TextGenerator()
    docs = [(i, text_gen(60) + "\nsee also" * (i < 8), "host") for i in range(20)]
    for threshold, n_trimmed in ((0.4, 0), (0.39, 8)):
        result_df = apply_quality_rules(
            frame(spark, SCHEMA, docs), QualityRules(max_line_share=threshold)
        )
        assert result_df.where("n_lines_removed > 0").count() == n_trimmed
