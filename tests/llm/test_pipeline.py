"""Test the corpus pipeline on synthetic cases and check invariants shared by all text queries."""

import re
from inspect import getmembers, isfunction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spotwatt.llm import queries, skew
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import TextGenerator

pytestmark = pytest.mark.usefixtures("tokenizer_files")

QUERIES = [
    function
    for name, function in getmembers(queries, isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return corpora.write_corpus(spark, tmp_path_factory.mktemp("empty"))


def test_pipeline_applies_every_stage_and_resumes_from_checkpoints(
    spark, tmp_path, monkeypatch
):
    text_gen = TextGenerator()
    passage = text_gen(70)
    benchmark_text = text_gen(25)
    texts = {i: f"{text_gen(80)}\naccept all cookies" for i in range(6)}
    texts |= {10: text_gen(10), 11: "spam " * 80, 12: None, 20: text_gen(200)}
    texts |= {21: texts[20], 22: text_gen.edited(texts[20], 2)}
    texts |= {i: f"{text_gen(90)} {passage} {text_gen(90)}" for i in (30, 31)}
    texts |= {40: f"{text_gen(60)} {benchmark_text} {text_gen(60)}"}
    docs = [(i, text, "xx", "site", len(text or "")) for i, text in texts.items()]
    folder = corpora.write_corpus(
        spark, tmp_path, documents=docs, benchmark=[(1, benchmark_text)]
    )

    packed = rows(corpus_pipeline.run(spark, folder, f"{folder}/out"))
    filtered, deduplicated, trimmed, decontaminated, pieces = (
        pq.read_table(f"{folder}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    remaining_ids = set(texts)
    for table, dropped_ids in (
        (filtered, {10, 11, 12}),
        (deduplicated, {21, 22}),
        (trimmed, set()),
        (decontaminated, {40}),
    ):
        remaining_ids -= dropped_ids
        assert sorted(table["doc_id"].to_pylist()) == sorted(remaining_ids)
        assert table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
    final_texts = dict(rows(decontaminated, "doc_id", "text"))
    assert final_texts[0] == texts[0].split("\n")[0] and final_texts[30] == texts[30]
    assert passage not in final_texts[31] and final_texts[31].startswith(
        texts[31][:400]
    )
    assert all(
        n_chars == len(text)
        for text, n_chars in rows(decontaminated, "text", "n_chars")
    )
    assert set(pieces["doc_id"].to_pylist()) == remaining_ids

    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages)
    assert_same_rows(corpus_pipeline.run(spark, folder, f"{folder}/out"), packed)


@pytest.mark.parametrize(
    ("stage", "n_rows"), [*zip(corpus_pipeline.STAGES, (6, 12, 14, 15, 16))]
)
def test_every_stage_handles_edge_case_rows(spark, empty_folder, stage, n_rows):
    text_gen, (name, stage_fn) = TextGenerator(), stage
    docs_df = corpora.corpus(
        spark, corpora.with_edge_case_rows([text_gen(60), text_gen(1500), text_gen(60)])
    )
    null_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    docs_df = corpora.with_conflicting_columns(
        docs_df.withColumns(null_columns), "kept", "clean_text", "coverage"
    )
    result_df = stage_fn(spark, docs_df, empty_folder)
    assert result_df.count() == n_rows
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert set(rows(result_df, "kept", "clean_text", "coverage")) == {("mine",) * 3}


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert rows(query(spark, empty_folder)) == []


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.benchmark_leaks, queries.shard_placement],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, data_dir, monkeypatch, query
):
    dfs, materialize = [], skew.materialize
    monkeypatch.setattr(
        skew, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    dfs.append(query(spark, str(data_dir / "sf0.001")))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 30)
    skewed_df = session.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    summary_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.max("id").alias("last")
    )
    joined_df = skew.salted_join(skewed_df, summary_df, ["key"], "id")
    partition_sizes = [
        n for (n,) in rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000
