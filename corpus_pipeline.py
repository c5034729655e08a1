"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. Its result is
checkpointed to Parquet and read back, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.llm.chunk_dedup import remove_duplicate_passages
from spotwatt.llm.corpus import WORD_PATTERN, PassthroughFrame, read_table
from spotwatt.llm.decontamination import flag_contamination
from spotwatt.llm.jaccard_join import drop_near_duplicates
from spotwatt.llm.packing import tokenize_into_pieces, pack_pieces
from spotwatt.llm.quality import apply_quality_rules
from spotwatt.session import build_session
from spotwatt.sources.files import Location
from spotwatt.sources.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents.

    Null and empty texts count as too short.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text", "source", "n_chars")
    return _add_clean_text(
        passthrough, apply_quality_rules(passthrough.rows).where("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_seen_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and drop documents left with no words.

    Texts with nothing removed pass through unchanged, including null and empty ones.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text", "n_chars")
    should_keep = (F.col("n_removed") == 0) | F.col("clean_text").rlike(WORD_PATTERN)
    return _add_clean_text(
        passthrough, remove_duplicate_passages(passthrough.rows).where(should_keep)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from ``benchmark.parquet``. Null texts are kept."""
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    flagged_df = flag_contamination(
        passthrough.rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return passthrough.restore(flagged_df.where(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces of token ids and pack them into 4096-token sequences.

    A null or empty text yields a piece containing only the end token.
    """
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_seen_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes ``<stage>.parquet`` to ``output``, which defaults to a new scratch directory.
    Pass the output directory of an interrupted run to resume it and skip the completed stages.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = Location(spark, output) / f"{name}.parquet"
        if not stage_path.exists():
            with Location(spark, output).working_folder("_draft") as temp_dir:
                stage(spark, docs, sf_dir).write.parquet(str(temp_dir / name))
                (temp_dir / name).move_to(stage_path)
        docs = spark.read.parquet(str(stage_path))
    return docs


def _add_clean_text(passthrough: PassthroughFrame, df: DataFrame) -> DataFrame:
    """Restore the input columns with the cleaned text, updating ``n_chars`` where it changed."""
    if "n_chars" in df.columns:
        length = F.length("clean_text").cast(df.schema["n_chars"].dataType)
        text_changed = F.col("clean_text") != F.col("text")
        df = df.withColumn(
            "n_chars", F.when(text_changed, length).otherwise(F.col("n_chars"))
        )
    return passthrough.restore(df.withColumn("text", F.col("clean_text")))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
