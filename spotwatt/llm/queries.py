"""Queries that run each text operator on a full corpus table with its default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.llm.chunk_dedup import remove_duplicate_passages
from spotwatt.llm.corpus import in_fold, read_table, text_or_empty
from spotwatt.llm.decontamination import flag_contamination
from spotwatt.llm.jaccard_join import add_near_duplicate_groups
from spotwatt.llm.lm_scoring import LanguageModel
from spotwatt.llm.packing import tokenize_into_pieces, pack_pieces
from spotwatt.llm.quality import apply_quality_rules
from spotwatt.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from spotwatt.llm.suffix_dedup import remove_repeats
from spotwatt.llm.toxicity import ToxicityModel
from spotwatt.llm.warc import WarcArchive
from spotwatt.sources.scratch import create_scratch_folder

N_SHARDS = 16


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, removed boilerplate and quality filter result."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source", "clean_text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or with different values."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return flag_contamination(_read_texts(spark, folder), benchmark).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, training on 75% of the labels."""
    docs = _read_texts(spark, folder)
    held_out = in_fold(2, 4)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return (
        ToxicityModel.fit(docs, labels)
        .score(docs.withColumn("held_out", held_out))
        .drop("text")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report the removed spans per document."""
    deduplicated = remove_repeats(_read_texts(spark, folder))
    kept_sha256 = F.sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", kept_sha256, "spans"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return add_near_duplicate_groups(_read_texts(spark, folder)).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = _read_texts(spark, folder).withColumn("held_out", in_fold(2, 7))
    return LanguageModel.train(docs.where(~F.col("held_out"))).score(docs)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences; return positions and token ID checksums."""
    pieces = tokenize_into_pieces(_read_texts(spark, folder))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each document and report their positions."""
    return remove_duplicate_passages(_read_texts(spark, folder)).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch folder and list its records."""
    archive = WarcArchive(spark, create_scratch_folder(spark, "warc"))
    archive.write(read_table(spark, folder, "pages"))
    return archive.read().drop("payload")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after adding a 17th."""
    doc_stats = _read_texts(spark, folder).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_for_key(
        F.col("doc_id").cast("long"), build_uniform_tree(N_SHARDS + 1)
    )
    return assign_shards(doc_stats, build_uniform_tree(N_SHARDS)).withColumn(
        "grown_shard", grown_shard
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
