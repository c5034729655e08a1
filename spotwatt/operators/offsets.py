"""Committed offsets and lag for consumer groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.feeds import TOPICS, Topics
from spotwatt.operators.messages import filter_topics
from spotwatt.scaling.joins import Lookup
from spotwatt.schemas import MESSAGE_KEY, PARTITION_KEY


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if it rewinds the offset."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_name", *PARTITION_KEY).agg(
        latest_offset.alias("committed_offset"),
        F.max("committed_at").alias("committed_at"),
    )


def get_start_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Return a group's start offset, as ``resumed_from``, for each partition with a commit."""
    group_offsets = get_committed_offsets(commits.where(F.col("group_name") == group))
    return group_offsets.select(
        *PARTITION_KEY, F.col("committed_offset").alias("resumed_from")
    )


def is_unread() -> Column:
    """Return whether a message is at or past ``resumed_from``. If that is null, all are unread."""
    return F.col("offset_no") >= F.coalesce("resumed_from", "offset_no")


def build_offset_commits(
    consumed: DataFrame, commits: DataFrame, group: str
) -> DataFrame:
    """Build commits that advance a group past ``consumed`` on partitions where it is behind.

    A new commit is never timestamped before the previous one, so it supersedes it despite clock skew.
    """
    group_offsets = get_committed_offsets(commits.where(F.col("group_name") == group))
    return (
        consumed.groupBy(*PARTITION_KEY)
        .agg((F.max("offset_no") + 1).alias("next_offset"))
        .join(group_offsets, list(PARTITION_KEY), "left")
        .where(
            F.coalesce(F.col("next_offset") > F.col("committed_offset"), F.lit(True))
        )
        .select(
            F.lit(group).alias("group_name"),
            *PARTITION_KEY,
            "next_offset",
            F.greatest(F.current_timestamp(), "committed_at").alias("committed_at"),
        )
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, topics: Topics = TOPICS
) -> DataFrame:
    """Compute the unread message count and oldest unread timestamp per group and partition.

    Offsets have gaps, so lag is a message count rather than an offset difference. Messages are
    counted once per range between adjacent committed offsets, regardless of the number of groups;
    each group then sums the ranges from its own offset onward. Messages that every group has read
    need no counting, so partial aggregation collapses them to one row per task and topic partition.
    """
    committed_offsets = get_committed_offsets(commits)
    groups = commits.agg(F.collect_set("group_name")).scalar()
    boundaries = committed_offsets.groupBy(*PARTITION_KEY).agg(
        F.collect_list("committed_offset").alias("cuts")
    )
    delivered = filter_topics(messages, topics).select(*MESSAGE_KEY, "sent_at")
    range_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("offset_no"))
    )
    read_by_all = F.col("cut").isNull() & (F.array_size("cuts") == F.array_size(groups))
    offset_ranges = (
        Lookup(boundaries, PARTITION_KEY)
        .attach_to(delivered, "left")
        .withColumn("cut", range_start)
        .withColumn("message", F.when(read_by_all, None).otherwise(F.col("offset_no")))
        .groupBy(*PARTITION_KEY, "cut", "message")
        .agg(F.max("offset_no").alias("offset_no"), F.min("sent_at").alias("sent_at"))
        .groupBy(*PARTITION_KEY, "cut")
        .agg(
            F.count("*").alias("n_messages"),
            F.max("offset_no").alias("last_offset"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )
    is_unread_range = F.col("last_offset") >= F.coalesce(
        "committed_offset", "last_offset"
    )
    return (
        offset_ranges.withColumn("groups", groups)
        .withColumn("group_name", F.explode("groups"))
        .join(committed_offsets, ["group_name", *PARTITION_KEY], "left")
        .groupBy("group_name", *PARTITION_KEY, "committed_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum(F.when(is_unread_range, F.col("n_messages")).otherwise(0)).alias(
                "n_unread"
            ),
            F.min(F.when(is_unread_range, F.col("first_sent_at"))).alias(
                "oldest_unread_at"
            ),
        )
    )
