"""Batch job for message validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.feeds import TOPICS, Topics
from spotwatt.functions.validation import PRICE_RANGE_DKK
from spotwatt.operators.messages import is_accepted, validate, drop_redeliveries


def validate_messages(
    messages: DataFrame,
    folder: str,
    topics: Topics = TOPICS,
    price_range: tuple[float, float] = PRICE_RANGE_DKK,
) -> DataFrame:
    """Deduplicate and validate messages, write the results to a new folder, and read them back.

    Both partitions are written in a single pass: ``verdict=valid`` contains the normalised
    payloads, and ``verdict=rejected`` contains the raw payloads with their rejection reasons.
    """
    validated_df = validate(
        drop_redeliveries(messages), topics, price_range
    ).withColumn("verdict", F.when(is_accepted(), "valid").otherwise("rejected"))
    validated_df.write.partitionBy("verdict").parquet(folder)
    return messages.sparkSession.read.schema(validated_df.schema).parquet(folder)
