"""Message validation rules and stable id generation for valid messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.feeds import AREA, HOUR_LOCAL, HOUR_UTC, PRICE_DKK, TOPICS, Topics
from spotwatt.functions.columns import ColumnOrName, column
from spotwatt.functions.documents import VariantDocument
from spotwatt.functions.numbers import nan_as_null

# Minimum and maximum plausible spot price, in DKK per MWh.
PRICE_RANGE_DKK = (-5000.0, 50000.0)

# A stable id hashes the topic and these fields, joined by the separator, with a placeholder for nulls.
ID_KEYS = (AREA, HOUR_UTC, HOUR_LOCAL)
ID_SEPARATOR = "|"
ID_NULL_PLACEHOLDER = "None"


def price_dkk(payload: VariantDocument) -> Column:
    """Extract the DKK price as a double, accepting a number, numeric string or boolean."""
    return payload.number(PRICE_DKK, booleans=True)


def envelope_error(
    topic: ColumnOrName, payload: VariantDocument, topics: Topics = TOPICS
) -> Column:
    """Return an error message for an unknown topic or a non-object payload, otherwise null."""
    topic = column(topic)
    topic_error = F.concat(F.lit("Unknown topic: "), topic)
    return F.when(~topic.isin(*topics), topic_error).when(
        ~payload.is_object(), "Malformed payload"
    )


def rejection_reason(
    topic: ColumnOrName,
    payload: VariantDocument,
    price: Column,
    topics: Topics = TOPICS,
    price_range: tuple[float, float] = PRICE_RANGE_DKK,
) -> Column:
    """Return the error for the first validation rule that a message fails, or null if it is valid.

    Both feeds require an area and an hour. Price messages also require ``price`` (from
    :func:`price_dkk`) to be within ``price_range``; NaN passes. Production values are not checked.
    """
    is_price = column(topic) == topics.price
    range_error = F.concat(F.lit(f"{PRICE_DKK} out of range: "), price.cast("string"))
    return (
        envelope_error(topic, payload, topics)
        .when(payload.is_empty_at(AREA), f"Missing field: {AREA}")
        .when(is_price & payload.is_empty_at(PRICE_DKK), f"Missing field: {PRICE_DKK}")
        .when(payload.is_empty_at(HOUR_UTC), f"Missing field: {HOUR_UTC}")
        .when(is_price & price.isNull(), f"{PRICE_DKK} is not a number")
        .when(is_price & ~nan_as_null(price).between(*price_range), range_error)
    )


def stable_key(
    topic: ColumnOrName, payload: VariantDocument, extra_keys: Sequence[str] = ()
) -> Column:
    """Build a deduplication key from a message's topic, area and hour that is stable across replays.

    All production types for an area and hour share a key unless ``extra_keys`` distinguishes them.
    """
    keys = (*ID_KEYS, *extra_keys)
    parts = (
        F.coalesce(payload.printed(key), F.lit(ID_NULL_PLACEHOLDER)) for key in keys
    )
    return F.concat_ws(ID_SEPARATOR, topic, *parts)


def stable_id(key: ColumnOrName) -> Column:
    """Return the event id for a :func:`stable_key` as a lowercase SHA-256 hex digest."""
    return F.sha2(key, 256)
