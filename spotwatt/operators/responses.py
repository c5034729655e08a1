"""Parse stored API responses and extract their records."""

import operator
from datetime import date
from functools import reduce
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.feeds import (
    AREA,
    DATASETS,
    HOUR_UTC,
    PRICE_DATASET,
    PRODUCTION_DATASET,
    RECORDS,
    TOPICS,
    WRAPPER,
    Topics,
)
from spotwatt.functions.documents import (
    VariantDocument,
    quote_inexact_numbers,
    unquote_numbers,
)
from spotwatt.functions.times import days_between, parse_hour, utc_date, within_days
from spotwatt.operators.parsing import (
    BODY,
    SECOND_BODY,
    add_pushdown_barrier,
    parse_json_document,
)
from spotwatt.sources.scratch import materialize

HTTP_OK = 200

# Prefixes of the JSON Unicode escapes for hyphens and digits.
DATE_ESCAPE_PREFIXES = (r"\u002", r"\u003")

# Searching a body for more substrings than this costs about as much as parsing it.
MAX_SUBSTRING_SEARCHES = 8

RECORD = VariantDocument("record")
# The same record, with extreme numbers quoted so that they serialize exactly as received.
PRINTABLE = VariantDocument("printable")


def succeeded() -> Column:
    """Return whether the request completed with HTTP 200."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def is_feed_request() -> Column:
    """Return whether the request targets one of the two feeds."""
    return F.col("dataset").isin(*DATASETS)


def feed_topic(topics: Topics = TOPICS) -> Column:
    """Map each dataset to the topic it is published to."""
    dataset = F.col("dataset")
    topic = F.when(dataset == PRODUCTION_DATASET, topics.production)
    return topic.when(dataset == PRICE_DATASET, topics.price)


def may_contain_date_range(start: date, end: date) -> Column:
    """Return whether a response may contain records dated from ``start`` up to ``end``.

    A matching record contains its date literally, unless it is JSON-escaped. A substring search
    for either form is much cheaper than parsing the body, and filters out most of an archive.
    """
    months = groupby(
        map(str, days_between(start, end)), key=lambda day: day.rpartition("-")[0]
    )
    prefixes = [
        *(commonprefix(list(days)) for _, days in months),
        *DATE_ESCAPE_PREFIXES,
    ]
    if len(prefixes) > MAX_SUBSTRING_SEARCHES:
        return F.lit(True)
    return reduce(operator.or_, (F.col("body").contains(prefix) for prefix in prefixes))


def get_failed_requests(responses: DataFrame) -> DataFrame:
    """Return the requests with an HTTP error or no response, without the ``body`` column."""
    return responses.where(~succeeded()).drop("body")


def parse_responses(
    responses: DataFrame, *passthrough_cols: str, printable: bool = False
) -> DataFrame:
    """Parse each response into one row with ``passthrough_cols``, ``elements`` and ``fault``.

    ``fault`` is "failed" without HTTP success, "unreadable" if the body is not a JSON object, and
    "no_records" if it has no records array. ``elements`` is set only when ``fault`` is null.
    With ``printable``, :func:`explode_records` also produces :data:`PRINTABLE` records.
    """
    bodies = responses.select(
        *passthrough_cols,
        succeeded().alias("succeeded"),
        F.when(succeeded(), F.col("body")).alias("body"),
    )
    fault = F.when(~F.col("succeeded"), "failed").when(~BODY.is_object(), "unreadable")
    array_sources = {"elements": BODY} | ({"quoted": SECOND_BODY} if printable else {})
    quoted_body = quote_inexact_numbers(F.col("body")) if printable else None
    parsed = parse_json_document(bodies, BODY, quoted_body).select(
        *passthrough_cols,
        fault.alias("fault"),
        *(
            body.member(RECORDS, "array<variant>").alias(name)
            for name, body in array_sources.items()
        ),
    )
    no_records_fault = F.when(F.col("elements").isNull(), "no_records")
    return add_pushdown_barrier(parsed).withColumn(
        "fault", F.coalesce("fault", no_records_fault)
    )


def explode_records(parsed_responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode responses to one row per element, with ``position``, ``wrapped`` and :data:`RECORD`.

    Some responses wrap each record in a ``fields`` object; one level is unwrapped. With
    ``keep_empty``, a response without elements produces one row with a null position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    elements = parsed_responses.select(
        "*", explode("elements").alias("position", "element")
    )
    inner = VariantDocument("element").member(WRAPPER)
    record_cols = {
        "wrapped": inner.isNotNull(),
        RECORD.name: F.coalesce(inner, "element"),
    }
    if "quoted" in parsed_responses.columns:
        elements = elements.withColumn("quoted", F.get("quoted", "position"))
        record_cols[PRINTABLE.name] = F.coalesce(
            VariantDocument("quoted").member(WRAPPER),
            "quoted",
            record_cols[RECORD.name],
        )
    return add_pushdown_barrier(
        elements.withColumns(record_cols).drop("elements", "element", "quoted")
    )


def extract_fetched_records(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record in the successful responses, keeping ``passthrough_cols``."""
    return explode_records(
        parse_responses(responses.where(succeeded()), *passthrough_cols).drop("fault")
    )


def extract_raw_records(responses: DataFrame) -> DataFrame:
    """Return each fetched record as raw JSON, with its response ID and position for lineage."""
    parsed = parse_responses(
        responses.where(succeeded()), "response_id", "dataset", printable=True
    )
    return explode_records(parsed.drop("fault")).select(
        "response_id",
        "position",
        "dataset",
        "wrapped",
        F.array_size(F.map_keys(RECORD.members())).alias("n_keys"),
        RECORD.text(AREA).alias("price_area"),
        RECORD.text(HOUR_UTC).alias("hour_text"),
        unquote_numbers(PRINTABLE.to_json()).alias("payload"),
    )


def feed_counts(responses: DataFrame) -> DataFrame:
    """Count requests, failures and records per dataset and fetch date.

    ``n_at_limit`` counts the responses that reached their row limit and may be truncated.
    """
    parsed = parse_responses(responses, "dataset", "fetched_at", "row_limit")
    n_records = F.when(F.col("fault") == "no_records", 0).otherwise(
        F.array_size("elements")
    )
    return parsed.groupBy("dataset", utc_date("fetched_at").alias("date")).agg(
        F.count("*").alias("n_responses"),
        F.count_if(F.col("fault") == "failed").alias("n_failed"),
        F.count_if(F.col("fault") == "unreadable").alias("n_unreadable"),
        F.coalesce(F.sum(n_records), F.lit(0)).alias("n_records"),
        F.count_if(n_records >= F.col("row_limit")).alias("n_at_limit"),
    )


def sample_date_range(
    responses: DataFrame, start: date, end: date, limit: int = 5
) -> DataFrame:
    """Return each feed's latest records from ``start`` up to ``end``, with the range's count."""
    candidates = responses.where(is_feed_request() & may_contain_date_range(start, end))
    records = extract_fetched_records(candidates, "dataset", "response_id").select(
        "dataset",
        "response_id",
        "position",
        parse_hour(RECORD.text(HOUR_UTC)).alias("hour_utc"),
        RECORD.name,
    )
    in_range = add_pushdown_barrier(records).where(
        within_days(F.col("hour_utc"), start, end)
    )
    in_range = materialize(
        in_range.withColumn("price_area", RECORD.text(AREA)).drop(RECORD.name)
    )
    # Spark applies the limit within each task before it shuffles for this window.
    recency_window = Window.partitionBy("dataset").orderBy(
        F.desc("hour_utc"), "response_id", "position"
    )
    latest = in_range.withColumn("place", F.row_number().over(recency_window)).where(
        F.col("place") <= limit
    )
    totals = in_range.groupBy("dataset").agg(F.count("*").alias("n_in_range"))
    return latest.join(totals, "dataset").select(
        "dataset",
        "place",
        "response_id",
        "position",
        "hour_utc",
        "price_area",
        "n_in_range",
    )
