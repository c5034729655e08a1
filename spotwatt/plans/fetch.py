"""Fetch records from the API and inspect the responses before loading them."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from spotwatt import schemas
from spotwatt.operators.repairs import REQUEST_KEY, build_refetch_requests
from spotwatt.operators.responses import get_failed_requests, sample_date_range
from spotwatt.scaling.joins import anti_join_null_safe
from spotwatt.scaling.numbering import get_next_id, add_sequential_ids
from spotwatt.sources.files import Location
from spotwatt.sources.service import ServiceClient, add_request_urls

log = logging.getLogger(__name__)

# Maximum fetch passes per date range. The row limit doubles on each pass if the total is unknown.
MAX_FETCH_PASSES = 24


class FetchError(RuntimeError):
    """Raised when requests fail or remain incomplete. ``failed`` holds the requests to retry."""

    def __init__(self, message: str, failed: DataFrame) -> None:
        super().__init__(message)
        self.failed = failed


class RangeSample(NamedTuple):
    """Sample records per dataset for a date range, along with the failed requests."""

    records: DataFrame
    failed: DataFrame


def fetch_feeds(
    requests: DataFrame,
    base_url: str,
    responses_path: str,
    client: ServiceClient = ServiceClient(),
) -> DataFrame:
    """Send requests, append all responses to Parquet, and return the latest response per request.

    Date ranges with truncated responses are refetched with a higher row limit. Failures are saved
    too, so one bad request does not discard the other responses.

    Raises:
        FetchError: If a request ends with an HTTP error or no response after its retries, or if
            a range's response is unparseable or does not grow with its row limit.
    """
    latest = responses = _fetch_and_save(requests, base_url, responses_path, client)
    for _ in range(MAX_FETCH_PASSES):
        failed = get_failed_requests(latest)
        incomplete = build_refetch_requests(latest)
        if n_failed := failed.count():
            dataset, status = failed.select("dataset", "http_status").first()
            outcome = (
                "got no answer"
                if status is None
                else f"ended with HTTP status {status}"
            )
            raise FetchError(
                f"{n_failed} requests failed; one for {dataset} {outcome}", failed
            )
        if incomplete.isEmpty():
            return responses
        if not incomplete.join(
            latest, [*REQUEST_KEY, "row_limit"], "left_semi"
        ).isEmpty():
            break
        latest = _fetch_and_save(incomplete, base_url, responses_path, client)
        responses = anti_join_null_safe(responses, latest, REQUEST_KEY).union(latest)
    raise FetchError(
        f"{incomplete.count()} ranges were not answered in full", incomplete
    )


def _fetch_and_save(
    requests: DataFrame, base_url: str, responses_path: str, client: ServiceClient
) -> DataFrame:
    spark = requests.sparkSession
    Location(spark, responses_path).make_folder()
    existing = spark.read.schema(schemas.API_RESPONSES).parquet(responses_path)
    fetched = client.fetch(add_request_urls(requests, base_url))
    responses = add_sequential_ids(
        fetched, "response_id", get_next_id(existing, "response_id")
    )
    responses = responses.select(existing.columns)
    responses.write.mode("append").parquet(responses_path)
    return responses


def inspect_range(
    responses: DataFrame,
    start: date,
    end: date,
    limit: int = 5,
    failed_path: str | None = None,
) -> RangeSample:
    """Sample records from stored responses for a date range and warn about failed requests.

    If ``failed_path`` is given, all failed requests are also written there as JSON Lines.
    """
    failed = get_failed_requests(responses)
    if failed_path is not None:
        failed.write.json(str(failed_path))
    for status, n_failed in failed.groupBy("http_status").count().collect():
        log.warning("%d requests ended with HTTP status %s", n_failed, status)
    return RangeSample(sample_date_range(responses, start, end, limit), failed)
