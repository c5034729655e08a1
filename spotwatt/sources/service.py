"""Market API source. Requests are built as DataFrame rows and sent from the executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http import HTTPStatus
from http.client import HTTPException
from time import sleep
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import BaseHandler, OpenerDirector, build_opener

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.feeds import DATASETS

# Retryable HTTP statuses: rate limiting and server errors.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# Response bodies can be large, so each task yields them in small batches.
MAX_BUFFERED_RESPONSES = 64


class ServiceResponse(NamedTuple):
    """The result of one API request. Status and body are None if no response was received."""

    asked_at: datetime
    status: int | None
    body: str | None


def build_latest_requests(
    spark: SparkSession, row_limit: int = 10, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Build one request per dataset for its latest records."""
    null_date = F.lit(None).cast("date")
    return _build_dataset_requests(
        spark.range(1), datasets, row_limit, null_date, null_date
    )


def build_range_requests(
    spark: SparkSession,
    start: date,
    end: date,
    row_limit: int,
    days_per_request: int = 1,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Build requests that cover ``[start, end)`` in non-overlapping date ranges."""
    day_offsets_df = spark.range(0, (end - start).days, days_per_request)
    range_start = F.date_add(F.lit(start), F.col("id").cast("int"))
    range_end = F.least(F.date_add(range_start, days_per_request), F.lit(end))
    return _build_dataset_requests(
        day_offsets_df, datasets, row_limit, range_start, range_end
    )


def add_request_urls(requests_df: DataFrame, base_url: str) -> DataFrame:
    """Add a ``url`` column built from ``base_url``, the dataset name and the query parameters."""
    param_columns = {"limit": "row_limit", "start": "range_start", "end": "range_end"}
    query_params = (
        F.concat(F.lit(f"{key}="), F.col(name)) for key, name in param_columns.items()
    )
    url_prefix = F.lit(base_url.rstrip("/") + "/")
    url = F.concat(
        url_prefix, F.url_encode("dataset"), F.lit("?"), F.concat_ws("&", *query_params)
    )
    return requests_df.withColumn("url", url)


@dataclass(frozen=True)
class ServiceClient:
    """HTTP client that sends requests from the executors.

    Attributes:
        connections: Maximum number of concurrent requests across the cluster.
        attempts: Maximum attempts per request. Only transient failures are retried.
        pause_seconds: Initial backoff delay, doubled after each retry.
        timeout_seconds: How long to wait for a response.
        handlers: ``urllib`` handlers, e.g. for proxies or authentication.
    """

    connections: int = 4
    attempts: int = 3
    pause_seconds: float = 1.0
    timeout_seconds: float = 60.0
    handlers: Sequence[BaseHandler] = ()

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each ``url`` and replace it with ``fetched_at``, ``http_status`` and ``body``.

        The status is null if no response was received. Every evaluation of the returned DataFrame
        sends the requests again.
        """
        request_ddl = requests_df.drop("url").schema.toDDL()
        schema = f"{request_ddl}, fetched_at timestamp, http_status int, body string"
        return requests_df.repartition(self.connections).mapInArrow(
            self._answer_all, schema
        )

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        opener = build_opener(*self.handlers)
        for batch in batches:
            for offset in range(0, batch.num_rows, MAX_BUFFERED_RESPONSES):
                chunk = batch.slice(offset, MAX_BUFFERED_RESPONSES)
                responses = [
                    self._ask_patiently(opener, url) for url in chunk["url"].to_pylist()
                ]
                timestamps, statuses, bodies = zip(*responses)
                yield (
                    chunk.drop_columns("url")
                    .append_column(
                        "fetched_at", pa.array(timestamps, pa.timestamp("us", "UTC"))
                    )
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.string()))
                )

    def _ask_patiently(self, opener: OpenerDirector, url: str) -> ServiceResponse:
        response = self._ask(opener, url)
        for retry in range(self.attempts - 1):
            if (
                response.status is not None
                and response.status not in TRANSIENT_STATUSES
            ):
                break
            sleep(self.pause_seconds * 2**retry)
            response = self._ask(opener, url)
        return response

    def _ask(self, opener: OpenerDirector, url: str) -> ServiceResponse:
        requested_at = datetime.now(UTC)
        try:
            try:
                response = opener.open(url, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                body = response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return ServiceResponse(requested_at, None, None)
        # Responses for non-HTTP schemes, such as "file:", have no status code.
        return ServiceResponse(
            requested_at, response.status or HTTPStatus.OK.value, body
        )


def _build_dataset_requests(
    ranges_df: DataFrame,
    datasets: Sequence[str],
    row_limit: int,
    start: Column,
    end: Column,
) -> DataFrame:
    return ranges_df.select(
        F.explode(F.lit(list(datasets))).alias("dataset"),
        F.lit(row_limit).alias("row_limit"),
        start.alias("range_start"),
        end.alias("range_end"),
    )
