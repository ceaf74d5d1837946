"""Pluggable sources of API pages: the live shop API or recorded responses.

Each source returns a response log with one row per request attempt. Selecting the attempt to use for
each page and assembling pages into collections happens downstream, independently of the source.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial, reduce
from http.client import HTTPException
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.operators.paging import (
    MAX_ATTEMPTS,
    OK,
    TRANSIENT_STATUSES,
    summarize_pages,
)
from orderloom.schemas import API_RESPONSES
from orderloom.session import new_work_folder
from orderloom.sources.saved_tables import save_table

Transport = Callable[[str, float], tuple[int | None, str | None]]
# Takes a resource's response log and name, and returns whether to continue to the next resource.
ResponseValidator = Callable[[DataFrame, str], bool]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per page and the initial backoff, which doubles after each subsequent failure."""

    max_attempts: int = MAX_ATTEMPTS
    backoff_seconds: float = 1.0

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.backoff_seconds < 0:
            raise ValueError(
                "A page needs at least one attempt, and a wait cannot be negative."
            )

    def waits(self) -> list[float]:
        """Return the delay in seconds before each attempt."""
        return [
            0.0,
            *(
                self.backoff_seconds * 2**retry
                for retry in range(self.max_attempts - 1)
            ),
        ]


class PageSource(Protocol):
    """Interface for sources of paginated API responses."""

    def endpoint(self, resource: str) -> str:
        """Return the resource's source location, for lineage."""

    def responses(
        self,
        spark: SparkSession,
        resources: Sequence[str],
        retry: RetryPolicy,
        check: ResponseValidator,
    ) -> DataFrame:
        """Return a stable ``API_RESPONSES`` log covering ``resources`` up to the first that fails ``check``."""


@dataclass(frozen=True)
class RecordedPageSource:
    """Replays a saved response log of any number of runs. Retries are already recorded, so no backoff applies."""

    path: str

    def endpoint(self, resource: str) -> str:
        return f"{self.path}#{resource}"

    def responses(
        self,
        spark: SparkSession,
        resources: Sequence[str],
        retry: RetryPolicy,
        check: ResponseValidator,
    ) -> DataFrame:
        return spark.read.schema(API_RESPONSES).parquet(self.path)


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. The status is None on a network error."""
    try:
        with urlopen(
            Request(url, headers={"Accept": "application/json"}),
            timeout=timeout_seconds,
        ) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpPageSource:
    """Fetches ``BASE_URL/RESOURCE?limit=&skip=`` on the executors, using the start time as the run ID.

    Each resource's first page gives its total record count. The remaining offsets are partitioned across
    at most ``connections`` tasks to limit the load on the API. Responses are persisted as they are fetched,
    so downstream actions never repeat requests. A resource is fetched only after all previous ones pass ``check``.
    """

    base_url: str
    page_size: int = 100
    timeout_seconds: float = 30
    connections: int = 8
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.connections < 1:
            raise ValueError(
                "The page size and the number of connections must be positive."
            )

    def endpoint(self, resource: str) -> str:
        return f"{self.base_url.rstrip('/')}/{resource}"

    def responses(
        self,
        spark: SparkSession,
        resources: Sequence[str],
        retry: RetryPolicy,
        check: ResponseValidator,
    ) -> DataFrame:
        fetch_spans = partial(self._fetch_spans, time.time_ns() // 1_000_000, retry)

        def fetch(spans_df: DataFrame) -> DataFrame:
            responses_df = spans_df.repartition(self.connections).mapInArrow(
                fetch_spans, API_RESPONSES
            )
            return save_table(responses_df, new_work_folder(spark, "api-log")).read(
                spark
            )

        response_dfs = []
        for resource in resources:
            resource_df = spark.range(1).select(F.lit(resource).alias("resource_name"))
            first_page_df = fetch(
                resource_df.selectExpr(
                    "resource_name", "0L AS start", "1L AS stop", "false AS exact"
                )
            )
            response_dfs.append(
                first_page_df.unionByName(fetch(self._remaining_spans(first_page_df)))
            )
            if resource != resources[-1] and not check(response_dfs[-1], resource):
                break
        return reduce(DataFrame.unionByName, response_dfs)

    def _remaining_spans(self, first_pages_df: DataFrame) -> DataFrame:
        """Split the offsets after each first page into page-aligned spans."""
        page_size = F.greatest("length", F.lit(self.page_size))
        span_width = (
            F.ceil((F.col("total") - F.col("length")) / (page_size * self.connections))
            * page_size
        )
        return (
            summarize_pages(first_pages_df)
            .where("length > 0 AND total > length")
            .withColumn("width", span_width)
            .withColumn("start", F.expr("explode(sequence(length, total - 1, width))"))
            .withColumn("stop", F.expr("least(start + width, total)"))
            .selectExpr("resource_name", "start", "stop", "stop < total AS exact")
        )

    def _fetch_spans(
        self, run_id: int, retry: RetryPolicy, span_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch the pages in each offset span. An ``exact`` span must end where the next one starts."""
        schema = to_arrow_schema(API_RESPONSES)
        for span in (row for batch in span_batches for row in batch.to_pylist()):
            resource = span["resource_name"]
            offset = span["start"]
            while offset < span["stop"]:
                limit = (
                    min(self.page_size, span["stop"] - offset)
                    if span["exact"]
                    else self.page_size
                )
                page_metadata = {
                    "run_id": run_id,
                    "resource_name": resource,
                    "page_skip": offset,
                    "page_limit": limit,
                }
                url = f"{self.endpoint(resource)}?limit={limit}&skip={offset}"
                attempts = [
                    page_metadata | attempt for attempt in self._attempts(url, retry)
                ]
                yield pa.RecordBatch.from_pylist(attempts, schema)
                record_count = _count_page_records(attempts[-1])
                offset = offset + record_count if record_count else span["stop"]

    def _attempts(self, url: str, retry: RetryPolicy) -> Iterator[dict[str, Any]]:
        for attempt, delay in enumerate(retry.waits(), start=1):
            time.sleep(delay)
            fetched_at = datetime.now(timezone.utc)
            status, body = self.transport(url, self.timeout_seconds)
            yield {
                "attempt": attempt,
                "fetched_at": fetched_at,
                "http_status": status,
                "body_text": body,
            }
            if status is not None and status not in TRANSIENT_STATUSES:
                return


def _count_page_records(response: dict[str, Any]) -> int:
    """Return the page's record count, or 0 for a failed or malformed response, which ends its span."""
    try:
        records = json.loads(response["body_text"])[response["resource_name"]]
    except (ValueError, TypeError, KeyError):
        return 0
    return (
        len(records)
        if response["http_status"] == OK and isinstance(records, list)
        else 0
    )
