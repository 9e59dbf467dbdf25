"""Fetch a DataFrame of URLs in parallel on the executors."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException, HTTPResponse
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, try_parse_url
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tallyhouse.schemas import INT, TEXT, TIMESTAMP, build_schema

_RESPONSE = build_schema(
    fetched_at=TIMESTAMP, http_status=INT, body=TEXT, raw_body=BinaryType(), error=TEXT
)
_BATCH_ROWS, _BATCH_BYTES = 1000, 16 << 20
_FAILURES = (OSError, ValueError, HTTPException)


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and concurrency settings for HTTP requests.

    ``timeout_seconds`` is the connection's idle timeout. Body size and download time are unlimited unless
    ``max_body_bytes`` or ``max_body_seconds`` is set.

    URLs come from input data, so only the listed ``schemes`` are allowed: ``file:`` would expose the
    executors' disks. ``tasks_per_host`` keeps the cluster from overloading a host that serves many of the URLs.
    Use ``build_opener`` to configure proxies and authentication.
    """

    timeout_seconds: float = 30.0
    retries: int = 0
    first_pause_seconds: float = 1.0
    connections_per_task: int = 16
    tasks_per_host: int | None = None
    max_body_bytes: int | None = None
    max_body_seconds: float | None = None
    schemes: tuple[str, ...] = ("http", "https")
    build_opener: Callable[[], urllib.request.OpenerDirector] = (
        urllib.request.build_opener
    )


def fetch(urls_df: DataFrame, key: str, policy: FetchPolicy | None = None) -> DataFrame:
    """GET every ``url`` and return ``key``, ``fetched_at``, ``http_status``, ``body``, ``raw_body`` and ``error``.

    The status is null only if no response was received, and error responses keep their body. If the body is truncated
    or cannot be decoded, ``body`` is null, ``raw_body`` holds the bytes received and ``error`` gives the reason. A
    failed request never fails the job. Every action on the result repeats the requests.
    """
    schema = StructType([*urls_df.select(key).schema, *_RESPONSE])
    policy = policy or FetchPolicy()
    partition_cols = [col(key)]
    if policy.tasks_per_host:
        partition_cols = [
            try_parse_url("url", lit("HOST")),
            pmod(F.hash(key), lit(policy.tasks_per_host)),
        ]
    # The work is I/O-bound, so the small input size is no guide to the number of partitions needed.
    num_partitions = urls_df.sparkSession.sparkContext.defaultParallelism
    fetch_partition = partial(_fetch_batches, key, to_arrow_schema(schema), policy)
    return (
        urls_df.select(key, "url")
        .repartition(num_partitions, *partition_cols)
        .mapInArrow(fetch_partition, schema)
    )


def _fetch_batches(
    key: str, schema: pa.Schema, policy: FetchPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for response in _iter_responses(
        key, policy, (row for batch in batches for row in batch.to_pylist())
    ):
        buffer.append(response)
        buffer_size += len(response.get("body") or response.get("raw_body") or "")
        if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_responses(
    key: str, policy: FetchPolicy, url_rows: Iterator[dict]
) -> Iterator[dict]:
    """Yield responses as they complete. To bound memory, a request slot is reused only once its result is yielded."""
    opener = policy.build_opener()

    def fetch_row(row: dict) -> dict:
        return {key: row[key], **_get_with_retries(opener, row["url"], policy)}

    with ThreadPoolExecutor(policy.connections_per_task) as pool:
        pending = {
            pool.submit(fetch_row, row)
            for row in islice(url_rows, policy.connections_per_task)
        }
        while pending:
            done, pending = wait(pending, return_when=FIRST_COMPLETED)
            yield from (future.result() for future in done)
            pending |= {
                pool.submit(fetch_row, row) for row in islice(url_rows, len(done))
            }


def _get_with_retries(
    opener: urllib.request.OpenerDirector, url: str, policy: FetchPolicy
) -> dict:
    """GET a URL with exponential backoff. Return the last response, or the last error if none was received."""
    result = {}
    for attempt in range(policy.retries + 1):
        if attempt:
            time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
        response, is_complete = _get(opener, url, policy)
        status = response.get("http_status")
        if status or "http_status" not in result:
            result = response | {"fetched_at": datetime.now(UTC)}
        if (
            is_complete
            and status < HTTPStatus.INTERNAL_SERVER_ERROR
            and status != HTTPStatus.TOO_MANY_REQUESTS
        ):
            break
    return result


def _get(
    opener: urllib.request.OpenerDirector, url: str, policy: FetchPolicy
) -> tuple[dict, bool]:
    """Send one GET request. Return the response columns and whether the full body was received."""
    try:
        if urllib.parse.urlsplit(url).scheme not in policy.schemes:
            raise ValueError(f"the scheme is not one of {', '.join(policy.schemes)}")
        response = opener.open(url, timeout=policy.timeout_seconds)
    except urllib.error.HTTPError as error_response:
        response = error_response
    except _FAILURES as error:
        return {"error": _format_error(error)}, False

    status = response.status or HTTPStatus.OK.value
    content = bytearray()
    is_complete = False
    try:
        with response:
            _read_body_into(content, response, policy)
        is_complete = True
        return {
            "http_status": status,
            "body": _decode(content, response.headers.get_content_charset()),
        }, is_complete
    except _FAILURES as error:
        return {
            "http_status": status,
            "raw_body": content,
            "error": _format_error(error),
        }, is_complete


def _read_body_into(
    content: bytearray, response: HTTPResponse, policy: FetchPolicy
) -> None:
    start_time = time.monotonic()
    while chunk := response.read1(1 << 16):
        content += chunk
        if policy.max_body_bytes is not None and len(content) > policy.max_body_bytes:
            raise ValueError(f"the body exceeds {policy.max_body_bytes} bytes")
        if (
            policy.max_body_seconds is not None
            and time.monotonic() - start_time > policy.max_body_seconds
        ):
            raise TimeoutError(f"the body exceeds {policy.max_body_seconds} seconds")
    expected_length = response.headers.get("Content-Length", "")
    if expected_length.isdigit() and len(content) < int(expected_length):
        raise ValueError(
            f"the body broke off after {len(content)} of {expected_length} bytes"
        )


def _decode(content: bytearray, charset: str | None) -> str:
    try:
        return content.decode(charset or "utf-8")
    except LookupError:
        return content.decode("utf-8")


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
