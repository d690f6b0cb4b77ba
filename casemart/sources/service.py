"""Query the live feature service from parallel Spark tasks, with rate limiting and retries."""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Request = Mapping[str, Any]
"""One row of a DataFrame of API requests, plus the zero-based ``attempt`` number."""

RequestFn = Callable[[Request], str | None]

_MAX_BATCH_CHARS = 2**20


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, rate limit and retry settings. The rate limit is shared by all connections."""

    connections: int = 8
    requests_per_second: float = 20.0
    attempts: int = 4
    backoff_seconds: float = 1.0


@dataclass(frozen=True)
class FeatureService:
    """Feature service client. ``layer_url`` is a dataset URL with a ``{year}`` placeholder."""

    layer_url: str
    timeout_seconds: float = 120.0
    open_url: Callable = urlopen

    def metadata(self, request: Request) -> str:
        """Fetch the dataset metadata for ``feed_year``."""
        return self._get(request, "")

    def count(self, request: Request) -> str:
        """Fetch the count of the year's records opened or updated after ``cutoff_text``."""
        return self._query(request, returnCountOnly="true")

    def page(self, request: Request) -> str:
        """Fetch the page of matching records at ``result_offset``, sorted for stable pagination."""
        return self._query(
            request,
            outFields="*",
            outSR=4326,
            orderByFields="OBJECTID",
            resultOffset=request["result_offset"],
        )

    def _query(self, request: Request, **params: Any) -> str:
        cutoff = f"TIMESTAMP '{request['cutoff_text']}'"
        where = f"OPENEDDATETIME > {cutoff} OR LastUpdateDate > {cutoff}"
        return self._get(request, "/query", where=where, **params)

    def _get(self, request: Request, endpoint: str, **params: Any) -> str:
        base_url = self.layer_url.format(year=request["feed_year"])
        url = f"{base_url}{endpoint}?{urlencode(params | {'f': 'json'})}"
        try:
            with self.open_url(url, timeout=self.timeout_seconds) as response:
                return response.read().decode()
        except (OSError, HTTPException, UnicodeDecodeError) as exc:
            error = {"code": getattr(exc, "code", None), "message": str(exc)}
            return json.dumps({"error": error})


def is_valid_response(body: str | None, request: Request) -> bool:
    """Return whether the body is an error-free JSON object, with ``expected_rows`` if a page."""
    try:
        payload = json.loads(body or "")
    except ValueError:
        return False
    if not isinstance(payload, dict) or "error" in payload:
        return False
    if "expected_rows" not in request:
        return True
    features = payload.get("features")
    return isinstance(features, list) and len(features) == request["expected_rows"]


class Connection:
    """A per-task client, throttled to its share of the :class:`FetchPolicy` rate limit."""

    def __init__(self, request_fn: RequestFn, policy: FetchPolicy):
        self._ask, self._policy = request_fn, policy
        self._next_turn = time.monotonic()

    def attempts(self, request: Request) -> Iterator[dict[str, Any]]:
        """Yield each response, retrying with backoff until one is valid or attempts run out."""
        for attempt in range(self._policy.attempts):
            backoff = (
                self._policy.backoff_seconds * 2 ** (attempt - 1) if attempt else 0.0
            )
            time.sleep(max(backoff, self._next_turn - time.monotonic()))
            min_interval = self._policy.connections / self._policy.requests_per_second
            self._next_turn = time.monotonic() + min_interval

            attempt_request = {**request, "attempt": attempt}
            body = self._ask(attempt_request)
            yield attempt_request | {
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "body": body,
            }
            if is_valid_response(body, request):
                return


def fetch(
    requests_df: DataFrame,
    request_fn: RequestFn,
    policy: FetchPolicy,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per attempt: the ``keep`` columns, ``attempt``, ``fetched_at`` and ``body``.

    Every action on the result calls the service again, so write it once and read it back.
    The calls are read-only, so Spark can safely retry a lost task.
    """
    response_fields = StructType.fromDDL(
        "attempt int, fetched_at timestamp_ntz, body string"
    )
    schema = StructType([*requests_df.select(*keep).schema, *response_fields])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = Connection(request_fn, policy)
        requests = (request for batch in batches for request in batch.to_pylist())
        responses = (
            response
            for request in requests
            for response in connection.attempts(request)
        )
        for response_batch in _batch_responses(responses):
            yield pa.RecordBatch.from_pylist(response_batch, arrow_schema)

    return requests_df.repartition(policy.connections, *keep).mapInArrow(
        fetch_partition, schema
    )


def _batch_responses(
    responses: Iterator[dict[str, Any]],
) -> Iterator[list[dict[str, Any]]]:
    """Batch responses by total body length, so batches stay bounded regardless of page size."""
    batch, batch_chars = [], 0
    for response in responses:
        batch.append(response)
        batch_chars += len(response["body"] or "") + 1
        if batch_chars >= _MAX_BATCH_CHARS:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch
