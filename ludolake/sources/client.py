"""Executor-side API client that handles requests, retries and pagination.

This module imports nothing from the package and is pickled by value, so executors do not need
the package installed.
"""

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property
from itertools import count
from urllib.parse import parse_qs, urlencode, urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle

# Gateway errors are retryable. A 429 or a 500 is not retried.
TRANSIENT_STATUSES = (502, 503, 504)

# HTTP URL schemes and their default ports.
WEB_SCHEMES = {"http": 80, "https": 443}

# Takes a URL and a timeout, and returns the status and the body. Raises TimeoutError or
# ConnectionError when there is no response.
Transport = Callable[[str, float], tuple[int, str]]

_ATTEMPT_TYPE = pa.struct(
    {
        "attempt": pa.int64(),
        "requested_at": pa.timestamp("us"),
        "http_status": pa.int64(),
        "net_error": pa.string(),
        "elapsed_ms": pa.int64(),
    }
)

# The final response for one page, after any retries. ``error`` is set if it fails the run.
RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "year": pa.int64(),
        "range_start": pa.date32(),
        "range_end": pa.date32(),
        "page": pa.int64(),
        "http_status": pa.int64(),
        "attempts": pa.int64(),
        "waited_seconds": pa.int64(),
        "total_count": pa.int64(),
        "records": pa.int64(),
        "has_next": pa.bool_(),
        "body": pa.string(),
        "error": pa.string(),
        "tries": pa.list_(_ATTEMPT_TYPE),
    }
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for transient errors, with linear backoff in ``step_seconds`` increments."""

    retries: int = 5
    step_seconds: int = 2
    timeout_seconds: float = 30
    sleep: Callable[[float], object] = field(default=time.sleep, repr=False)


class HttpTransport:
    """HTTP GET transport. ``handlers`` are ``urllib`` handlers, e.g. for a proxy or private CA."""

    def __init__(self, *handlers: urllib.request.BaseHandler):
        self.handlers = handlers

    def __getstate__(self) -> dict:
        return {"handlers": self.handlers}

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        # Built once per task: it loads the trusted certificates, and cannot be pickled.
        return urllib.request.build_opener(*self.handlers)

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        headers = {"Accept": "application/json", "User-Agent": "ludolake"}
        request = urllib.request.Request(url, headers=headers)
        try:
            with self._opener.open(request, timeout=timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as http_error:
            http_error.close()
            return http_error.code, ""
        except (OSError, http.client.HTTPException) as error:
            timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
            raise (TimeoutError if timed_out else ConnectionError)() from error


class InMemoryTransport:
    """A transport that serves one range's response bodies from memory, keyed by page number."""

    def __init__(self, bodies: Mapping[int, str]):
        self.bodies = bodies

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        page = int(parse_qs(urlsplit(url).query)["page"][0])
        return (200, self.bodies[page]) if page in self.bodies else (404, "")


@dataclass(frozen=True)
class PageReader:
    """Reads consecutive pages of date ranges from the API at ``url``."""

    url: str
    parameters: Mapping[str, str | int] = field(repr=False)
    retry: RetryPolicy = RetryPolicy()

    def read_block(self, transport: Transport, block: Mapping) -> pa.Table:
        """Fetch a range from ``first_page`` to ``last_page``, or to its end if ``open_ended``.

        Only the first URL is built from the filters. Later requests follow ``next`` links.
        """
        start = block["range_start"]
        end = block["range_end"]
        last_page = None if block["open_ended"] else block["last_page"]
        responses = self._walk(transport, start, end, block["first_page"], last_page)
        return pa.Table.from_pylist(
            [{**block, **response} for response in responses], RESPONSE_ARROW_SCHEMA
        )

    def _walk(
        self,
        transport: Transport,
        start: date,
        end: date,
        first_page: int,
        last_page: int | None,
    ) -> Iterator[dict]:
        query = urlencode(
            {**self.parameters, "dates": f"{start},{end}", "page": first_page}
        )
        url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        for page in count(first_page):
            response = self._request(transport, url)
            next_link = response.pop("next", None)
            url = urljoin(url, next_link) if next_link else None
            if url and _origin(url) != _origin(self.url):
                response["error"] = "the next link leaves the service"
            yield {**response, "page": page, "has_next": url is not None}
            if url is None or response.get("error") or page == last_page:
                return

    def _request(self, transport: Transport, url: str) -> dict:
        """Request ``url`` with retries. Errors omit the URL because it contains the API key."""
        attempts, waited_seconds = [], 0
        for attempt in count(1):
            outcome, body = _attempt_request(transport, url, self.retry.timeout_seconds)
            attempts.append({"attempt": attempt, **outcome})
            status = outcome["http_status"]
            net_error = outcome["net_error"]
            if (
                not (net_error or status in TRANSIENT_STATUSES)
                or attempt > self.retry.retries
            ):
                break
            backoff_seconds = attempt * self.retry.step_seconds
            self.retry.sleep(backoff_seconds)
            waited_seconds += backoff_seconds
        return {
            **(
                {"error": f"no answer ({net_error})"}
                if net_error
                else _parse_response(status, body)
            ),
            "http_status": status,
            "attempts": attempt,
            "waited_seconds": waited_seconds,
            "tries": attempts,
        }


def _origin(url: str) -> tuple[str, str]:
    """Return the URL's normalized origin. Links carry the API key, so they must be same-origin."""
    parsed_url = urlsplit(url)
    default_port = f":{WEB_SCHEMES.get(parsed_url.scheme)}"
    return parsed_url.scheme, parsed_url.netloc.lower().removesuffix(default_port)


def _attempt_request(
    transport: Transport, url: str, timeout: float
) -> tuple[dict, str]:
    requested_at = datetime.now(UTC)
    start_time = time.monotonic()
    status, body, net_error = None, "", None
    try:
        status, body = transport(url, timeout)
    except TimeoutError:
        net_error = "timeout"
    except ConnectionError:
        net_error = "connection"
    outcome = {
        "requested_at": requested_at.replace(tzinfo=None),
        "http_status": status,
        "net_error": net_error,
        "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
    }
    return outcome, body


def _parse_response(status: int, body: str) -> dict:
    if status == 404:
        return {}
    if status != 200:
        return {"error": f"HTTP {status}"}
    try:
        payload = json.loads(body)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return {"error": "the answer is not a JSON object"}

    def get_field(name: str, expected_type: type):
        return (
            payload[name]
            if isinstance(payload.get(name), expected_type)
            else expected_type()
        )

    return {
        "body": body,
        "total_count": get_field("count", int),
        "records": len(get_field("results", list)),
        "next": get_field("next", str),
    }


cloudpickle.register_pickle_by_value(sys.modules[__name__])
