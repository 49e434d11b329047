"""Test retries and pagination without Spark. The URL and access key are fake."""

import io
import json
import pickle
import urllib.error
import urllib.request
import urllib.response
from datetime import date
from email.message import Message

import pytest

from ludolake.sources.client import HttpTransport, PageReader, RetryPolicy
from tests.builders import ACCESS_KEY, URL

BLOCK = {
    "year": 2020,
    "range_start": date(2020, 1, 1),
    "range_end": date(2020, 12, 31),
    "first_page": 1,
    "last_page": 2,
    "open_ended": True,
}


def ok_response(next_link: str | None = None) -> tuple[int, str]:
    return 200, json.dumps({"count": 3, "next": next_link, "results": [{}]})


def read(replies: list, **overrides) -> tuple[list[dict], list[str], list[int]]:
    """Read a block, serving ``replies`` in order, and return the results, requested URLs and retry delays."""
    urls, delays = [], []

    def stub_transport(url: str, timeout: float) -> tuple[int, str]:
        assert timeout == 30
        urls.append(url)
        reply = replies[len(urls) - 1]
        if isinstance(reply, Exception):
            raise reply
        return (reply, "") if isinstance(reply, int) else reply

    reader = PageReader(URL, {"key": ACCESS_KEY}, RetryPolicy(sleep=delays.append))
    return (
        reader.read_block(stub_transport, {**BLOCK, **overrides}).to_pylist(),
        urls,
        delays,
    )


def test_sends_filters_on_first_request_then_follows_next_links():
    results, urls, _ = read(
        [ok_response(f"{URL}?cursor=b"), ok_response("?cursor=c"), ok_response()]
    )
    assert urls == [
        f"{URL}?key={ACCESS_KEY}&dates=2020-01-01%2C2020-12-31&page=1",
        f"{URL}?cursor=b",
        f"{URL}?cursor=c",
    ]
    assert [(result["page"], result["has_next"]) for result in results] == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_bounded_block_stops_at_last_page():
    results, _, _ = read(
        [ok_response("?page=2"), ok_response("?page=3")], open_ended=False
    )
    assert [result["page"] for result in results] == [1, 2]


def test_retries_five_transient_errors_with_linear_backoff():
    (result,), urls, delays = read(
        [502, TimeoutError(), 503, ConnectionResetError(), 504, ok_response()]
    )
    assert delays == [2, 4, 6, 8, 10]
    assert len(set(urls)) == 1
    assert (result["attempts"], result["waited_seconds"], result["error"]) == (
        6,
        30,
        None,
    )


@pytest.mark.parametrize(
    "replies",
    [
        [503] * 6,
        [TimeoutError(ACCESS_KEY)] * 6,
        [429],
        [500],
        [(200, "<html>")],
        [(200, "[]")],
    ],
)
def test_exhausted_retries_and_non_retryable_errors_fail_without_leaking_key(replies):
    (result,), _, _ = read(replies)
    assert result["attempts"] == len(replies)
    assert result["error"] and ACCESS_KEY not in result["error"]


def test_404_ends_pagination_without_error():
    results, _, delays = read([ok_response("?page=2"), 404])
    assert [(result["http_status"], result["error"]) for result in results] == [
        (200, None),
        (404, None),
    ]
    assert not delays


@pytest.mark.parametrize(
    "link",
    [
        "https://elsewhere.invalid/?page=2",
        "https://catalog.invalid:8443/games?page=2",
        "http://catalog.invalid/games?page=2",
        "ftp://catalog.invalid/",
        "file:///etc/hostname",
    ],
)
def test_cross_origin_links_are_not_followed(link):
    (result,), urls, _ = read([ok_response(link)])
    assert result["error"] and len(urls) == 1


class StubHandler(urllib.request.HTTPSHandler):
    """HTTPS handler that returns a canned response or raises an error without opening a socket."""

    def __init__(self, outcome):
        self.outcome = outcome

    def https_open(self, request):
        if isinstance(self.outcome, Exception):
            raise self.outcome
        body = io.BytesIO(f"é {request.timeout}".encode())
        response = urllib.response.addinfourl(
            body, Message(), request.full_url, self.outcome
        )
        response.msg = ""
        return response


def test_http_transport_returns_status_codes_and_classifies_network_errors():
    assert HttpTransport(StubHandler(200))(URL, 30) == (200, "é 30")
    assert HttpTransport(StubHandler(503))(URL, 30) == (503, "")
    with pytest.raises(TimeoutError):
        HttpTransport(StubHandler(urllib.error.URLError(TimeoutError())))(URL, 30)
    with pytest.raises(ConnectionError):
        HttpTransport(StubHandler(urllib.error.URLError("no route")))(URL, 30)


def test_http_transport_is_picklable_after_use():
    transport = HttpTransport()
    transport("data:,", 30)
    assert pickle.loads(pickle.dumps(transport)).handlers == ()
