"""WARC 1.1 response and revisit records for web pages."""

import base64
import hashlib
import string
from urllib.parse import quote

_ID_PREFIX = "<urn:x-page:"
# Standard WARC profile for a revisit that omits a payload already stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


def format_record_id(page_id: int) -> str:
    return f"{_ID_PREFIX}{page_id}>"


def format_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Serialize a response record, or a revisit with only HTTP headers if ``refers_to`` is set."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    block = http_headers + payload if refers_to is None else http_headers
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": format_record_id(refers_to),
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict:
    """Parse a record into its fields. Raise ``ValueError`` on a length or digest mismatch."""
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: -len(_BLANK_LINE)])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    has_valid_length = len(body) == int(fields["Content-Length"]) + len(_BLANK_LINE)
    if not has_valid_length or (is_response and _digest(payload) != digest):
        raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else _parse_page_id(fields["WARC-Refers-To"]),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_page_id(record_id: str) -> int:
    return int(record_id[len(_ID_PREFIX) : -1])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
