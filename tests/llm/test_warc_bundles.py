"""Tests for WARC bundles. Pages and URLs are synthetic, and some records are deliberately corrupted."""

import base64
import hashlib
import io
import struct

import pyarrow as pa
import pytest
import zstandard

from ludolake.llm.seekable_zstd import SeekableReader
from ludolake.llm.warc_bundles import read_bundle_index, read_records, write_bundles
from ludolake.llm.warc_records import format_record, parse_record
from ludolake.operators import salting
from tests.builders import as_multiset, frame
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, edge_case_documents

PAGES_SCHEMA = "page_id long, url string, html string"


def warc_round_trip(pages, path, **options):
    write_bundles(pages, str(path), **options)
    return read_records(read_bundle_index(pages.sparkSession, str(path)), str(path))


def test_edge_case_pages_round_trip(spark, tmp_path):
    column_mapping = {
        "doc_id": "page_id",
        "text": "html",
        "source": "url",
        "count": "refers_to",
    }
    pages = edge_case_documents(spark).withColumnsRenamed(column_mapping)
    records = by_id(warc_round_trip(pages, tmp_path / "an archive"), "page_id")
    assert records.keys() == EDGE_CASE_TEXTS.keys()
    for page_id, record in records.items():
        payload = (EDGE_CASE_TEXTS[page_id] or "").encode()
        original_id = {0: -5, 9: 8}.get(page_id)
        assert record.asDict() == {
            "page_id": page_id,
            "url": "about:blank",
            "record_type": "revisit" if original_id else "response",
            "refers_to": original_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "payload": None if original_id else payload,
        }
    assert warc_round_trip(pages.limit(0), tmp_path / "empty").isEmpty()


def test_deduplicates_skewed_payloads_unless_below_min_revisit_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 5)
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(n, "u", "tiny" if n % 2 else "larger") for n in range(60)],
    )
    records = warc_round_trip(pages, tmp_path, min_revisit_bytes=6)
    assert as_multiset(records, "refers_to") == {(None,): 31, (0,): 29}


def test_bundle_is_standard_zstd_with_independent_frames(spark, tmp_path):
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://a.invalid/{n}", f"<p>{n}" * 40) for n in range(30)],
    )
    write_bundles(pages.coalesce(1), str(tmp_path), frame_bytes=2000, bundle_records=20)
    index = read_bundle_index(spark, str(tmp_path))
    filtered_index = index.filter("record_id = '<urn:x-page:17>'")
    (entry,) = filtered_index.collect()
    assert as_multiset(index.groupBy("bundle").count(), "count") == as_multiset(
        [(20,), (10,)]
    )

    bundle_path = tmp_path / "bundles" / entry.bundle
    data = bundle_path.read_bytes()
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    assert reader.readall().count(b"WARC/1.1\r\n") == 20
    num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
    assert (flags, magic) == (0, 0x8F92EAB1) and 0 < entry.frame < num_frames < 20

    bundle_path.write_bytes(bytes(30) + data[30:])
    assert as_multiset(read_records(filtered_index, str(tmp_path)), "payload") == {
        (b"<p>17" * 40,): 1
    }
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_prevents_url_header_injection_and_detects_corruption():
    url = "http://a.invalid/é\r\nWARC-Type: revisit"
    record = format_record(1, url, b"a\r\n\r\nb", None, "2026-01-01T00:00:00Z")
    parsed = parse_record(record)
    assert (parsed["record_type"], parsed["payload"]) == ("response", b"a\r\n\r\nb")
    assert parsed["url"] == "http://a.invalid/%C3%A9%0D%0AWARC-Type:%20revisit"
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"\nb", b"\nc"))
