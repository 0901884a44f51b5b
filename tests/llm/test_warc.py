"""Test WARC reading and writing with synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tallystar.llm import jobs, warc_format
from tallystar.llm.warc import read_warc, resolve_revisits, write_warc
from tests.compare import assert_matches_sql, bag
from tests.llm.corpus import make_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_round_trip_preserves_edge_case_pages(spark, target):
    duplicate_html = "é" * 50
    delimiter_html = "\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00😀" * 30
    long_html = "".join(hashlib.sha256(bytes(n)).hexdigest() for n in range(3000))
    cases = [
        (3, "http://a/ b\r\nX: é", duplicate_html, "response", None),
        (3, "http://a/ b\r\nX: é", duplicate_html, "revisit", 3),
        (9, None, duplicate_html, "revisit", 3),
        (None, "", duplicate_html, "revisit", 3),
        *[(4, "u", "x" * 99, "response", None)] * 2,
        (5, "u", None, "response", None),
        (6, "u", "", "response", None),
        (7, "u", delimiter_html, "response", None),
        (8, "u", long_html, "response", None),
    ]
    pages_df = make_dataframe(
        spark, [case[:3] for case in cases], PAGE_SCHEMA
    ).selectExpr("*", "1 AS digest")
    write_warc(pages_df, target, segment_bytes=150, chunk_bytes=7)
    result_df = resolve_revisits(read_warc(spark, target))
    expected = [
        (key, (html or "").encode(), *remaining, None)
        for key, _, html, *remaining in cases
    ]
    columns = ("page_id", "payload", "record_type", "refers_to", "problem")
    assert bag(result_df, *columns) == Counter(expected)
    assert set(bag(result_df, "url")) == {
        ("http://a/%20b%0D%0AX:%20%C3%A9",),
        ("about:blank",),
        ("u",),
    }
    assert len(bag(result_df, "record_id")) == len(cases)

    for file in Path(target).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            assert (
                len(list(warc_format.iter_records(decompressor.decompress(remaining))))
                == 1
                and decompressor.eof
            )
            remaining = decompressor.unused_data


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    def make_segments(
        name: str, body: bytes = b"5\r\n\xff\x00abc\r\n0\r\n\r\n"
    ) -> list[bytes]:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<{name}>",
            "WARC-Date": "2024",
        }
        headers |= {
            "WARC-Target-URI": name,
            "Content-Type": warc_format.HTTP_RESPONSE_CONTENT_TYPE,
        }
        return list(warc_format.segment_record(headers, CHUNKED_HEADERS + body, 5))

    conflicting_segments = make_segments("twice")
    wrong_length_segments = make_segments("short")
    segments = [
        *make_segments("sound") * 2,
        *make_segments("headless")[1:],
        *make_segments("tailless")[:-1],
        *(segment for i, segment in enumerate(make_segments("gap")) if i != 3),
        *conflicting_segments,
        conflicting_segments[0].replace(b"\r\n\r\nHTTP/", b"\r\n\r\nXXXX/"),
        *(
            segment.replace(b"Total-Length: ", b"Total-Length: 1")
            for segment in wrong_length_segments
        ),
        *make_segments("cut", b"9\r\nabc"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(segments[::-2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(segments[-2::-2])))
    resource = warc_format.serialize_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "\r\n note"}, b"text"
    )
    (tmp_path / "c.warc").write_bytes(resource + resource[:-7])
    assert set(bag(read_warc(spark, str(tmp_path)), "url", "payload", "problem")) == {
        ("sound", b"\xff\x00abc", None),
        ("note", b"text", None),
        *((name, None, "missing_segment") for name in ("headless", "tailless", "gap")),
        ("twice", None, "conflicting_segments"),
        ("short", None, "wrong_total_length"),
        ("cut", None, "broken_framing"),
        (None, None, "damaged_file"),
    }


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_HEADERS + b"A;n=v\r\n0123\r\n6789\r\n1\r\n!\r\n0\r\nA: b\r\n\r\n",
            b"0123\r\n6789!",
        ),
        (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
        (CHUNKED_HEADERS + b"3\r\nabc\r\n", None),
        (CHUNKED_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_HEADERS + b"-1\r\n", None),
        (b"no head", None),
    ],
)
def test_extract_http_payload_handles_transfer_encoding(message, payload):
    assert warc_format.extract_http_payload(message) == payload


def test_round_trip_of_empty_input(spark, target):
    write_warc(make_dataframe(spark, [], PAGE_SCHEMA), target)
    assert resolve_revisits(read_warc(spark, target)).isEmpty()


def test_round_trip_matches_reference_sql_on_sample_data(spark, sample):
    assert_matches_sql(
        jobs.warc_round_trip(spark, sample), jobs.warc_round_trip, sample
    )
