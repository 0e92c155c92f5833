import gzip
import hashlib
import random

import pytest

from layerwarden.llm.warc import read_archives, write_archives
from layerwarden.llm.warc_format import extract_http_payload
from tests.llm.texts import generate_prose, add_conflicting_columns
from tests.support import to_multiset, index_by_key, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADER
    + b"5;note=x\r\nhello\r\nA\r\n\r\n0\r\n\r\n678\r\n0\r\nTrailer: 1\r\n\r\n"
)
PAYLOAD = b"hello\r\n0\r\n\r\n678"


def record(block, **fields):
    """Serialize a synthetic WARC record without using the library under test."""
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    ]
    header = f"WARC/1.0\r\n{''.join(lines)}Content-Type: application/http;\r\n msgtype=response\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def segments(origin_id, total=len(CHUNKED_RESPONSE)):
    """Split the chunked response into three segments; the second starts inside a chunk-size line."""
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": origin_id}
    return [
        record(
            CHUNKED_RESPONSE[:50],
            Type="response",
            Record_ID=origin_id,
            Segment_Number=1,
        ),
        record(CHUNKED_RESPONSE[50:70], **continuation_fields, Segment_Number=2),
        record(
            CHUNKED_RESPONSE[70:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


@pytest.mark.parametrize("sizes", [{}, {"segment_bytes": 97, "chunk_bytes": 10}])
def test_round_trips_edge_case_rows(spark, tmp_path, sizes):
    shared_html, small_html = "é" * 500, "x" * 999
    revisits = [
        (1, "http://a.test/1", shared_html),
        (None, "http://a.test/", shared_html),
    ]
    responses = [
        (10, "http://a.test/10", shared_html),
        (2, "http://a.test/é", small_html),
        (3, None, small_html),
        (4, "", None),
        (5, "http://a.test/5", ""),
        (6, "http://a.test/6", "\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n"),
        (7, "http://a.test/7", generate_prose("long", 60_000)),
        *[(8, "http://a.test/8", generate_prose("twice", 5000))] * 2,
    ]
    pages = add_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, revisits + responses), "payload", "record_id"
    )
    write_archives(pages.repartition(3), f"{tmp_path}/crawl", **sizes)
    result = read_archives(spark, f"{tmp_path}/crawl")

    def build_expected_row(page, *extra_values):
        page_id = page[0] and str(page[0])
        payload = (page[2] or "").encode()
        return (
            page_id,
            page[1],
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *extra_values,
        )

    columns = "page_id url payload payload_bytes payload_digest record_type refers_to_page problem"
    assert to_multiset(result.select(*columns.split())) == to_multiset(
        [build_expected_row(page, "revisit", "10", None) for page in revisits]
        + [build_expected_row(page, "response", None, None) for page in responses]
    )
    assert result.filter("page_id = 7").first().segments > len(responses[6][2]) / 2**14
    files = list((tmp_path / "crawl").glob("part-*.warc.gz"))
    assert len(files) == 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    conflicting_segment = record(
        b"?" * 20, Type="continuation", Segment_Origin_ID="conflict", Segment_Number=2
    )
    records = [
        *segments("whole"),
        segments("whole")[1],
        *segments("gap")[::2],
        *segments("no end")[:2],
        *segments("no start")[1:],
        *segments("length", total=5),
        *segments("conflict"),
        conflicting_segment,
        record(CHUNKED_RESPONSE[:60], Type="response", Record_ID="cut"),
        record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:AAAA",
        ),
        record(b"", Type="revisit", Record_ID="again", Refers_To="whole"),
        record(b"", Type="revisit", Record_ID="lost", Refers_To="gap"),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    truncated = gzip.compress(record(CHUNKED_RESPONSE, Record_ID="unread"))[:40]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + truncated
    )

    result = index_by_key(read_archives(spark, str(tmp_path)), "record_id")
    assert {
        record_id: row.payload or row.problem for record_id, row in result.items()
    } == {
        "whole": PAYLOAD,
        "again": PAYLOAD,
        "gap": "a segment is missing",
        "no end": "the last segment is missing",
        "no start": "a segment is missing",
        "length": "the segments do not have their total length",
        "conflict": "segments contradict each other",
        "cut": "the chunked framing is broken",
        "digest": "the payload does not have its declared digest",
        "lost": "the revisited record is missing",
        None: "the compressed data is damaged",
    }
    size_limited_result = index_by_key(
        read_archives(spark, str(tmp_path), max_record_bytes=50), "record_id"
    )
    assert "too long" in size_limited_result["whole"].problem


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhello\r\n", b"x\r\n", b"3\r\nhello\r\n0\r\n\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(ValueError, match="framing"):
        extract_http_payload(CHUNKED_HEADER + body)


def test_escapes_ids_and_urls_to_prevent_header_injection(spark, tmp_path):
    rows = [("a+b\r\nWARC-Type: revisit", "http://a.test/ \r\nPage-ID: 9", "text")]
    write_archives(
        create_df(spark, PAGES_SCHEMA.replace("bigint", "string"), rows),
        f"{tmp_path}/crawl",
    )
    (actual,) = read_archives(spark, f"{tmp_path}/crawl").collect()
    assert (actual.page_id, actual.url) == (
        rows[0][0],
        "http://a.test/%20%0D%0APage-ID:%209",
    )


def test_empty_input_writes_empty_archive_that_is_not_overwritten(spark, tmp_path):
    write_archives(create_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/crawl")
    with pytest.raises(FileExistsError):
        write_archives(
            create_df(spark, PAGES_SCHEMA, [(1, "", "")]), f"{tmp_path}/crawl"
        )
    assert read_archives(spark, f"{tmp_path}/crawl").collect() == []
