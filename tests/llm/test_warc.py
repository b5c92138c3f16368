"""Round-trip tests for WARC archives. The pages and corrupt records built here are synthetic."""

import base64
import gzip
import hashlib

import pytest

from kerbline.llm import jobs, warc
from kerbline.llm.warc_format import (
    build_chunked_response,
    serialize_record,
    extract_response_payload,
    split_record,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_rows, table_rows, collect_sorted_values

INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def expected_index(rows, revisit_bytes=0):
    index, first_id_by_payload = [], {}
    for page_id, payload in sorted({(row[0], (row[2] or "").encode()) for row in rows}):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        index.append((page_id, len(payload), digest, *type_and_reference))
    return index


def test_recorded_pages_match_expected_index(spark, medium_dir):
    rows = [tuple(row.values()) for row in table_rows(medium_dir, "pages")]
    assert collect_sorted_values(
        jobs.archived_pages(spark, medium_dir), *INDEX_COLUMNS
    ) == expected_index(rows)


@pytest.mark.parametrize("session, revisit_bytes", [("spark", 0), ("huge_spark", 2)])
def test_edge_case_pages_round_trip_with_segments_across_files(
    request, tmp_path, session, revisit_bytes
):
    spark = request.getfixturevalue(session)
    path = str(tmp_path / "archives")
    warc_like_html = "é\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0" * 99
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "a b\r\nWARC-Type: x", warc_like_html),
        (4, "u", generate_text(0, 400_000)),
    ]
    rows += [(5, "twice", "x" * 3000)] * 2 + [
        (9 + n, f"copy{n}", warc_like_html) for n in range(60)
    ]
    warc.write_archives(
        pages(spark, rows), path, revisit_bytes, 1001, 77, file_bytes=500_000
    )

    records = warc.read_records(spark, path)
    index = warc.index_captures(records)
    assert collect_sorted_values(index, *INDEX_COLUMNS) == expected_index(
        rows, revisit_bytes
    )
    assert collect_sorted_values(index.where("page_id = 3"), "url", "fault") == [
        ("a%20b%0D%0AWARC-Type:%20x", None)
    ]
    archives = [file.read_bytes() for file in (tmp_path / "archives").glob("part-*")]
    assert len(archives) > 4
    assert all(
        gzip.decompress(archive).startswith(b"WARC/1.1\r\n")
        for archive in archives
        if archive
    )


def test_handles_null_page_id_and_empty_input(spark, tmp_path):
    for name, rows in {"none": [], "null": [(None, "u", "x"), (7, "u", "x")]}.items():
        warc.write_archives(pages(spark, rows), f"{tmp_path}/{name}")
        index = warc.index_captures(warc.read_records(spark, f"{tmp_path}/{name}"))
        assert (
            collect_sorted_values(index, "page_id", "refers_to")
            == [(None, 7), (7, None)][: len(rows)]
        )


def test_segments_are_ordered_and_verified(spark, tmp_path):
    def make_segments(name, message=build_chunked_response(b"0123456789" * 30, 16)):
        fields = {
            "WARC-Record-ID": name,
            "WARC-Target-URI": name,
            "Content-Type": "application/http",
        }
        return [
            serialize_record(*segment) for segment in split_record(fields, message, 40)
        ]

    truncated = make_segments("shortened")
    truncated[1] = truncated[1].replace(b"Length: 40", b"Length: 39")[:-5] + b"\r\n\r\n"
    segments = make_segments("sound")[::-1] + make_segments("sound")[3:5] + truncated
    segments += make_segments("unframed", CHUNKED_HEADERS + b"9\r\nx")
    segments += (
        make_segments("headless")[1:]
        + make_segments("endless")[:-1]
        + make_segments("gap")[::2]
        + make_segments("gap")[-1:]
    )
    (tmp_path / "a.warc").write_bytes(b"".join(segments[::2]) + segments[0][:-20])
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(segments[1::2])))

    records = collect_rows(warc.read_records(spark, str(tmp_path)))
    records_by_uri = {
        dict(row["fields"]).get("warc-target-uri"): row for row in records
    }
    assert {
        uri: row["fault"] or row["payload"] for uri, row in records_by_uri.items()
    } == {
        "sound": b"0123456789" * 30,
        "shortened": warc.WRONG_LENGTH,
        "unframed": warc.BAD_FRAMING,
        **dict.fromkeys(["headless", "endless", "gap"], warc.INCOMPLETE),
        None: warc.DAMAGED,
    }


@pytest.mark.parametrize(
    "message, payload",
    [
        (
            CHUNKED_HEADERS
            + b"A;name=value\r\n0123456789\r\n1\r\n\n\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789\n",
        ),
        (b"HTTP/1.1 200 OK\r\n\r\n1\r\nx", b"1\r\nx"),
        (CHUNKED_HEADERS + b"1\r\nxy\r\n0\r\n\r\n", None),
        (CHUNKED_HEADERS + b"1\r\nx\r\n", None),
        (CHUNKED_HEADERS + b"F" * 30 + b"\r\nx", None),
        (b"no head", None),
    ],
)
def test_extracts_payload_only_when_http_framing_is_valid(message, payload):
    assert extract_response_payload(message) == payload
