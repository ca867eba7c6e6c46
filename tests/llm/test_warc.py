"""Test WARC round trips and corruption reporting. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark import TaskContext

from tests.llm.corpora import random_text, read_snapshot_rows, with_conflicting_columns
from tests.support.comparison import collect_rows
from tests.support.inputs import table
from tierhouse.llm.jobs import archived_pages
from tierhouse.llm.tasks import map_batches
from tierhouse.llm.warc import ArchiveLayout, read_archives, write_archives
from tierhouse.llm.warc_records import WarcFormatError, build_record, decode_chunked

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    b"3;note=x\r\nabc\r\nA\r\n0\r\n\r\n12345\r\n0\r\nX: y\r\n\r\n"
)


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_segments(name, total=len(CHUNKED_RESPONSE), **extra_headers):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
        **extra_headers,
    }
    continuation_headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    return [
        build_record(
            response_headers | {"WARC-Segment-Number": 1}, CHUNKED_RESPONSE[:10]
        ),
        build_record(
            continuation_headers | {"WARC-Segment-Number": 2}, CHUNKED_RESPONSE[10:55]
        ),
        build_record(
            continuation_headers
            | {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": total},
            CHUNKED_RESPONSE[55:],
        ),
    ]


def test_archived_pages_round_trips_every_page(spark, medium_snapshot):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_snapshot_rows(medium_snapshot, "pages")
    }
    actual = collect_rows(archived_pages(spark, medium_snapshot))
    assert [row[:3] for row in actual] == [
        (page_id, len(body), sha1(body)) for page_id, body in sorted(payloads.items())
    ]
    assert max(row[5] for row in actual) > 1 and {row[6] for row in actual} == {None}


def test_edge_case_pages_round_trip_with_small_chunks_segments_and_files(
    spark, tmp_path
):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0😀"
    long_html = random_text(3000, 1)
    pages = [
        (5, "http://a/\r\nX: é", edge_case_html),
        (-3, None, edge_case_html),
        (7, "", None),
        (8, "u", ""),
        (2**62, "u", long_html),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, *pages, pages[0], (None, "u", "no id"))
    )
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        ArchiveLayout(chunk_bytes=7, segment_bytes=64, file_bytes=64 * 100),
    )

    actual = read_archives(spark, str(tmp_path / "out")).orderBy("page_id").collect()
    assert [
        (row.page_id, row.record_type, row.refers_to, row.payload, row.problem)
        for row in actual
    ] == [
        (-3, "response", None, edge_case_html.encode(), None),
        (5, "revisit", -3, None, None),
        (7, "response", None, b"", None),
        (8, "revisit", 7, None, None),
        (2**62, "response", None, long_html.encode(), None),
    ]
    assert (actual[1].payload_bytes, actual[1].payload_digest) == (
        len(edge_case_html.encode()),
        sha1(edge_case_html.encode()),
    )
    assert (actual[1].url, actual[1].refers_to_record) == (
        "http://a/%0D%0AX:%20%C3%A9",
        actual[0].record_id,
    )

    files = sorted((tmp_path / "out").glob("*.warc.gz"))
    first_member = zlib.decompressobj(31).decompress(files[0].read_bytes())
    assert (
        len(files) > 4
        and first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC-Date") == 1
    )


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    def flaky_map_batches(df, batch_fn, schema):
        def fail_first_attempt(batches):
            yield from batch_fn(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up failure")

        return map_batches(df, fail_first_attempt, schema)

    with monkeypatch.context() as patch:
        patch.setattr("tierhouse.llm.warc.map_batches", flaky_map_batches)
        write_archives(
            table(spark, PAGES_SCHEMA, (1, "u", "a"), (2, "u", "b")).coalesce(1),
            str(tmp_path / "out"),
        )
    assert collect_rows(
        read_archives(spark, str(tmp_path / "out")).select("page_id", "payload")
    ) == [(1, b"a"), (2, b"b")]


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    )
    write_archives(pages_df, str(tmp_path / "out"), ArchiveLayout(revisit_bytes=3))
    result_df = read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "refers_to"
    )
    assert collect_rows(result_df) == [(1, None), (2, None), (3, None), (4, 3)]


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid, missing_middle, missing_first, conflicting = (
        make_segments(name) for name in ("sound", "gap", "headless", "twice")
    )
    resource = build_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "note"}, b"plain"
    )
    files = {
        "a.warc": valid[2]
        + missing_middle[0]
        + missing_middle[2]
        + valid[1]
        + b"".join(missing_first[1:] + conflicting + make_segments("length", 1)),
        "b.warc.gz": gzip.compress(
            valid[1] + valid[0] + conflicting[1].replace(b"OK", b"NO")
        ),
        "c.warc": b"".join(
            make_segments("digest", **{"WARC-Payload-Digest": f"sha1:{sha1(b'other')}"})
        )
        + resource
        + resource[:-6],
        "d.warc": b"<html>\r\n\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert collect_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "problem", "payload")
    ) == [
        (None, "bad_header", None),
        (None, "cut_off", None),
        ("digest", "wrong_digest", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("length", "wrong_total_length", None),
        ("note", None, b"plain"),
        ("sound", None, b"abc0\r\n\r\n12345"),
        ("twice", "conflicting_segments", None),
    ]


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"x\r\n", b"f" * 40 + b"\r\n"],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcFormatError, match="bad_chunks"):
        decode_chunked(body)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []
