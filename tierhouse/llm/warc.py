"""Write web pages to WARC archives and read them back, reassembling segmented records.

All I/O uses Spark's built-in writer and reader, so any supported storage works and a retried task leaves only one
output file. Each record is compressed separately, as the WARC standard recommends.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierhouse.llm import warc_records
from tierhouse.llm.tables import drop_ids, deduplicate_by_id
from tierhouse.llm.tasks import SLICE_SIZE, Batches, map_batches, slice_batches
from tierhouse.llm.warc_records import WarcFormatError, parse_int64
from tierhouse.operators.joins import with_group_aggregates
from tierhouse.runtime import folders
from tierhouse.runtime.lineage import materialize

# Standard WARC profile URI for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_SHA1_LABEL = re.compile("sha1:([A-Z2-7]{32})", re.IGNORECASE)

RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "segments": pa.int32(),
        "problem": pa.string(),
    }
)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing archives.

    Payloads use chunked transfer encoding with chunks of ``chunk_bytes``. Responses longer than ``segment_bytes`` are
    split into continuation records, which limits each file to ``file_bytes`` before compression. Payloads of at least
    ``revisit_bytes`` are deduplicated.
    """

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 64 << 20
    revisit_bytes: int = 0

    def __post_init__(self) -> None:
        if not (self.chunk_bytes > 0 and 0 < self.segment_bytes <= self.file_bytes):
            raise ValueError(
                "Chunks and segments hold at least a byte, and a file at least a segment"
            )


@dataclass(frozen=True)
class _Capture:
    """A single writer run. Record ids are derived from ``name``, so they are stable across task retries."""

    name: uuid.UUID
    date: str
    layout: ArchiveLayout

    def _id(self, page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(self.name, f'{page_id}/{segment_number}').urn}>"

    def _fields(
        self, record_type: str, page: dict, segment_number: int = 1
    ) -> dict[str, object]:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._id(page["page_id"], segment_number),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(page["url"] or b"about:blank", _URI_PUNCTUATION),
        }
        if segment_number > 1:
            return headers | {"WARC-Segment-Origin-ID": self._id(page["page_id"])}
        return headers | {
            "WARC-Payload-Digest": f"sha1:{warc_records.encode_base32(page['sha1'])}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["page_id"],
        }

    def records_of(self, page: dict) -> Iterator[bytes]:
        """Yield a page's revisit record, or its response record followed by any continuation records."""
        http_headers = {"Content-Type": "text/html; charset=utf-8"}
        if (original_id := page["original"]) is not None:
            reference_headers = {
                "WARC-Refers-To": self._id(original_id),
                "Refers-To-Page-ID": original_id,
            }
            block = warc_records.build_header(
                "HTTP/1.1 200 OK", http_headers | {"Content-Length": page["size"]}
            )
            yield warc_records.build_record(
                self._fields("revisit", page)
                | {"WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE}
                | reference_headers,
                block,
            )
            return

        block = warc_records.build_header(
            "HTTP/1.1 200 OK", http_headers | {"Transfer-Encoding": "chunked"}
        )
        block += warc_records.encode_chunked(page["payload"], self.layout.chunk_bytes)
        offsets = range(0, len(block), self.layout.segment_bytes)
        for segment_number, offset in enumerate(offsets, 1):
            headers = self._fields(
                "continuation" if offset else "response", page, segment_number
            )
            if len(offsets) > 1:
                headers["WARC-Segment-Number"] = segment_number
            if segment_number == len(offsets) > 1:
                headers["WARC-Segment-Total-Length"] = len(block)
            yield warc_records.build_record(
                headers, block[offset : offset + offsets.step]
            )


def _to_gzip_line(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator."""
    member = gzip.compress(record, compresslevel=1, mtime=0)
    # The last byte is the length's high byte. It is nonzero for records of 16 MiB or more, so append an empty member.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write ``pages`` (page_id, url, html) as ``*.warc.gz`` files to ``output_dir``, which must not already exist.

    Among pages with identical payloads, the lowest id is written as a response and the rest as revisits of it. Null
    html is treated as empty, a null url becomes ``about:blank``, and invalid URI characters are percent-encoded. Rows
    with a null id are dropped, duplicate ids keep the row with the greatest html, and other columns are ignored.
    Pages are never truncated, and empty input produces an archive with no records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = deduplicate_by_id(
        pages,
        page_id=F.col("page_id"),
        payload=payload,
        url=F.col("url").cast("binary"),
    )
    pages = pages.withColumn("sha1", F.unhex(F.sha1("payload")))

    # Find revisits by shuffling digests instead of payloads. Match on SHA-256, as SHA-1 collisions can be forged.
    digests = pages.withColumns(
        {"size": F.length("payload"), "content": F.unhex(F.sha2("payload", 256))}
    )
    digests = materialize(digests.drop("payload"))
    with_original_id = with_group_aggregates(
        digests, "content", original=F.min("page_id")
    )
    is_revisit = (F.col("page_id") != F.col("original")) & (
        F.col("size") >= layout.revisit_bytes
    )
    revisits = materialize(with_original_id.where(is_revisit).drop("content"))
    responses = drop_ids(pages, "page_id", revisits)

    capture = _Capture(uuid.uuid4(), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", layout)

    def serialize(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "payload"):
            lines = [
                _to_gzip_line(record)
                for page in batch.to_pylist()
                for record in capture.records_of(page)
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = map_batches(
        responses.unionByName(revisits, allowMissingColumns=True),
        serialize,
        "line binary",
    )
    writer = lines.select(F.col("line").cast("string")).write
    writer.option("maxRecordsPerFile", layout.file_bytes // layout.segment_bytes).text(
        output_dir, "none", lineSep="\0"
    )
    for name in folders.children(pages.sparkSession, output_dir):
        folders.rename(
            pages.sparkSession,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, content_col: str
) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(content_col) or b"") + 256
        if buffered_bytes >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _extract_payload_columns(headers: dict[str, str], block: bytes) -> dict:
    """Extract the payload columns from a complete record, verifying any payload against its declared digest."""
    digest_match = _SHA1_LABEL.fullmatch(headers.get("warc-payload-digest", ""))
    declared_digest = digest_match and digest_match[1].upper()
    is_http = block and headers.get("content-type", "").lower().startswith(
        "application/http"
    )
    http_headers, body = (
        warc_records.parse_http_message(block) if is_http else ({}, block)
    )
    if headers.get("warc-type") == "revisit":
        return {
            "payload_bytes": parse_int64(http_headers.get("content-length")),
            "payload_digest": declared_digest,
        }

    payload = (
        warc_records.decode_chunked(body)
        if http_headers.get("transfer-encoding", "").lower().endswith("chunked")
        else body
    )
    actual_digest = warc_records.digest(payload)
    # Some crawlers compute the digest over the body without decoding the chunks.
    if declared_digest not in (
        None,
        actual_digest,
    ) and declared_digest != warc_records.digest(body):
        raise WarcFormatError("wrong_digest")
    return {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": actual_digest,
    }


def _reassemble_block(segments: list[dict]) -> bytes:
    """Reassemble a record's content block from its sorted, deduplicated segments."""
    segment_numbers = [segment["number"] for segment in segments]
    if len(set(segment_numbers)) < len(segment_numbers):
        raise WarcFormatError("conflicting_segments")
    total_length = parse_int64(segments[-1]["fields"].get("warc-segment-total-length"))
    if total_length is None or segment_numbers != list(
        range(1, len(segment_numbers) + 1)
    ):
        raise WarcFormatError("missing_segment")
    block = b"".join(segment["block"] for segment in segments)
    if len(block) != total_length:
        raise WarcFormatError("wrong_total_length")
    return block


def _build_logical_record(segments: list[dict]) -> dict:
    """Build a :data:`RECORDS_SCHEMA` row from a record's segments."""
    first_segment = segments[0]
    headers = segments[0]["fields"]
    row = {
        "file": first_segment["file"],
        "record_id": first_segment["origin"] or headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get("page-id"), signed=True),
        "refers_to": parse_int64(headers.get("refers-to-page-id"), signed=True),
        "refers_to_record": headers.get("warc-refers-to"),
        "segments": len(segments),
    }
    try:
        is_segmented = (
            "warc-segment-number" in headers or row["record_type"] == "continuation"
        )
        return row | _extract_payload_columns(
            headers,
            _reassemble_block(segments) if is_segmented else first_segment["block"],
        )
    except WarcFormatError as error:
        return row | {"problem": str(error)}


def _iter_physical_records(batches: Batches) -> Iterator[dict]:
    """Yield each physical record, with ``origin`` set for segments. A parse error ends a file with a ``problem`` row."""
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                for headers, block in warc_records.records(content.as_py()):
                    segment_number = parse_int64(headers.get("warc-segment-number"))
                    origin_id = (
                        headers.get(
                            "warc-record-id"
                            if segment_number == 1
                            else "warc-segment-origin-id"
                        )
                        or None
                    )
                    yield {
                        "origin": origin_id,
                        "number": segment_number,
                        "file": path,
                        "fields": headers,
                        "block": block,
                    }
            except WarcFormatError as error:
                yield {"origin": None, "file": path, "problem": str(error)}


def _read_unsegmented_records(batches: Batches) -> Batches:
    unsegmented = (row for row in _iter_physical_records(batches) if not row["origin"])
    return _to_record_batches(
        (
            row if "problem" in row else _build_logical_record([row])
            for row in unsegmented
        ),
        RECORDS_SCHEMA,
        "payload",
    )


def _read_segments(batches: Batches) -> Batches:
    return _to_record_batches(
        (row for row in _iter_physical_records(batches) if row["origin"]),
        _SEGMENTS_SCHEMA,
        "block",
    )


def _reassemble_records(batches: Batches) -> Batches:
    def deduplicate(segments: Iterable[dict]) -> list[dict]:
        return [
            next(duplicates)
            for _, duplicates in groupby(segments, itemgetter("number", "block"))
        ]

    rows = (
        row
        for batch in slice_batches(batches, "block")
        for row in batch.to_pylist(maps_as_pydicts="strict")
    )
    records = (
        _build_logical_record(deduplicate(segments))
        for _, segments in groupby(rows, itemgetter("origin"))
    )
    return _to_record_batches(records, RECORDS_SCHEMA, "payload")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one :data:`RECORDS_SCHEMA` row per logical record.

    Segments may span files in any order, and duplicates are dropped. Only segments are shuffled, partitioned by their
    origin record id, which is unique to one payload. They are concatenated in segment-number order and validated
    against the total length. Chunked transfer encoding is then decoded and the payload verified against its digest.
    A revisit has a null ``payload`` but reports the size and digest of the payload it refers to.

    A corrupt record has ``problem`` set and a null payload. A corrupt file yields the valid records before the error,
    plus one row describing the problem. Each task holds one file in memory at a time, still compressed.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    segments = map_batches(files, _read_segments, from_arrow_schema(_SEGMENTS_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", F.xxhash64("block")
    )
    schema = from_arrow_schema(RECORDS_SCHEMA)
    return map_batches(files, _read_unsegmented_records, schema).union(
        map_batches(sorted_segments, _reassemble_records, schema)
    )
