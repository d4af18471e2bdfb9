"""Write web pages to WARC archives and read archives with segmented records.

A large record is stored as a first segment plus continuation records, which may be in other files.
The reader groups segments by origin id, sorts them by segment number and validates the total length
before decoding the chunked transfer encoding, because chunks may span segments. Unsegmented records
are decoded map-side, so only segmented records are shuffled.
"""

import string
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlens.llm import warc_format
from orderlens.llm.rows import utf8_bytes
from orderlens.llm.warc_format import FormatError, Record
from orderlens.operators.joins import skew_aware_join
from orderlens.sources.files import HadoopFileSystem, join
from orderlens.sources.scratch import materialize_to_parquet

_PAGE_ID = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MEGABYTE = 1 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "n_segments": pa.int32(),
        "status": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "names": pa.list_(pa.string()),
        "values": pa.list_(pa.string()),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options that control how pages are written to archives."""

    # Identical payloads of at least this size are deduplicated.
    min_revisit_bytes: int = 0
    # Maximum block size per record; larger blocks are segmented.
    segment_bytes: int = 16_384
    chunk_bytes: int = 4096
    archive_megabytes: int = 32
    compression_level: int = 1
    date: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self):
        if not (0 < self.segment_bytes <= 8 * _MEGABYTE and self.chunk_bytes > 0):
            raise ValueError(
                "Segments hold between 1 byte and 8 MiB, and chunks at least 1 byte."
            )


def write_archives(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout | None = None
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Among pages with identical
    payloads, the one with the largest id is written as a response and the rest as revisits that
    refer to it. Rows tied for the largest id are all responses, and null ids sort first. Spaces and
    control characters in URLs are percent-encoded, and a missing URL is written as ``about:blank``.
    Other columns are ignored. Each record is a separate gzip member.
    """
    layout = layout or ArchiveLayout()
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    max_id_page = F.max(F.struct("page_id", "url")).alias("original")
    pages_by_digest = hashed_pages.where(
        F.length("payload") >= layout.min_revisit_bytes
    ).groupBy("sha1")
    originals = (
        pages_by_digest.agg(max_id_page, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    def compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_page_to_record(page, layout) for page in _iter_row_dicts(batches))
        segments = chain.from_iterable(
            warc_format.segments(r, layout.segment_bytes) for r in records
        )
        for members in _chunk_by_size(
            (_gzip_member(segment, layout) for segment in segments), len, _MEGABYTE
        ):
            yield pa.record_batch(
                {"members": pa.array([b"".join(members)[:-1]], pa.binary())}
            )

    # Spark's built-in writer handles task failures and retries safely on any file system. It
    # appends a separator to each row, so use NUL to restore the zero byte stripped from the row's
    # last gzip member.
    (
        skew_aware_join(hashed_pages, materialize_to_parquet(originals), "sha1")
        .mapInArrow(compress_records, "members binary")
        .select(F.col("members").cast("string"))
        .write.option("maxRecordsPerFile", layout.archive_megabytes)
        .text(output_dir, compression="none", lineSep="\0")
    )
    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    for path in (
        join(output_dir, name) for name in fs.names(output_dir) if name.endswith(".txt")
    ):
        fs.rename(path, path.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per logical record in a directory's ``.warc`` and ``.warc.gz`` files.

    ``payload`` is the decoded body for HTTP messages and the raw block otherwise; the size and
    digest columns are computed from it. Revisits have no payload until ``resolve_revisits`` runs.
    ``status`` is ``ok`` or the reason the payload is missing: ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``bad_framing`` or ``wrong_digest``. A truncated or
    corrupt file adds a row with status ``damaged_archive`` and the file path in ``url``.

    Duplicate records are preserved. Each task holds one compressed archive in memory.
    """
    archives = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    archives = archives.select("path", "content")
    unsegmented = archives.mapInArrow(
        _read_whole_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = archives.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return unsegmented.union(
        sorted_segments.mapInArrow(
            _reassemble_segments, from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response for the payload columns and page id (``refers_to``).

    Drop ``payload`` first if only the size and digest are needed. A revisit whose response is
    missing or invalid gets the status ``missing_original``.
    """
    records = materialize_to_parquet(records)
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type").eqNullSafe("revisit") & (F.col("status") == "ok")
    other_records = records.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    originals = (
        other_records.where("status = 'ok'")
        .selectExpr(
            "record_id AS refers_to_record",
            "page_id AS refers_to",
            "status",
            *payload_columns,
        )
        .dropDuplicates(["refers_to_record"])
    )
    revisits = records.where(is_revisit).drop("status", *payload_columns)
    resolved = skew_aware_join(revisits, originals, "refers_to_record")
    return other_records.unionByName(resolved.fillna({"status": "missing_original"}))


def _page_to_record(page: Mapping, layout: ArchiveLayout) -> Record:
    digest = warc_format.base32(page["sha1"])
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]

    def make_record_id(page_ref: Mapping) -> str:
        return warc_format.record_id(
            f"{page_ref['page_id']}/{digest}/{page_ref['url']}"
        )

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": f"{layout.date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        _PAGE_ID: page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    payload = None if is_revisit else page["payload"]
    return Record(fields, warc_format.build_http_response(payload, layout.chunk_bytes))


def _gzip_member(record: Record, layout: ArchiveLayout) -> bytes:
    """Gzip a record, ensuring that the output ends with a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. If that byte is nonzero, an empty member is appended.
    """
    member = zlib.compress(
        warc_format.serialize(record), layout.compression_level, wbits=31
    )
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def _parse_archives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Record | None]]:
    """Yield ``(path, record)`` per record, and ``(path, None)`` when an archive fails to parse."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                yield from (
                    (path, record) for record in warc_format.parse(content.as_buffer())
                )
            except FormatError:
                yield path, None


def _read_whole_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (
            _record_to_row(record, 1)
            if record
            else {"url": path, "status": "damaged_archive"}
        )
        for path, record in _parse_archives(batches)
        if not _is_segment(record)
    )
    return _to_record_batches(rows, _RECORD_SCHEMA, "payload")


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "origin": fields.get("warc-segment-origin-id")
            or fields.get("warc-record-id"),
            "number": _parse_int64(fields["warc-segment-number"]),
            "names": list(fields),
            "values": list(fields.values()),
            "block": block,
        }
        for fields, block in filter(
            _is_segment, map(itemgetter(1), _parse_archives(batches))
        )
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA, "block")


def _is_segment(record: Record | None) -> bool:
    return record is not None and "warc-segment-number" in record.fields


def _reassemble_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble records from segments already sorted by origin and segment number."""
    groups = groupby(_iter_row_dicts(batches), itemgetter("origin"))
    return _to_record_batches(
        (row for group in groups for row in _merge_segments(*group)),
        _RECORD_SCHEMA,
        "payload",
    )


def _merge_segments(origin_id: str, segment_rows: Iterable[Mapping]) -> list[dict]:
    """Merge one record's segments into a row, returned once per copy of its first segment."""
    segments: dict[int, Record] = {}
    n_copies, has_conflict = 0, False
    for row in segment_rows:
        segment = Record(dict(zip(row["names"], row["values"])), row["block"])
        has_conflict |= (
            segments.setdefault(row["number"], segment).block != segment.block
        )
        n_copies += row["number"] == 1
    block = b"".join(s.block for s in segments.values())
    total_length = _parse_int64(segment.fields.get("warc-segment-total-length"))
    if total_length is None or list(segments) != list(range(1, len(segments) + 1)):
        error_status = "missing_segment"
    elif has_conflict:
        error_status = "conflicting_segments"
    else:
        error_status = "wrong_length" if total_length != len(block) else None
    fields = (
        segments[1].fields
        if 1 in segments
        else {**segment.fields, "warc-record-id": origin_id}
    )
    return [_record_to_row(Record(fields, block), len(segments), error_status)] * max(
        n_copies, 1
    )


def _record_to_row(
    record: Record, n_segments: int, error_status: str | None = None
) -> dict:
    fields = record.fields
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int64(fields.get(_PAGE_ID.lower())),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "n_segments": n_segments,
        "status": error_status or "ok",
    }
    return (
        row
        if error_status or row["record_type"] == "revisit"
        else row | _payload_columns(record)
    )


def _payload_columns(record: Record) -> dict:
    is_http = (
        record.fields.get("content-type", "").lower().startswith("application/http")
    )
    try:
        payload = (
            warc_format.extract_http_payload(record.block) if is_http else record.block
        )
    except FormatError:
        return {"status": "bad_framing"}
    digest = warc_format.digest(payload)
    algorithm, _, expected_digest = (
        record.fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return {"status": "wrong_digest"}
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _parse_int64(text: str | None) -> int | None:
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _iter_row_dicts(
    batches: Iterable[pa.RecordBatch], slice_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), slice_size):
            yield from batch[offset : offset + slice_size].to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_column: str
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_size(
        rows, lambda row: len(row.get(binary_column, b"")) + 512, 4 * _MEGABYTE
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _chunk_by_size(
    items: Iterable, size_fn: Callable, target_size: int
) -> Iterator[list]:
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
