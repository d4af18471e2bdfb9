"""WARC read and write tests. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from orderlens.llm import queries, warc, warc_format
from tests.llm import corpora
from tests.support import get_sample_data_dir

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"4;ext=1\r\nWiki\r\nB\r\n\r\n0\r\n\r\npage\r\n0\r\nTrailer: x\r\n\r\n"
)
PAYLOAD = b"Wiki\r\n0\r\n\r\npage"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warc_record(block, *fields):
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_segmented_records(
    record_id, message=CHUNKED_RESPONSE, total=None, digest=sha1(PAYLOAD)
):
    """Split a message into over ten segments, with boundaries inside chunk data and size lines."""
    blocks = [message[offset : offset + 8] for offset in range(0, len(message), 8)]
    first_fields = [
        f"WARC-Record-ID:\r\n <{record_id}>",
        "WARC-Type: response",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    records = [
        build_warc_record(
            blocks[0],
            *first_fields,
            "Content-Type: application/http",
            "WARC-Segment-Number: 1",
        )
    ]
    for segment_number, block in enumerate(blocks[1:], 2):
        fields = ["WARC-Type: continuation", f"WARC-Segment-Origin-ID: <{record_id}>"]
        if segment_number == len(blocks):
            fields.append(f"WARC-Segment-Total-Length: {total or len(message)}")
        records.append(
            build_warc_record(block, *fields, f"WARC-Segment-Number: {segment_number}")
        )
    return records


def test_segments_are_reassembled_across_files_and_verified(spark, tmp_path):
    gap_segments = build_segmented_records("gap")
    records = [
        *build_segmented_records("good"),
        *build_segmented_records("good")[3:5],
        *gap_segments[:4],
        *gap_segments[5:],
        *build_segmented_records("headless")[1:],
        *build_segmented_records("endless")[:-1],
        *build_segmented_records("long", total=len(CHUNKED_RESPONSE) + 1),
        *build_segmented_records("forked"),
        build_segmented_records("forked", CHUNKED_RESPONSE.upper())[2],
        *build_segmented_records(
            "misframed", CHUNKED_RESPONSE.replace(b"B\r\n", b"C\r\n")
        ),
        *build_segmented_records("altered", digest=sha1(b"other")),
        build_warc_record(
            b"",
            "WARC-Type: revisit",
            "WARC-Record-ID: <orphan>",
            "WARC-Refers-To: <gap>",
        ),
        build_warc_record(
            b"",
            "WARC-Type: revisit",
            "WARC-Record-ID: <again>",
            "WARC-Refers-To: <good>",
        ),
    ][::-1]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))

    result_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert sorted(result_df.select("record_id", "status", "payload").collect()) == [
        ("<again>", "ok", PAYLOAD),
        ("<altered>", "wrong_digest", None),
        ("<endless>", "missing_segment", None),
        ("<forked>", "conflicting_segments", None),
        ("<gap>", "missing_segment", None),
        ("<good>", "ok", PAYLOAD),
        ("<headless>", "missing_segment", None),
        ("<long>", "wrong_length", None),
        ("<misframed>", "bad_framing", None),
        ("<orphan>", "missing_original", None),
    ]


def test_corrupt_archives_are_reported(spark, tmp_path):
    record = build_warc_record(b"note", "WARC-Type: resource")
    (tmp_path / "cut.warc").write_bytes(record + record[:-6])
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:25])
    (tmp_path / "other.warc").write_bytes(b"no archive")
    actual = (
        warc.read_archives(spark, str(tmp_path)).select("status", "payload").collect()
    )
    assert sorted(actual) == [("damaged_archive", None)] * 3 + [("ok", b"note")]


@pytest.mark.parametrize(
    "body", [b"", b"4\r\nWiki\r\n", b"zz\r\n", b"ff\r\nshort\r\n0\r\n\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(warc_format.FormatError):
        warc_format.extract_http_payload(HTTP_HEADERS + body)


def test_edge_case_pages_round_trip_through_standard_archives(spark, tmp_path):
    delimiter_text = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n\0" * 9
    long_text = corpora.generate_text(1, 20_000)
    rows = [
        (1, "http://a/\r\nX: é", delimiter_text),
        (3, None, delimiter_text),
        (2, "u", delimiter_text),
        (None, "u", delimiter_text),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", long_text),
        (6, "u", long_text),
        (6, "v", long_text),
        (None, "u", "alone"),
    ]
    pages_df = corpora.with_conflicting_columns(
        corpora.pages(spark, rows), "payload", "sha1", "original"
    )
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        pages_df,
        str(archive_dir),
        warc.ArchiveLayout(1, segment_bytes=101, chunk_bytes=37),
    )

    actual = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir))
    ).collect()
    expected_refers_to = [3, None, 3, 3, *[None] * 6]
    assert Counter(
        (r.page_id, r.payload, r.refers_to, r.record_type, r.status) for r in actual
    ) == Counter(
        (
            page_id,
            (html or "").encode(),
            refers_to,
            "revisit" if refers_to else "response",
            "ok",
        )
        for (page_id, _, html), refers_to in zip(rows, expected_refers_to)
    )
    assert {r.url for r in actual} == {
        "http://a/%0D%0AX:%20%C3%A9",
        "about:blank",
        "u",
        "v",
    }
    assert max(r.n_segments for r in actual) > 1000

    for archive in archive_dir.glob("[!._]*"):
        assert archive.name.endswith(".warc.gz")
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )


def test_empty_table_round_trips(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(corpora.pages(spark, []), archive_dir)
    assert warc.resolve_revisits(warc.read_archives(spark, archive_dir)).collect() == []


def test_round_trip_query_returns_metadata_for_every_page(spark):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in corpora.read_sample_rows("pages", "sf0.01")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (page_id, len(payload), sha1(payload))
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    actual = queries.warc_round_trip(spark, get_sample_data_dir("sf0.01")).collect()
    assert sorted(row[:5] for row in actual) == expected
    assert any(row.n_segments > 1 for row in actual)
