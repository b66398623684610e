"""Round-trip tests for WARC archives. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from churnlab.llm.warc import parse_page_id, read_archives, write_archives
from churnlab.llm.warc_records import (
    CorruptArchiveError,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from churnlab.sources.tables import create_local_df
from tests.llm.corpora import (
    drop_null_ids,
    sort_rows,
    edge_case_texts,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

NOON = datetime(2024, 5, 31, 12, tzinfo=UTC)
PAGES = [
    *((page_id, None, html) for page_id, html in edge_case_texts()),
    *((page_id, "http://example.com/", "é" * 500) for page_id in (1, 2, 3)),
    *((page_id, "http://example.com/", "x" * 999) for page_id in (4, 5)),
    (
        6,
        "urn:a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
]
REVISITS = {1: 3, 2: 3}


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def resource(block: bytes, **headers: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, block)


def test_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "a crawl")
    manifest = write_archives(pages(spark, PAGES), archive_dir, NOON).collect()
    records_df = read_archives(spark, archive_dir).withColumns(
        {"page_id": parse_page_id("record_id"), "original": parse_page_id("refers_to")}
    )
    expected = []
    for page_id, _, html in drop_null_ids(PAGES):
        payload = (html or "").encode()
        original_id = REVISITS.get(page_id)
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        digest = hashlib.sha1(payload).hexdigest()
        expected.append((page_id, len(payload), digest, original_id, *type_and_payload))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "original",
        "record_type",
        "payload",
    )
    assert collect_sorted_rows(records_df, *columns) == sort_rows(expected)
    assert sum(row.n_records for row in manifest) == len(expected)

    for archive, offset, length in collect_sorted_rows(
        records_df, "archive", "offset", "length"
    ):
        content = (tmp_path / "a crawl" / archive.rpartition("/")[2]).read_bytes()
        assert gzip.decompress(content[offset : offset + length]).startswith(
            b"WARC/1.1\r\n"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), archive_dir, NOON)


def test_round_trip_with_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path / "crawl"), NOON).isEmpty()
    assert read_archives(spark, str(tmp_path / "crawl")).isEmpty()


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    corrupted = gzip.compress(
        gzip.decompress(resource(b"second")).replace(b"second", b"sekond")
    )
    members = [
        resource(b"first"),
        corrupted,
        resource(b"third"),
        resource(b"fourth")[:-5],
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    rows = read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    assert [(row.payload, row.damage) for row in rows] == [
        (b"first", None),
        (None, "warc-block-digest does not match"),
        (b"third", None),
        (None, "the file ends inside a gzip member"),
    ]
    with pytest.raises(PythonException, match=f"at byte {len(members[0])}"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("read_bytes", [1, 7, 10**6])
def test_gzip_members_are_parsed_across_read_boundaries(read_bytes):
    blocks = [b"", generate_text(1, 2000).encode(), b"\x1f\x8b\r\n\r\n"]
    stream = io.BytesIO(b"".join(map(resource, blocks)))
    members = iter_gzip_members(stream, read_bytes)
    assert [decode_record(member.content).payload for member in members] == blocks


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n\r\n\r\n", "no WARC header"),
        (b"WARC/1.0\r\nContent-Length: -1\r\n\r\n\r\n\r\n", "no WARC header"),
        (b"WARC/1.0\r\nContent-Length: 2\r\n\r\nabc\r\n\r\n", "does not end where"),
        (b"WARC/1.0\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n", "does not end where"),
        (
            gzip.decompress(
                resource(b"a", **{"WARC-Payload-Digest": "sha1:" + "0" * 40})
            ),
            "payload",
        ),
        (
            gzip.decompress(resource(b"a", **{"WARC-Payload-Digest": "none:?"})),
            "unreadable",
        ),
    ],
)
def test_rejects_malformed_records(content, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        decode_record(content)


def test_parses_folded_headers_and_hex_digests():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest:\r\n SHA-256:{digest}\r\nCONTENT-LENGTH:3"
    assert decode_record(f"{header}\r\n\r\nabc\r\n\r\n".encode()).payload == b"abc"


def test_rejects_gzip_member_exceeding_decompressed_size_limit():
    with pytest.raises(CorruptArchiveError, match="more than"):
        list(iter_gzip_members(io.BytesIO(resource(bytes(10**6))), max_bytes=10**5))
