import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from courseshelf.llm import queries, warc
from tests.llm.corpus import generate_text, sort_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind, block, extra=""):
    headers = f"warc-type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\n{extra}content-length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    # The second page's body and URL are crafted to look like WARC record framing.
    long_text = generate_text(1, 3000)
    fake_framing = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        (7, "https://a.example/", long_text),
        (2, "x\r\nWARC-Type: fake", fake_framing),
        (5, None, long_text),
        (None, None, long_text),
    ]
    rows += [
        (8, "", None),
        (9, "", ""),
        (10, "", "twice"),
        (10, "", "twice"),
        (11, "", "x" * 1000),
    ]
    chunks = warc.chunk_pages(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)),
        CAPTURED_AT,
        chunk_bytes=777,
    )
    archives = warc.write_archives(
        chunks.coalesce(1), f"{tmp_path}/my archives", archive_bytes=600
    ).collect()
    assert len(archives) > 2 and sum(archive.records for archive in archives) == len(
        rows
    )

    loaded_chunks = warc.read_chunks(
        warc.list_archives(spark, f"{tmp_path}/my archives"), chunk_bytes=1000
    )
    records = warc.describe_records(loaded_chunks).collect()
    revisits = {7: 5, None: 5, 9: 8}
    assert sort_rows(row[:5] for row in records) == sort_rows(
        (
            page_id,
            len(data),
            sha1(data),
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id, _, html in rows
        for data in [(html or "").encode()]
    )
    assert all(row.is_intact for row in records)

    page_chunks = (
        loaded_chunks.filter("headers['Page-ID'] IN ('5', '7')")
        .orderBy("record_type", "chunk_no")
        .collect()
    )
    *response, revisit = page_chunks
    assert b"".join(chunk.data for chunk in page_chunks) == long_text.encode()
    assert [chunk.digest_so_far for chunk in response] == [
        sha1(long_text.encode()[: chunk.bytes_so_far]) for chunk in response
    ]
    assert revisit.headers["WARC-Refers-To"] == response[0].record_id

    copied_records = warc.describe_records(
        warc.read_chunks(warc.write_archives(loaded_chunks, f"{tmp_path}/copy"))
    )
    assert sort_rows(row[:7] for row in copied_records.collect()) == sort_rows(
        row[:7] for row in records
    )


def test_restores_pages_from_chunks_and_revisits(spark, tmp_path):
    # Chunk boundaries fall inside the four-byte characters.
    multibyte = "a" + "🎓" * 40
    oversized = "x" * 501
    rows = [
        (1, "a", multibyte),
        (2, "b", multibyte),
        (None, "c", multibyte),
        (3, "d", ""),
        *[(4, "e", generate_text(1, 9))] * 2,
    ]
    pages = spark.createDataFrame(
        [*rows, (5, "f", None), (6, "g", oversized), (7, "h", oversized)], PAGE_SCHEMA
    )
    chunks = warc.read_chunks(
        warc.write_archives(warc.chunk_pages(pages, CAPTURED_AT), str(tmp_path)),
        chunk_bytes=7,
    )
    restored = warc.restore_pages(chunks, max_bytes=500).drop("record_id")
    assert sort_rows(restored.collect()) == sort_rows(
        [*rows, (5, "f", ""), (6, "g", None), (7, "h", None)]
    )
    unmatched_revisits = warc.restore_pages(
        chunks.filter("record_type = 'revisit'")
    ).collect()
    assert [row.html for row in unmatched_revisits] == [None] * 4
    assert warc.restore_pages(chunks.limit(0)).collect() == []


def test_reports_corruption_without_losing_earlier_records(spark, tmp_path):
    # The archives are intentionally corrupted.
    first, second = (
        gzip.compress(record(kind, generate_text(1, 500).encode()))
        for kind in ("resource", "metadata")
    )
    tails = {
        "whole": second,
        "cut": second[:300],
        "foreign": b"no gzip",
        "garbled": second[:10] + b"\xff" * 50,
    }
    for name, tail in tails.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(first + tail)
    chunks = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=100, report_damage=True
    )
    corrupt_files = [
        row.path.rpartition("/")[2]
        for row in chunks.filter("damage IS NOT NULL").collect()
    ]
    assert sorted(corrupt_files) == [
        "cut.warc.gz",
        "foreign.warc.gz",
        "garbled.warc.gz",
    ]
    assert sorted(
        row.record_type for row in warc.describe_records(chunks).collect()
    ) == ["metadata", *["resource"] * 4]

    missing = spark.createDataFrame([(f"{tmp_path}/missing.warc.gz",)], "path string")
    with pytest.raises(PySparkException, match="missing.warc.gz"):
        warc.read_chunks(missing, report_damage=True).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages = spark.createDataFrame(
        [(n, "u", "abc"[: 2 + n // 2]) for n in range(4)], PAGE_SCHEMA
    )
    chunks = warc.chunk_pages(pages, CAPTURED_AT, min_revisit_bytes=3).collect()
    assert [
        chunk.headers["Page-ID"]
        for chunk in chunks
        if chunk.headers["WARC-Type"] == "revisit"
    ] == ["3"]


def test_reads_records_written_by_other_tools():
    extra_headers = (
        "Content-Type: application/http\r\nNote: one\r\n two\r\nNote: three\r\n"
    )
    archive = record("warcinfo", b"a: b\r\n\r\nc") + record(
        "response", b"HTTP/1.1 200 OK\r\n\r\nbody", extra_headers
    )
    info, response = warc.stream_chunks(io.BytesIO(archive))
    assert (info["record_type"], info["data"]) == ("warcinfo", b"a: b\r\n\r\nc")
    assert (response["data"], response["headers"]["Note"]) == (
        b"body",
        "one two, three",
    )


def test_streams_oversized_record_with_bounded_memory():
    payload = bytes(64 * 2**20)
    stream = gzip.open(io.BytesIO(gzip.compress(record("resource", payload), 1)))
    digest = sha1(payload)
    tracemalloc.start()
    (last_chunk,) = (chunk for chunk in warc.stream_chunks(stream) if chunk["is_last"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (last_chunk["chunk_no"], last_chunk["digest_so_far"]) == (1023, digest)
    assert peak_bytes < 2 * 2**20


# These archives are intentionally corrupted.
@pytest.mark.parametrize(
    "damaged",
    [
        record("resource", b"12345")[:-6],
        b"WARC/1.1\r\nA: b",
        b"WARC/1.1\r\n\r\n",
        b"<html>",
    ],
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(ValueError):
        list(warc.stream_chunks(io.BytesIO(damaged)))


def test_failed_write_leaves_no_archive_and_non_empty_folder_is_rejected(
    spark, tmp_path
):
    chunks = warc.chunk_pages(
        spark.createDataFrame([(1, "u", "abcdef")], PAGE_SCHEMA),
        CAPTURED_AT,
        chunk_bytes=2,
    )
    with pytest.raises(PySparkException, match="out of order"):
        warc.write_archives(chunks.filter("chunk_no != 1"), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path))


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_archives(
        warc.chunk_pages(spark.createDataFrame([], PAGE_SCHEMA), CAPTURED_AT),
        str(tmp_path),
    )
    assert warc.describe_records(warc.read_chunks(archives)).collect() == []


def test_archived_pages_query_describes_every_page(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], len(data), sha1(data))
        for page in pages
        for data in [(page["html"] or "").encode()]
    ]
    assert sort_rows(
        row[:3] for row in queries.archived_pages(spark, sample_dir).collect()
    ) == sort_rows(expected)
