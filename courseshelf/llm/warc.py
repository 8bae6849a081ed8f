"""Read and write WARC archives (ISO 28500) as a chunk table, so no task holds a whole oversized record in memory.

A record consists of the rows sharing a ``record_id``, numbered by ``chunk_no`` from 0 to the row flagged ``is_last``.
Each row has the record's WARC ``headers``, its ``http_head`` (empty if absent) and one payload chunk in ``data``.
Tasks stream archives through ``pyarrow.fs``, so a folder can be on any file system that it supports.
"""

import base64
import gzip
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    greatest,
    lit,
    lpad,
    make_valid_utf8,
    map_filter,
    md5,
    nullif,
    posexplode_outer,
    regexp_extract,
    replace,
    sequence,
    sha1,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courseshelf.files import Folder
from courseshelf.llm.columns import bind_once, to_utf8_bytes
from courseshelf.operators.skew import (
    lookup_join,
    get_target_partition_count,
    salted_join,
    repartition_if_small,
)
from courseshelf.scratch import stage

CHUNK_BYTES = 2**16
BATCH_BYTES = 8 * 2**20
ARCHIVE_BYTES = 256 * 2**20
MAX_HEAD_BYTES = 2**20
MAX_PAGE_BYTES = 64 * 2**20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# WARC extension fields that link a record, and the record it revisits, to the pages table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "damage": pa.string(),
    }
)


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _build_record_id(page_id_col: str) -> Column:
    """Build a deterministic ID from the page ID and content hash, so a revisit can reference another task's record."""
    digest = md5(concat_ws(":", col(page_id_col).cast("string"), "content_key"))
    groups = (
        substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    )
    return concat(lit("<urn:uuid:"), concat_ws("-", *groups), lit(">"))


def _build_warc_headers(is_revisit: Column, captured_at: datetime) -> Column:
    uri = coalesce("url", lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("first_id")),
        PAGE_ID: col("page_id").cast("string"),
        REFERS_TO_PAGE_ID: when(is_revisit, col("first_id").cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (
            F.length("http_head") + F.length("stored").cast("long")
        ).cast("string"),
    }
    headers = create_map(
        *chain.from_iterable((lit(name), value) for name, value in fields.items())
    )
    return map_filter(headers, lambda _, value: value.isNotNull())


def chunk_pages(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per row of ``pages``, using the UTF-8 encoded ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` becomes the
    response, and the others become revisit records with no payload. Null IDs sort last, and tied rows all become
    responses. A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``.
    """
    payloads = repartition_if_small(pages).select(
        "page_id", "url", to_utf8_bytes("html").alias("payload")
    )
    hashed = payloads.withColumn("content_key", sha2("payload", 256))
    groups = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    duplicates = (
        groups.agg(F.min("page_id").alias("first_id"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    is_revisit = col("first_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    records = lookup_join(
        hashed, duplicates, ["content_key"], "page_id", "left"
    ).withColumns(
        {
            "sha1": sha1("payload"),
            "stored": when(is_revisit, lit(b"")).otherwise(col("payload")),
            "http_head": concat(
                lit(HTTP_HEADER_PREFIX), F.length("payload"), lit("\r\n\r\n")
            ).cast("binary"),
        }
    )
    last_chunk_no = greatest(ceil(F.length("stored") / chunk_bytes) - 1, lit(0))
    starts = sequence(lit(1), last_chunk_no * chunk_bytes + 1, lit(chunk_bytes))
    chunks = bind_once(
        col("stored"),
        lambda payload: transform(
            starts, lambda pos: substring(payload, pos, chunk_bytes)
        ),
    )
    with_headers = records.select(
        _build_warc_headers(is_revisit, captured_at).alias("headers"),
        "http_head",
        "stored",
    )
    chunked = with_headers.select(
        "headers", "http_head", last_chunk_no.alias("last"), chunks.alias("chunks")
    )
    return chunked.select(
        "*", posexplode_outer("chunks").alias("chunk_no", "data")
    ).select(
        col("headers")["WARC-Record-ID"].alias("record_id"),
        "headers",
        "http_head",
        "chunk_no",
        (col("chunk_no") == col("last")).alias("is_last"),
        "data",
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path, which is an unescaped URI, to a PyArrow file system and a path within it."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _write_record(
    sink: BinaryIO,
    first_chunk: dict,
    remaining_chunks: Iterator[dict],
    compression_level: int,
) -> None:
    """Stream the record starting at ``first_chunk`` into its own gzip member, as WARC indexers expect."""
    compressor = zlib.compressobj(compression_level, wbits=31)
    fields = "".join(f"{name}: {value}\r\n" for name, value in first_chunk["headers"])
    sink.write(
        compressor.compress(
            f"WARC/1.1\r\n{fields}\r\n".encode() + first_chunk["http_head"]
        )
    )
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        sink.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise ValueError(
        f"The chunks of record {first_chunk['record_id']} are incomplete or out of order"
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write a chunk table to an empty ``folder`` and return each archive's ``path``, ``records`` and ``bytes``.

    A record's chunks must be consecutive within one partition, as ``chunk_pages`` and ``read_chunks`` produce them.
    Each archive is written to a hidden temporary file and renamed once complete, so a failed task leaves no partial
    archive visible, and its retry overwrites the archives it had completed.
    """
    target = Folder(chunks.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    folder = target.qualified()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(folder)
        task_context = TaskContext.get()
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_index, first_chunk in enumerate(rows):
            name = f"part-{task_context.partitionId():05d}-{file_index:04d}.warc.gz"
            temp_path = f"{root}/.{name}.{task_context.taskAttemptId()}.open"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as sink:
                for record_count, chunk in enumerate(chain([first_chunk], rows), 1):
                    _write_record(sink, chunk, rows, compression_level)
                    if (size := sink.tell()) >= archive_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{name}"],
                    "records": [record_count],
                    "bytes": [size],
                }
            )

    projected = chunks.select(
        "record_id", "headers", "http_head", "chunk_no", "is_last", "data"
    )
    return stage(
        projected.mapInArrow(
            write_partition, "path string, records bigint, bytes bigint"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder``."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def _read_header_block(stream: BinaryIO, limit: float = math.inf) -> bytes:
    """Read header lines up to and including the terminating blank line, or at most ``limit`` bytes."""
    header_block = bytearray()
    while len(header_block) < limit:
        line = stream.readline(min(limit, MAX_HEAD_BYTES) - len(header_block))
        if not line:
            raise ValueError("a header is cut off or has no end")
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    """Parse header fields into a dict, unfolding continuation lines and joining repeated fields with commas."""
    fields: dict[str, str] = {}
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    for line in filter(None, unfolded.split("\n")):
        name, _, value = line.partition(":")
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    return fields


def stream_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Yield the chunk rows of an uncompressed archive. An empty payload yields one empty chunk."""
    while version := stream.readline(MAX_HEAD_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        headers = _parse_header_fields(_read_header_block(stream))
        normalized = {name.lower(): value for name, value in headers.items()}
        if not normalized.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        length = int(normalized["content-length"])
        http_head = (
            _read_header_block(stream, length)
            if normalized.get("content-type", "").startswith("application/http")
            else b""
        )
        record = {
            "record_id": normalized.get("warc-record-id"),
            "record_type": normalized.get("warc-type"),
            "headers": headers,
            "http_head": http_head,
        }
        payload_size = length - len(http_head)
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
            stop = min(start + chunk_bytes, payload_size)
            if len(data := stream.read(stop - start)) < stop - start:
                raise ValueError(f"record {record['record_id']} is cut off")
            digest.update(data)
            progress = {
                "bytes_so_far": stop,
                "digest_so_far": base64.b32encode(digest.digest()).decode(),
            }
            yield {
                **record,
                "chunk_no": chunk_no,
                "is_last": stop == payload_size,
                "data": data,
                **progress,
            }


def read_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, report_damage: bool = False
) -> DataFrame:
    """Read the archives at ``path`` into a chunk table. A corrupt archive fails the job with an error naming it.

    ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative over the payload, so the last chunk's values
    describe the whole payload, and a truncated copy can be verified up to the point where it ends.

    With ``report_damage``, a corrupt archive yields its readable chunks, followed by one row with only ``path`` and
    ``damage``. A truncated record has no ``is_last`` chunk. Storage errors still fail the task, so that Spark
    retries it.
    """

    def read_archive(path: str) -> Iterator[dict]:
        fs, fs_path = _resolve_filesystem(path)
        try:
            with io.BufferedReader(
                fs.open_input_stream(fs_path, compression=None), 2**18
            ) as raw_stream:
                # Use gzip instead of Arrow's decompressor, whose errors are indistinguishable from storage errors.
                stream = (
                    gzip.GzipFile(fileobj=raw_stream, mode="rb")
                    if fs_path.endswith(".gz")
                    else raw_stream
                )
                yield from (
                    {"path": path, **chunk}
                    for chunk in stream_chunks(stream, chunk_bytes)
                )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not report_damage:
                raise ValueError(f"Cannot read the archive {path}: {error}") from error
            yield {"path": path, "damage": str(error)}

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_archive(path)
        ):
            rows.append(row)
            if "damage" not in row:
                size += (
                    len(row["data"])
                    + len(row["http_head"])
                    + sum(map(len, chain(*row["headers"].items())))
                )
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    paths = (
        archives.select("path")
        .dropna()
        .repartition(get_target_partition_count(archives.sparkSession), "path")
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per record from ``read_chunks``, using only its last chunk to avoid a shuffle.

    ``payload_bytes`` and ``payload_digest`` are computed from the data, except for revisits, which report the declared
    values of the referenced payload. ``is_intact`` compares the digest with the declared SHA-1, and is null if none
    is declared.
    """
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    declared_digest = nullif(
        regexp_extract(headers["WARC-Payload-Digest"], r"(?i)^sha1:(\w+)", 1), lit("")
    )
    declared_bytes = regexp_extract(
        col("http_head").cast("string"), r"(?im)^content-length: *(\d+)", 1
    )
    digest = when(is_revisit, declared_digest).otherwise(col("digest_so_far"))
    return chunks.where("is_last").select(
        headers[PAGE_ID].try_cast("long").alias("page_id"),
        when(is_revisit, declared_bytes.try_cast("long"))
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        headers[REFERS_TO_PAGE_ID].try_cast("long").alias("refers_to"),
        "record_id",
        headers["WARC-Target-URI"].alias("url"),
        (col("chunk_no") + 1).alias("n_chunks"),
        (digest == declared_digest).alias("is_intact"),
    )


def restore_pages(chunks: DataFrame, max_bytes: int = MAX_PAGE_BYTES) -> DataFrame:
    """Return the ``page_id``, ``url``, ``html`` and ``record_id`` of every response and revisit from ``read_chunks``.

    A revisit gets the payload of the record it references. Payloads are decoded as UTF-8, with invalid bytes replaced.
    ``html`` is null if the referenced record is missing from ``chunks`` or the payload exceeds ``max_bytes``. Such a
    payload is too large for a single row and should be processed chunk by chunk.
    """
    headers = col("headers")
    is_response = col("record_type") == "response"
    records = chunks.where("is_last AND record_type IN ('response', 'revisit')").select(
        headers[PAGE_ID].try_cast("long").alias("page_id"),
        headers["WARC-Target-URI"].alias("url"),
        "record_id",
        when(is_response, col("record_id"))
        .otherwise(headers["WARC-Refers-To"])
        .alias("stored_in"),
    )
    payload_chunks = chunks.where(
        is_response & col("record_id").isNotNull() & (col("bytes_so_far") <= max_bytes)
    )
    sorted_chunks = sort_array(
        collect_set(struct("chunk_no", col("data").cast("string").alias("piece")))
    )
    html = when(
        bool_or("is_last"), make_valid_utf8(concat_ws("", sorted_chunks["piece"]))
    )
    payloads = payload_chunks.groupBy(col("record_id").alias("stored_in")).agg(
        html.alias("html")
    )
    pages = salted_join(
        stage(records), payloads, ["stored_in"], spread_by="record_id", how="left"
    )
    return pages.select("page_id", "url", "html", "record_id")
