"""Read and write web archives (WARC 1.1) with one gzip member per record.

Tasks stream their files, holding one record and one output batch in memory regardless of file size. Paths must be
URIs that PyArrow can open from every executor: ``hdfs://``, ``s3://``, ``gs://`` or a shared mount.
"""

import base64
import hashlib
import itertools
import re
import sys
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastelab.llm.tables import join_decisions, materialize, use_small_batches
from tastelab.operators.joins import skew_join
from tastelab.session import register_pickle_by_value, get_task_count

register_pickle_by_value(__name__)

TARGET_FILE_BYTES = 256 << 20
MAX_RECORD_BYTES = 512 << 20

_GZIP_FORMAT = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 15
_INFLATE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing, fails digest verification or exceeds the size limit."""


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) and return each file's ``path``.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the smallest ``page_id`` is written as a response and the rest as revisit records.
    Rows tied for that id and rows with a null id are all written as responses. A null URL is written as
    ``about:blank``. Other columns are ignored, and empty input produces no archive files.

    The file list is also saved as ``manifest.parquet``, which must not already exist. It includes only files from
    successful tasks; orphaned files from lost executors are not part of the archive.
    """
    use_small_batches(pages_df.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    records_df = pages_df.select(
        F.col("page_id").cast("bigint"), F.make_valid_utf8("url").alias("url"), payload
    )
    payload_hash = F.unhex(F.sha2("payload", 256))
    grouped_by_hash = records_df.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy(payload_hash.alias("key"))
    originals_df = grouped_by_hash.agg(
        F.min("page_id").alias("decision"), F.max("page_id").alias("last")
    ).where("decision < last")

    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, folder=folder, date=warc_date, file_bytes=file_bytes
    )
    manifest_df = join_decisions(
        records_df, payload_hash, originals_df, "original"
    ).mapInArrow(write_partition, "path string, n_records bigint")
    manifest_df.write.parquet(f"{folder}/manifest.parquet")
    return pages_df.sparkSession.read.parquet(f"{folder}/manifest.parquet")


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """Recursively list the ``path`` of every archive under ``folder``. Use for archives written by other tools."""
    files_df = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select("path")


def read_archives(
    files_df: DataFrame, payloads: bool = True, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archives at ``path`` into one row per record. Files are read in parallel, each one sequentially.

    Returns ``path``, the gzip member's ``offset``, ``headers`` keyed by lowercase name, ``http_headers``, the
    ``payload`` if ``payloads`` is true, and the computed ``payload_bytes`` and ``payload_digest`` (base32 SHA-1).
    The declared length and digests are verified. An invalid record produces a row with an ``error``, and reading
    resumes at the next gzip member.

    Headers and returned payloads are held in memory, so exceeding ``max_record_bytes`` also produces an error row.
    If ``payloads`` is false, payloads of any size are measured and verified in chunks.
    """
    paths_df = (
        files_df.select("path")
        .dropna()
        .distinct()
        .repartition(get_task_count(files_df.sparkSession))
    )
    read_partition = partial(
        _read_files, payloads=payloads, max_record_bytes=max_record_bytes
    )
    return paths_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_archived_pages(records_df: DataFrame) -> DataFrame:
    """Return the response and revisit records, each with its full payload if payloads were read.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page), ``payload_bytes``,
    ``payload_digest``, ``payload`` and ``error``. Revisits are joined to responses on record id and payload digest.
    Corrupt records and revisits with no matching response are kept, with ``error`` set.
    """
    pages_df = materialize(
        records_df.selectExpr(
            "try_cast(headers['page-id'] AS bigint) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers['warc-type'] AS record_type",
            "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
            "headers['warc-payload-digest'] AS declared_digest",
            "struct(payload_bytes, payload_digest, payload) AS content",
            "error",
        )
    )
    join_keys = ["response_id", "declared_digest"]
    responses_and_errors_df = pages_df.where(
        "record_type = 'response' OR error IS NOT NULL"
    )
    responses_df = (
        responses_and_errors_df.where("error IS NULL")
        .groupBy(*join_keys)
        .agg(F.min(F.struct("page_id", "content")).alias("response"))
    )
    revisits_df = skew_join(
        pages_df.where("record_type = 'revisit' AND error IS NULL"),
        responses_df,
        join_keys,
        "left",
    )
    page_cols = ["page_id", "url", "record_type"]
    error_expr = (
        "if(response IS NULL, 'the response that it revisits is missing', NULL)"
    )
    resolved_df = revisits_df.selectExpr(
        *page_cols,
        "response.page_id AS refers_to",
        "response.content.*",
        f"{error_expr} AS error",
    )
    return resolved_df.union(
        responses_and_errors_df.selectExpr(*page_cols, "NULL", "content.*", "error")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), 256)
        for row in batch.slice(offset, 256).to_pylist()
    )
    for first_row in rows:
        # Use a unique name so that another attempt of this task cannot write to the same file.
        file_name = f"part-{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        file_system, fs_path = _resolve_filesystem(folder)
        file_system.create_dir(fs_path)
        with file_system.open_output_stream(
            f"{fs_path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            for row in itertools.chain([first_row], rows):
                stream.write(
                    zlib.compress(
                        _serialize_record(folder, date, **row), 4, _GZIP_FORMAT
                    )
                )
                record_count += 1
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "n_records": [record_count]}
        )


def _serialize_record(
    folder: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = _sha1_base32(payload)
    is_revisit = original is not None and page_id not in (None, original)
    original_record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}#{original}-{digest}")
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(original_record_id if original is not None and page_id == original else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{original_record_id.urn}>" if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_files(
    batches: Iterator[pa.RecordBatch], payloads: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = _resolve_filesystem(path)
        rows, buffered_bytes = [], 0
        with file_system.open_input_file(fs_path) as stream:
            for row in _iter_records(stream, payloads, max_record_bytes):
                rows.append(row | {"path": path})
                buffered_bytes += row.get("payload_bytes", 0) + 1_000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _GzipMemberReader:
    """Lazily decompress one gzip member, starting with the already buffered bytes in ``unread``."""

    def __init__(self, stream: pa.NativeFile, unread: bytes):
        self.stream = stream
        self.unread = unread
        self.inflated = b""
        self.inflater = zlib.decompressobj(_GZIP_FORMAT)

    def pieces(self, size: int = sys.maxsize) -> Iterator[bytes]:
        """Yield up to ``size`` decompressed bytes in chunks."""
        while size and self._has_more():
            chunk, self.inflated = self.inflated[:size], self.inflated[size:]
            size -= len(chunk)
            yield chunk

    def head(self, max_header_bytes: int, size: int = sys.maxsize) -> bytes:
        """Read a header section: at most ``size`` bytes, up to and including the first blank line."""
        buffer, delimiter_pos = bytearray(), -1
        for chunk in self.pieces(size):
            search_start = max(len(buffer) - len(_BLANK_LINE), 0)
            buffer += chunk
            if (delimiter_pos := buffer.find(_BLANK_LINE, search_start)) >= 0 or len(
                buffer
            ) > max_header_bytes:
                break
        end = delimiter_pos + len(_BLANK_LINE) if delimiter_pos >= 0 else len(buffer)
        if end > max_header_bytes:
            raise CorruptRecordError(
                f"the headers are larger than {max_header_bytes} bytes"
            )
        self.inflated = bytes(buffer[end:]) + self.inflated
        return bytes(buffer[:end])

    def finish(self) -> bytes:
        """Skip the rest of the member and return any bytes read past its end."""
        while self._has_more():
            self.inflated = b""
        return self.inflater.unused_data

    def _has_more(self) -> bool:
        while not (self.inflated or self.inflater.eof):
            compressed = self.unread or self.stream.read(_READ_BYTES)
            self.inflated = self.inflater.decompress(compressed, _INFLATE_BYTES)
            if not (compressed or self.inflated):
                raise EOFError("the file ends within the record")
            self.unread = self.inflater.unconsumed_tail
        return bool(self.inflated)


class _StreamingDigests:
    """Incrementally hash content with the ``declared`` digest's algorithm and any algorithms in ``others``."""

    def __init__(self, declared: str | None, *others: str):
        self.declared = declared
        self.algorithm, _, self.value = (
            (declared or "").lower().replace("sha-", "sha").partition(":")
        )
        self.hashes = {
            name: hashlib.new(name)
            for name in {self.algorithm, *others}
            if name in _DIGEST_ALGORITHMS
        }

    def update(self, chunk: bytes) -> None:
        for hasher in self.hashes.values():
            hasher.update(chunk)

    def base32(self, algorithm: str) -> str:
        return base64.b32encode(self.hashes[algorithm].digest()).decode()

    def verify(self, part_name: str) -> None:
        if self.declared is None:
            return
        if self.algorithm not in self.hashes:
            raise CorruptRecordError(
                f"the {part_name} digest uses the unknown algorithm {self.algorithm}"
            )
        hex_digest = self.hashes[self.algorithm].hexdigest()
        base32_digest = self.base32(self.algorithm).lower()
        if self.value != hex_digest and self.value.rstrip("=") != base32_digest.rstrip(
            "="
        ):
            raise CorruptRecordError(f"the {part_name} does not have its digest")


def _iter_records(
    stream: pa.NativeFile, payloads: bool, max_record_bytes: int
) -> Iterator[dict[str, Any]]:
    buffer, is_resyncing = b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        offset = stream.tell() - len(buffer)
        member = _GzipMemberReader(stream, buffer)
        try:
            row = _read_record(member, payloads, max_record_bytes)
            buffer, is_resyncing = member.finish(), False
        except (zlib.error, EOFError) as error:
            # False matches on the gzip magic bytes while resyncing are part of the corruption already reported.
            if not is_resyncing:
                yield {"offset": offset, "error": str(error)}
            buffer, is_resyncing = _find_next_member(stream, offset + 1), True
            continue
        yield row | {"offset": offset}


def _find_next_member(stream: pa.NativeFile, offset: int) -> bytes:
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_pos := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_pos:]
    return b""


def _read_record(
    member: _GzipMemberReader, payloads: bool, max_record_bytes: int
) -> dict[str, Any]:
    row = {}
    try:
        row["headers"] = _parse_headers(
            member.head(max_record_bytes).removesuffix(_BLANK_LINE)
        )
        return row | _read_verified_payload(
            row["headers"], member, payloads, max_record_bytes
        )
    except CorruptRecordError as error:
        return row | {"error": str(error)}


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or not re.fullmatch(
        r"[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise CorruptRecordError("the member does not begin with a WARC header")
    return headers


def _read_verified_payload(
    headers: dict[str, str],
    member: _GzipMemberReader,
    payloads: bool,
    max_record_bytes: int,
) -> dict[str, Any]:
    content_length = int(headers["content-length"])
    is_http = headers.get("content-type", "").startswith("application/http")
    block_digests = _StreamingDigests(headers.get("warc-block-digest"))
    payload_digests = _StreamingDigests(headers.get("warc-payload-digest"), "sha1")
    http_headers = member.head(max_record_bytes, content_length) if is_http else b""
    block_digests.update(http_headers)
    chunks, payload_bytes = [], 0
    for chunk in member.pieces(content_length - len(http_headers)):
        block_digests.update(chunk)
        payload_digests.update(chunk)
        payload_bytes += len(chunk)
        if payloads:
            if payload_bytes > max_record_bytes:
                raise CorruptRecordError(
                    f"the payload is larger than {max_record_bytes} bytes"
                )
            chunks.append(chunk)
    if b"".join(member.pieces(len(_BLANK_LINE) + 1)) != _BLANK_LINE:
        raise CorruptRecordError("the block does not have its Content-Length")
    block_digests.verify("block")
    # Skip revisit, truncated and segmented records: their digest covers a payload stored elsewhere or only in part.
    if (
        headers.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        payload_digests.verify("payload")
    return {
        "http_headers": (
            http_headers.removesuffix(_BLANK_LINE).decode("latin-1")
            if is_http
            else None
        ),
        "payload": b"".join(chunks) if payloads else None,
        "payload_bytes": payload_bytes,
        "payload_digest": payload_digests.base32("sha1"),
    }


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style path to a PyArrow filesystem and a path within it."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
