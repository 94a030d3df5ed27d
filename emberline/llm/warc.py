"""Read and write WARC 1.1 files with one gzip member per record.

Tasks stream the files through PyArrow filesystems, so files can be any size. The folder must be
accessible from every executor.
"""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.llm.text import alias_columns, sanitize_text
from emberline.sources.location import Location
from emberline.sources.scratch import materialize

INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)
RECORD_SCHEMA = INDEX_SCHEMA.append(pa.field("payload", pa.binary()))

_URL_SAFE = "%/:=&?~#+!$,;'@()*[]"
_READ_BYTES = 2**16
_BATCH_BYTES = 2**22


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 2**30
) -> DataFrame:
    """Archive each row's `url` and `html`, including duplicates, and return `INDEX_SCHEMA` rows.

    Null HTML is stored as empty and a null URL as `about:blank`; empty input writes no files.
    Completed files are named by content hash, so task retries are idempotent.
    """
    location = Location(pages.sparkSession, folder)
    location.make_folder()
    url = coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank"))
    df = pages.select(
        *alias_columns(url=url, html=sanitize_text("html").cast("binary"))
    )
    write_partition = partial(_write_files, location.uri(), captured_at, file_bytes)
    return materialize(df.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's `.warc.gz` files as `RECORD_SCHEMA` rows, which also serve as an index.

    A truncated record or a gzip checksum mismatch fails the job.
    """
    uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filenames = (name for batch in batches for name in batch["file"].to_pylist())
        return _to_record_batches(
            chain.from_iterable(_read_file(uri, name) for name in filenames),
            RECORD_SCHEMA,
        )

    listing = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    files = listing.select(substring_index("path", "/", -1).alias("file"))
    return files.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for an absolute Hadoop URI."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def _write_files(
    uri: str, captured_at: datetime, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    rows = (row for batch in batches for row in zip(batch["url"], batch["html"]))
    records = (
        _record(f"{partition_id}-{row_index}", url.as_py(), html.as_py(), captured_at)
        for row_index, (url, html) in enumerate(rows)
    )
    for first_record in records:
        temp_path, index_entries, file_hash = (
            f"{folder}/_{uuid4().hex}.draft",
            [],
            sha256(),
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as output:
            for member, record_id, url in chain([first_record], records):
                digest = sha256(member).digest()
                index_entries.append(
                    (output.tell(), len(member), digest, record_id, url)
                )
                file_hash.update(digest)
                output.write(member)
                if output.tell() >= file_bytes:
                    break
        filename = f"pages-{partition_id:05d}-{file_hash.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{folder}/{filename}")
        yield from _to_record_batches(
            ((filename, *entry) for entry in index_entries), INDEX_SCHEMA
        )


def _record(
    row_id: str, url: str, payload: bytes, captured_at: datetime
) -> tuple[bytes, str, str]:
    url = quote(url, safe=_URL_SAFE)
    digest = sha256(payload).hexdigest()
    record_id = (
        f"<{uuid5(NAMESPACE_URL, f'{url} {captured_at} {row_id} {digest}').urn}>"
    )
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: {record_id}\r\n"
        f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}\r\n"
        f"WARC-Target-URI: {url}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return (
        gzip.compress(header.encode() + payload + b"\r\n\r\n", 6, mtime=0),
        record_id,
        url,
    )


def _read_file(uri: str, filename: str) -> Iterator[tuple]:
    fs, folder = resolve_filesystem(uri)
    offset, buffer = 0, b""
    with fs.open_input_stream(f"{folder}/{filename}", None, _BATCH_BYTES) as source:
        while buffer := buffer or source.read(_READ_BYTES):
            decompressor, digest, length, parts = (
                zlib.decompressobj(wbits=31),
                sha256(),
                0,
                [],
            )
            while not decompressor.eof:
                if not (data := buffer or source.read(_READ_BYTES)):
                    raise EOFError(f"{filename} ends inside the record at {offset}")
                parts.append(decompressor.decompress(data))
                buffer = decompressor.unused_data
                digest.update(data[: len(data) - len(buffer)])
                length += len(data) - len(buffer)
            yield filename, offset, length, digest.digest(), *_parse_record(
                b"".join(parts)
            )
            offset += length


def _parse_record(record: bytes) -> tuple[str | None, str | None, bytes]:
    header, _, body = record.partition(b"\r\n\r\n")
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    content_length = int(fields["content-length"])
    if body[content_length:].strip():
        raise ValueError("a gzip member holds more than one record")
    return (
        fields.get("warc-record-id"),
        fields.get("warc-target-uri"),
        body[:content_length],
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
