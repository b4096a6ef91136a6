"""Web archives (WARC) written from page tables and read back as tables of payload chunks.

A payload is never handled as a whole: the writer passes it on in chunks, and the reader returns one row
for each chunk, with the record's identifier, the chunk's number, and length and digest of everything up
to its end. The last chunk of a record therefore carries the digest of the full payload, however large.

Every task writes one archive under a name of its own in the shared folder and reports it; only archives
of tasks that ended well are listed and read, so a lost executor leaves no half-written file in use.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.llm.graph import written
from fuelyard.session import run_folder
from fuelyard.sources.tables import read_table

CHUNK = 1 << 20
LEAST_SHARED_BYTES = 100
BROADCAST_BYTES = 32 << 20
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_CHUNKS = (
    "record_id bigint, record_type string, uri string, refers_to bigint, chunk int, data binary,"
    " payload_bytes bigint, payload_digest string, is_last boolean"
)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that a folder's address names."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", re.sub(r"^file:/+", "file:///", uri)))


def _head(record_id: int | None, uri: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(answer) + (0 if revisit else size)}",
    ]
    if uri is not None:
        lines.append("WARC-Target-URI: " + _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", uri))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + answer


def _write_archive(folder: str, level: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        records, out = 0, None
        for batch in batches:
            for record_id, uri, digest, refers_to, payload in zip(
                *(batch.column(c).to_pylist() for c in ("record_id", "uri", "digest", "refers_to")), batch.column("payload")
            ):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                body = memoryview(payload.as_buffer())
                member = zlib.compressobj(level, zlib.DEFLATED, 31)
                out.write(member.compress(_head(record_id, uri, digest, len(body), refers_to)))
                if refers_to is None:
                    for at in range(0, len(body), CHUNK):
                        out.write(member.compress(body[at : at + CHUNK]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                records += 1
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([records], pa.int64())], names=["path", "records"])

    return write


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", level: int = 1
) -> DataFrame:
    """Writes one record for every row of ``pages`` below ``folder``; returns ``(path, records)`` per archive.

    Of records with equal payloads of at least 100 bytes, that with the smallest id holds the payload and
    the others refer to it. Rows repeated under that smallest id hold it too; rows without an id always do.
    Null payloads are written as empty ones, null addresses left out, and other columns ignored. An empty
    table gives no archive.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    records = pages.select(F.col(id_col).cast("bigint").alias("record_id"), F.col(url_col).alias("uri"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    large = records.where((F.octet_length("payload") >= LEAST_SHARED_BYTES) & F.col("record_id").isNotNull())
    shared = large.groupBy(F.col("digest").alias("same")).agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    shared = written(shared.where("n > 1").select("same", "first"), "shared-payloads")
    if shared.count() * 100 <= BROADCAST_BYTES:
        shared = F.broadcast(shared)
    again = F.when(F.col("first") < F.col("record_id"), F.col("first"))
    typed = records.join(shared, F.col("digest") == F.col("same"), "left").withColumn("refers_to", again)
    archives = typed.select("record_id", "uri", "digest", "refers_to", "payload").mapInArrow(_write_archive(folder, level), "path string, records bigint")
    return written(archives, "archives")


def _headers(archive: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, and their length in bytes."""
    fields, size = {}, 0
    while line := archive.readline():
        size += len(line)
        if line == b"\r\n":
            return fields, size
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    raise EOFError("the archive ends within a record's header")


def _page_id(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def read_records(archive: io.BufferedReader, chunk: int = CHUNK, keep_data: bool = True) -> Iterator[tuple]:
    """The chunk rows of an open archive, one record after the other."""
    while line := archive.readline():
        if line == b"\r\n":
            continue
        fields, _ = _headers(archive)
        answer, used = _headers(archive)
        left = int(fields["content-length"]) - used
        who = _page_id(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"), _page_id(fields.get("warc-refers-to"))
        if who[1] == "revisit":
            yield *who, 0, None, int(answer["content-length"]), fields["warc-payload-digest"].partition(":")[2], True
            continue
        digest, done, number = hashlib.sha256(), 0, 0
        while left or not number:
            data = archive.read(min(chunk, left))
            if len(data) < min(chunk, left):
                raise EOFError("the archive ends within a payload")
            digest.update(data)
            left, done = left - len(data), done + len(data)
            yield *who, number, data if keep_data else None, done, digest.hexdigest(), not left
            number += 1


def read_archives(archives: DataFrame, chunk: int = CHUNK, keep_data: bool = True) -> DataFrame:
    """The records of the archives in ``path`` as chunk rows.

    Columns: ``record_id, record_type, uri, refers_to, chunk, data, payload_bytes, payload_digest, is_last``;
    length and SHA-256 cover the payload up to the chunk's end. A revisit has one row without data that
    carries length and digest of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _CHUNKS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, at = open_folder(path)
                with files.open_input_stream(at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain:
                    rows, held = [], 0
                    for row in read_records(io.BufferedReader(plain, 1 << 16), chunk, keep_data):
                        rows.append(row)
                        held += len(row[5] or b"")
                        if held > 8 * CHUNK or len(rows) >= 5000:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, _CHUNKS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's length, digest and record type."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), f"{run_folder(spark, 'warc')}/archives")
    chunks = read_archives(archives, keep_data=False)
    return chunks.where("is_last").select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
