"""Web pages written to WARC archives and read back record by record.

Every record is a gzip member of its own. A page whose payload another page
repeats is written as a revisit, without the payload. The reader decompresses
one member at a time in small steps, frames records by their content length and
checks the digest of every payload, so memory is bounded by one record.

Archives are opened through Arrow's file systems, by the paths that Spark uses.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollment_lake.llm.words import stored
from enrollment_lake.sources.lake import fresh_dir

#: Compressed bytes after which a new archive is begun, and bytes read at a time.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 16
RECORD_FIELDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, record_id string, verified boolean, payload binary"
BATCH_BYTES = 1 << 24


def open_output(path: str) -> BinaryIO:
    """A new file for writing, with its folder."""
    system, local = fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else "file://" + path[5:])
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return system.open_output_stream(local, compression=None)


def open_input(path: str) -> BinaryIO:
    """A file for reading at any position."""
    system, local = fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else "file://" + path[5:])
    return system.open_input_file(local)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _record(page: dict, record_id: str, payload: bytes, digest: str) -> bytes:
    """One record as a gzip member; ``page['keeper']`` is the page that a revisit refers to."""
    revisit = page["revisit"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="!#$&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _name("payload", digest) if revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["keeper"] if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, archive_bytes: int):
    def run(batches):
        out, path, size, records = None, "", 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for page in batch.slice(start, 64).to_pylist():
                    if out is None:
                        # A name of its own for each attempt: only archives of finished tasks are listed.
                        path, size, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = open_output(path)
                    payload = (page["html"] or "").encode()
                    digest = base32_sha1(payload)
                    record_id = _name("payload", digest) if page["first"] else _name(path, records)
                    record = _record(page, record_id, payload, digest)
                    out.write(record)
                    size, records = size + len(record), records + 1
                    if size >= archive_bytes:
                        out.close()
                        yield pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])
                        out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

    return run


def write_archives(pages: DataFrame, revisit_from: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); returns the archives' ``path``, ``records`` and ``bytes``.

    Of the rows with equal payloads of at least ``revisit_from`` bytes, those with
    the largest ``page_id`` are responses and the others refer to that page; smaller
    payloads are always responses. NULL html is an empty payload, a NULL url leaves
    out the address, and a NULL id is smaller than any other.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    repeated = rows.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
    repeated = stored(repeated.where("copies > 1"), "repeated_payloads")
    marked = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "keeper", F.expr("copies is not null and page_id <=> keeper").alias("first"), F.expr("copies is not null and not page_id <=> keeper").alias("revisit")
    )
    folder = fresh_dir(pages.sparkSession, "warc")
    return stored(marked.mapInArrow(_write(folder, archive_bytes), "path string, records long, bytes long"), "warc_list")


class _Members:
    """The gzip members of an archive, decompressed in steps of bounded size."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.rest, self.text, self.packer = stream, b"", b"", None

    def next(self) -> bool:
        """Begin the next member; false at the end of the archive."""
        self.rest = self.rest or self.stream.read(READ_BYTES)
        self.packer, self.text = zlib.decompressobj(31), b""
        return bool(self.rest)

    def _more(self) -> None:
        if self.packer.unconsumed_tail:
            data = self.packer.unconsumed_tail
        else:
            data, self.rest = self.rest or self.stream.read(READ_BYTES), b""
        # Without input there may still be output that didn't fit into the last step.
        text = b"" if self.packer.eof else self.packer.decompress(data, READ_BYTES)
        if not (data or text) or not text and self.packer.eof and not self.packer.unused_data and not data:
            raise ValueError("the archive ends inside a record")
        self.text += text
        if self.packer.eof:
            self.rest = self.packer.unused_data

    def head(self) -> tuple[int, dict[str, str]]:
        """Length and fields of the lines up to the next empty one."""
        while b"\r\n\r\n" not in self.text:
            self._more()
        lines, _, self.text = self.text.partition(b"\r\n\r\n")
        pairs = (line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
        return len(lines) + 4, {k.lower(): v for k, v in pairs}

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            if not self.text:
                self._more()
            part, self.text = self.text[:n], self.text[n:]
            n -= len(part)
            yield part

    def close(self) -> None:
        """Read the record's end; anything else there means wrong framing."""
        if b"".join(self.take(4)) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        while not self.packer.eof:
            self._more()
        if self.text:
            raise ValueError("a record is longer than its content length")


def read_records(stream: BinaryIO, with_payload: bool = True) -> Iterator[dict]:
    """Records of one archive in order; ``verified`` is whether the payload has its digest, NULL for revisits."""
    members = _Members(stream)
    while members.next():
        _, fields = members.head()
        head_bytes, http = members.head()
        sha1, size, kept = hashlib.sha1(), 0, []
        for part in members.take(int(fields["content-length"]) - head_bytes):
            sha1.update(part)
            size += len(part)
            if with_payload:
                kept.append(part)
        members.close()
        revisit = fields["warc-type"] == "revisit"
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        yield {
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None,
            "record_type": fields["warc-type"],
            "payload_bytes": int(http["content-length"]) if revisit else size,
            "payload_digest": digest,
            "refers_to": int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None,
            "record_id": fields["warc-record-id"].strip("<>"),
            "verified": None if revisit else base64.b32encode(sha1.digest()).decode() == digest,
            "payload": b"".join(kept) if with_payload and not revisit else None,
        }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all archives named in ``path``, one task per archive.

    A payload that doesn't have its digest gives ``verified`` false; wrong framing
    or a truncated archive stops the job with an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("record_id", pa.string()), ("verified", pa.bool_()), ("payload", pa.binary())])

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_input(path) as stream:
                    held, size = [], 0
                    for record in read_records(stream, with_payload):
                        held.append(record)
                        size += len(record["payload"] or b"") + 500
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, RECORD_FIELDS)
