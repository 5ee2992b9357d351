"""WARC archives in seekable Zstandard files.

Records are grouped into frames that can be decompressed on their own.  A table
at the end of each file, in a skippable frame as the seekable format defines it,
lists the frames' sizes; plain Zstandard tools read the file as a whole.  The
index maps every record to its file, its frame and its place in that frame, so
single records are fetched without reading the rest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.config import stored
from cardlake.llm.text import return_memory, slices
from cardlake.operators.joins import join_stored

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER = "<IBI"
FOOTER_BYTES = struct.calcsize(FOOTER)
INDEX_SCHEMA = "page_id long, refers_to long, file string, frame int, offset long, length long"
RECORD_SCHEMA = ("page_id long, record_type string, refers_to long, target_uri string, payload_digest string, "
                 "payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if it ``refers_to`` another page.

    A record's name holds its page's id.  Characters that a header can't hold
    are percent-encoded in the url; a null url is left out.
    """
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to is not None:
        fields["WARC-Refers-To"] = name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[tuple, int]:
    """A record as a row of ``RECORD_SCHEMA``, and where the next one starts; fails if the payload is damaged."""
    body = data.index(b"\r\n\r\n", start) + 4
    fields = dict(line.split(": ", 1) for line in data[start:body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    payload_at = data.index(b"\r\n\r\n", body, end) + 4
    size = int(data[body:payload_at].decode().lower().split("content-length: ")[1].split("\r\n")[0])
    number = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    digest, whole = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    payload = data[payload_at:end] if whole else None
    if data[end:end + 4] != b"\r\n\r\n" or (whole and (len(payload) != size or payload_digest(payload) != digest)):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), fields.get("WARC-Target-URI"), digest, size, payload), end + 4


class SeekableWriter:
    """Writes records to one file; each frame is closed once it holds ``frame_bytes``."""

    def __init__(self, stream, frame_bytes: int):
        import zstandard

        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.stream, self.frame_bytes = stream, frame_bytes
        self.frames: list[tuple[int, int]] = []
        self.held, self.size, self.total = [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its offset there."""
        place = len(self.frames), self.size
        self.held.append(record)
        self.size += len(record)
        self.total += len(record)
        if self.size >= self.frame_bytes:
            self._close_frame()
        return place

    def _close_frame(self) -> None:
        data = self.compress(b"".join(self.held))
        self.stream.write(data)
        self.frames.append((len(data), self.size))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._close_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack(FOOTER, len(self.frames), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class SeekableReader:
    """Decompresses single frames of a file that has a seek table."""

    def __init__(self, uri: str):
        import zstandard
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(uri)
        self.stream = files.open_input_file(path)
        self.decompress = zstandard.ZstdDecompressor().decompress
        size = self.stream.size()
        count, _, magic = struct.unpack(FOOTER, self.stream.read_at(FOOTER_BYTES, size - FOOTER_BYTES))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        table = self.stream.read_at(8 * count, size - FOOTER_BYTES - 8 * count)
        self.starts = [0]
        for length, _ in struct.iter_unpack("<II", table):
            self.starts.append(self.starts[-1] + length)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def frame(self, number: int) -> bytes:
        start, stop = self.starts[number:number + 2]
        return self.decompress(self.stream.read_at(stop - start, start))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _arrow(names: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in names.split(", "))])


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, frame_bytes: int = 1 << 20,
                  bundle_bytes: int = 1 << 28) -> DataFrame:
    """Write ``pages (page_id, url, html)`` to WARC files in ``folder`` and return their stored index.

    Of the pages with equal payloads of ``min_revisit_bytes`` or more, the one
    with the largest ``page_id`` is a response and the others are revisits that
    refer to it.  A null html is an empty payload.  Rows that repeat the largest
    ``page_id`` are responses too; so are all rows of a payload none of which has
    an id.  Other columns are ignored.

    ``folder`` is a path or URL that all executors reach and that Arrow can
    write.  Every task writes files of its own, of about ``bundle_bytes`` before
    compression.  The archive is what its index lists: files left by tasks that
    were lost are not part of it.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    repeated = (rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy(digest.alias("_digest"))
                .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    marked = join_stored(rows, repeated, digest == F.col("_digest")).select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("_kept")), F.col("_kept")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder, schema = folder.rstrip("/"), _arrow(INDEX_SCHEMA)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        task, bundles, writer = TaskContext.get().taskAttemptId(), 0, None
        for batch in slices(batches, "html"):
            placed = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    name = f"pages-{task:08d}-{bundles:04d}.warc.zst"
                    writer = SeekableWriter(files.open_output_stream(f"{path}/{name}", compression=None), frame_bytes)
                    bundles += 1
                record = format_record(page_id, url, html.encode(), refers_to, date)
                placed.append((page_id, refers_to, f"{folder}/{name}", *writer.add(record), len(record)))
                if writer.total >= bundle_bytes:
                    writer.close()
                    writer = None
            yield _rows(placed, schema)
        if writer is not None:
            writer.close()

    return stored(marked.mapInArrow(write, INDEX_SCHEMA), "archive-index")


def read_archive(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the files in ``index``, as ``RECORD_SCHEMA`` says; a revisit's ``payload`` is null.

    Payloads are checked against their digests; a damaged one fails the job.
    Without ``payloads`` they are checked but not returned.
    """
    schema = _arrow(RECORD_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                reader = SeekableReader(uri)
                for number in range(len(reader)):
                    data, at, rows = reader.frame(number), 0, []
                    while at < len(data):
                        row, at = parse_record(data, at)
                        rows.append(row if payloads else (*row[:-1], None))
                    yield _rows(rows, schema)
        return_memory()

    files = stored(index.select("file").distinct(), "archive-files")
    return files.repartition(F.col("file")).mapInArrow(read, RECORD_SCHEMA)


def fetch_pages(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(page_id, payload)`` of the pages that ``wanted (page_id)`` names, a revisit's from the record it refers to.

    Only frames that hold a wanted record are read, each once for each task.
    Pages that the archive lacks are left out.
    """
    chosen = index.join(wanted.select(F.col("page_id").alias("_wanted")).distinct(), F.col("page_id") == F.col("_wanted"))
    holders = chosen.select("_wanted", F.coalesce("refers_to", "page_id").alias("_holder")).distinct()
    places = index.filter("refers_to is null").dropDuplicates(["page_id"]).join(holders, F.col("page_id") == F.col("_holder"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, frame, reader, data = None, None, None, b""
        for batch in batches:
            for page_id, file, number, offset in zip(*(column.to_pylist() for column in batch.columns)):
                if file != uri:
                    uri, frame, reader = file, None, SeekableReader(file)
                if number != frame:
                    frame, data = number, reader.frame(number)
                yield _rows([(page_id, parse_record(data, offset)[0][-1])], _arrow("page_id long, payload binary"))

    located = places.select(F.col("_wanted").alias("page_id"), "file", "frame", "offset")
    return (located.repartition("file", "frame").sortWithinPartitions("file", "frame", "offset")
            .mapInArrow(fetch, "page_id long, payload binary"))
