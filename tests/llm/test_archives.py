"""WARC archives: exact round trips, revisits, and files that plain tools can read."""

from __future__ import annotations

import base64
import hashlib
import random
from io import BytesIO

import pytest
import zstandard

from cardlake.llm.archives import SeekableReader, fetch_pages, format_record, parse_record, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, refers_to long, file string, `a.b` int"


def made_up_pages():
    rng = random.Random(4)
    bodies = ["", "<p>é</p>", "<html>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</html>", "x" * 40_000, None]
    rows = [(i, f"http://e.com/{i}?q=a b\r\nWARC-Type: x", rng.choice(bodies)) for i in range(60)]
    rows += [(100 + i, None, f"<p>page {i}</p>" * rng.randrange(200)) for i in range(60)] + [(500, "u", "long " * 400_000)]
    return rows + [(None, "u", "<p>é</p>"), (None, "u", "no id"), (None, "u", "no id"), rows[0], rows[0], (7, "u", "other body")]


def plain_records(rows, least):
    largest = {}
    for page_id, _, html in rows:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    out = []
    for page_id, _, html in rows:
        data, first = (html or "").encode(), largest.get(html or "")
        refers_to = first if len(data) >= least and first != page_id else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page_id, "response" if refers_to is None else "revisit", refers_to, digest, len(data)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 100])
def test_round_trip(spark, tmp_path, least):
    rows = made_up_pages()
    pages = spark.createDataFrame([(*row, 1, "f", 2) for row in rows], SCHEMA).repartition(3)
    index = write_archive(pages, tmp_path.as_uri(), least, frame_bytes=5000, bundle_bytes=20_000)
    records = read_archive(index).collect()
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in records], key=str) == plain_records(rows, least)
    texts = {(page_id, (html or "").encode()) for page_id, _, html in rows}
    assert all((r.page_id, bytes(r.payload)) in texts for r in records if r.record_type == "response")
    assert all(r.payload is None for r in read_archive(index, payloads=False).collect())
    assert index.select("file").distinct().count() > 3

    wanted = spark.createDataFrame([(i,) for i in (3, 110, 500, 10**9)], "page_id long")
    by_id = {page_id: (html or "").encode() for page_id, _, html in rows}
    assert {r.page_id: bytes(r.payload) for r in fetch_pages(index, wanted).collect()} == {i: by_id[i] for i in (3, 110, 500)}


def test_plain_tools_read_the_files(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://e.com", f"body {i}" * 50) for i in range(30)], "page_id long, url string, html string").coalesce(1)
    index = write_archive(pages, str(tmp_path), frame_bytes=2000)
    file, = {r.file for r in index.collect()}
    with open(file, "rb") as stream:
        whole = zstandard.ZstdDecompressor().stream_reader(BytesIO(stream.read()), read_across_frames=True).read()
    reader = SeekableReader(file)
    frames = [reader.frame(i) for i in range(len(reader))]
    assert len(frames) > 3 and b"".join(frames) == whole
    for row in index.collect():
        assert parse_record(frames[row.frame], row.offset)[0][0] == row.page_id
        assert parse_record(frames[row.frame], row.offset)[1] == row.offset + row.length


def test_damaged_payloads_are_refused():
    record = format_record(1, "http://e.com", b"some payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        parse_record(record.replace(b"some payload", b"same payload"))


def test_empty_table(spark, tmp_path):
    index = write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert read_archive(index).collect() == []
