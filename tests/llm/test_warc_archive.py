"""Archives read back to what was written, with each payload stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid

import pytest

from salescope.llm.warc_archive import parse_records, read_archives, resolve_revisits, unzipped, write_archives
from salescope.session import run_folder

PAYLOADS = [
    None,
    "",
    "<p>one</p>",
    "tricky \r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    "ünï 漢字\r\n\r\n",
    "<p>one</p>",
    "x" * 3_000_000,
    "<p>one</p>",
    "\r\n\r\n",
]


def archive(spark, payloads, min_payload=0):
    folder = run_folder(spark, "test_archives")
    pages = spark.createDataFrame(
        [(i, f"http://example.com/a b\r\n{i}", p) for i, p in enumerate(payloads)],
        "id long, url string, payload string",
    )
    write_archives(pages, folder, "2025-01-01T00:00:00Z", min_payload)
    return read_archives(spark, folder)


@pytest.mark.parametrize("min_payload", [0, 5])
def test_round_trip(spark, min_payload):
    records = archive(spark, PAYLOADS, min_payload).persist()
    rows, resolved = ({r.id: r for r in frame.collect()} for frame in (records, resolve_revisits(records)))
    assert len(rows) == len(PAYLOADS)
    contents = [(p or "").encode() for p in PAYLOADS]
    for i, content in enumerate(contents):
        last = max(k for k, other in enumerate(contents) if other == content)
        first_class = last == i or len(content) < min_payload
        assert rows[i].record_type == ("response" if first_class else "revisit")
        assert rows[i].refers_to == (None if first_class else last)
        assert rows[i].payload == (content if first_class else None)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert resolved[i].payload_bytes == len(content)
        assert "\n" not in rows[i].url
    records.unpersist()


def test_files_of_several_gzip_members():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    for data in (gzip.compress(record) + gzip.compress(record), record * 2, gzip.compress(record * 2)):
        assert list(parse_records(unzipped(data))) == [({"warc-type": "response", "content-length": "4"}, b"abcd")] * 2


def test_no_pages(spark):
    folder = f"{run_folder(spark, 'test_archives')}/{uuid.uuid4().hex}"
    write_archives(spark.createDataFrame([], "id long, url string, payload string"), folder, "2025-01-01T00:00:00Z")
    assert read_archives(spark, folder).count() == 0


def test_missing_and_repeated_ids(spark):
    folder = run_folder(spark, "test_archives")
    rows = [(None, "a"), (None, "b"), (1, "b"), (2, "c"), (2, "c"), (3, "c"), (3, "d"), (4, "d")]
    pages = spark.createDataFrame([(i, None, p) for i, p in rows], "id long, url string, payload string")
    write_archives(pages, folder, "2025-01-01T00:00:00Z")
    found = resolve_revisits(read_archives(spark, folder)).collect()
    assert sorted((r.id or 0, r.refers_to or 0, r.payload_bytes) for r in found) == [
        (0, 0, 1), (0, 1, 1), (1, 0, 1), (2, 3, 1), (2, 3, 1), (3, 0, 1), (3, 4, 1), (4, 0, 1)
    ]
