"""WARC archives in which repeated payloads are stored once.

Records of equal payloads share a digest. Only digests and ids are shuffled to
find, for each payload, the record that stays a response; the others become
revisit records that refer to it and carry no payload. The archives are written
with new headers as Spark text output, one record per row, since a WARC record
is text followed by two line ends. Reading parses records by their declared
lengths and resolves each revisit to the response it names.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.bit_filter import bit_filter, may_be_member
from salescope.session import stored

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)
#: Bytes unpacked at a time, and records returned at a time.
CHUNK, ROWS = 1 << 23, 64


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary or text column as 32 upper-case base32 characters."""
    digits = F.sha1(payload)
    # 5 hex digits are 4 base32 digits; conv() writes those as 0-9A-V.
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(
        F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def mark_revisits(records: DataFrame, min_payload: int = 0) -> DataFrame:
    """``records`` (id, payload, ...) with payload_bytes, payload_digest and refers_to.

    Among equal payloads of at least ``min_payload`` bytes the largest id is the
    response, and refers_to of the others names it. It is NULL for responses. Records
    without an id refer to others, but none refers to them.

    Only ids and digests are shuffled to find the revisits. Payloads stay where they
    are, but for those that a filter of the revisits' digests lets pass.
    """
    payload = F.encode(F.coalesce("payload", F.lit("")), "UTF-8")
    digested = records.withColumns(
        {"payload_bytes": F.length(payload).cast("long"), "payload_digest": base32_sha1(payload)}
    )
    large = digested.where(F.col("payload_bytes") >= min_payload)
    originals = large.groupBy("payload_digest").agg(F.max("id").alias("_last"), F.count(F.lit(1)).alias("_n"))
    originals = originals.where("_n > 1 AND _last IS NOT NULL").select("payload_digest", "_last")
    originals = stored(originals.withColumn("_hash", F.xxhash64("payload_digest")), "revisits")
    known = bit_filter(originals, "_hash", originals.count())
    repeated = may_be_member(records.sparkSession, known, F.xxhash64("payload_digest"))
    joined = digested.where(repeated).join(originals.drop("_hash"), "payload_digest", "left")
    repeats = (F.col("payload_bytes") >= min_payload) & ~F.col("id").eqNullSafe(F.col("_last"))
    marked = joined.withColumn("refers_to", F.when(repeats, F.col("_last"))).drop("_last")
    kind = marked.schema["refers_to"].dataType
    return marked.unionByName(digested.where(~repeated).withColumn("refers_to", F.lit(None).cast(kind)))


def record_text(written_at: str) -> Column:
    """A whole WARC record but for its two closing line ends, from the columns of :func:`mark_revisits` and url."""
    revisit = F.col("refers_to").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    lines = lambda *parts: F.concat_ws(END, *parts)
    http = lines(
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("payload_bytes")),
        F.lit(END),
    )
    length = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    header = lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("id"))),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(
            F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20")
        ),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
        F.lit(END),
    )
    return F.concat(header, http, F.when(revisit, F.lit("")).otherwise(F.coalesce("payload", F.lit(""))))


def write_archives(
    pages: DataFrame, folder: str, written_at: str, min_payload: int = 0, records_per_file: int = 5_000
) -> None:
    """Write one record for each row of ``pages`` (id, url, payload) as gzipped archives into a new folder.

    A NULL payload is written as an empty one and a NULL id as an empty name.
    Repeated ids give records of the same name.
    """
    records = mark_revisits(pages.select("id", "url", "payload"), min_payload)
    text = records.select(record_text(written_at).alias("value"))
    text.write.option("lineSep", END * 2).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(folder)


def parse_records(data: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record in a stream of bytes."""
    buffer = bytearray()
    for piece in data:
        buffer += piece
        at = 0
        while (end := buffer.find(b"\r\n\r\n", at)) >= 0:
            head = bytes(buffer[at:end])
            block = end + 4
            until = block + int(LENGTH.search(head)[1])
            if len(buffer) < until + 4:
                break
            fields = (line.split(":", 1) for line in head.decode().split(END)[1:])
            yield {name.lower(): value.strip() for name, value in fields}, bytes(buffer[block:until])
            at = until + 4
        del buffer[:at]


def unzipped(data: bytes) -> Iterator[bytes]:
    """The content of a file of one or more gzip members, piece by piece; other content as it is."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    while data:
        member = zlib.decompressobj(31)
        while data and not member.eof:
            yield member.decompress(data, CHUNK)
            data = member.unconsumed_tail
        yield member.flush()
        data = member.unused_data


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``: id, url, record_type, payload_digest, refers_to and payload (NULL for revisits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "url", "record_type", "payload_digest", "refers_to", "payload"]
        bare = lambda value: int(found) if (found := (value or "")[len("<urn:record:") : -1]) else None
        rows = []
        schema = pa.schema(
            [
                ("id", pa.int64()),
                *((n, pa.string()) for n in names[1:4]),
                ("refers_to", pa.int64()),
                ("payload", pa.binary()),
            ]
        )
        for content in (c for batch in batches for c in batch.column(0)):
            for fields, block in parse_records(unzipped(content.as_py())):
                kind = fields["warc-type"]
                payload = None if kind == "revisit" else block.split(b"\r\n\r\n", 1)[1]
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                rows.append(
                    (
                        bare(fields["warc-record-id"]),
                        fields["warc-target-uri"],
                        kind,
                        digest,
                        bare(fields.get("warc-refers-to")),
                        payload,
                    )
                )
                if len(rows) == ROWS:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema
                    )
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        run, "id long, url string, record_type string, payload_digest string, refers_to long, payload binary"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` without payload but with payload_bytes, which a revisit takes from the response it refers to.

    A revisit whose response isn't in the archives has NULL. Where several responses
    have the same id, a revisit belongs to one with its own digest.
    """
    measured = stored(records.withColumn("_own", F.length("payload").cast("long")).drop("payload"), "revisits")
    responses = measured.where("record_type = 'response'").groupBy(
        F.col("id").alias("refers_to"), "payload_digest"
    ).agg(F.max("_own").alias("_its"))
    referred = measured.where("record_type = 'revisit'").select("refers_to", "payload_digest").distinct()
    needed = stored(responses.join(referred, ["refers_to", "payload_digest"]), "revisits")
    joined = measured.join(needed, ["refers_to", "payload_digest"], "left")
    return joined.withColumn("payload_bytes", F.coalesce("_own", "_its")).drop("_own", "_its")
