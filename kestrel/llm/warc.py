"""Web pages as WARC records in ZIP-packaged archives, written and read back.

An archive is a ZIP file with two stored members: ``archive/data.warc.gz``, one
gzip member per record, and ``indexes/index.cdxj``, one JSON line per record with
its offset and length.  A reader takes the ZIP directory, then the index, and
then only the byte ranges of the records, so nothing is extracted and the
records of one archive can be read by many tasks.

Of pages with equal payloads only one is stored as a response; the others are
revisit records that name it.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import files, zips
from kestrel.operators.materialize import materialize
from kestrel.session import shuffle_partitions

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive is closed after this many bytes of records.
ARCHIVE_BYTES = 256 << 20
#: Records that lie side by side are read at once up to this many bytes.
READ_BYTES = 8 << 20

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary")


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1) and ``refers_to``: the largest page_id with the same payload.

    ``refers_to`` is null for a page that is itself that page, for payloads
    under ``least`` bytes and for payloads without copies.
    """
    hashed = pages.withColumn("digest", F.sha1(F.encode("html", "utf-8"))) \
                  .withColumn("bytes", F.octet_length("html"))
    kept = (hashed.where(F.col("bytes") >= least)
                  .groupBy(F.col("digest").alias("d"), F.col("bytes").alias("b"))
                  .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") > 1).drop("copies"))
    # Adaptive execution splits a payload that a large part of the pages share.
    return (hashed.join(kept, (F.col("digest") == F.col("d")) & (F.col("bytes") == F.col("b")), "left")
                  .withColumn("refers_to", F.when(~F.col("kept").eqNullSafe(F.col("page_id")),
                                                  F.col("kept")))
                  .select("page_id", "url", "html", "digest", "refers_to"))


def _record(page_id, url, html: str, digest: str, refers_to, date: str) -> bytes:
    payload = html.encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{ID}{refers_to}>"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def _archive(rows: Iterator[tuple], folder: str, date: str) -> str | None:
    """Write rows into one new archive until it is full; None if there were none."""
    first = next(rows, None)
    if first is None:
        return None
    uri, stream = files.create(folder, ".wacz")
    with stream, zipfile.ZipFile(stream, "w") as packed:
        index, at = [], 0
        with packed.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as out:
            row = first
            while row is not None:
                record = gzip.compress(_record(*row, date), 6, mtime=0)
                out.write(record)
                index.append(json.dumps({"offset": at, "length": len(record)}))
                at += len(record)
                row = next(rows, None) if at < ARCHIVE_BYTES else None
        packed.writestr(zipfile.ZipInfo(INDEX), "".join(f"{line}\n" for line in index))
    return uri


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page; returns the table of written archives (archive).

    A null ``html`` is an empty payload; a null ``url`` writes no target URI.
    Rows that repeat a page_id are records of their own.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(v.as_py() for v in row) for b in batches for row in zip(*b.columns))
        while (uri := _archive(rows, folder, date)) is not None:
            yield pa.RecordBatch.from_pydict({"archive": [uri]})

    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return materialize(with_revisits(known).mapInArrow(write, "archive string"), "archives")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The byte ranges of an archive's records, side by side up to READ_BYTES."""
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            with files.open_ranges(uri) as file:
                found = zips.members(file)
                start = zips.data_start(file, found[RECORDS])
                lines = zips.read_at(file, zips.data_start(file, found[INDEX]), found[INDEX].size)
            runs: list[list[int]] = []
            for entry in map(json.loads, lines.splitlines()):
                at, end = start + entry["offset"], start + entry["offset"] + entry["length"]
                if runs and runs[-1][-1] == at and end - runs[-1][0] <= READ_BYTES:
                    runs[-1].append(end)
                else:
                    runs.append([at, end])
            yield pa.RecordBatch.from_pydict(
                {"archive": pa.array([uri] * len(runs)), "borders": pa.array(runs, pa.list_(pa.int64()))})


def _parsed(record: bytes) -> dict:
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][1 + len(ID):-1] or -1) if name in fields else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2]).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    anonymous = fields["WARC-Record-ID"] == f"<{ID}>"
    return {"page_id": None if anonymous else number("WARC-Record-ID"),
            "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives; payloads of revisits, or without ``payloads`` all, are null.

    The digest of each stored payload is checked.  Sizes and digests are those
    of the full payload, for revisits too.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, borders in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_ranges(uri) as file:
                    data = zips.read_at(file, borders[0], borders[-1] - borders[0])
                rows = [_parsed(data[a - borders[0]:b - borders[0]])
                        for a, b in zip(borders, borders[1:])]
                if not payloads:
                    rows = [row | {"payload": None} for row in rows]
                yield pa.RecordBatch.from_pylist(rows, schema)

    spark = archives.sparkSession
    spread = archives.mapInArrow(_ranges, "archive string, borders array<long>") \
                     .repartition(shuffle_partitions(spark))
    return spread.mapInArrow(read, RECORD_SCHEMA)
