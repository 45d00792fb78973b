"""Converts legacy ARC web archives to WARC, storing repeated payloads once.

An ARC file begins with a version block that names the fields of its header
lines: five in version 1, ten in version 2.  Each header line ends with the
length of the record that follows.  The converter makes up what WARC asks for
and ARC lacks: record ids (from file name and record number, so a repeated
run gives the same ones), ISO dates, record types and payload digests.

The archives are read twice and their contents are never shuffled.  The first
pass digests every payload; Spark finds the first record of each digest among
these narrow rows; the second pass writes one WARC per ARC, in which later
copies are ``revisit`` records without their payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_FIELDS = {"1": 5, "2": 10}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCAN_SCHEMA = "arc string, number long, digest string, n_bytes long, rank long"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, date string, "
                 "http_header string, payload_digest string, payload_bytes long, refers_to string")


class ArcRecord(NamedTuple):
    url: str
    ip: str
    date: str
    mime: str
    content: bytes

    @property
    def http_header(self) -> bytes:
        """Status line and HTTP fields, if the record holds an HTTP response."""
        if not self.content.startswith(b"HTTP/"):
            return b""
        end = self.content.find(b"\r\n\r\n")
        return self.content[:end + 4] if end >= 0 else self.content

    @property
    def payload(self) -> bytes:
        return self.content[len(self.http_header):]


def open_input(path: str) -> BinaryIO:
    filesystem, local = pa.fs.FileSystem.from_uri(path)
    stream = filesystem.open_input_stream(local, compression=None)
    return gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else io.BufferedReader(stream)


def open_output(path: str):
    filesystem, local = pa.fs.FileSystem.from_uri(path)
    return filesystem.open_output_stream(local, compression=None)


def read_line(stream: BinaryIO) -> bytes:
    """The next line with anything on it, without its end; empty at the end of the file."""
    while line := stream.readline():
        if line.strip():
            return line.rstrip(b"\r\n")
    return b""


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Records of an ARC file, its version block first.

    A truncated last record is an error, as is an unknown version.
    """
    line = read_line(stream)
    if not line:
        return
    fields = None
    while line:
        # Only a page's URL can hold spaces, so its fields are counted from the right.  The
        # version block comes before the number of fields is known, and has no such URL.
        header = line.decode("utf-8", "replace")
        url, ip, date, mime, *_, length = header.rsplit(" ", fields - 1) if fields else header.split()
        content = stream.read(int(length))
        if len(content) < int(length):
            raise ValueError(f"record of {url} is cut off: {len(content)} of {length} bytes")
        if fields is None:
            fields = HEADER_FIELDS[content.split(b" ", 1)[0].decode()]
        yield ArcRecord(url, ip, date, mime, content)
        line = read_line(stream)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(arc: str, number: int) -> str:
    name = arc.rsplit("/", 1)[-1]
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}>"


def warc_record(arc: str, number: int, record: ArcRecord, refers_to: str | None) -> bytes:
    """One WARC record with the fields that the ARC header lacks."""
    d = record.date.ljust(14, "0")
    fields = {"WARC-Record-ID": record_id(arc, number),
              "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"}
    content = record.content
    if number == 0:
        fields |= {"WARC-Type": "warcinfo", "WARC-Filename": arc.rsplit("/", 1)[-1],
                   "Content-Type": "application/warc-fields"}
        content = b"description: converted from ARC\r\n"
    else:
        kind = "response" if record.http_header else "resource"
        fields |= {"WARC-Type": "revisit" if refers_to else kind, "WARC-Target-URI": record.url,
                   "WARC-IP-Address": record.ip,
                   "WARC-Payload-Digest": f"sha1:{digest(record.payload)}",
                   "Payload-Length": str(len(record.payload)),
                   "Content-Type": ("application/http; msgtype=response" if record.http_header
                                    else record.mime)}
        if refers_to:
            fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": refers_to}
            content = record.http_header
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(content)}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + content + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and content of every record of a WARC file."""
    while read_line(stream):
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))


def scan_archives(arcs: DataFrame, rank_field: str | None = None) -> DataFrame:
    """Digest and length of every payload in the ARC files of ``arcs`` (column ``arc``).

    ``rank`` is the whole number in the HTTP field ``rank_field``, if there is one.
    """
    wanted = re.compile(rb"(?im)^%s: *(-?\d+)" % re.escape(rank_field or "").encode())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arc in (a for b in batches for a in b.column(0).to_pylist()):
            rows = []
            with open_input(arc) as stream:
                for number, record in enumerate(read_arc(stream)):
                    if number:
                        rank = wanted.search(record.http_header) if rank_field else None
                        rows.append((arc, number, digest(record.payload), len(record.payload),
                                     int(rank[1]) if rank else None))
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["arc", "number", "digest", "n_bytes", "rank"])

    return arcs.select("arc").mapInArrow(scan, SCAN_SCHEMA)


def find_copies(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records whose payload another record has first: arc, number, first_arc, first_number.

    First is the lowest rank, then file and position; records without a rank
    come last.  Payloads under ``least_bytes`` are never copies.
    """
    records = records.filter(F.col("n_bytes") >= least_bytes)
    place = F.struct(F.col("rank").isNull(), "rank", "arc", "number")
    firsts = (records.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "first"))
    return (records.join(firsts, "digest")
            .filter((F.col("arc") != F.col("first.arc")) | (F.col("number") != F.col("first.number")))
            .select("arc", "number", F.col("first.arc").alias("first_arc"),
                    F.col("first.number").alias("first_number")))


def convert_archives(arcs: DataFrame, folder: str, rank_field: str | None = None,
                     least_bytes: int = 0) -> DataFrame:
    """Write one gzipped WARC per ARC file under ``folder``; returns arc and warc paths.

    A task names its files after its own attempt and Spark commits the names,
    so files of lost or repeated tasks are never read.  No archives: no files.
    """
    spark = arcs.sparkSession
    scan_archives(arcs, rank_field).write.parquet(f"{folder}/records")
    records = spark.read.schema(SCAN_SCHEMA).parquet(f"{folder}/records")
    starts = arcs.selectExpr("arc", "0L AS number", "CAST(NULL AS string) AS first_arc",
                             "CAST(NULL AS long) AS first_number")
    steps = (starts.unionByName(find_copies(records, least_bytes))
             .repartitionByRange(max(arcs.count(), 1), "arc").sortWithinPartitions("arc", "number"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for arc, copies in groupby(rows, itemgetter(0)):
            stem = arc.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".arc")
            path = f"{folder}/{stem}-{uuid.uuid4().hex[:12]}.warc.gz"
            next(copies)
            copy = next(copies, None)
            with open_input(arc) as stream, open_output(path) as out:
                for number, record in enumerate(read_arc(stream)):
                    first = None
                    if copy and copy[1] == number:
                        first, copy = record_id(*copy[2:]), next(copies, None)
                    out.write(gzip.compress(warc_record(arc, number, record, first), 3, mtime=0))
            yield pa.record_batch({"arc": [arc], "warc": [path]})

    steps.mapInArrow(convert, "arc string, warc string").write.parquet(f"{folder}/index")
    return spark.read.schema("arc string, warc string").parquet(f"{folder}/index")


def read_archives(warcs: DataFrame) -> DataFrame:
    """The records (but not the contents) of the WARC files in column ``warc``."""
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            rows = []
            with open_input(path) as stream:
                for fields, content in read_warc(stream):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    http = content[:content.find(b"\r\n\r\n") + 4] if content[:5] == b"HTTP/" else b""
                    held = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] != "revisit" and digest(content[len(http):]) != held:
                        raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} "
                                         "does not match its digest")
                    rows.append((fields["WARC-Record-ID"], fields["WARC-Type"],
                                 fields["WARC-Target-URI"], fields["WARC-Date"],
                                 http.decode("utf-8", "replace"), held,
                                 int(fields["Payload-Length"]), fields.get("WARC-Refers-To")))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return warcs.select("warc").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(arcs: DataFrame, folder: str, id_field: str = "X-Page-Id") -> DataFrame:
    """Convert ARC files of pages and report each page as the WARC files hold it.

    The HTTP field ``id_field`` numbers the pages.  Of pages with the same
    payload the one with the smallest number is kept whole.  Returns page_id,
    payload_bytes, payload_digest, record_type and refers_to (a page_id).
    """
    warcs = convert_archives(arcs, folder, rank_field=id_field)
    page = F.regexp_extract("http_header", rf"(?i)\r\n{id_field}: *(-?\d+)", 1)
    read = read_archives(warcs).withColumn("page_id", F.when(page != "", page).cast("long"))
    read.write.parquet(f"{folder}/pages")
    pages = warcs.sparkSession.read.schema(read.schema).parquet(f"{folder}/pages")
    targets = (pages.join(pages.select(F.col("refers_to").alias("record_id")).distinct(),
                          "record_id", "left_semi")
               .select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    revisits = pages.join(targets, "refers_to").select(*columns, F.col("first_page").alias("refers_to"))
    others = pages.filter("refers_to IS NULL").select(*columns, F.lit(None).cast("long").alias("refers_to"))
    return others.unionByName(revisits)
