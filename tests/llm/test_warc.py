"""ARC files of both versions, made up for the test, through the WARC converter and back."""

import base64
import gzip
import hashlib
import io

import pytest

from ridelake.llm.warc import archived_pages, convert_archives, read_archives, read_arc

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
             "Archive-length"}


def arc_file(version, records):
    about = f"{version} 0 test\n{FIELDS[version]}\n".encode()
    more = {1: "", 2: " 200 - - 0 f.arc"}[version]
    parts = [f"filedesc://f.arc 0.0.0.0 20010203 text/plain{more} {len(about)}\n".encode() + about]
    for url, mime, content in records:
        parts.append(f"{url} 192.0.2.7 20010203040506 {mime}{more} {len(content)}\n".encode() + content)
    return b"\n\n".join(parts) + b"\n"


def page(number, html):
    return (f"http://a.example/{number} with space", "text/html",
            f"HTTP/1.1 200 OK\r\nX-Page-Id: {number}\r\n\r\n".encode() + html)


def test_round_trip_with_revisits(spark, tmp_path):
    pages = {9: b"same", 3: b"same", 4: b"", 5: b"", 6: "é\r\n\r\nWARC/1.1\r\n".encode(), 7: b"same"}
    (tmp_path / "one.arc").write_bytes(arc_file(1, [page(n, pages[n]) for n in (9, 4, 6)]))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc_file(2, [page(n, pages[n]) for n in (3, 5, 7)])))
    (tmp_path / "none.arc").write_bytes(b"")
    arcs = spark.createDataFrame([(f"{tmp_path}/{n}",) for n in ("one.arc", "two.arc.gz", "none.arc")], "arc string")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(arcs, f"{tmp_path}/out").collect()}
    first = {9: 3, 7: 3, 5: 4}
    assert got == {n: (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
                       "revisit" if n in first else "response", first.get(n)) for n, html in pages.items()}


def test_only_the_first_record_is_a_version_block(spark, tmp_path):
    html = page(1, b"x")
    (tmp_path / "a.arc").write_bytes(arc_file(2, [("filedesc://b.arc", *html[1:]), page(2, b"y")]))
    found = archived_pages(spark.createDataFrame([(f"{tmp_path}/a.arc",)], "arc string"), f"{tmp_path}/out")
    assert sorted((r.page_id, r.record_type) for r in found.collect()) == [(1, "response"), (2, "response")]


def test_records_without_http_become_resources(spark, tmp_path):
    (tmp_path / "dns.arc").write_bytes(arc_file(1, [("dns:a.example", "text/dns", b"a.example. 1 IN A 192.0.2.7\n")]))
    warcs = convert_archives(spark.createDataFrame([(f"{tmp_path}/dns.arc",)], "arc string"), f"{tmp_path}/out")
    row = read_archives(warcs).first()
    assert (row.record_type, row.target_uri, row.date) == ("resource", "dns:a.example", "2001-02-03T04:05:06Z")
    assert convert_archives(warcs.limit(0).withColumnRenamed("warc", "x"), f"{tmp_path}/none").count() == 0


def test_cut_off_record_is_an_error():
    with pytest.raises(ValueError):
        list(read_arc(io.BytesIO(arc_file(1, [page(1, b"long enough")])[:-8])))
