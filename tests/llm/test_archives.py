"""ARC archives converted to WARC and read back. All archives here are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from sensorflow.llm.archives import RECORD_SCHEMA, iso_date, parse_arc, read_arc, read_warc, record_id, record_number, write_warc

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAYLOADS = [b"<p>one</p>", b"", b"two\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nthree", b"\xff\xfe\x00 raw", b"<p>one</p>", "ünï\n".encode() * 5000, b"", b"<p>one</p>"]


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    extra = b" 200 - - 0 x.arc" if version == 2 else b""
    block = b"%d 0 Made-up\nURL IP-address and so on\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20200102030405 text/plain%s %d\n%s\n" % (extra, len(block), block)
    for url, body in records:
        out += b"%s 10.0.0.1 20200102030405 text/html; charset=x%s %d\n%s\n" % (url.encode(), extra, len(body), body)
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_headers_of_both_versions(version):
    rows = list(parse_arc("x", arc(version, [("http://a.org/with space", HTTP + b"body"), ("dns:a.org", b"10.0.0.9")])))
    assert [(r[1], r[2], r[3], r[4], r[5], r[6], r[8]) for r in rows] == [
        ("http://a.org/with space", "10.0.0.1", "20200102030405", "text/html; charset=x", HTTP, b"body", False),
        ("dns:a.org", "10.0.0.1", "20200102030405", "text/html; charset=x", b"", b"10.0.0.9", False)]


def test_damaged_archives():
    whole = arc(1, [("http://a.org/", b"first"), ("http://b.org/", b"second")])
    assert [(r[6], r[8]) for r in parse_arc("x", whole[:-4])] == [(b"first", False), (b"sec", True)]
    short = whole.replace(b"charset=x 5\n", b"charset=x 3\n")
    assert [r[6] for r in parse_arc("x", short)] == [b"fir", b"second"]
    assert [r[6] for r in parse_arc("x", gzip.compress(whole[:-9]) + gzip.compress(whole)[:40])][:1] == [b"first"]
    assert list(parse_arc("x", b"")) == []


def test_round_trip_of_equal_odd_and_raw_payloads(spark, workdir):
    os.mkdir(f"{workdir}/arc")
    for version in (1, 2):
        with open(f"{workdir}/arc/{version}.arc.gz", "wb") as file:
            own = [(f"http://a.org/{i}", HTTP + p) for i, p in enumerate(PAYLOADS) if i % 2 == version - 1]
            file.write(gzip.compress(arc(version, own)))
    number = F.regexp_extract("url", r"(\d+)$", 1).cast("long") + (1 << 60)
    write_warc(read_arc(spark, f"{workdir}/arc").withColumn("number", number), f"{workdir}/warc", min_revisit_bytes=1)
    got = {r.number - (1 << 60): r for r in read_warc(spark, f"{workdir}/warc").collect()}
    assert sorted(got) == list(range(len(PAYLOADS)))
    for i, payload in enumerate(PAYLOADS):
        last = max(j for j, p in enumerate(PAYLOADS) if p == payload)
        revisit = payload != b"" and last != i
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and got[i].intact
        assert (got[i].payload_bytes, got[i].record_type, got[i].url) == (len(payload), "revisit" if revisit else "response", f"http://a.org/{i}")
        assert got[i].refers_to == (last + (1 << 60) if revisit else None) and got[i].date == "2020-01-02T03:04:05Z"
        assert revisit or bytes(got[i].payload) == payload


def test_every_file_follows_the_format(spark, workdir):
    rows = [(i, f"http://a.org/\r\nX: {i}", None, None, None, HTTP, p, str(len(p)), None) for i, p in enumerate(PAYLOADS)]
    write_warc(spark.createDataFrame(rows, RECORD_SCHEMA), f"{workdir}/warc")
    for name in (n for n in os.listdir(f"{workdir}/warc") if n.endswith(".gz")):
        data = gzip.open(f"{workdir}/warc/{name}").read()
        first = True
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
            assert head.startswith(b"WARC/1.1\r\nWARC-Type: " + (b"warcinfo" if first else b"re")) and b"\r\nX:" not in head
            assert rest[length:length + 4] == b"\r\n\r\n"
            data, first = rest[length + 4:], False


def test_identifiers_times_and_empty_tables(spark, workdir):
    assert record_number(record_id(0)) == 0 and record_number(record_id((1 << 62) - 1)) == (1 << 62) - 1
    assert (iso_date("202001020304"), iso_date("99999999999999"), iso_date("")) == ("2020-01-02T03:04:00Z", "1970-01-01T00:00:00Z", "1970-01-01T00:00:00Z")
    write_warc(spark.createDataFrame([], RECORD_SCHEMA), f"{workdir}/none")
    assert read_warc(spark, f"{workdir}/none").count() == 0
