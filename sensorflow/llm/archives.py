"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file opens with a version block, which decides what the header line of every record holds; the
line ends with the length of the record. A WARC record needs more than that: an identifier, a type, an ISO
time and a digest, which are worked out here. Archives are plain or compressed files that Spark reads and
writes, so any store that Spark knows will do; a file is the work of one task, and no record but the
current one is held apart from its file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.batches import materialise
from sensorflow.llm.copies import find_copies

# Header lines by version. Version 1: URL, address, time, content type, length. Version 2 has status,
# checksum, location, offset and file name before the length.
ARC_HEADERS = {
    1: re.compile(rb"(.*) (\S+) (\d{8,14}) (.*?) (\d+)\r?\n"),
    2: re.compile(rb"(.*) (\S+) (\d{8,14}) (.*?) \S+ \S+ \S+ \d+ \S+ (\d+)\r?\n"),
}
RECORD_SCHEMA = ("number long, url string, ip string, date string, content_type string, http binary, payload binary, "
                 "digest string, truncated boolean")
WARC_SCHEMA = ("number long, record_type string, url string, date string, refers_to long, http binary, payload binary, "
               "payload_bytes long, payload_digest string, intact boolean")
BATCH_BYTES = 4_000_000
MAX_NUMBER = (1 << 62) - 1
LINE_BREAK = re.compile(r"[\r\n]+")
RECORD_END = "\r\n\r\n"
FIRST_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(number: int) -> str:
    """A record's identifier, which holds its number; converting again gives the same one."""
    return f"<{uuid.UUID(int=0x73656e736f728000 << 64 | 2 << 62 | number).urn}>"


def record_number(identifier: str | None) -> int | None:
    """The number within an identifier."""
    return uuid.UUID(identifier.strip("<>")).int & MAX_NUMBER if identifier else None


def iso_date(stamp: str) -> str:
    """A 14-digit time in ISO form; missing digits count as the first moment, impossible times as 1970."""
    try:
        return datetime.strptime(stamp.ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return FIRST_DATE


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their closing blank line, and the payload; a block without them is all payload."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (b"", block)


def parse_arc(name: str, content: bytes) -> Iterator[tuple]:
    """Records of one ARC file, in the columns of ``read_arc``.

    Lines that are no header of the file's version are skipped, so reading goes on behind a record of wrong
    length. A record that ends early is marked; a file cut off inside compressed data ends before it.
    """
    stream, header = _opened(content), ARC_HEADERS[1]
    try:
        while True:
            at, line = stream.tell(), stream.readline()
            if not line:
                return
            if line.startswith(b"filedesc:"):
                block = stream.read(int(line.split()[-1]))
                header = ARC_HEADERS[int(block.split(maxsplit=1)[0])]
            elif found := header.fullmatch(line):
                url, ip, date, content_type = (part.decode("utf-8", "replace") for part in found.groups()[:4])
                length = int(found[5])
                block = stream.read(length)
                http, payload = _split_http(block)
                number = int.from_bytes(hashlib.sha1(f"{at} {name}".encode()).digest()[:8]) & MAX_NUMBER
                yield number, url, ip, date, content_type, http, payload, payload_digest(payload), len(block) < length
    except (EOFError, zlib.error):
        return


def parse_warc(name: str, content: bytes) -> Iterator[tuple]:
    """Responses, resources and revisits of one WARC file, in the columns of ``read_warc``."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        http, payload = _split_http(stream.read(int(fields["content-length"])))
        kind, stated = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind == "revisit":
            size, digest, payload = int(fields["warc-payload-length"]), stated, None
        elif kind in ("response", "resource"):
            size, digest = len(payload), payload_digest(payload)
        else:
            continue
        yield (record_number(fields["warc-record-id"]), kind, fields.get("warc-target-uri"), fields["warc-date"],
               record_number(fields.get("warc-refers-to")), http, payload, size, digest, digest == stated)


def _read(spark: SparkSession, path: str | list[str], parse, schema: str) -> DataFrame:
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                for row in parse(name, content):
                    rows.append(row)
                    held += 500 + sum(len(value) for value in row if isinstance(value, bytes))
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
        yield pd.DataFrame(rows, columns=names, dtype=object)

    names = [column.split()[0] for column in schema.split(", ")]
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInPandas(records, schema)


def read_arc(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the ARC files in one folder or several, of either version, plain or compressed.

    Returns for each record ``number`` (from its file and place; put another unique number up to 2 ** 62 there
    to have it in the WARC identifiers), ``url``, ``ip``, ``date`` (14 digits), ``content_type``, ``http``
    (headers, empty for other protocols), ``payload``, its ``digest`` and whether it was ``truncated``.
    """
    return _read(spark, path, parse_arc, RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read what ``write_warc`` wrote.

    Size and digest are those of the full payload: worked out again where the record holds it, and taken from
    the headers of revisits. ``intact`` tells whether the digest is the one that the headers state.
    """
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def write_warc(records: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write records with the columns of ``read_arc`` as compressed WARC files to a new folder.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest number is
    kept whole and the others become revisits of it, without their payload. Null texts count as empty, null
    dates as 1970. ``records`` is read twice.
    """
    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        about = b"software: sensorflow\r\nformat: WARC File Format 1.1\r\n"
        yield pd.DataFrame({"record": [_headers({"WARC-Type": "warcinfo", "WARC-Date": FIRST_DATE, "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                                                 "Content-Type": "application/warc-fields", "Content-Length": len(about)}) + about]})
        for batch in batches:
            yield pd.DataFrame({"record": [warc_record(row) for row in batch.to_dict("records")]})

    signed = materialise(records.where(F.length("payload") >= min_revisit_bytes).select(F.col("number").alias("id"), "digest"))
    revisits = find_copies(signed, F.max).select(F.col("id").alias("number"), F.col("keep_id").alias("refers_to"))
    # Numbers travel as text, because pandas would round long ones beside nulls.
    typed = records.join(revisits, "number", "left").withColumns({
        "number": F.col("number").cast("string"), "refers_to": F.col("refers_to").cast("string"), "length": F.length("payload"),
        "payload": F.when(F.col("refers_to").isNull(), F.col("payload"))})
    typed.mapInPandas(lay_out, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", RECORD_END).option("compression", "gzip").text(path)


def _headers(fields: dict) -> bytes:
    lines = [f"{name}: {LINE_BREAK.sub(' ', str(value))}\r\n" for name, value in fields.items() if value is not None]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode()


def warc_record(row: dict) -> bytes:
    """Headers and block of one record, without the blank lines that end it."""
    revisit, http = row["refers_to"] is not None, row["http"] or b""
    block = http if revisit else http + (row["payload"] or b"")
    kind = "revisit" if revisit else "response" if http else "resource"
    return _headers({
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(int(row["number"])),
        "WARC-Date": iso_date(row["date"] or ""),
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Payload-Length": 0 if pd.isna(row["length"]) else int(row["length"]),
        "WARC-Refers-To": record_id(int(row["refers_to"])) if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Truncated": "unspecified" if row["truncated"] else None,
        "Content-Type": "application/http; msgtype=response" if http else row["content_type"] or "application/octet-stream",
        "Content-Length": len(block),
    }) + block
