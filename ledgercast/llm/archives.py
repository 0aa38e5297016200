"""Web archives: convert legacy ARC files to WARC, and read WARC files.

An ARC file begins with a version block that names the fields of its record
header lines; each record then declares the length of its content.  Converted
records get the identifiers, times, types and digests that WARC asks for.
Records whose payload another record has too become revisits of that record.

Archives are read with Spark's binary file source and written with its text
writer, so they may lie in any store that Spark reaches.  Files are read one at
a time and unpacked as a stream.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgercast.plans.common import write_table

VERSION_FIELDS = {"1": "URL IP-address Archive-date Content-type Archive-length",
                  "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                       "Archive-length"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NUMBER_BITS = 62
ROWS, BYTES = 500, 8 << 20


@dataclass(frozen=True)
class ArcRecord:
    fields: dict[str, str]
    offset: int
    content: bytes


def _unpacked(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(file: io.BufferedIOBase) -> Iterator[ArcRecord]:
    """Records of an ARC file of version 1 or 2, without its version block.

    Header lines are split from the right after the address, since old crawlers
    left spaces in addresses.  Raises ``ValueError`` at a malformed header.
    """
    names: list[str] = []
    while True:
        line = file.readline()
        while line in (b"\n", b"\r\n"):
            line = file.readline()
        if not line:
            return
        offset = file.tell() - len(line)
        parts = line.decode("utf-8", "replace").rstrip("\r\n")
        if parts.startswith("filedesc://"):
            block = file.read(int(parts.rsplit(" ", 1)[1])).decode("utf-8", "replace").splitlines()
            version = block[0].split(" ")[0]
            names = (block[1] if len(block) > 1 and block[1] else VERSION_FIELDS[version]).split(" ")
            continue
        if not names:
            raise ValueError("an ARC file must begin with its version block")
        values = parts.rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"malformed ARC record header at byte {offset}: {parts[:200]}")
        yield ArcRecord(dict(zip(names, values)), offset, file.read(int(values[-1])))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their final blank line, and the payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = content.find(b"\r\n\r\n")
    return (content[:end + 4], content[end + 4:]) if end >= 0 else (content, b"")


def _header(headers: bytes, name: str) -> str | None:
    for line in headers.split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("latin-1")
    return None


def record_id(number: int, about: str) -> str:
    """A URN for a record that holds its number, so references need no lookup."""
    high = int.from_bytes(hashlib.sha1(about.encode()).digest()[:8], "big") & ~0xF000 | 0x8000
    return f"<urn:uuid:{uuid.UUID(int=high << 64 | 1 << 63 | number & (1 << NUMBER_BITS) - 1)}>"


def record_number(identifier: str) -> int:
    """The number in an identifier made by :func:`record_id`."""
    number = uuid.UUID(identifier[len("<urn:uuid:"):-1]).int & (1 << NUMBER_BITS) - 1
    return number - (1 << NUMBER_BITS) if number >> NUMBER_BITS - 1 else number


def _frames(rows: Iterator[tuple], columns: list[str], weigh) -> Iterator[pd.DataFrame]:
    """Rows in data frames of a bounded number of rows and bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weigh(row)
        if len(held) >= ROWS or size >= BYTES:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def read_arc(spark: SparkSession, path: str, number_header: str) -> DataFrame:
    """Records of all ARC files under ``path``.

    ``number`` comes from the HTTP header ``number_header``; records without it
    get one from a hash of their file and place.
    """
    columns = ["number", "url", "ip", "date", "media_type", "headers", "payload", "digest"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for name, content in zip(batch["path"], batch["content"]):
                    for r in arc_records(_unpacked(content)):
                        headers, payload = _split_http(r.content)
                        number = _header(headers, number_header)
                        place = hashlib.sha1(f"{name}:{r.offset}".encode()).digest()
                        yield (int(number) if number else int.from_bytes(place[:7], "big"), r.fields["URL"],
                               r.fields["IP-address"], r.fields["Archive-date"], r.fields["Content-type"], headers,
                               payload, payload_digest(payload))
        return _frames(rows(), columns, lambda r: len(r[6]))

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInPandas(parse, "number long, url string, ip string, date string, media_type string, headers binary, "
                                "payload binary, digest string"))


def convert(spark: SparkSession, source: str, target: str, number_header: str, least_bytes: int = 0) -> None:
    """Convert the ARC files under ``source`` into gzipped WARC files under ``target``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest number stays a response; the others become revisits of it.
    Equal payloads are found on digests alone.
    """
    records = read_arc(spark, source, number_header)
    kept = write_table(spark, records.where(F.length("payload") >= least_bytes).groupBy("digest")
                       .agg(F.max(F.struct("number", "url", "date")).alias("last"), F.count("*").alias("n")).where("n > 1")
                       .select("digest", F.col("last.number").alias("kept"), F.col("last.url").alias("kept_url"),
                               F.col("last.date").alias("kept_date")), "kept-payloads")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for r in batch.itertuples(index=False):
                    yield (_warc_record(r, least_bytes),)
        return _frames(rows(), ["value"], lambda r: len(r[0]))

    (records.join(kept, "digest", "left").mapInPandas(write, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target))


def _iso(date: str) -> str:
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def _warc_record(r, least_bytes: int) -> bytes:
    revisit = r.kept == r.kept and r.kept is not None and r.kept != r.number and len(r.payload) >= least_bytes
    block = r.headers if revisit else r.headers + r.payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {record_id(int(r.number), f'{r.url} {r.date}')}", f"WARC-Date: {_iso(r.date)}",
             f"WARC-Target-URI: {r.url}", f"WARC-IP-Address: {r.ip}",
             f"WARC-Payload-Digest: sha1:{r.digest}", f"WARC-Payload-Length: {len(r.payload)}",
             f"Content-Type: {'application/http; msgtype=response' if r.headers else r.media_type}",
             f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}",
                  f"WARC-Refers-To: {record_id(int(r.kept), f'{r.kept_url} {r.kept_date}')}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file."""
    while True:
        line = file.readline()
        while line == b"\r\n":
            line = file.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        yield fields, file.read(int(fields["Content-Length"]))


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the WARC files under ``path`` written by :func:`convert`.

    A response's payload is checked against its digest and length; a mismatch
    raises ``ValueError``.  Revisits have a null payload.
    """
    columns = ["number", "record_type", "url", "date", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for content in batch["content"]:
                    for fields, block in warc_records(_unpacked(content)):
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        size, refers = int(fields["WARC-Payload-Length"]), fields.get("WARC-Refers-To")
                        payload = None
                        if fields["WARC-Type"] == "response":
                            payload = _split_http(block)[1]
                            if len(payload) != size or payload_digest(payload) != digest:
                                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                        yield (record_number(fields["WARC-Record-ID"]), fields["WARC-Type"], fields["WARC-Target-URI"],
                               fields["WARC-Date"], size, digest, record_number(refers) if refers else None,
                               payload if with_payload else None)
        for frame in _frames(rows(), columns, lambda r: len(r[7] or b"")):
            yield frame.astype({"refers_to": "Int64"})

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInPandas(parse, "number long, record_type string, url string, date string, payload_bytes long, "
                                "payload_digest string, refers_to long, payload binary"))
