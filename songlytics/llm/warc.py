"""Write web archives and read them back, damaged ones included.

An archive is a series of WARC records, each in a gzip member of its own, several
to a member, or not compressed at all. The reader checks every record: the
member's checksum, the version line, the declared length and the payload digest.
Where a check fails it searches on for the next member or version line, whichever
comes first, takes up reading there, and reports the bytes it passed over as a
quarantined gap. Nothing is assumed about an archive as a whole, so damage to one
line costs one record. A damaged member gives the records before the damage.

A payload that several pages share is stored once, in the record of the page
with the largest id; the others are ``revisit`` records that refer to it.

Archives are written and read through Spark, so they may lie in any store that
Spark knows, and a task that is repeated leaves no partial file.

Nulls and repeats: a null payload is stored as an empty one. A null id is left
out of the record and read back as null. Repeated rows of the page that holds a
payload each store it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from songlytics.llm.tables import corpus_table
from songlytics.session import materialize, new_work_dir

MIN_SHARED_BYTES = 1000
RECORDS_PER_FILE = 5000
GZIP_START = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
READ_BYTES = 1 << 16
PAGE_URN = "urn:page:"

RECORD_SCHEMA = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
#: A member ends with the top byte of its size, zero below 16 MB; an empty member ends larger ones.
LAST_BYTE = b"\0"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


@dataclass
class Record:
    """One record, or a quarantined gap if ``problem`` is set.

    Records of one gzip member share its place. Those saved from a damaged member
    have size 0, as its bytes are in the gap that follows.
    """

    start: int
    size: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes = b""
    payload_bytes: int = 0


def record_bytes(kind: str, page: int | None, holder: int | None, url: str | None, payload: bytes, digest: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<{PAGE_URN}{'' if page is None else page}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if kind == "revisit":
        fields += [("WARC-Refers-To", f"<{PAGE_URN}{holder}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()
    return member if member.endswith(LAST_BYTE) else member + EMPTY_MEMBER


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``at``; raises ValueError if it is damaged."""
    version = VERSION_LINE.match(data, at)
    end = data.find(b"\r\n\r\n", at)
    if not version or end < 0:
        raise ValueError("no complete header")
    lines = data[version.end():end].decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no length")
    stop = end + 4 + int(size)
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    return headers, data[end + 4:stop], stop + 4


def _digest(headers: dict[str, str]) -> str | None:
    """The declared SHA-1 of the payload in hex; None if there is none or it is of another kind."""
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1":
        return None
    if re.fullmatch("[A-Za-z2-7]{32}", digest):
        return base64.b32decode(digest.upper()).hex()
    return digest.lower() if re.fullmatch("[0-9A-Fa-f]{40}", digest) else None


def _checked(start: int, size: int, headers: dict[str, str], block: bytes) -> Record:
    """The record with its payload: the body of an HTTP message, or the whole block of other records."""
    http, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    if headers.get("warc-type") == "revisit":
        declared = re.search(rb"(?i)content-length: *([0-9]+)", http)
        return Record(start, size, None, headers, b"", int(declared[1]) if declared else 0)
    if _digest(headers) not in (None, hashlib.sha1(payload).hexdigest()):
        raise ValueError("wrong payload digest")
    return Record(start, size, None, headers, payload, len(payload))


def _unpacked(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member at ``at``, and what is wrong with it."""
    reader, parts, end = zlib.decompressobj(31), [], at
    try:
        while not reader.eof and end < len(data):
            parts.append(reader.decompress(data[end:end + READ_BYTES]))
            end = min(end + READ_BYTES, len(data))
    except zlib.error:
        return b"".join(parts), end, "damaged member"
    return b"".join(parts), end - len(reader.unused_data), None if reader.eof else "cut-off member"


def _records_at(data: bytes, at: int) -> tuple[list[Record], int, str | None]:
    """What is stored at ``at``, where it ends, and what is wrong with it."""
    if data.startswith(GZIP_START, at):
        content, end, problem = _unpacked(data, at)
        inside = list(salvage(content))
        if problem or (content and not any(r.headers for r in inside)):
            saved = [replace(r, start=at, size=0) for r in inside if r.headers]
            return saved, end, problem or inside[0].problem
        return [replace(r, start=at, size=end - at) for r in inside], end, None
    try:
        headers, block, end = _parse(data, at)
        return [_checked(at, end - at, headers, block)], end, None
    except ValueError as e:
        return [], at, str(e)


def salvage(data: bytes) -> Iterator[Record]:
    """Every sound record of an archive in order, and the gaps between them."""
    at, gap, problem = 0, None, None
    member = version = -1  # the next of each, searched for once

    while at < len(data):
        found, end, wrong = _records_at(data, at)
        if wrong is None and gap is not None:
            yield Record(gap, at - gap, problem)
            gap = None
        yield from found
        if wrong is None:
            at = end
            continue
        if gap is None:
            gap, problem = at, wrong
        if member <= at:
            member = data.find(GZIP_START, at + 1) % (len(data) + 1)  # -1 becomes the end
        if version <= at:
            line = VERSION_LINE.search(data, at + 1)
            version = line.start() if line else len(data)
        at = min(member, version)
    if gap is not None:
        yield Record(gap, len(data) - gap, problem)


def write_archives(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``."""
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", body.alias("body"), F.sha1(body.cast("binary")).alias("digest"))
    shared = (rows.where(F.octet_length("body") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(materialize(spark, shared), "digest", "left").select("page_id", "url", "body", "digest", "holder")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                members = []
                for page, url, text, digest, holder in zip(*[c.to_pylist() for c in batch.slice(start, 256).columns]):
                    kind = "response" if holder is None or page == holder else "revisit"
                    members.append(record_bytes(kind, page, holder, url, text.encode(), digest)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    # The text writer puts its line separator after each row: the last byte of every member.
    members = rows.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
    (members.write.option("lineSep", LAST_BYTE.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _page(urn: str) -> int | None:
    number = urn.strip("<>").removeprefix(PAGE_URN)
    return int(number) if re.fullmatch(r"-?[0-9]+", number) else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``; gaps have a ``problem``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits, which hold none. Without ``payloads`` the bytes stay in the task.
    """
    def row(file: str, record: Record) -> tuple:
        h = record.headers or {}
        return (file, record.start, record.size, record.problem, h.get("warc-type"), _page(h.get("warc-record-id", "")),
                _page(h.get("warc-refers-to", "")), h.get("warc-target-uri"), record.payload_bytes,
                _digest(h), record.payload if payloads else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                found = (row(file.as_py(), r) for r in salvage(content.as_py()))
                while part := list(itertools.islice(found, 256)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*part), RECORD_SCHEMA)], schema=RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe the record of each page."""
    path = new_work_dir(spark, "archives")
    write_archives(spark, corpus_table(spark, data_dir, "pages"), path)
    return (read_archives(spark, path, payloads=False).where("problem IS NULL")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
