"""WARC archives: write pages as records, and read archives back even where they are damaged.

Writing is a Spark job: records are composed with SQL functions and go through Spark's own file writer, so a
lost executor leaves no half-written archive. Every record is a gzip member of its own, so damage to one leaves the
others readable. Pages with equal payloads are stored once; the others become revisit records that refer to it.

Reading never gives up on a file. Where a record or a gzip member fails its checks (version line, length,
record end, payload digest), the reader looks for the next member or version line that passes, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

EMPTY_DATE = "1970-01-01T00:00:00Z"
RECORDS_PER_FILE = 5_000
MEMBER_START = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
# An empty gzip member; like nearly all members it ends with a zero byte.
EMPTY_MEMBER = zlib.compress(b"", wbits=31)
STEP_BYTES = 1 << 20
FEED_BYTES = 1 << 14
RECORD_URN = "urn:page:"

RECORD_COLUMNS = pa.schema([
    ("file", pa.string()), ("at", pa.int64()), ("gap_bytes", pa.int64()), ("problem", pa.string()),
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32: every five hex digits are four base-32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    # conv() counts 0-9A-V, the archive format A-Z2-7.
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least_shared_bytes: int = 0, date: str = EMPTY_DATE) -> None:
    """Write one record per page as gzipped archives under ``path``; Spark names the files ``.txt``.

    Of pages with equal payloads of ``least_shared_bytes`` or more, that with the smallest id becomes the response, and
    the others revisits of it. A null page is an empty payload. Line breaks in a url are dropped. Repeated rows become
    a record each; with equal ids, all of them are responses. ``date`` is each record's WARC-Date.
    """
    payload = F.coalesce(html_col, F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"), F.coalesce(
        F.regexp_replace(url_col, r"[\x00-\x1F]", ""), F.lit("")).alias("url"), payload.alias("payload"),
        F.octet_length(payload).alias("size"), sha1_base32(payload).alias("digest"))
    first = rows.where(F.col("size") >= least_shared_bytes).groupBy("digest", "size").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").select(
        F.col("digest").alias("d"), F.col("size").alias("s"), "first")
    rows = rows.join(first, (F.col("digest") == F.col("d")) & (F.col("size") == F.col("s")), "left")
    revisit = F.coalesce(F.col("first") != F.col("key"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Record-ID: <{RECORD_URN}"), F.coalesce("id", F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"\r\nWARC-Refers-To: <{RECORD_URN}"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = rows.select(F.concat(header, body, F.lit(RECORD_END.decode())).cast("binary").alias("record"))
    # The text writer puts a separator after each row: the zero byte that packed_record leaves out.
    records.mapInArrow(_pack_records, "member binary").select(F.col("member").cast("string")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def packed_record(record: bytes) -> bytes:
    """A record as a gzip member, without the zero byte at its end.

    A member ends with the highest byte of its length. From 16 MiB on that may not be zero; an empty member follows then.
    """
    member = zlib.compress(record, wbits=31)
    return (member if member.endswith(b"\0") else member + EMPTY_MEMBER)[:-1]


def _pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for record in batch.column(0):
            held.append(packed_record(record.as_py()))
            size += len(held[-1])
            if size > STEP_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["member"])
                held, size = [], 0
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["member"])


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines[1:]) if colon}


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at ``at`` and where it ends, or what is wrong with it."""
    if not VERSION_LINE.match(data, at):
        return "no version line"
    head_end = data.find(RECORD_END, at)
    headers = _headers(data[at:head_end]) if head_end >= 0 else {}
    length = headers.get("content-length", "")
    if not length.isdecimal():
        return "no length"
    begin = head_end + len(RECORD_END)
    end = begin + int(length)
    if data[end:end + len(RECORD_END)] != RECORD_END:
        return "no record end at its length"
    block = data[begin:end]
    http, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(RECORD_END)
        http = _headers(top)
    kind, stated = headers.get("warc-type", ""), headers.get("warc-payload-digest", "")
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":
        size, digest, payload = int(http.get("content-length") or 0), stated.removeprefix("sha1:"), None
    elif stated.startswith("sha1:") and stated != f"sha1:{digest}":
        return "payload digest differs"
    return {"record_id": headers.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": headers.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload}, end + len(RECORD_END)


def _gap(at: int, end: int, problem: str) -> dict:
    return {"at": at, "gap_bytes": end - at, "problem": problem}


def _records(data: bytes, base: int = 0, packed: bool = False) -> Iterator[dict]:
    """All sound records of plain data, and the gaps between them. Within a gzip member all share its place."""
    at = 0
    while at < len(data):
        found = _record(data, at)
        if isinstance(found, tuple):
            yield found[0] | {"at": base if packed else base + at}
            at = found[1]
            continue
        after = at + 1
        while (following := VERSION_LINE.search(data, after)) and isinstance(_record(data, following.start()), str):
            after = following.start() + 1
        end = following.start() if following else len(data)
        yield _gap(base if packed else base + at, base + end if not packed else base + end - at, found)
        at = end


def _unpack(content: bytes, at: int) -> tuple[bytes, int | None, bool]:
    """What a gzip member holds, where it ends (None where it is damaged), and whether only its checksum is wrong."""
    member, out, fed = zlib.decompressobj(31), [], at
    try:
        while not member.eof and fed < len(content):
            out.append(member.decompress(content[fed:fed + FEED_BYTES]))
            fed += FEED_BYTES
    except zlib.error:
        # An error drops all that its call has unpacked: repeat the sound part, and go on byte by byte.
        member = zlib.decompressobj(31)
        out = [member.decompress(content[at:fed])]
        try:
            for i in range(fed, min(fed + FEED_BYTES, len(content))):
                out.append(member.decompress(content[i:i + 1]))
        except zlib.error as problem:
            return b"".join(out), None, "data check" in str(problem) or "length check" in str(problem)
    return b"".join(out), min(fed, len(content)) - len(member.unused_data) if member.eof else None, False


def read_archive(content: bytes) -> Iterator[dict]:
    """Records and gaps of one archive, plain or gzipped, in file order.

    A gap has ``problem`` and ``gap_bytes`` set; ``at`` is the place in the file. What a damaged gzip member held
    before the damage is still read. Where only its checksum is wrong, its records are read if one of them fails its own
    checks and so shows where the damage is; otherwise any of them could be wrong, and none is.
    """
    at = 0
    while at < len(content):
        if not content.startswith(MEMBER_START, at):
            # Plain data up to the next member that opens with a record, if there is one.
            end = _next_member(content, at)
            yield from _records(content[at:end], at)
            at = end
            continue
        data, end, unplaced = _unpack(content, at)
        if end is not None:
            yield from _records(data, at, packed=True)
            at = end
            continue
        if not unplaced or any(r.get("problem") for r in _records(data, at, packed=True)):
            yield from (r for r in _records(data, at, packed=True) if not r.get("problem"))
        end = _next_member(content, at + 1)
        yield _gap(at, end, "damaged gzip member")
        at = end


def _next_member(content: bytes, at: int) -> int:
    """Where the next gzip member that opens with a version line begins; the end if there is none."""
    while (at := content.find(MEMBER_START, at)) >= 0:
        try:
            if VERSION_LINE.match(zlib.decompressobj(31).decompress(content[at:at + 4096], 64)):
                return at
        except zlib.error:
            pass
        at += 1
    return len(content)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives under ``path``, and a row for each gap (``problem`` says why, ``gap_bytes`` how long).

    ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) are those of the full payload, for revisits as stated in
    the record. A task holds one archive at a time; archives of any age and writer may be mixed.
    """
    def rows(batches):
        for batch in batches:
            for name, content in zip(*batch.columns):
                held, size = [], 0
                for record in read_archive(content.as_py()):
                    if not with_payload:
                        record.pop("payload", None)
                    held.append(record | {"file": name.as_py()})
                    size += len(record.get("payload") or b"") + 500
                    if size > 16 * STEP_BYTES:
                        yield pa.RecordBatch.from_pylist(held, RECORD_COLUMNS)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, RECORD_COLUMNS)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(rows, from_arrow_schema(RECORD_COLUMNS))


def archived_pages(records: DataFrame) -> DataFrame:
    """Sound records of written pages: ``page_id``, payload size and digest, type, and for revisits ``refers_to``."""
    def page(urn: str) -> Column:
        return F.nullif(F.substring_index(urn, ":", -1), F.lit("")).cast("long")

    return records.where("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
