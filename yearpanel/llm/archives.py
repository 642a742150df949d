"""Write web pages to WARC archives and read archives back, damaged ones included.

Repeated payloads are stored once: later records with the same payload only
refer to the first. The reader checks every record. After a failed check it
looks for the next record that passes, goes on from there, and reports the
bytes in between instead of losing what follows them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.storage import shared_folder

VERSION = b"WARC/1.1"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_END = b"\r\n\r\n"
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*chunked")
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
_NOTHING = gzip.compress(b"", mtime=0)  # a valid member without content
ID_PREFIX = "urn:page:"

RECORD = "url string, record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary, http_head binary"
ENTRY = f"archive string, offset long, length long, problem string, {RECORD}"


def _line(value: str | None) -> str:
    """A header value; line breaks in it would end the header."""
    return re.sub(r"[\r\n]+", " ", value or "")


def record(url: str | None, record_id: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One archive record without its closing blank lines; one that refers to another leaves out the payload."""
    block = b"" if refers_to is not None else payload
    head = [
        VERSION.decode(),
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_line(url)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        *([f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to is not None else []),
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + _END + block


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, *, id: str = "page_id", url: str = "url", html: str = "html", archive_bytes: int = 16 << 20) -> None:
    """Write a record for every row of pages to archives of about ``archive_bytes`` in ``folder``.

    Of rows with equal payloads the one with the smallest id gets a full record;
    the others refer to it. Null payloads are empty ones; a null address is
    empty. Rows must have ids; where rows share one, each gets its record.

    Each record is a gzip member of its own. The archives are written by Spark's
    text writer with its commit protocol, so any storage that Spark writes to
    will do, and a lost executor leaves no partial archive. The writer wants a
    separator after each line: this is an empty member, which readers pass over.
    """
    body = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), body.alias("html"))
    groups = rows.groupBy(F.sha2("html", 256).alias("digest")).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    several = groups.where("first < last").select("digest", "first")
    # Only ids of repeated payloads are joined to the pages, by id, where no key is frequent.
    again = rows.select("id", F.sha2("html", 256).alias("digest")).join(several, "digest").where("id > first").select("id", "first").distinct()
    total = rows.agg(F.sum(F.octet_length("html") + 500)).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, address, text, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = text.encode()
                entry = record(address, f"{ID_PREFIX}{page}", payload, payload_digest(payload), None if first is None else f"{ID_PREFIX}{first}")
                out.append(gzip.compress(entry + _END, compresslevel=3, mtime=0))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    linked = rows.repartition(-(-total // archive_bytes) or 1, "id").join(again, "id", "left")
    records = linked.select("id", "url", "html", "first").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.options(encoding="ISO-8859-1", lineSep=_NOTHING.decode("latin-1")).text(folder)


def _chunks_joined(body: bytes) -> bytes | None:
    """The content of a body sent in chunks; None if it is not made of whole chunks."""
    at, parts = 0, []
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
        if body[at - 2 : at] != b"\r\n":
            return None
    return None


def _digest_fits(stated: str, payloads: list[bytes]) -> bool:
    """Whether one of the payloads has the stated digest, in base32 or hexadecimal; digests of unknown kinds are not judged."""
    kind, colon, value = stated.rpartition(":")
    kind = kind.lower().replace("-", "") if colon else "sha1"
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    made = [hashlib.new(kind, p).digest() for p in payloads]
    return any(value.upper().rstrip("=") in (base64.b32encode(d).decode().rstrip("="), d.hex().upper()) for d in made)


def _parsed(data: bytes, at: int) -> tuple[dict | None, int, str | None]:
    """The record that begins at ``at``, where it ends, and what is wrong if it fails a check."""
    if not _VERSION_LINE.match(data, at):
        return None, at, "no version line"
    head_end = data.find(_END, at)
    if head_end < 0:
        return None, at, "header without end"
    head = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None, at, "bad header line"
        head[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = head.get("content-length", "")
    if not size.isdigit():
        return None, at, "no content length"
    start, end = head_end + 4, head_end + 4 + int(size)
    if data[end : end + 4] != _END:
        return None, at, "content length does not fit"
    payload, kind = data[start:end], head.get("warc-type")
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    fields, bodies = None, [payload]
    if head.get("content-type", "").lower().startswith("application/http"):
        # The payload is what follows the HTTP headers; some writers take the digest after joining its chunks.
        fields, _, payload = payload.partition(_END)
        joined = _chunks_joined(payload) if _CHUNKED.search(fields) else None
        bodies = [payload] if joined is None else [payload, joined]
    if kind == "response" and digest and not _digest_fits(digest, bodies):
        return None, at, "digest does not fit"
    bare = lambda name: head[name].strip("<>") if name in head else None
    full = head.get("x-payload-length", "")
    return {
        "url": head.get("warc-target-uri"),
        "record_id": bare("warc-record-id"),
        "record_type": kind,
        "refers_to": bare("warc-refers-to"),
        "payload_bytes": int(full) if kind == "revisit" and full.isdigit() else len(payload),
        "payload_digest": digest or payload_digest(payload),
        "payload": payload,
        "http_head": fields,
    }, end + 4, None


def _member(data: bytes, at: int) -> tuple[bytes | None, int]:
    """The content of the gzip member that begins at ``at``, and where it ends; None if it is damaged."""
    unzip, content = zlib.decompressobj(31), []
    end = at
    while end < len(data) and not unzip.eof:  # in pieces, as what follows the member is copied each time
        piece = data[end : end + 16384]
        try:
            content.append(unzip.decompress(piece))
        except zlib.error:
            return None, at
        end += len(piece)
    return (b"".join(content), end - len(unzip.unused_data)) if unzip.eof else (None, at)


def _records(data: bytes) -> Iterator[dict]:
    """The records of a text without compression, and the byte ranges between them that hold none."""
    at, gap, problem = 0, None, None
    while at < len(data):
        found, end, why = _parsed(data, at)
        if found:
            if gap is not None:
                yield {"offset": gap, "length": at - gap, "problem": problem}
                gap = None
            yield {"offset": at, "length": end - at, **found}
            at = end
            continue
        if gap is None:
            gap, problem = at, why
        later = data.find(b"WARC/1.", at + 1)
        at = later if later > 0 else len(data)
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def salvage(data: bytes) -> Iterator[dict]:
    """All records of an archive that pass the checks, and the byte ranges between them that do not.

    Takes plain archives and gzip members with one or more records each. Every
    entry has ``offset`` and ``length`` in the archive; those from a member with
    several entries have the offset of the member, and the first has its length,
    the others 0. A range that was given up has a ``problem`` and no record. An
    empty archive has no entries.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        found, end, why = [], at, "neither a record nor a member"
        if data.startswith(_MEMBER, at):
            content, end = _member(data, at)
            if content == b"" and gap is None:
                at = end
                continue
            found, why = list(_records(content or b"")), "damaged member"
            if found and all("problem" in entry for entry in found):
                found, why = [], found[0]["problem"]
        elif data.startswith(b"WARC/", at):
            record, end, why = _parsed(data, at)
            found = [record] if record else []
        if found:
            if gap is not None:
                yield {"offset": gap, "length": at - gap, "problem": problem}
                gap = None
            for n, entry in enumerate(found):
                yield {**entry, "offset": at, "length": 0 if n else end - at}
            at = end
            continue
        if gap is None:
            gap, problem = at, why
        later = [x for x in (data.find(b"WARC/1.", at + 1), data.find(_MEMBER, at + 1)) if x > 0]
        at = min(later, default=len(data))
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, folder: str, *, rows_per_batch: int = 500) -> DataFrame:
    """All records below ``folder``, and a row with a ``problem`` for each byte range that holds none.

    Each archive is read as a whole by one task, so archives should be bounded
    in size, as :func:`write_archives` makes them.
    """
    schema = spark.createDataFrame([], ENTRY).schema
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(f.name, {"bigint": pa.int64(), "binary": pa.binary()}.get(f.dataType.simpleString(), pa.string())) for f in schema])
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                ready: list[dict] = []
                for entry in salvage(content.as_py()):
                    ready.append({"archive": path.as_py(), **entry})
                    if len(ready) == rows_per_batch:
                        yield pa.RecordBatch.from_pylist(ready, kinds)
                        ready = []
                yield pa.RecordBatch.from_pylist(ready, kinds)

    return files.mapInArrow(run, schema)


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold for each."""
    folder = shared_folder(spark)
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    number = lambda column: F.expr(f"cast(substr({column}, {len(ID_PREFIX) + 1}) as long)")
    return read_archives(spark, folder).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
