"""Web archives in Zstandard form: one WARC record per frame, behind a dictionary for all of them.

An archive starts with a skippable frame that holds the dictionary, itself compressed or not. Each
further frame is one record, so that a reader can start at any record's offset and a damaged
record spoils no other. Archives are written and read as streams: of an archive of any size only
one record and a read buffer are in memory.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regevents.llm.staging import small_batches, staged
from regevents.session import new_run_folder

#: First bytes of a skippable frame with a dictionary, of any skippable frame, and of a compressed one.
DICTIONARY, SKIPPABLE, COMPRESSED = 0x184D2A5D, range(0x184D2A50, 0x184D2A60), 0xFD2FB528
#: Bytes of the first records that an archive's dictionary is fitted to, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 1 << 15
#: A writer starts a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 15
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_SCHEMA = "path string, records long, bytes long"
RECORD_SCHEMA = ("path string, offset long, record_id string, record_type string, uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary, error string")


def record(record_id: str, uri: str | None, payload: bytes, digest: str, size: int, refers_to: str | None,
           date: str) -> bytes:
    """One response, or a revisit that names the record with the payload and keeps only the HTTP head."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if uri is not None:
        # A line break would end the field.
        fields.append(("WARC-Target-URI", uri.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    else:
        block += payload
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def fitted_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; none if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


class Writer:
    """One archive being written. The first records wait until the dictionary is fitted to them."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, place = fs.FileSystem.from_uri(self.path)
        files.create_dir(place.rpartition("/")[0], recursive=True)
        self.out = files.open_output_stream(place)
        self.waiting: list[bytes] = []
        self.compressor = None
        self.held = self.records = self.size = 0

    def add(self, data: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._put(self.compressor.compress(data))
            return
        self.waiting.append(data)
        self.held += len(data)
        if self.held >= SAMPLE_BYTES:
            self._begin()

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def _begin(self) -> None:
        dictionary = fitted_dictionary(self.waiting)
        if dictionary:
            packed = zstandard.compress(dictionary.as_bytes())
            self._put(DICTIONARY.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for data in self.waiting:
            self._put(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> tuple[str, int, int]:
        if self.waiting:
            self._begin()
        self.out.close()
        return self.path, self.records, self.size


def frames(source: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every compressed frame; only a leading dictionary frame is used.

    Fails with ``ValueError`` where the archive stops in a frame or is no Zstandard data.
    """
    decompressor, start, at, rest = zstandard.ZstdDecompressor(), 0, 0, b""

    def filled(size: int) -> bytes:
        parts = [rest]
        missing = size - len(rest)
        while missing > 0:
            parts.append(source.read(max(missing, READ_BYTES)))
            if not parts[-1]:
                raise ValueError(f"the archive ends within the frame at {start}")
            missing -= len(parts[-1])
        return b"".join(parts)

    while rest or (rest := source.read(READ_BYTES)):
        start = at
        rest = filled(8)
        magic = int.from_bytes(rest[:4], "little")
        if magic in SKIPPABLE:
            end = 8 + int.from_bytes(rest[4:8], "little")
            rest = filled(end)
            if magic == DICTIONARY and at == 0:
                raw = rest[8:end]
                if int.from_bytes(raw[:4], "little") == COMPRESSED:
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at, rest = at + end, rest[end:]
            continue
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                rest = rest or filled(1)
                parts.append(frame.decompress(rest))
                at += len(rest) - len(frame.unused_data)
                rest = frame.unused_data
        except zstandard.ZstdError as fault:
            raise ValueError(f"unreadable frame at {start}: {fault}") from fault
        yield start, b"".join(parts)


def _fields(lines: bytes) -> dict[str, str]:
    out = {}
    for line in lines.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"no header field: {line[:80]!r}")
        out[name.strip().lower()] = value.strip()
    return out


def parsed(data: bytes) -> dict[str, object]:
    """A record's columns. ``ValueError`` if its headers, a length or its SHA-256 are wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not gap or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("no WARC record")
    fields = _fields(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not length.isdecimal() or int(length) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"a block of {len(rest) - 4} bytes instead of {length}")
    payload, size, kind = rest[:-4], None, fields["warc-type"]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http.partition(b"\r\n")[2]).get("content-length") if b"\r\n" in http else None
        if size is not None and not size.isdecimal():
            raise ValueError(f"an HTTP length of {size}")
        if size is not None and kind != "revisit" and "warc-truncated" not in fields and int(size) != len(payload):
            raise ValueError(f"a payload of {len(payload)} bytes instead of {size}")
    named = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if kind == "revisit":
        digest, size, payload = named or None, None if size is None else int(size), None
    else:
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        if fields.get("warc-payload-digest", "").startswith("sha256:") and named.lower() != digest:
            raise ValueError("the payload differs from its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_bytes": size, "payload_digest": digest, "payload": payload}


def records(source: BinaryIO) -> Iterator[dict[str, object]]:
    """Rows of one archive. A bad record is a row with its ``error``; a bad frame ends the archive."""
    try:
        for offset, data in frames(source):
            try:
                yield {"offset": offset, **parsed(data)}
            except ValueError as fault:
                yield {"offset": offset, "error": str(fault)}
    except ValueError as fault:
        yield {"error": str(fault)}


def write_archives(captures: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``record_id, uri, payload, size, digest, refers_to`` rows; ``path, records, bytes`` of each archive.

    Each task writes archives of its own into the shared folder, under names that no other attempt
    uses. Only those of successful attempts are in the result, which is stored: a lost executor
    costs its task again, and what it left is never read.
    """
    folder = new_run_folder(captures.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "uri", "payload", "digest", "size", "refers_to"))):
                writer = writer or Writer(folder)
                writer.add(record(*(value.as_py() for value in row), date))
                if writer.size >= archive_bytes:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("path", "records", "bytes"), map(list, zip(*done)))))

    made = captures.select("record_id", "uri", "payload", "digest", "size", "refers_to").mapInArrow(write, ARCHIVE_SCHEMA)
    with small_batches(captures.sparkSession):
        return staged(made, "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in ``path``, as ``RECORD_SCHEMA`` rows.

    A revisit has no payload of its own; its size and digest are those it refers to. A record whose
    headers, lengths or digest are wrong gives a row with ``error`` and without the other values. So does a
    frame that can't be read, which also ends its archive. ``payloads=False`` leaves the payloads out.
    """
    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()),
                        ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                        ("error", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, place = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_stream(place) as source:
                    for row in records(source):
                        held += len(row.get("payload") or b"") if payloads else 0
                        rows.append({**row, "path": path, "payload": row.get("payload") if payloads else None})
                        if len(rows) >= 4096 or held >= 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").mapInArrow(read, RECORD_SCHEMA)


def captures(pages: DataFrame) -> DataFrame:
    """Records for ``page_id, url, html`` rows: each payload once, and references for its repeats.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes, the smallest ``page_id`` holds the payload. A
    NULL ``html`` is empty, a NULL ``url`` is left out. A NULL ``page_id`` comes after all others.
    Rows repeated with the smallest id hold the payload each. Further columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("size"), F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def name(column: str) -> F.Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")))

    return rows.join(first, "digest", "left").select(
        name("page_id").alias("record_id"), "uri", "payload", "size", "digest",
        F.when(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), name("first")).alias("refers_to"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """All ``pages`` as they come back from archives: how each is stored, and its payload's size and digest."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = read_archives(write_archives(captures(pages)), payloads=False)

    def page(column: str) -> F.Column:
        return F.regexp_extract(column, "^urn:page:([0-9-]+)$", 1).try_cast("long")

    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"), "error")
