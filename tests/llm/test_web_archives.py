"""Web archives: what goes in comes out, and damage is reported; the pages are made up for the tests."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard
from pyarrow import fs
from pyspark.sql import functions as F

from regevents.llm import web_archives

SCHEMA = "page_id long, url string, html string, path string, record_id int"


def stored(name, payload, refers_to=None):
    return web_archives.record(name, "http://a.example/", payload, hashlib.sha256(payload).hexdigest(), len(payload),
                               refers_to, "2024-01-01T00:00:00Z")


def expected(rows):
    """``page_id, bytes, digest, type, refers_to`` of each page, from plain loops."""
    data = [(i, (html or "").encode()) for i, html in rows]
    out = []
    for i, payload in data:
        same = [j for j, other in data if other == payload and j is not None]
        first = min(same, default=i)
        again = len(payload) >= 100 and i != first
        out.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
                    first if again else None))
    return sorted(out, key=repr)


def test_pages_come_back_with_odd_rows(spark):
    long = "x" * 100
    texts = [None, "", long, "y" * 99, "é" * 50, long, "\r\n\r\nWARC/1.1\r\n", "z" * 3_000_000, "\x00" * 200]
    rows = [(i, f"http://a.example/{i}", texts[i % len(texts)]) for i in range(40)]
    rows += [(None, None, long), (None, "http://a.example/a\r\nb", "once " * 50), (2, "again", long), (-5, None, "é" * 50)]
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    archives = web_archives.write_archives(web_archives.captures(pages), archive_bytes=300)
    assert archives.count() > 1
    found = web_archives.read_archives(archives).cache()
    assert found.where("error is not null").count() == 0

    def page(name):
        return None if name is None or name.endswith("none") else int(name.rpartition(":")[2])

    got = [(page(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, page(r.refers_to))
           for r in found.drop("payload").collect()]
    assert sorted(got, key=repr) == expected([(i, html) for i, _, html in rows])
    kept = found.where("record_type = 'response'").select("payload_digest", F.sha2("payload", 256).alias("own"))
    assert kept.where("payload_digest != own").count() == 0
    assert {r.uri for r in found.where("record_id = 'urn:page:none'").collect()} == {None, "http://a.example/a%0D%0Ab"}


def test_without_pages(spark):
    pages = spark.createDataFrame([], SCHEMA)
    assert web_archives.read_archives(web_archives.write_archives(web_archives.captures(pages))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_table(spark, data_root, folder):
    path = str(data_root / folder)
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{path}/pages.parquet").collect()]
    found = web_archives.page_records(spark, path)
    assert dict(found.dtypes) == {"page_id": "bigint", "payload_bytes": "bigint", "payload_digest": "string",
                                  "record_type": "string", "refers_to": "bigint", "error": "string"}
    assert sorted((tuple(r)[:5] for r in found.collect()), key=repr) == expected(rows)


def test_each_record_is_a_frame_behind_the_dictionary(tmp_path):
    data = [stored(f"urn:page:{i}", b"<p>page %d</p>" % i * 300) for i in range(900)]
    writer = web_archives.Writer(str(tmp_path))
    for one in data:
        writer.add(one)
    path, count, size = writer.close()
    with fs.LocalFileSystem().open_input_stream(path) as source:
        raw = source.read()
    assert count == 900 and size == len(raw) and raw[:4] == bytes.fromhex("5d2a4d18")
    read = list(web_archives.frames(io.BytesIO(raw)))
    assert [one for _, one in read] == data
    # A record can be read alone, from its offset.
    length = int.from_bytes(raw[4:8], "little")
    plain = zstandard.decompress(raw[8:8 + length])
    alone = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(plain)).decompressobj()
    assert alone.decompress(raw[read[700][0]:]) == data[700]
    # The dictionary may also lie there as it is; other skippable frames are passed over.
    bare = raw[:4] + len(plain).to_bytes(4, "little") + plain + raw[8 + length:] + b"\x50\x2a\x4d\x18\x02\0\0\0ab"
    assert [one for _, one in web_archives.frames(io.BytesIO(bare))] == data


def test_damage_is_reported():
    good = stored("urn:page:1", b"text")
    pack = zstandard.ZstdCompressor(write_checksum=True).compress
    bad = {
        "no WARC record": b"GET / HTTP/1.1\r\n\r\n",
        "missing warc-date": good.replace(b"WARC-Date", b"WARC-Data"),
        "a block of": good.replace(b"text\r\n", b"texts\r\n"),
        "bytes instead of 9": good.replace(b"Length: 4", b"Length: 9"),
        "differs from its digest": good.replace(b"text\r\n\r\n", b"test\r\n\r\n"),
        "no header field": good.replace(b"WARC-Type: ", b"WARC-Type "),
    }
    raw = b"".join(pack(one) for one in [*bad.values(), good])
    rows = list(web_archives.records(io.BytesIO(raw)))
    assert len(rows) == len(bad) + 1
    for message, row in zip(bad, rows):
        assert message in row["error"]
    assert "error" not in rows[-1] and rows[-1]["payload"] == b"text"
    cut = list(web_archives.records(io.BytesIO(pack(good) + pack(good)[:-6])))
    assert len(cut) == 2 and "ends within the frame" in cut[1]["error"]
    torn = bytearray(pack(good) * 2)
    torn[-1] ^= 1
    assert "unreadable frame" in list(web_archives.records(io.BytesIO(torn)))[1]["error"]
