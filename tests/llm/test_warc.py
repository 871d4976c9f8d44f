"""Bundles read back record by record, and as plain Zstandard files."""

import base64
import glob
import hashlib

import zstandard

from snapgrade.llm import warc

SCHEMA = "page_id long, url string, html string, source string"
PAGES = [(5, "http://a.example/1", "<p>é</p>\r\n\r\nx"), (3, "http://a.example/ 2\n", "same"), (9, None, "same"), (1, "http://b.example", None),
         (2, "http://b.example", ""), (7, "u", "\x00" * 10), (3, "again", "same"), (None, "u", "same"), (None, "u", "only here")]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 1000)
    pages = spark.createDataFrame([(*p, "made-up") for p in PAGES], SCHEMA)
    index = warc.write_bundles(pages, str(tmp_path))
    found = warc.read_bundles(index, str(tmp_path)).collect()
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = min((i for i, _, h in PAGES if (h or "") == (html or "") and i is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = page_id != first
        expected.append((page_id, len(payload), digest, "revisit" if revisit else "response", first if revisit else None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_bundles_are_ordinary_files_with_a_seek_table(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", f"page {k} " * 50000, "s") for k in range(12)], SCHEMA)
    rows = warc.write_bundles(pages.coalesce(1), str(tmp_path)).collect()
    unpacked = b""
    for path in glob.glob(f"{tmp_path}/bundles/*.zst"):
        data = open(path, "rb").read()
        own = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        table = warc.read_seek_table(data)
        assert sum(size for _, size in table) == len(own)
        unpacked += own
    assert unpacked.count(b"WARC/1.1\r\n") == len(rows) == 12


def test_no_pages(spark, tmp_path):
    index = warc.write_bundles(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.read_bundles(index, str(tmp_path)).count() == 0
