"""Write pages as WARC bundles of independent Zstandard frames, and read them back.

A bundle is a sequence of frames that each hold some records, followed by a seek
table in a skippable frame, so that ordinary Zstandard tools read the file and a
reader that wants one record unpacks one frame. An index gives each record's
bundle, frame and offset in the frame.

Of pages with equal payloads only the one with the least page_id is stored in
full; the others are revisit records that refer to it.

Each task writes bundles of its own, named at random. The index lists only those
of tasks that succeeded, so a task that runs again leaves at most an unlisted
file. The folder may be on any file system that pyarrow opens by its address.

Edge cases: a null html is an empty payload, and a null url leaves its header
out. Of repeated page_ids with one payload, each is stored in full if it is the
least. Rows without a page_id are revisits of a page that has one. An empty
table gives an empty index. Only page_id, url and html are read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrade.sinks.tables import write_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

INDEX_SCHEMA = "page_id long, bundle string, frame_at long, frame_bytes long, record_at long, record_bytes long"
READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:page:"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def page_record(page_id: int | None, url: str | None, html: str | None, sha1: str, first_id: int | None, date: str) -> bytes:
    """The WARC record of one page: a response, or a revisit if another page holds the payload."""
    payload, revisit = (html or "").encode(), page_id != first_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda number: f"<{_PAGE_URN}{'' if number is None else number}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": name(first_id) if revisit else None,
        "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(sha1)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """One bundle file. Records are added in order; their index rows come out as frames are written."""

    def __init__(self, folder: str):
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.files, path = fs.FileSystem.from_uri(folder)
        self.path = f"{path}/{self.name}"
        self.out = self.files.open_output_stream(self.path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.at, self.pending, self.places = 0, bytearray(), []

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        self.places.append((page_id, len(self.pending), len(record)))
        self.pending += record
        return self._flush() if len(self.pending) >= FRAME_BYTES else []

    def _flush(self) -> list[tuple]:
        if not self.places:
            return []
        frame = zstandard.compress(bytes(self.pending))
        self.out.write(frame)
        rows = [(page_id, self.name, self.at, len(frame), at, size) for page_id, at, size in self.places]
        self.frames.append((len(frame), len(self.pending)))
        self.at += len(frame)
        self.pending, self.places = bytearray(), []
        return rows

    def close(self) -> list[tuple]:
        """Write the last frame and the seek table."""
        rows = self._flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()
        return rows

    def discard(self) -> None:
        self.out.close()
        self.files.delete_file(self.path)


def read_seek_table(data: bytes) -> list[tuple[int, int]]:
    """Packed and unpacked size of each frame, from the end of a bundle."""
    n_frames, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    return [struct.unpack_from("<II", data, len(data) - 9 - 8 * (n_frames - i)) for i in range(n_frames)]


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    def headers(part: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])

    head, rest = record.split(b"\r\n\r\n", 1)
    own = headers(head)
    http, payload = rest[: int(own["Content-Length"])].split(b"\r\n\r\n", 1)
    return own, headers(http), payload


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("page_id", pa.int64()), ("bundle", pa.string())] + [
        (name, pa.int64()) for name in ("frame_at", "frame_bytes", "record_at", "record_bytes")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        try:
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "html", "sha1", "first_id")]
                for values in zip(*columns):
                    page_id, *rest = (v.as_py() for v in values)
                    bundle = bundle or BundleWriter(folder)
                    rows = bundle.add(page_id, page_record(page_id, *rest, date))
                    if bundle.at >= BUNDLE_BYTES:
                        rows += bundle.close()
                        bundle = None
                    if rows:
                        yield _batch(rows, schema)
            if bundle:
                rows, bundle = bundle.close(), None
                if rows:
                    yield _batch(rows, schema)
        except BaseException:
            if bundle:
                bundle.discard()
            raise

    return write


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages below the folder and return the index, which is written there too."""
    address = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    files, path = fs.FileSystem.from_uri(address)
    files.create_dir(f"{path}/bundles")
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    first = keyed.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = keyed.join(first, "sha1").select("page_id", "url", "html", "sha1", "first_id").mapInArrow(
        _writer(f"{address}/bundles", date), INDEX_SCHEMA)
    write_table(index, f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    number = lambda name: int(name[len(_PAGE_URN) + 1:-1]) if name and name != f"<{_PAGE_URN}>" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        place, frame, bundle, opened = None, b"", None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != bundle:
                    bundle, opened = row["bundle"], files.open_input_file(f"{path}/{row['bundle']}")
                if place != (bundle, row["frame_at"]):
                    place = bundle, row["frame_at"]
                    frame = zstandard.decompress(opened.read_at(row["frame_bytes"], row["frame_at"]))
                own, http, payload = parse_record(frame[row["record_at"]:row["record_at"] + row["record_bytes"]])
                size, digest = int(http["Content-Length"]), own["WARC-Payload-Digest"].removeprefix("sha1:")
                if own["WARC-Type"] == "response" and (len(payload), _base32(hashlib.sha1(payload).digest())) != (size, digest):
                    raise ValueError(f"record of page {row['page_id']} in {bundle} is damaged")
                rows.append((number(own["WARC-Record-ID"]), size, digest, own["WARC-Type"], number(own.get("WARC-Refers-To"))))
            if rows:
                yield _batch(rows, schema)

    return read


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """What the records of the index say: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    address = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return index.mapInArrow(_reader(f"{address}/bundles"), READ_SCHEMA)
