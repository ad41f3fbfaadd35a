"""Web archives as seekable Zstandard bundles with an index of their records."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import utf8

#: Records are gathered into a frame until it holds this many bytes.
FRAME_BYTES = 1 << 18
#: Numbers of the seekable Zstandard format: a skippable frame, and the end of a seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
END = b"\r\n\r\n"


def digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's response, or a revisit that names the page with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    name = "" if page is None else page
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date, "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Payload-Length": len(payload),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + END


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record; the payload of a revisit is empty."""
    head, _, block = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


class BundleWriter:
    """Writes records into independent frames, and a table of the frames' sizes at the end of the file."""

    def __init__(self, stream):
        self.stream, self.held, self.size, self.sizes = stream, [], 0, []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, raw: bytes) -> tuple[int, int]:
        """Append a record; returns its frame's number and its offset in that frame."""
        if self.size >= FRAME_BYTES:
            self._flush()
        place = len(self.sizes), self.size
        self.held.append(raw)
        self.size += len(raw)
        return place

    def _flush(self) -> None:
        packed = self.compressor.compress(b"".join(self.held))
        self.stream.write(packed)
        self.sizes.append((len(packed), self.size))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                          + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE))
        self.stream.close()


class BundleReader:
    """Reads single frames of a bundle, found by the seek table at its end."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        file.seek(size - 9)
        number, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        file.seek(size - 9 - 8 * number)
        self.sizes = list(struct.iter_unpack("<II", file.read(8 * number)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)
        self.number, self.frame = -1, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        """A record by its place; the last frame stays unpacked for the records that follow."""
        if frame != self.number:
            self.file.seek(self.starts[frame])
            packed, size = self.sizes[frame]
            self.frame = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size)
            self.number = frame
        return self.frame[offset:offset + length]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write a record for every page under ``folder`` and return the index of the records.

    Among pages with the same payload the one with the smallest key is stored in full and
    the others are revisits of it. Rows that repeat that key, and rows of a payload without
    any key, are stored in full; a null html is an empty payload.

    ``folder`` is a path or URI that every executor can reach. Each attempt of a task writes
    a file under a name of its own, and the index names only files of attempts that ended
    well; it is written to the checkpoint folder, so that it stays true if executors are lost.
    Index columns: ``page_id, file, frame, offset, length``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    run = uuid4().hex
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        F.coalesce(html, F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = rows.groupBy("digest").agg(F.min("page").alias("first"))
    # An outer join keeps pages with the rows of their table even where a payload is very common.
    told = rows.join(first, "digest", "left").select(
        "page", "url", "html", F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root.rstrip('/')}/{run}-{TaskContext.get().taskAttemptId()}.warc.zst"
        writer = None
        for batch in batches:
            writer = writer or BundleWriter(store.open_output_stream(name, compression=None))
            frames, offsets, lengths = [], [], []
            for page, link, payload, refers_to in zip(batch["page"].to_pylist(), batch["url"].to_pylist(),
                                                      utf8(batch["html"]), batch["refers_to"].to_pylist()):
                raw = record(page, link, payload, refers_to, date)
                frame, offset = writer.add(raw)
                frames.append(frame)
                offsets.append(offset)
                lengths.append(len(raw))
            yield pa.RecordBatch.from_arrays(
                [batch["page"], pa.array([name] * batch.num_rows, pa.string()), pa.array(frames, pa.int64()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["page_id", "file", "frame", "offset", "length"])
        if writer:
            writer.close()

    return told.mapInArrow(write, "page_id long, file string, frame long, offset long, length long").checkpoint()


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, read from the bundles under ``folder``.

    Columns: ``page_id, record_type, refers_to, url, payload`` (null for a revisit),
    ``payload_bytes, payload_digest``. For responses the last two are taken from the payload
    read, for revisits from the record's headers.
    """

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").rstrip(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        reader, opened = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                out = []
                for place in whole.slice(at, 512).to_pylist():
                    if place["file"] != opened:
                        reader, opened = BundleReader(store.open_input_file(place["file"])), place["file"]
                    head, payload = parse(reader.read(place["frame"], place["offset"], place["length"]))
                    full = head["WARC-Type"] == "response"
                    out.append({
                        "page_id": number(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
                        "refers_to": number(head.get("WARC-Refers-To")), "url": head["WARC-Target-URI"],
                        "payload": payload if full else None,
                        "payload_bytes": len(payload) if full else int(head["WARC-Payload-Length"]),
                        "payload_digest": digest(payload) if full else head["WARC-Payload-Digest"].partition(":")[2]})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])
    return index.mapInArrow(read, "page_id long, record_type string, refers_to long, url string, payload binary, "
                                  "payload_bytes long, payload_digest string")
