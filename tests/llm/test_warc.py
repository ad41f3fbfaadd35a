"""Archives by a round trip through the files."""

import base64
import hashlib
import io

import pyarrow as pa
import pytest

from lotwise.llm import warc
from lotwise.session import work_root


def test_frames_are_found_by_the_seek_table(monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 50)
    sink = pa.BufferOutputStream()
    writer = warc.BundleWriter(sink)
    records = [bytes([i]) * (i * 7) for i in range(30)]
    held, writer.stream = writer.stream, io.BytesIO()
    places = [writer.add(r) for r in records]
    writer.stream.close, data = lambda: None, writer.stream
    writer.close()
    reader = warc.BundleReader(pa.BufferReader(data.getvalue()))
    assert len(reader.sizes) > 3
    for i in (29, 3, 0, 17, 18):
        assert reader.read(*places[i], len(records[i])) == records[i]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pages_come_back_and_copies_are_revisits(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url", "html")
    odd = [(-3, None, None), (-2, "a b\r\nc", ""), (-1, "u", "é\r\n\r\nWARC/1.1"), (9001, "v", "é\r\n\r\nWARC/1.1"), (None, "w", "é\r\n\r\nWARC/1.1"), (None, "w", "alone")]
    pages = pages.union(spark.createDataFrame(odd, pages.schema))
    target = f"{work_root(spark)}/archives-{folder}"
    got = warc.read_archives(warc.write_archives(pages, target), target).collect()
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = {}
    for k, body in rows:
        if k is not None:
            first[body] = min(k, first.get(body, k))
    want = []
    for k, body in rows:
        refers = first.get(body) if first.get(body) != k else None
        name = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want.append((k, "response" if refers is None else "revisit", refers, body if refers is None else None, len(body), name))
    assert sorted(((r.page_id, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest) for r in got), key=str) == sorted(want, key=str)
    assert warc.write_archives(pages.limit(0), target).count() == 0
