"""Archives give back every page's payload, and repeated payloads are stored once."""

import gzip
import hashlib
import os
from collections import Counter

from wordimpact.llm import archives


def test_round_trip(spark, tmp_path):
    long, folder = "é<p>\r\n\r\n" * 400, f"file://{tmp_path}/warc"
    rows = [(1, "http://a.example/x y", long), (2, None, long), (5, "http://b.example/\r\nX: y", long), (5, "u", long)]
    rows += [(3, "u", "short"), (4, "u", "short"), (6, "u", None), (None, "u", "z" * 3000), (8, "u", "y" * 200_000)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    index = archives.write_archives(pages, folder)
    want = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        old = html == long and page_id != 5
        want[page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if old else "response", 5 if old else None] += 1
    got = archives.read_archives(index, folder).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == want
    assert {bytes(r.payload) for r in got if r.page_id == 8} == {b"y" * 200_000}
    some = archives.read_archives(index.where("page_id in (3, 8)"), folder).collect()
    assert sorted(r.page_id for r in some) == [3, 8]
    whole = b"".join(gzip.open(e.path).read() for e in os.scandir(f"{tmp_path}/warc") if e.name.endswith(".gz"))
    assert whole.count(b"WARC/1.1\r\n") == len(rows) and b"\nX: y" not in whole


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/warc"
    assert archives.read_archives(archives.write_archives(pages, folder), folder).count() == 0


def test_neighbouring_ranges_are_read_together():
    import pyarrow as pa

    offsets = [0, 100, 300_000, 300_010, 5]
    batch = pa.RecordBatch.from_pydict({"file": ["a"] * 4 + ["b"], "offset": offsets, "length": [100, 50, 10, 10, 1]})
    assert list(archives.joined_ranges([batch])) == [("a", [(0, 100), (100, 50)]), ("a", [(300_000, 10), (300_010, 10)]), ("b", [(5, 1)])]
