"""Web archives (WARC 1.1) written and read by Spark tasks.

Writing gives an index with one row per record: file, offset, length, URL
and payload digest.  Reading starts from the index: whoever wants some
records selects index rows, Spark sorts those by place, and each task joins
neighbouring ranges into one read.  Every record is a gzip member of its
own, so a byte range is enough to read it.

A page whose payload another page holds too is written as a ``revisit``
without the payload.  Each attempt of a task writes files of its own and the
stored index names those of the attempt that succeeded, so repeated tasks
and lost executors never leave a wrong record.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.llm.tables import kept
from wordimpact.sinks.zones import arrow_uri, work_dir
from wordimpact.sources.tables import read_table

INDEX = "file string, offset long, length long, url string, digest string, page_id long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

#: Ranges at most this far apart are read together, up to this many bytes at a time.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record or "")
    return int(found[1]) if found else None


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> tuple[bytes, str]:
    """A record and its payload's SHA-1; a revisit keeps the HTTP header, with the payload's size, only."""
    digest = hashlib.sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}")
    if revisit:
        fields += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest.hexdigest()


def read_record(record: bytes) -> tuple:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload`` of an uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page_id, url = page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return page_id, url, size, digest, "revisit", page_of(fields["WARC-Refers-To"]), None
    return page_id, url, len(payload), hashlib.sha1(payload).hexdigest(), "response", None, payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Archive ``page_id, url, html`` under ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``least_bytes``, the one with
    the largest ``page_id`` is the response and the others revisit it.  A
    null html is an empty payload; rows that repeat the response's id are
    responses too.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    shared = kept(shared.where("n > 1").select("digest", "refers_to"), "shared-payloads")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches) -> Iterator:
        import pyarrow as pa
        import pyarrow.fs as pafs

        files, path = pafs.FileSystem.from_uri(arrow_uri(folder))
        files.create_dir(path, recursive=True)
        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        names = [x.split()[0] for x in INDEX.split(", ")]
        out = None
        for batch in batches:
            rows = []
            for page_id, url, refers_to, text in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "refers_to")), batch["html"]):
                revisit = refers_to is not None and refers_to != page_id
                record, digest = write_record(page_id, url, text.as_py().encode(), refers_to, revisit, date)
                packed = gzip.compress(record, 6, mtime=0)
                out = out or files.open_output_stream(f"{path}/{name}", compression=None)
                out.write(packed)
                rows.append((name, offset, len(packed), url, digest, page_id))
                offset += len(packed)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if out:
            out.close()

    index = pages.join(shared, "digest", "left").select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX)
    return kept(index, "archive-index")


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that rows of the index name, read in few large ranges; ``payloads=False`` leaves their content out."""

    def read(batches) -> Iterator:
        import pyarrow as pa
        import pyarrow.fs as pafs

        files, path = pafs.FileSystem.from_uri(arrow_uri(folder))
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for name, places in joined_ranges(batches):
            first, end = places[0][0], max(offset + length for offset, length in places)
            with files.open_input_file(f"{path}/{name}") as file:
                file.seek(first)
                content = file.read(end - first)
            rows = [read_record(gzip.decompress(content[o - first : o - first + n])) for o, n in places]
            if not payloads:
                rows = [(*row[:-1], None) for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    places = index.select("file", "offset", "length")
    partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = places.repartitionByRange(partitions, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORDS)


def joined_ranges(batches) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Neighbouring ``(offset, length)`` of one file, from rows sorted by file and offset."""
    current, places = None, []
    for batch in batches:
        for name, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
            near = places and offset - sum(places[-1]) <= GAP_BYTES and offset + length - places[0][0] <= READ_BYTES
            if places and (name != current or not near):
                yield current, places
                places = []
            current = name
            places.append((offset, length))
    if places:
        yield current, places


def archived_pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, then read back."""
    folder = work_dir(spark, "archives")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(index, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
