"""WARC archives of web pages, and a two-level index to find captures in them.

Writing tasks put pages into compressed WARC files, one gzip member for each record,
so that a record can be read alone. The capture index sorts all records by reversed
host ("com,example,www)/path"), which keeps a site together, and stores the sorted
lines in compressed blocks. A sparse directory has the first key of every block.
A lookup finds its blocks by binary search, reads only their bytes, and then only the
bytes of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import materialize
from revlens.plans.workspace import new_work_dir

#: A task starts another archive file past this size.
ARCHIVE_BYTES = 1 << 30
#: Captures in one index block.
BLOCK_ROWS = 1024
#: Bytes of records that one task reads back.
TASK_BYTES = 16 << 20
_PLACES = "key string, page_id long, file string, offset long, length long"
_DIRECTORY = "first_key string, last_key string, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, lower case, without scheme, user and port; "-" for none."""
    if url is None:
        return "-"
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").rstrip(".")
    except ValueError:
        return url
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}){rest}"


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers and the digest, not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


_URL_SAFE = "%:/?#[]@!$&'()*+,;=~"


def _parse(member: bytes) -> tuple[dict[str, str], bytes, int]:
    """WARC headers, payload, and the payload length that the HTTP headers give."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, payload, int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record; returns where each record lies.

    ``pages`` needs ``page_id`` (unique; rows without one are left out), ``url`` and ``html``;
    other columns are ignored, a null html is an empty payload and a record without a URL has no target. Of
    pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest page_id is stored and the others are revisits of it. Files go below the shared
    work folder. A task that is run again writes new files, and only those of the attempt
    that Spark commits appear in the result.
    """
    folder = new_work_dir(pages.sparkSession, "archives")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.where("page_id is not null")
    pages = pages.withColumn("digest", F.concat(F.unhex(F.sha1("payload")), F.unhex(F.md5("payload"))))
    stored = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
    # Read back as a table of its own, it lets Spark split the join of a payload that very many pages share.
    repeated = materialize(stored.where("n > 1").select("digest", "stored_id"), "archives")
    marked = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", F.expr("nullif(stored_id, page_id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*(c if i == 2 else c.to_pylist() for i, c in enumerate(batch.columns))):
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                member = _record(page_id, url, payload.as_py(), refers_to, date)
                out.write(member)
                rows.append((url_key(url), page_id, f"{folder}/{name}", at, len(member)))
                at += len(member)
            if rows:
                yield _columns(rows, _PLACES)
        if out is not None:
            out.close()

    return materialize(marked.mapInArrow(write, _PLACES), "archives")


def _columns(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split(" ") for c in schema.split(", ")))
    kind = {"string": pa.string(), "long": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, kind[k]) for c, k in zip(zip(*rows), kinds)], list(names))


class CaptureIndex:
    """Sorted captures in compressed blocks, with a sparse directory of the blocks."""

    def __init__(self, directory: DataFrame):
        self.directory = directory

    @classmethod
    def build(cls, captures: DataFrame, block_rows: int = BLOCK_ROWS) -> "CaptureIndex":
        """Index the places that :func:`write_archives` returned. Each task sorts and writes one range of keys."""
        folder = new_work_dir(captures.sparkSession, "capture_index")

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = fs.FileSystem.from_uri(folder)
            store.create_dir(base)
            name, at, blocks, held = f"{uuid.uuid4().hex}.idx", 0, [], []
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:

                def put(rows: list[tuple]) -> int:
                    sink = pa.BufferOutputStream()
                    batch = _columns(rows, _PLACES)
                    with pa.ipc.new_stream(sink, batch.schema) as stream:
                        stream.write_batch(batch)
                    block = zlib.compress(sink.getvalue().to_pybytes(), 4)
                    out.write(block)
                    blocks.append((rows[0][0], rows[-1][0], f"{folder}/{name}", at, len(block)))
                    return len(block)

                for batch in batches:
                    held += zip(*(c.to_pylist() for c in batch.columns))
                    while len(held) >= block_rows:
                        at += put(held[:block_rows])
                        held = held[block_rows:]
                if held:
                    put(held)
            if blocks:
                yield _columns(blocks, _DIRECTORY)

        order = ["key", "page_id"]
        ranges = captures.repartitionByRange(*order).sortWithinPartitions(*order)
        return cls(materialize(ranges.mapInArrow(write, _DIRECTORY), "capture_index"))

    def find(self, urls: DataFrame) -> DataFrame:
        """Places of all captures of the URLs in column ``url`` (null: records without one).

        Keys are dealt out by range together with the directory, so a task holds the part
        of the directory that its keys can fall into and searches it in memory.
        """

        def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch.column(0).to_pylist()), pa.string())], ["key"])

        keys = urls.select("url").distinct().mapInArrow(to_keys, "key string").distinct()
        blocks = self.directory.select(F.col("first_key").alias("key"), "last_key", "file", "offset", "length")
        return _read_blocks(_choose_blocks(keys, blocks))


def _choose_blocks(keys: DataFrame, blocks: DataFrame) -> DataFrame:
    """(key, file, offset, length) for every block that may hold a key, by binary search.

    The directory has one row for each ``BLOCK_ROWS`` captures. It is cut into as many
    chapters as a square root of its length, so that the list of chapters, which every
    task gets, and one chapter, which a task holds, both stay small. A common key fills many
    blocks in several files; ordered by first and last key, the one that leads on to later
    keys comes after them, so both ends of the chapters are sorted.
    """
    n = blocks.count()
    chapters = max(1, round(n**0.5))
    ordered = blocks.repartitionByRange(chapters, "key", "last_key", "file", "offset").withColumn("chapter", F.spark_partition_id())
    ordered = materialize(ordered, "capture_index")
    spans = sorted((r.low, r.high, r.chapter) for r in ordered.groupBy("chapter").agg(F.min("key").alias("low"), F.max("last_key").alias("high")).collect())
    lows, highs = [s[0] for s in spans], [s[1] for s in spans]

    def to_chapters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, spans[i][2]) for k in batch.column(0).to_pylist() for i in range(bisect_left(highs, k), bisect_right(lows, k))]
            if rows:
                yield _columns(rows, "key string, chapter long")

    def search(_: tuple, wanted: pa.Table, chapter: pa.Table) -> pa.Table:
        listed = sorted(zip(*(chapter.column(c).to_pylist() for c in ("key", "last_key", "file", "offset", "length"))))
        firsts, lasts = [b[0] for b in listed], [b[1] for b in listed]
        rows = [(k, *b[2:]) for k in wanted.column("key").to_pylist() for b in listed[bisect_left(lasts, k) : bisect_right(firsts, k)]]
        schema = "key string, file string, offset long, length long"
        return pa.Table.from_batches([_columns(rows, schema)] if rows else [], _columns([("", "", 0, 0)], schema).schema)

    wanted = keys.mapInArrow(to_chapters, "key string, chapter long")
    ordered = ordered.withColumn("chapter", F.col("chapter").cast("long"))
    return wanted.groupBy("chapter").cogroup(ordered.groupBy("chapter")).applyInArrow(search, "key string, file string, offset long, length long")


class _Files:
    """Range reads that keep the last file open."""

    def __init__(self):
        self.name, self.handle = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.close()
            store, path = fs.FileSystem.from_uri(name)
            self.name, self.handle = name, store.open_input_file(path)
        return self.handle.read_at(length, offset)

    def close(self) -> None:
        if self.handle is not None:
            self.handle.close()


def _read_blocks(chosen: DataFrame) -> DataFrame:
    """Captures of the wanted keys, each block read once by the task that gets its rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at, block = _Files(), None, {}
        for batch in batches:
            rows = []
            for key, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if at != (file, offset):
                    at, block = (file, offset), {}
                    with pa.ipc.open_stream(zlib.decompress(files.read(file, offset, length))) as stream:
                        for row in zip(*(c.to_pylist() for c in stream.read_all().columns)):
                            block.setdefault(row[0], []).append(row)
                rows += block.get(key, ())
            if rows:
                yield _columns(rows, _PLACES)
        files.close()

    block = ["file", "offset"]
    return chosen.repartition(*block).sortWithinPartitions(*block).mapInArrow(read, _PLACES)


def read_records(places: DataFrame) -> DataFrame:
    """Read the records at these places and check every stored payload against its digest.

    Returns ``page_id``, ``record_type``, ``payload_digest`` (base32 SHA-1) and ``payload_bytes``
    of the full payload, ``refers_to`` (the stored page of a revisit) and ``payload`` (null for a
    revisit). Fails on a payload that does not match its digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files()
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                fields, payload, size = _parse(files.read(file, offset, length))
                digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                    raise ValueError(f"damaged record in {file} at {offset}")
                refers_to = fields.get("WARC-Refers-To")
                rows.append((_page(fields["WARC-Record-ID"]), kind, digest, size, refers_to and _page(refers_to), payload if kind == "response" else None))
            if rows:
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], _READ_NAMES)
        files.close()

    order = ["file", "offset"]
    schema = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    # The places are small whatever lies behind them, so the records' own bytes decide into how many tasks they are cut.
    places = materialize(places.select("file", "offset", "length"), "archives")
    tasks = -(-(places.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    return places.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(read, schema)


_READ_NAMES = ["page_id", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]


def _page(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def archive_pages(spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write all pages, index them, and read each one back through the index."""
    index = CaptureIndex.build(write_archives(pages, min_revisit_bytes))
    return read_records(index.find(pages.select("url")))
