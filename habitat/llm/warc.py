"""Web archives with identical payloads stored once, and a two-level index to read them back.

Captures are written as WARC records, each compressed on its own, so that any
record can be read by its byte range. A payload is stored in one ``response``;
its other captures are ``revisit`` records that refer to it.

The index holds a line for each capture, sorted by the key of its URL (host
parts reversed, so that sites stay together). Lines are compressed in blocks.
A sparse directory has the first key of every block; a search goes through the
directory to one block, and from its line to one range of an archive.

Tasks write their own files into the shared folder and report them with their
rows, so files of failed or repeated attempts are never referred to.
"""

from __future__ import annotations

import gzip
import json
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha1
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.llm.frames import materialized, shard_count

BLOCK_LINES = 1000
# So many bytes of archives are read by one task.
READ_BYTES = 1 << 26
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then port, path and query, all in lower case."""
    parts = urlsplit("".join((url or "").split()))
    host, _, port = parts.netloc.rpartition("@")[2].lower().partition(":")
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    query = f"?{parts.query}" if parts.query else ""
    return quote(f"{labels}{port and ':' + port}){parts.path or '/'}{query}".lower(), safe="/:?&=,)%+;@!$'(*~")


def capture_key(url: str | None, page_id: int | None) -> str:
    """Unique sort key of a capture; captures of one URL are ordered by id, a null id comes first."""
    return f"{url_key(url)} {'-' if page_id is None else format(page_id + (1 << 63), '020d')}"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record; a payload whose ``original`` is another page's is left out and referred to."""
    revisit = original is not None and original != page_id
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid4()}>",
        "WARC-Target-URI": quote(url or "", safe="/:?&=#%+,;@!$'()*~[]"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "X-Page-ID": page_id,
        "X-Payload-Length": len(payload),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Page": original}
    fields["Content-Length"] = len(block)
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].removeprefix(HTTP_HEAD)


class _Output:
    """A new file of a task in a shared folder."""

    def __init__(self, folder: str, suffix: str):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.name = f"{uuid4().hex}{suffix}"
        self.stream = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.size = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Offset and length of what was written."""
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data), len(data)


@lru_cache(maxsize=64)
def _input(folder: str, name: str):
    files, path = FileSystem.from_uri(folder)
    return files.open_input_file(f"{path}/{name}")


def _read(folder: str, name: str, offset: int, length: int) -> bytes:
    return _input(folder, name).read_at(length, offset)


def originals(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``pages`` with ``original``: the largest page id with an equal payload of at least so many bytes.

    Only digests and ids are grouped, after a partial aggregation, and only
    pages with an older copy are looked up by id.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    digests = digests.where(F.col("size") >= min_revisit_bytes)
    largest = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
    repeated = digests.join(largest.where("original > least"), "digest").where("page_id < original")
    repeated = repeated.select("page_id", "digest", "original").distinct()
    return (
        pages.withColumn("digest", F.sha1(payload))
        .join(repeated, ["page_id", "digest"], "left")
        .select("page_id", "url", "html", "original")
    )


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write the pages (``page_id``, ``url``, ``html``) as archives; returns an index line per capture.

    Null pages have an empty payload, null urls an empty target. Every row is a
    capture; rows that repeat an id and its payload are all responses.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            lines = []
            for row in batch.to_pylist():
                out = out or _Output(folder, ".warc.gz")
                record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["original"], date)
                offset, length = out.add(gzip.compress(record, 4, mtime=0))
                lines.append((capture_key(row["url"], row["page_id"]), out.name, offset, length))
            if lines:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines)], ["key", "file", "offset", "length"])
        if out:
            out.stream.close()

    lines = originals(pages, min_revisit_bytes).mapInArrow(write, "key string, file string, offset bigint, length bigint")
    return materialized(lines)


def write_index(lines: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write sorted lines in compressed blocks, each index file with its block directory behind them.

    Returns a row per index file: its first and last key, where its directory lies, and the bytes of its captures.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, directory, block, last, captured = None, [], [], None, 0

        def end_block() -> None:
            offset, length = out.add(zlib.compress("\n".join(block).encode()))
            directory.append([block[0].rsplit(" ", 3)[0], offset, length])

        for batch in batches:
            for row in batch.to_pylist():
                out = out or _Output(folder, ".cdx")
                block.append(f"{row['key']} {row['file']} {row['offset']} {row['length']}")
                last = row["key"]
                captured += row["length"]
                if len(block) == block_lines:
                    end_block()
                    block = []
        if out:
            if block:
                end_block()
            offset, length = out.add(zlib.compress(json.dumps(directory).encode()))
            out.stream.close()
            row = ([directory[0][0]], [last], [out.name], [offset], [length], [captured])
            names = ["first", "last", "file", "offset", "length", "captured"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], names)

    ordered = lines.repartitionByRange("key").sortWithinPartitions("key", "file", "offset")
    schema = "first string, last string, file string, offset bigint, length bigint, captured bigint"
    return materialized(ordered.mapInArrow(write, schema))


class IndexFile:
    """One index file, searched through its directory; the block read last is kept."""

    def __init__(self, folder: str, name: str, offset: int, length: int):
        self.folder, self.name = folder, name
        self.directory = json.loads(zlib.decompress(_read(folder, name, offset, length)))
        self.keys = [entry[0] for entry in self.directory]
        self.block: tuple[int, list[list[str]]] = (-1, [])

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """(archive, offset, length) of every capture with this key."""
        for number in range(max(bisect_left(self.keys, key) - 1, 0), bisect_right(self.keys, key)):
            if self.block[0] != number:
                lines = zlib.decompress(_read(self.folder, self.name, *self.directory[number][1:])).decode()
                self.block = (number, [line.rsplit(" ", 3) for line in lines.split("\n")])
            lines = self.block[1]
            for line in lines[bisect_left(lines, key, key=lambda x: x[0]) : bisect_right(lines, key, key=lambda x: x[0])]:
                yield line[1], int(line[2]), int(line[3])


def read_captures(wanted: DataFrame, index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Captures of the ``wanted`` (``page_id``, ``url``), read from the archives through the index.

    Requests go to the task that holds their index file, in key order. A
    request that repeats finds its captures once; one without a capture gives
    no row. ``payload`` is null for revisits, and for all without ``payloads``.
    """
    # One row per index file, as many as the tasks that wrote it.
    files = sorted(tuple(row) for row in index.collect())
    shipped = wanted.sparkSession.sparkContext.broadcast(files)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = shipped.value
        firsts, lasts = [f[0] for f in files], [f[1] for f in files]
        for batch in batches:
            found = [capture_key(u, p) for p, u in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url")))]
            hits = [(n, k) for k in found for n in range(bisect_left(lasts, k), bisect_right(firsts, k))]
            if hits:
                number, key = zip(*hits)
                yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(key)], ["number", "key"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, opened = -1, None
        for batch in batches:
            rows = []
            for n, key in zip(batch.column("number").to_pylist(), batch.column("key").to_pylist()):
                if n != number:
                    number, opened = n, IndexFile(folder, *shipped.value[n][2:5])
                for name, offset, length in opened.find(key):
                    fields, payload = read_record(gzip.decompress(_read(folder, name, offset, length)))
                    kind = fields["WARC-Type"]
                    page, refers = (int(fields[f]) if f in fields else None for f in ("X-Page-ID", "X-Refers-To-Page"))
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record at {offset} of {name}")
                    text = payload.decode() if payloads and kind == "response" else None
                    rows.append((page, int(fields["X-Payload-Length"]), digest, kind, refers, text))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    requests = wanted.select("page_id", "url").mapInArrow(keys, "number int, key string").distinct()
    # Requests are small but the records behind them are not, so the archives decide the number of tasks.
    tasks = shard_count(wanted.sparkSession, sum(f[5] for f in files), READ_BYTES)
    spread = requests.repartitionByRange(tasks, "number", "key").sortWithinPartitions("number", "key")
    return spread.mapInArrow(read, _CAPTURE)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages into ``folder`` and list every capture as read back from there."""
    captures = pages.select("page_id", "url", "html")
    index = write_index(write_archives(captures, folder), folder)
    return read_captures(captures, index, folder, payloads=False).drop("payload")
