"""WARC archives with a two-level capture index.

Each task writes one archive, a gzip member for each record. Equal payloads are
stored once: the capture with the largest page id holds the response, and the
others are revisit records that refer to it.

The index sorts all captures by their URL with the host reversed
(``org,example,www)/path``). Its lines lie in compressed blocks, a few files of
them, and each file has a sparse directory with the first key of every block.
A lookup picks the file by the first keys of the files (one for each task that
wrote the index), then the block by binary search in the directory, then the
line by binary search in the block, and reads just that record's bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir, saved

BLOCK_LINES = 1000
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder in shared storage."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)


def _own_name(kind: str) -> str:
    """A file name that no other attempt at this or another task uses.

    What a task returns names its files. A second attempt at it, which may get
    rows in another order, can't change files that the first one's result names.
    """
    task = TaskContext.get()
    return f"{kind}-{task.partitionId():06d}-{task.taskAttemptId()}"


def _write(folder: str, name: str, parts: Iterator[bytes]) -> None:
    store, root = storage(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)


def url_key(url: str | None) -> str:
    """Sortable key of a URL: host parts in reverse, then the rest; no scheme and no white space."""
    url = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "")
    try:
        at = urlsplit(url if "//" in url else "//" + url)
        host = ",".join(reversed((at.hostname or "").split(".")))
        port = f":{at.port}" if at.port else ""
    except ValueError:  # not a URL: kept as it is
        return ")" + url
    return f"{host}{port}){at.path or '/'}{'?' + at.query if at.query else ''}"


def capture_key(url: str | None, page_id: int | None) -> str:
    """Key of one capture: its URL's key, then the page id in sorting order (null first)."""
    return f"{url_key(url)} {'' if page_id is None else format(page_id + (1 << 63), '020d')}"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode() + (b"" if revisit else payload)
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            *([f"WARC-Target-URI: {target}"] if url is not None else []),
            f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
               f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"


def parsed(record: bytes) -> dict:
    """The fields of a record (see ``RECORD``) and the ``payload`` it holds."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", x)) else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number(fields.get("WARC-Refers-To", "")), "payload": payload}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page and return its capture: ``key``, ``file``, ``offset``, ``length``.

    Payloads of ``least_bytes`` and more are stored once. A null payload is
    empty. Rows that repeat the largest id of a payload are all responses, and
    so are rows without id whose payload no row with an id has.
    """
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.sha1("payload").alias("digest")
    holders = (pages.where(F.octet_length("payload") >= least_bytes).groupBy(digest)
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    schema = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, lines = f"{_own_name('pages')}.warc.gz", []

        def members() -> Iterator[bytes]:
            at = 0
            for batch in batches:
                for page_id, url, payload, holder in zip(*(c.to_pylist() for c in batch.columns)):
                    other = holder if holder != page_id else None
                    member = gzip.compress(_record(page_id, url, payload, other, date), 6, mtime=0)
                    lines.append((capture_key(url, page_id), name, at, len(member)))
                    at += len(member)
                    yield member
        _write(folder, name, members())
        for a in range(0, len(lines), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*lines[a:a + 10_000]), schema)],
                                             schema=schema)

    return saved(pages.withColumn("digest", digest).join(holders, "digest", "left")
                 .select("page_id", "url", "payload", "holder")
                 .mapInArrow(run, "key string, file string, offset bigint, length bigint"), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the blocks and directories; return (first key, name) of each index file in key order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, directory = _own_name("index"), []

        def blocks() -> Iterator[bytes]:
            lines: list[tuple] = []
            at = 0

            def block() -> bytes:
                packed = zlib.compress("\n".join(map(json.dumps, lines)).encode())
                directory.append((lines[0][0], at, len(packed)))
                return packed
            for batch in batches:
                for line in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(line)
                    if len(lines) == BLOCK_LINES:
                        yield (packed := block())
                        at, lines = at + len(packed), []
            if lines:
                yield block()
        _write(folder, f"{name}.blocks", blocks())
        _write(folder, f"{name}.directory", iter([zlib.compress(json.dumps(directory).encode())]))
        yield pa.RecordBatch.from_pydict({"first": [d[0] for d in directory[:1]], "name": [name] * len(directory[:1])},
                                         schema=pa.schema([("first", pa.string()), ("name", pa.string())]))

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (captures.repartitionByRange(parts, "key").sortWithinPartitions("key", "file", "offset")
            .mapInArrow(run, "first string, name string").collect())
    return sorted((r["first"], r["name"]) for r in rows)


class Index:
    """Reads captures by key; for use inside one task."""

    def __init__(self, folder: str, files: list[tuple[str, str]]) -> None:
        self.files = files
        store, root = storage(folder)
        self.opened = lru_cache(16)(lambda name: store.open_input_file(f"{root}/{name}"))
        self.directory = lru_cache(2)(lambda name: json.loads(zlib.decompress(
            self.opened(f"{name}.directory").read_at(self.opened(f"{name}.directory").size(), 0))))
        self.block = lru_cache(4)(lambda name, at, size: [json.loads(x) for x in zlib.decompress(
            self.opened(f"{name}.blocks").read_at(size, at)).split(b"\n")])

    def find(self, key: str) -> Iterator[dict]:
        """All records with this capture key."""
        for _, name in self.files[max(0, bisect_left(self.files, (key,)) - 1):]:
            directory = self.directory(name)
            if directory[0][0] > key:
                return
            for first, at, size in directory[max(0, bisect_left(directory, [key]) - 1):]:
                if first > key:
                    return
                lines = self.block(name, at, size)
                for own, file, offset, length in lines[bisect_left(lines, [key]):]:
                    if own != key:
                        return
                    yield parsed(gzip.decompress(self.opened(file).read_at(length, offset)))


def look_up(pages: DataFrame, folder: str, files: list[tuple[str, str]], id_col: str = "page_id",
            url_col: str = "url", with_payload: bool = False) -> DataFrame:
    """The archived records of the given captures (see ``RECORD``), each once.

    Captures are sorted first, so a task reads neighbouring blocks. Captures
    that are not in the archives give no row.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({"key": pa.array(map(capture_key, *(c.to_pylist() for c in b.columns)),
                                                              pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(folder, files)
        for b in batches:
            ids = b["key"].to_pylist()
            for a in range(0, len(ids), 500):
                rows = [r for key in ids[a:a + 500] for r in index.find(key)]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload
    schema = pa.schema(fields)
    wanted = saved(pages.select(F.col(url_col), F.col(id_col).cast("bigint")).mapInArrow(keys, "key string").distinct(), "keys")
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (wanted.repartitionByRange(parts, "key").sortWithinPartitions("key")
            .mapInArrow(read, RECORD + ", payload binary" * with_payload))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read every record back through the index."""
    pages, folder = spark.read.parquet(f"{sf_dir}/pages.parquet"), new_run_dir(spark, "warc")
    files = write_index(write_archives(pages, folder), folder)
    return (look_up(pages, folder, files)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
