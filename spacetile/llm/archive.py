"""Writing web pages as WARC archives and reading them back.

Records are sorted by page over all tasks, so the same pages always give the
same archives.  A task appends records, each compressed on its own, to a file
and starts the next one when the compressed size reaches a limit.  Files are
written under temporary names; a staged manifest fixes which attempt of each
task counts, and only those files get their final names.  Readers follow the
manifest, so files of lost or repeated attempts are never read.

Pages with the payload of another page become short ``revisit`` records that
refer to the first of them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm.ordered_blocks import place_in_blocks
from spacetile.llm.texts import batch_of
from spacetile.sources.shared import stage_table

# Bytes of pages that one task writes, and ids looked at to divide them.
SHARD_BYTES, IDS_PER_SHARD = 16 << 20, 200
# Stands for a missing id when rows are dealt out.
NO_ID = -(2**63)
# Compressed size at which a file is closed.
FILE_BYTES = 256 << 20
# Payloads below this size are always stored.
SMALLEST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "temporary string, name string, records long, bytes long, sha256 string"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path of a folder given as a URI or a plain path."""
    if folder.startswith("file:"):
        folder = "file:///" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _urn(page_id: int | None, copy: int) -> str:
    return f"urn:page:{'' if page_id is None else page_id}:{copy}"


def record(page_id: int | None, copy: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    digest = hashlib.sha256(payload).digest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = "".join([c if c > " " else "%%%02X" % ord(c) for c in url or ""]) or _urn(page_id, copy)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_urn(page_id, copy)}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
        "WARC-Payload-Digest: sha256:" + base64.b32encode(digest).decode().rstrip("="),
        "WARC-Block-Digest: sha256:" + base64.b32encode(hashlib.sha256(block).digest()).decode().rstrip("="),
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{_urn(refers_to, 0)}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``first`` of every page whose payload an earlier page has.

    Only ids and digests are shuffled, and the first page of each payload is
    found before the shuffle, so a payload that very many pages share is no burden.
    """
    digests = pages.where("page_id is not null").select(
        "page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"), F.octet_length("html").alias("size"))
    digests = digests.where(F.col("size") >= SMALLEST_REVISIT).drop("size")
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return digests.join(shared, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()


def shard_borders(pages: DataFrame) -> list[tuple[int]]:
    """The first ``page_id`` of every shard, about ``SHARD_BYTES`` of pages each.

    They are taken from the ids that a hash picks, so they depend on the pages alone.
    """
    rows, size = pages.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()
    shards = max(1, -(-size // SHARD_BYTES))
    every = max(1, rows // (shards * IDS_PER_SHARD))
    picked = pages.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64(F.col("page_id").cast("long")), F.lit(every)) == 0))
    ids = sorted(r.page_id for r in picked.select("page_id").collect())
    return [(NO_ID,), *sorted({(ids[len(ids) * i // shards],) for i in range(1, shards) if ids})]


def write_archives(pages: DataFrame, folder: str, *, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages(page_id, url, html)`` to new archives in ``folder`` and return their manifest.

    ``folder`` must be reachable from every executor.  The payload is the HTML
    as UTF-8; null counts as empty.  Rows without an id are always stored in
    full, as are repeated rows of the page that others refer to.  ``date`` is
    the capture time given in all records.  The manifest, one row per file, is
    also stored in the folder, as ``manifest.parquet``.  The same pages give the same
    files, whatever partitions they come in.
    """
    rows = pages.select("page_id", F.lit(1).alias("kind"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("body"),
                        F.lit(None).cast("long").alias("first"))
    notes = revisits(pages).select("page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"),
                                   F.unhex("digest").alias("body"), "first")
    temporary = f"temporary-{uuid.uuid4().hex}"
    schema = pa.schema([("temporary", pa.string()), ("name", pa.string()), ("records", pa.int64()),
                        ("bytes", pa.int64()), ("sha256", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(posixpath.join(root, temporary), recursive=True)
        task, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        out, name, size, count, digest, number = None, "", 0, 0, hashlib.sha256(), 0
        page, copies, refers = object(), 0, {}
        for batch in batches:
            for key, kind, url, body, first in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if key != page:
                    page, copies, refers = key, 0, {}
                if kind == 0:
                    refers[body] = first
                    continue
                if out is None:
                    name = f"pages-{task:05d}-{number:05d}.warc.gz"
                    path = posixpath.join(temporary, f"{attempt}-{name}")
                    out, size, count, digest = system.open_output_stream(
                        posixpath.join(root, path), compression=None), 0, 0, hashlib.sha256()
                member = record(key, copies, url, body, refers.get(hashlib.sha256(body).digest()) if refers else None, date)
                copies += 1
                out.write(member)
                digest.update(member)
                size, count = size + len(member), count + 1
                if size >= file_bytes:
                    out.close()
                    yield batch_of(schema, [[path], [name], [count], [size], [digest.hexdigest()]])
                    out, number = None, number + 1
        if out is not None:
            out.close()
            yield batch_of(schema, [[path], [name], [count], [size], [digest.hexdigest()]])

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for path, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                source, target = posixpath.join(root, path), posixpath.join(root, name)
                if system.get_file_info(source).type != fs.FileType.NotFound:  # else a lost task has moved it
                    system.move(source, target)
            yield batch

    # Dealt by the page alone, so that notes and rows of one page meet in one task.
    borders = shard_borders(pages)
    keyed = rows.unionByName(notes).withColumn("key", F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)))
    sorted_rows = (keyed.withColumn("shard", place_in_blocks(keyed, borders, ["key"])["block"]).repartitionById(len(borders), "shard")
                   .select(*rows.columns).sortWithinPartitions("page_id", "kind", "url", "body"))
    written = stage_table(sorted_rows.mapInArrow(write, FILES), "manifest")
    target = f"{folder.rstrip('/')}/manifest.parquet"
    written.mapInArrow(commit, FILES).drop("temporary").write.parquet(target)
    system, root = open_folder(folder)
    left = posixpath.join(root, temporary)  # made above; what lost attempts wrote is still there
    if system.get_file_info(left).type == fs.FileType.Directory:
        system.delete_dir(left)
    return pages.sparkSession.read.parquet(target)


def _records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the folder's manifest names.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``
    (SHA-256 in lower-case hex), ``record_type``, ``refers_to`` and ``payload``
    (null for revisits).  Digests of stored payloads are computed from what is
    read; a record whose payload does not match its header raises an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def page_of(urn: str) -> int | None:
        number = urn.strip("<>").split(":")[2]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(posixpath.join(root, name), compression=None) as raw, \
                        gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        stated = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        digest = base64.b32decode(stated + "=" * (-len(stated) % 8))
                        stored = headers["WARC-Type"] == "response"
                        if stored and hashlib.sha256(payload).digest() != digest:
                            raise ValueError(f"{name}: {headers['WARC-Record-ID']} is damaged")
                        rows.append((
                            page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                            int(http.rpartition(b"Content-Length: ")[2]), digest.hex(), headers["WARC-Type"],
                            None if stored else page_of(headers["WARC-Refers-To"]), payload if stored else None))
                        held += len(payload)
                        if held > 8 << 20:
                            yield batch_of(schema, list(zip(*rows, strict=True)))
                            rows, held = [], 0
                if rows:
                    yield batch_of(schema, list(zip(*rows, strict=True)))

    names = spark.read.parquet(f"{folder.rstrip('/')}/manifest.parquet").select("name")
    files = max(1, names.count())
    return names.repartition(min(files, 10_000)).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")
