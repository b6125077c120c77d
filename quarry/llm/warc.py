"""Write web pages to WARC archives, make whole-file gzip archives seekable, and read them back.

Some writers compress an archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a stream once, record by record, rewrites every record as a gzip member
of its own, and writes an index of record ids, offsets and lengths beside the archive. Readers
then open any record directly, and an archive can be split over many tasks.

Files are written under a temporary name and renamed, and named by partition, so a task that is
run again replaces its file. Folders may be on any file system that Arrow can open by URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table, rows_without_ids, saved
from quarry.session import work_path

#: Shorter payloads are always stored, even if an equal one is archived elsewhere.
LEAST_REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
PREFIX = "urn:page:"


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def record(page_id: int, url: str | None, payload: bytes | None, size: int, sha1: str, refers_to: int | None, date: str = DATE) -> bytes:
    """A response record, or without payload a revisit record that keeps the response's HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PREFIX}{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{PREFIX}{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(stream):
    """(raw record, headers, block) of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head, headers = [line], {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            head.append(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        yield b"".join(head) + b"\r\n" + block + b"\r\n\r\n", headers, block


def _replace(files: fs.FileSystem, folder: str, name: str, write) -> str:
    """Write a file under a temporary name, then give it its own."""
    draft, path = f"{folder}/.{name}-{uuid.uuid4().hex}", f"{folder}/{name}"
    with files.open_output_stream(draft, compression=None) as out:
        write(out)
    files.move(draft, path)
    return path


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """One whole-file gzip archive per partition of ``records`` (page_id, url, payload, size, sha1, refers_to); returns (path)."""
    def run(batches):
        from pyspark import TaskContext

        files, root = _open_folder(folder)
        files.create_dir(root, recursive=True)

        def write(out):
            with gzip.GzipFile(fileobj=out, mode="wb", mtime=0, compresslevel=5) as packed:
                for batch in batches:
                    for row in zip(*batch.columns):
                        packed.write(record(*[v.as_py() for v in row]))

        path = _replace(files, root, f"pages-{TaskContext.get().partitionId():06d}.warc.gz", write)
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return saved(records.mapInArrow(run, "path string"), "archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite whole-file gzip archives with one member per record; returns the index (path, offset, length, record_id).

    The index of each archive is also written beside it, one line per record.
    """
    def run(batches):
        files, root = _open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name, index = path.rsplit("/", 1)[1].replace(".warc.gz", ".members.warc.gz"), []

                def rewrite(out):
                    offset = 0
                    with files.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                        for raw, headers, _ in read_records(stream):
                            member = gzip.compress(raw, 5, mtime=0)
                            out.write(member)
                            index.append((offset, len(member), headers["warc-record-id"]))
                            offset += len(member)

                target = _replace(files, root, name, rewrite)
                _replace(files, root, name + ".idx", lambda out: out.write("".join(f"{i} {o} {n}\n" for o, n, i in index).encode()))
                if index:
                    offsets, lengths, ids = zip(*index)
                    yield pa.RecordBatch.from_pydict({"path": [target] * len(index), "offset": offsets, "length": lengths, "record_id": ids})

    spread = archives.repartition(max(archives.count(), 1), "path")
    return saved(spread.mapInArrow(run, "path string, offset long, length long, record_id string"), "index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of every indexed record.

    A response's size and digest are computed from its payload; a revisit's come from its headers.
    """
    def number(urn):
        return int(urn.strip("<>").removeprefix(PREFIX)) if urn else None

    def run(batches):
        files, _ = _open_folder(folder)
        for batch in batches:
            rows, opened, name = [], None, None
            for path, offset, length in zip(*[batch.column(c).to_pylist() for c in ("path", "offset", "length")]):
                if path != name:
                    opened, name = files.open_input_file(path), path
                raw = zlib.decompress(opened.read_at(length, offset), wbits=31)
                _, headers, block = next(read_records(io.BytesIO(raw)))
                http, _, payload = block.partition(b"\r\n\r\n")
                kind = headers["warc-type"]
                size = len(payload) if kind == "response" else int(http.lower().split(b"content-length:")[1].split()[0])
                digest = (hashlib.sha1(payload).hexdigest() if kind == "response"
                          else base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex())
                rows.append((number(headers["warc-record-id"]), headers["warc-target-uri"], size, digest, kind,
                             number(headers.get("warc-refers-to")), payload if kind == "response" else None))
            if rows:
                types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return index.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                                 "refers_to long, payload binary")


def page_records(pages: DataFrame) -> DataFrame:
    """Records to archive: of equal payloads of 1,000 bytes or more, the largest page_id is stored and the others refer to it.

    Null html is an empty payload. Rows with a null page_id are left out; page ids are expected to be unique.
    """
    pages = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                         F.coalesce(pages["html"].cast("binary"), F.lit(b"")).alias("payload")).where("page_id is not null")
    facts = saved(pages.select("page_id", "url", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1")), "digests")
    stored = (facts.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("size", "sha1")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = saved(facts.join(stored, ["size", "sha1"]).where("page_id <> refers_to")
                     .select("page_id", "url", F.lit(None).cast("binary").alias("payload"), "size", "sha1", "refers_to"), "revisits")
    responses = rows_without_ids(pages, "page_id", revisits.select("page_id"))
    return responses.select("*", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1"),
                            F.lit(None).cast("long").alias("refers_to")).unionByName(revisits)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives, normalised, and read back record by record."""
    folder = work_path(spark, "warc")
    index = normalise(write_archives(page_records(read_table(spark, data_dir, "pages")), folder), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
