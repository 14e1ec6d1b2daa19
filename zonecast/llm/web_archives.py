"""Web archives (WARC): pages written as compressed records, and a reader that splits files.

Every record is a gzip member of its own, so reading can begin anywhere: a task scans its byte
range for the first bytes of a member, takes a place for a record only if it decodes to a WARC
header, and owns the records that start inside its range, also if they end outside. A payload
that several pages share is stored once; the others are revisit records that refer to it.

Archives are written and read by the executors through the file system that the folder's
address names, which PyArrow has to know (local and HDFS folders, S3, GCS).
"""

from __future__ import annotations

import base64
import datetime as dt
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import run_folder, table_path

SHARED_BYTES = 1000
FILE_BYTES = 1 << 30
RANGE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
MAX_READERS = 20_000
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, n_records bigint, n_bytes bigint"
RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary()), ("path", pa.string()), ("offset", pa.int64())])
RECORD_TYPE = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
               "payload_bytes bigint, payload binary, path string, offset bigint")


def _address(spark: SparkSession, folder: str) -> str:
    """The folder with its file system, as the cluster is set up."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full.removeprefix("file:") if full.startswith("file:") else full


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """An uncompressed WARC record of a page; a revisit of the page ``refers_to`` has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()]
    if url is not None:
        head.append("WARC-Target-URI: " + urllib.parse.quote(url, safe="".join(map(chr, range(0x21, 0x7F)))))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns the files written.

    Null html is an empty payload. Of pages with equal payloads of at least ``SHARED_BYTES``
    bytes, the one with the largest page_id is stored, and the others refer to it. Ids must be
    unique for that. Repeated urls are kept, other columns are not stored. Characters that a
    header cannot hold are percent-encoded in urls.

    A file counts only if it is in the table of files, which Spark commits at the end: what a
    lost or repeated task leaves in the folder is never read.
    """
    spark = pages.sparkSession
    address = _address(spark, folder)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1("html"))
    shared = (rows.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    placed = rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(address)
        system.create_dir(root, recursive=True)
        file, path, count = None, "", 0
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if file is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    file, count = system.open_output_stream(path, compression=None), 0
                packer = zlib.compressobj(wbits=31)
                file.write(packer.compress(record(page_id, url, html.encode(), digest, refers_to, date)) + packer.flush())
                count += 1
                if file.tell() >= FILE_BYTES:
                    yield _written(file, path, count)
                    file = None
        if file is not None:
            yield _written(file, path, count)

    placed.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def _written(file, path: str, count: int) -> pa.RecordBatch:
    size = file.tell()
    file.close()
    return pa.RecordBatch.from_pydict({"path": [path], "n_records": [count], "n_bytes": [size]})


class _Range:
    """The bytes of a file from ``start`` on, read ahead as far as ``end`` and then as needed."""

    def __init__(self, file, start: int, end: int):
        self.file, self.start = file, start
        file.seek(start)
        self.data = file.read(end - start + len(MAGIC) - 1)

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The content of the member at ``at`` and where it ends; None if no WARC record is there."""
        unpack, parts, size = zlib.decompressobj(wbits=31), [], 0
        checked = False
        while not unpack.eof:
            if at == len(self.data):
                more = self.file.read(1 << 20)
                if not more:
                    return None
                self.data += more
            piece = self.data[at:at + (1 << 14)]
            at += len(piece)
            try:
                parts.append(unpack.decompress(piece))
            except zlib.error:
                return None
            size += len(parts[-1])
            if not checked and size >= 5:
                parts = [b"".join(parts)]
                checked = parts[0].startswith(b"WARC/")
                if not checked:
                    return None
        return (b"".join(parts), at - len(unpack.unused_data)) if checked else None


def _headers(text: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _hex_digest(value: str | None) -> str | None:
    """A SHA-1 digest in hexadecimal digits; other digests stay as they are."""
    if value and value.lower().startswith("sha1:") and len(value) == 37:
        return base64.b32decode(value[5:].upper()).hex()
    return value.lower().removeprefix("sha1:") if value and value.lower().startswith("sha1:") else value


def parse_record(content: bytes) -> dict:
    """The fields of a record; the payload of an HTTP record stands after the HTTP headers."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _headers(head)
    payload = rest[:int(fields.get("content-length", len(rest)))]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        declared = _headers(http).get("content-length", "")
        size = int(declared) if declared.isdigit() else None
    kind = fields.get("warc-type")
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": _hex_digest(fields.get("warc-payload-digest")),
            "payload_bytes": size if kind == "revisit" else len(payload),
            "payload": None if kind == "revisit" else payload}


def records_in_range(path: str, start: int, end: int) -> Iterator[dict]:
    """The records that start in the bytes from ``start`` to before ``end`` of a file."""
    system, name = FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        part = _Range(file, start, end)
        at = part.data.find(MAGIC)
        while 0 <= at < end - start:
            found = part.member(at)
            if found:
                yield parse_record(found[0]) | {"path": path, "offset": start + at}
            at = part.data.find(MAGIC, found[1] if found else at + 1)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the compressed archives in ``files`` (path, n_bytes), one row each.

    Files are read in ranges of ``range_bytes``, wherever records start. Revisit records have no
    payload; their size and digest are those of the full payload. Bytes that belong to no
    complete record are skipped. Only a payload that itself holds an archive, stored without
    further compression, can be taken for records, if a range starts inside it.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    readers = min(max(ranges.count(), 1), MAX_READERS)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for found in records_in_range(row["path"], row["start"], row["start"] + range_bytes):
                    held.append(found)
                    size += 1000 + len(found["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, RECORDS)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, RECORDS)

    return ranges.repartition(readers, "path", "start").mapInArrow(read, RECORD_TYPE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list what the archives then hold."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    records = read_archives(write_archives(pages, run_folder(spark, "web-archives")))
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).cast("long")
    whole = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(whole, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.when(~whole, page("refers_to")).alias("refers_to"))
