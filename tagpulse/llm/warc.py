"""Web archives (WARC 1.1) as a Spark data source, and their use to store pages without copies.

Reading plans one partition for each file. A record's headers are parsed first. Its payload is kept only if
the record passes the filters that Spark has pushed down and the payload is wanted; otherwise the reader
skips over it.

Writing makes one file per task, each record compressed on its own. The last step lists the files of successful tasks in a manifest, and
readers go by it, so output of failed or repeated attempts is never read.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from tagpulse.config import new_run_dir
from tagpulse.llm.storage import read_documents, saved

MANIFEST = "_files.json"
BATCH_BYTES = 8 << 20
LEAST_SHARED_BYTES = 100
SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_length long, payload binary"
ARROW = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "payload_digest", "refers_to")] + [("payload_length", pa.int64()), ("payload", pa.binary())])
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


def head(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def record(row: dict, date: str) -> bytes:
    """One archive record. A revisit keeps the HTTP headers of its page, and no payload."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_length"] is None else row["payload_length"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += b"" if row["record_type"] == "revisit" else payload
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}"]
    if row["target_uri"]:
        lines.append("WARC-Target-URI: " + " ".join(row["target_uri"].split()))
    lines.append(f"WARC-Payload-Digest: sha256:{row['payload_digest']}")
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payload = options["path"], str(options.get("payload", "true")).lower() == "true"
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        system, path = storage(self.path)
        info = system.get_file_info(f"{path}/{MANIFEST}")
        if info.type == fs.FileType.File:
            with system.open_input_stream(info.path) as file:
                files = json.load(file)
            return [ArchiveFile(f"{path}/{name}") for name in files]
        found = system.get_file_info(fs.FileSelector(path, recursive=True)) if system.get_file_info(path).type == fs.FileType.Directory else [system.get_file_info(path)]
        return [ArchiveFile(x.path) for x in found if x.path.removesuffix(".gz").endswith(".warc")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        system, _ = storage(self.path)
        rows, held = [], 0
        with system.open_input_file(partition.path) as file:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file, 1 << 16)
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                headers = head(stream)
                end = stream.tell() + int(headers.get("content-length", 0))
                row = {c: headers.get(h) for c, h in HEADERS.items()}
                row = {c: v.removeprefix("<").removesuffix(">").removeprefix("sha256:") if v else v for c, v in row.items()}
                if all(row[c] in values for c, values in self.wanted):
                    row |= {"payload_length": None, "payload": None}
                    if headers.get("content-type", "").startswith("application/http"):
                        stream.readline()
                        row["payload_length"] = int(head(stream).get("content-length", end - stream.tell()))
                    else:
                        row["payload_length"] = end - stream.tell()
                    if self.payload and row["record_type"] != "revisit":
                        row["payload"] = stream.read(end - stream.tell())
                        held += len(row["payload"])
                    rows.append(row)
                    if held > BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, held = [], 0
                stream.seek(end)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = storage(self.path)
        system.create_dir(path, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in iterator:
                for i in range(batch.num_rows):
                    file.write(gzip.compress(record(batch.slice(i, 1).to_pylist()[0], self.date), 5, mtime=0))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = storage(self.path)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{MANIFEST}") as file:
            file.write(json.dumps([m.name for m in messages if m]).encode())


class WarcSource(DataSource):
    """``format("warc")``: option ``path``, and ``payload`` (false leaves payloads unread)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes ``format("warc")`` known to the session and lets Spark push filters into it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_pages(pages: DataFrame, path: str) -> None:
    """Writes ``pages (page_id, url, html)`` as an archive in a new folder, one record for each row.

    Of equal payloads of 100 bytes or more only that of the smallest page_id is stored, and the others
    become revisits of it. A null html is an empty payload. Other columns are left out.
    """
    register(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_length"))
    firsts = rows.where(F.col("payload_length") >= LEAST_SHARED_BYTES).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = saved(firsts, "first_pages")  # lets Spark split a payload that very many pages share over several tasks
    again = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    rows = rows.join(firsts, "payload_digest", "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), "payload_digest", F.when(again, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        "payload_length", F.when(~again, F.col("payload")).alias("payload"),
    )
    rows.write.format("warc").mode("append").save(path)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists the records read back, with sizes and digests of the whole payloads.

    The digest of a stored payload is computed from the bytes that were read.
    """
    path = f"{new_run_dir(spark, 'llm')}/pages"
    write_pages(read_documents(spark, data_dir, "pages"), path)
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )
