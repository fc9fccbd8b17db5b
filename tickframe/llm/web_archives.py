"""WARC archives of web pages in which equal payloads are stored once.

Of records with the same payload, one is written as a response with its content. The others
become revisit records, which hold no content and name the response they repeat. To find them,
only digests and ids are shuffled and grouped; contents move once, dealt out by digest and id,
so thousands of copies of one page never meet in one task.

`WarcArchives` is a Spark data source: tasks write gzipped archives, one gzip member a record,
under hidden names, and the files appear under their final names when all tasks are done. Any
file system that pyarrow can open by its address will do. Reading goes the other way: revisits
are joined to the responses they refer to, which gives each the facts of its full payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from tickframe.llm.staging import staged

#: Archives are closed and a new one begun after this many bytes.
ARCHIVE_BYTES = 1 << 30
GZIP_LEVEL = 4
BATCH_BYTES = 8 << 20
#: How record ids are written; the rest is the id of the row.
ID_PREFIX = "urn:x-record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
_RECORD_TYPES = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record: dict, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    body = record["payload"] or b""
    revisit = record["record_type"] == "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + body
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": record["target_uri"],
        "WARC-Payload-Digest": f"sha1:{record['payload_digest'] if revisit else payload_digest(body)}",
        "WARC-Refers-To": f"<{record['refers_to']}>" if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The responses and revisits of an archive, in order; other kinds of record are skipped."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()) :
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        kind = fields.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
        stated = fields.get("warc-payload-digest", "").rpartition(":")[2]
        if kind == "response":
            found = payload_digest(payload)
            if stated and stated != found:
                raise ValueError(f"the payload of {fields.get('warc-record-id')} does not match its digest")
            stated = found
        reference = fields.get("warc-refers-to")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "refers_to": reference and reference.strip("<>"),
            "target_uri": fields.get("warc-target-uri"), "payload_digest": stated,
            "payload_bytes": len(payload) if kind == "response" else None, "payload": payload if kind == "response" else None,
        }


@dataclass
class _Written(WriterCommitMessage):
    """Hidden and final name of each archive of a task."""

    files: list[tuple[str, str]]


class _Writer(DataSourceArrowWriter):
    def __init__(self, address: str):
        self.address = address

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = fs.FileSystem.from_uri(self.address)
        system.create_dir(folder, recursive=True)
        date, files, out = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), [], None
        for batch in iterator:
            for row in range(batch.num_rows):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = uuid.uuid4().hex
                    files.append((posixpath.join(folder, f".{name}"), posixpath.join(folder, f"{name}.warc.gz")))
                    out = system.open_output_stream(files[-1][0])
                member = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
                record = {c: batch.column(i)[row].as_py() for i, c in enumerate(batch.schema.names)}
                out.write(member.compress(format_record(record, date)) + member.flush())
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self.address)
        for hidden, final in (f for m in messages if m for f in m.files):
            system.move(hidden, final)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self.address)
        for hidden, _ in (f for m in messages if m for f in m.files):
            system.delete_file(hidden)


class _Reader(DataSourceReader):
    def __init__(self, address: str, with_payload: bool):
        self.address, self.with_payload = address, with_payload

    def partitions(self) -> list[InputPartition]:
        system, folder = fs.FileSystem.from_uri(self.address)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True))
        names = sorted(f.path for f in found if f.path.endswith((".warc", ".warc.gz")))
        return [InputPartition(n) for n in names or [None]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        system, _ = fs.FileSystem.from_uri(self.address)
        rows, size = [], 0
        with system.open_input_stream(partition.value, compression=None) as raw:
            for record in parse_records(gzip.GzipFile(fileobj=raw) if partition.value.endswith(".gz") else io.BufferedReader(raw)):
                if not self.with_payload:
                    record["payload"] = None
                rows.append(record)
                size += 500 + len(record["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORDS)


class WarcArchives(DataSource):
    """`spark.read.format("warc")` and `df.write.format("warc")`; option `payload`: false leaves contents out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _RECORD_TYPES

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added; choose a new folder instead of overwriting one")
        return _Writer(self.options["path"])


def resolve_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Records to archive, from rows of `id`, `uri` and `payload` (binary).

    Of rows with equal payloads of at least `min_bytes`, the one with the greatest id is the
    response, and the others are revisits of it. Smaller payloads are all responses. A null
    payload counts as empty, and rows without an id come before all others. Rows that repeat
    both id and payload of a response are responses too. Other columns are ignored.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = pages.select("id", "uri", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    headers = rows.where(F.col("size") >= min_bytes).select("id", "uri", "digest")
    originals = headers.groupBy("digest").agg(F.max("id").alias("original"))
    kept = originals.select("digest", "original", F.lit(True).alias("is_original"))
    same = (rows["digest"] == kept["digest"]) & rows["id"].eqNullSafe(kept["original"])
    # Hashing the short side spares sorting the contents.
    responses = rows.join(kept.hint("shuffle_hash"), same, "left").where((F.col("size") < min_bytes) | F.col("is_original"))
    revisits = headers.join(originals, "digest").where(~F.col("id").eqNullSafe(F.col("original")))

    def name(column: str):
        return F.concat(F.lit(ID_PREFIX), F.coalesce(F.col(column).cast("string"), F.lit("")))

    # Control characters and spaces would end the header line.
    uri = F.regexp_replace("uri", r"[\x00-\x20\x7F]", "%20").alias("target_uri")
    none = F.lit(None)
    return responses.select(name("id").alias("record_id"), F.lit("response").alias("record_type"), none.cast("string").alias("refers_to"), uri, none.cast("string").alias("payload_digest"), "payload").unionByName(
        revisits.select(name("id").alias("record_id"), F.lit("revisit").alias("record_type"), name("original").alias("refers_to"), uri, F.col("digest").alias("payload_digest"), none.cast("binary").alias("payload"))
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Add archives with these records to a folder."""
    records.sparkSession.dataSource.register(WarcArchives)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payload: bool = False) -> DataFrame:
    """All responses and revisits of a folder of archives, each with the facts of its full payload.

    A revisit takes size, digest and (if asked for) content from the response it refers to; they
    are null if the archives do not hold that response.
    """
    spark.dataSource.register(WarcArchives)
    records = spark.read.format("warc").option("payload", str(payload).lower()).load(folder)
    if not payload:
        records = staged(records)  # short rows, read twice below
    full = ["payload_digest", "payload_bytes", "payload"]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*full)
    originals = responses.select(F.col("record_id").alias("refers_to"), *full).dropDuplicates(["refers_to"])
    return responses.unionByName(revisits.join(originals, "refers_to", "left"))
