"""Web archives (WARC) as a Spark data source, for reading and writing.

    spark.dataSource.register(WarcDataSource)
    spark.read.format("warc").option("path", folder).load().where("record_type = 'response'")

An archive is a series of gzip members, one per record. Reading plans partitions over files,
tests each record's headers first and only keeps the bodies that are asked for.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, content_type string, "
    "payload_digest string, payload_bytes long, refers_to string, payload binary"
)
#: The header that each column but the last three is read from.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
}
_MANIFEST = "_manifest.json"
_FILE_BYTES = 1 << 30
_CHUNK = 1 << 20


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _bare(value: str | None) -> str | None:
    return value[1:-1] if value and value.startswith("<") else value


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def read_records(stream, wanted, with_payload: bool, check: bool = False) -> Iterator[tuple]:
    """Records of one archive as rows of ``SCHEMA``.

    ``wanted`` judges a record by its header columns. Bodies of other records, and payloads that
    aren't asked for, are passed over without being kept. With ``check``, payloads are read, and size
    and digest are those of the bytes found; only revisits, which hold no payload, state those of their headers.
    """
    packed = b""
    while True:
        packed = packed or stream.read(_CHUNK)
        if not packed:
            return
        member, head, body, fields, row, keep = zlib.decompressobj(31), b"", [], None, None, False
        while not member.eof:
            data = member.decompress(packed)
            packed = member.unused_data if member.eof else stream.read(_CHUNK)
            if fields is None:
                head += data
                at = head.find(b"\r\n\r\n")
                if at >= 0:
                    fields = _fields(head[:at])
                    row = {c: _bare(fields.get(h)) for c, h in HEADERS.items()}
                    keep = wanted(row)
                    data = head[at + 4 :]
            if keep and fields is not None and (with_payload or check or sum(map(len, body)) < 1 << 16):
                body.append(data)
            if not packed and not member.eof:
                raise ValueError("an archive ends inside a record")
        if keep and row is not None:
            whole = b"".join(body)[: int(fields.get("content-length", 0))]
            http, found, payload = whole.partition(b"\r\n\r\n")
            is_http = bool(found) and http.startswith(b"HTTP/")
            size = int(_fields(http).get("content-length", len(payload))) if is_http else int(fields.get("content-length", 0))
            payload = payload if is_http else whole
            has_payload = with_payload and row["record_type"] != "revisit"
            sha = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            if check and row["record_type"] != "revisit":
                sha, size = digest(payload), len(payload)
            yield (*row.values(), sha, size, _bare(fields.get("warc-refers-to")), payload if has_payload else None)


@dataclass
class Archives(InputPartition):
    files: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.check = options.get("check", "false").lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self.equal: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take filters that compare a header column with constants; return all others to Spark."""
        for one in filters:
            column = one.attribute[0] if isinstance(one, EqualTo | In) and len(one.attribute) == 1 else None
            if column in HEADERS:
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.equal[column] = self.equal.get(column, values) & values
            else:
                yield one

    def partitions(self) -> list[Archives]:
        """Whole files, small ones together up to ``partitionBytes``."""
        store, folder = pafs.FileSystem.from_uri(self.path)
        infos = store.get_file_info(pafs.FileSelector(folder, recursive=True))
        listed = next((i for i in infos if i.base_name == _MANIFEST), None)
        if listed:
            with store.open_input_stream(listed.path) as stream:
                written = set(json.loads(stream.read()))
            infos = [i for i in infos if i.base_name in written]
        files = sorted((i.size, i.path) for i in infos if i.path.endswith(".warc.gz"))
        groups: list[list[str]] = []
        room = 0
        for size, path in files:
            if size > room:
                groups.append([])
                room = self.partition_bytes
            groups[-1].append(path)
            room -= size
        return [Archives(tuple(g)) for g in groups]

    def read(self, partition: Archives) -> Iterator[tuple]:
        store, _ = pafs.FileSystem.from_uri(self.path)

        def wanted(row: dict) -> bool:
            return all(row[c] in values for c, values in self.equal.items())

        for path in partition.files if partition else ():
            with store.open_input_stream(path, compression=None) as stream:
                yield from read_records(stream, wanted, self.with_payload, self.check)


@dataclass
class Written(WriterCommitMessage):
    files: tuple[str, ...]


def format_record(row: dict) -> bytes:
    """One record as a gzip member. A revisit keeps the response's HTTP headers but not its payload."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"] or "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((row["target_uri"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<{row['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class WarcWriter(DataSourceArrowWriter):
    """Writes rows with ``record_id``, ``record_type``, ``target_uri``, ``date``, ``refers_to`` and ``payload``.

    Every task writes files under names of its own. Only those of tasks that succeeded enter the
    manifest that readers go by, so tasks can fail and run again.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = pafs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        files, stream = [], None
        for batch in iterator:
            for row in (r for low in range(0, batch.num_rows, 500) for r in batch.slice(low, 500).to_pylist()):
                if stream is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    stream = store.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                stream.write(format_record(row))
                if stream.tell() >= _FILE_BYTES:
                    stream.close()
                    stream = None
        if stream is not None:
            stream.close()
        return Written(tuple(files))

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = pafs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{_MANIFEST}") as stream:
            stream.write(json.dumps([f for m in messages if m for f in m.files]).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def page_records(pages: DataFrame, smallest_revisit: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive records for web pages, with repeated payloads as revisits.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes the one with the smallest id is the
    response and the others refer to it; so do further copies of a row. Null pages have an empty payload and
    null ids count as larger than all others. Record ids read ``urn:page:<id>``.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("target_uri"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha", F.sha1("payload"))
    # Repeated payloads are found on ids and digests alone. Whole pages meet them, and copies of
    # their own row, under one key, so they move once.
    rows = rows.withColumn("key", F.concat_ws(" ", "sha", F.col("page_id").cast("string")))
    keys = rows.where(F.length("payload") >= smallest_revisit).select("page_id", "sha", "key")
    firsts = keys.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    found = keys.distinct().join(firsts, "sha").select("key", "first", F.lit(True).alias("repeated"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("target_uri"))
    joined = rows.join(found, "key", "left")
    revisit = F.col("repeated").isNotNull() & (~F.col("page_id").eqNullSafe(F.col("first")) | (F.col("copy") > 1))

    def urn(name: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("none")))

    return joined.withColumn("copy", copy).select(
        urn("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit(None).cast("string").alias("date"),
        F.when(revisit, urn("first")).alias("refers_to"),
        "payload",
    )


def write_archives(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True, check: bool = False) -> DataFrame:
    """Records of all archives in a folder; without ``payload`` bodies are passed over.

    With ``check``, sizes and digests are taken from the payloads themselves, returned or not."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).option("check", str(check).lower()).load(path)
