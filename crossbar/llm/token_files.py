"""Files of token ids in which short documents can be read one by one.

    write_token_files(docs.orderBy("doc_id"), folder, train_dictionary(encode_texts(docs, tokenizer)), tokenizer)
    read_token_files(spark, folder)
    read_document(folder, doc_id)

Each document's ids are compressed on their own, with a zstandard dictionary trained on ids of this
dataset, so that short documents compress well too. A file holds the compressed documents, then an
index of their ids, places and sizes, then the index's own size and a hash of the dictionary. The
manifest holds the dictionary and lists the files in the order of document ids.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from crossbar.llm.token_ids import encode_batch

#: The dictionary is trained on at most this many documents, none larger than this many bytes of ids.
SAMPLE_DOCS = 1000
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 32_768

SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_MANIFEST = "_manifest.json"
_INDEX = pa.schema([("doc_id", pa.int64()), ("at", pa.int64()), ("size", pa.int64()), ("n_tokens", pa.int64())])
_TAIL = 8 + 32
_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class Dictionary:
    """A shared dictionary; without one, documents are compressed alone."""

    data: bytes

    @cached_property
    def hash(self) -> bytes:
        return hashlib.sha256(self.data).digest()

    @property
    def _options(self) -> dict:
        return {"dict_data": zstandard.ZstdCompressionDict(self.data)} if self.data else {}

    def compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3, **self._options)

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(**self._options)


def train_dictionary(ids: DataFrame) -> Dictionary:
    """Train a dictionary on short documents, those with the smallest hashes. Too few give no dictionary."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [sample for batch in batches for sample in batch.column(0).to_pylist()]
        try:
            data = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 10 else b""
        except zstandard.ZstdError:
            data = b""
        yield pa.RecordBatch.from_arrays([pa.array([data])], ["data"])

    short = ids.where(F.octet_length("ids") <= SAMPLE_BYTES).select("ids", F.xxhash64("ids").alias("_hash"))
    sample = short.orderBy("_hash").limit(SAMPLE_DOCS).select("ids").coalesce(1)
    found = sample.mapInArrow(train, "data binary").collect()
    return Dictionary(bytes(found[0]["data"]) if found else b"")


@dataclass
class Written(WriterCommitMessage):
    partition: int
    files: tuple[tuple[str, int, int], ...]


class TokenWriter(DataSourceArrowWriter):
    """Writes ``doc_id`` and ``ids``, or ``text`` to encode, sorted by ``doc_id`` over all partitions.

    Tasks write under names of their own, and only files of tasks that succeeded enter the manifest."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.dictionary = Dictionary(base64.b64decode(options.get("dictionary", "")))
        self.tokenizer = options.get("tokenizer")
        self.file_bytes = int(options.get("fileBytes", 512 << 20))

    def _rows(self, batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
        if self.tokenizer:
            for keys, ids in encode_batch(batch, self.tokenizer):
                yield from zip(keys.to_pylist(), ids)
        else:
            yield from zip(batch.column(0).to_pylist(), (ids.as_py() for ids in batch.column(1)))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = pafs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        packer, files, stream, index = self.dictionary.compressor(), [], None, []

        def finish() -> None:
            buffer = io.BytesIO()
            with pa.ipc.new_stream(buffer, _INDEX) as writer:
                writer.write_table(pa.table([pa.array(c, t.type) for c, t in zip(zip(*index), _INDEX)], schema=_INDEX))
            stream.write(buffer.getvalue() + len(buffer.getvalue()).to_bytes(8, "little") + self.dictionary.hash)
            stream.close()
            files.append((name, len(index), sum(row[3] for row in index)))

        for batch in iterator:
            for doc_id, ids in self._rows(batch):
                if stream is None:
                    name, index = f"{uuid.uuid4().hex}.tokens", []
                    stream = store.open_output_stream(f"{folder}/{name}", compression=None)
                packed = packer.compress(ids)
                index.append((doc_id, stream.tell(), len(packed), len(ids) // 4))
                stream.write(packed)
                if stream.tell() >= self.file_bytes:
                    finish()
                    stream = None
        if stream is not None:
            finish()
        return Written(TaskContext.get().partitionId(), tuple(files))

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = pafs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        done = sorted((m for m in messages if m), key=lambda m: m.partition)
        manifest = {"dictionary": base64.b64encode(self.dictionary.data).decode(), "files": [f for m in done for f in m.files]}
        with store.open_output_stream(f"{folder}/{_MANIFEST}") as stream:
            stream.write(json.dumps(manifest).encode())


class TokenFiles:
    """The files of a folder and their dictionary."""

    def __init__(self, path: str) -> None:
        self.store, self.folder = pafs.FileSystem.from_uri(path)
        with self.store.open_input_stream(f"{self.folder}/{_MANIFEST}") as stream:
            manifest = json.loads(stream.read())
        self.dictionary = Dictionary(base64.b64decode(manifest["dictionary"]))
        self.files = [tuple(f) for f in manifest["files"]]

    def open(self, name: str) -> tuple[pa.NativeFile, pa.Table]:
        """An open file and its index; raises if it was written with another dictionary."""
        stream = self.store.open_input_file(f"{self.folder}/{name}")
        stream.seek(stream.size() - _TAIL)
        tail = stream.read(_TAIL)
        if tail[8:] != self.dictionary.hash:
            raise ValueError(f"{name} was written with another dictionary")
        size = int.from_bytes(tail[:8], "little")
        stream.seek(stream.size() - _TAIL - size)
        return stream, pa.ipc.open_stream(stream.read(size)).read_all()


@dataclass
class Part(InputPartition):
    name: str
    start: int


class TokenReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]

    def partitions(self) -> list[Part]:
        """One file each, with the number of ids in all files before it."""
        parts, start = [], 0
        for name, _, n_tokens in TokenFiles(self.path).files:
            parts.append(Part(name, start))
            start += n_tokens
        return parts

    def read(self, partition: Part | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        files = TokenFiles(self.path)
        unpacker, start, rows, held = files.dictionary.decompressor(), partition.start, [], 0
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "start", "n_tokens", "ids"])
        stream, index = files.open(partition.name)
        with stream:
            stream.seek(0)
            for batch in index.to_batches(max_chunksize=10_000):
                for entry in batch.to_pylist():
                    ids = unpacker.decompress(stream.read(entry["size"]))
                    rows.append((entry["doc_id"], start, len(ids) // 4, ids))
                    start += len(ids) // 4
                    held += len(ids)
                    if held >= _BATCH_BYTES:
                        yield pack()
                        rows, held = [], 0
        if rows:
            yield pack()


class TokenDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> TokenReader:
        return TokenReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options)


def write_token_files(rows: DataFrame, path: str, dictionary: Dictionary, tokenizer: str | None = None) -> None:
    """Write rows of ``doc_id`` and ``ids``, which must be sorted by ``doc_id`` over all partitions.

    With the path of a ``tokenizer``, rows hold ``text`` instead, which is encoded as it is written."""
    rows.sparkSession.dataSource.register(TokenDataSource)
    writer = rows.select(F.col("doc_id").cast("long"), "text" if tokenizer else "ids").write.format("token_files").mode("append")
    if tokenizer:
        writer = writer.option("tokenizer", tokenizer)
    writer.option("dictionary", base64.b64encode(dictionary.data).decode()).save(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    spark.dataSource.register(TokenDataSource)
    return spark.read.format("token_files").load(path)


def read_document(path: str, doc_id: int) -> bytes | None:
    """One document's ids, read without its neighbours; None if there is no such document."""
    files = TokenFiles(path)
    for name, _, _ in files.files:
        stream, index = files.open(name)
        with stream:
            at = index["doc_id"].index(doc_id).as_py()
            if at >= 0:
                stream.seek(index["at"][at].as_py())
                return files.dictionary.decompressor().decompress(stream.read(index["size"][at].as_py()))
    return None
