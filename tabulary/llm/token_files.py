"""Store token ids in indexed binary shards of byte- or bit-shuffled, compressed chunks.

The high bytes of token ids vary far less than the low bytes, so ids compress better when split
into byte or bit planes. A token store is a folder containing:

* ``shards/``: chunked files. Sorted by name, they hold all ids in ascending ``doc_id`` order.
* ``index/kind=chunk``: each chunk's ``shard``, token offset within that shard (``first``), token
  count (``n_tokens``) and starting ``byte_offset``.
* ``index/kind=document``: each document's ``shard``, ``chunk``, ``first`` and ``n_tokens``.

Chunk layout (little-endian): the number of ids (4 bytes), the bits per plane (1 byte: 1 or 8), the
number of planes (1 byte), each plane's compressed size (4 bytes each), then one zstandard frame per
plane, least significant first. All-zero high-order planes are omitted. Every chunk except the last
in a shard holds the same number of ids.
"""

import struct
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabulary.llm.batches import Batches, map_batches, to_batches
from tabulary.llm.corpus import doc_id, doc_join_key, text_bytes
from tabulary.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from tabulary.storage import Storage

CHUNK_IDS = 65_536

_HEADER_FORMAT = "<IBB"
_INDEX_SCHEMA = (
    "kind string, shard string, chunk long, first long, n_tokens long, byte_offset long, "
    "doc_id long"
)
_INDEX_ARROW_SCHEMA = pa.schema(
    {"kind": pa.string(), "shard": pa.string()}
    | dict.fromkeys(("chunk", "first", "n_tokens", "byte_offset", "doc_id"), pa.int64())
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    eos_id: int,
    chunk_ids: int = CHUNK_IDS,
    plane_bits: int = 8,
) -> None:
    """Tokenize each text, append ``eos_id``, and write a new token store to ``folder``.

    Null and empty texts produce only the EOS token. Null document ids sort last; rows with
    duplicate ids are all written, ordered by text hash. Each task attempt writes its own file,
    which becomes part of the store only when Spark commits an index that references it.
    """
    if plane_bits not in (1, 8):
        raise ValueError("A plane is 1 or 8 bits wide")
    storage = Storage(docs.sparkSession, folder)
    storage.make_folder(f"{folder}/shards")
    shards_uri = storage.uri(f"{folder}/shards")
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        fs, path = FileSystem.from_uri(shards_uri)
        with fs.open_output_stream(f"{path}/{name}") as stream:
            writer = _ShardWriter(stream, name, chunk_ids, plane_bits)
            for batch in chain([first_batch], batches):
                for document_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoder.encode(batch["data"])
                ):
                    writer.add(document_id, ids + eos_bytes)
                yield writer.new_entries()
            writer.write_chunks(at_least=1)
        yield writer.new_entries()

    sort_keys = ("doc.id", "doc.key")
    keyed_docs = docs.select(doc_id(), doc_join_key(), text_bytes())
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("doc")
    )
    map_batches(sorted_docs, write_partition, _INDEX_SCHEMA).write.partitionBy(
        "kind"
    ).parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset) and ``ids``."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    chunks = index.filter("kind = 'chunk'")
    # One row per shard, so the unpartitioned window is bounded by the number of writer tasks.
    shard_sizes = chunks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    chunk_offsets = chunks.join(
        shard_sizes.select("shard", shard_offset.alias("base")), "shard"
    ).select("shard", "chunk", "base", "byte_offset", col("first").alias("chunk_first"))
    doc_locations = (
        index.filter("kind = 'document'")
        .drop("byte_offset")
        .join(chunk_offsets, ["shard", "chunk"])
        .selectExpr(
            "doc_id",
            "base + first AS start",
            "shard",
            "byte_offset",
            "first - chunk_first AS skip",
            "n_tokens",
        )
    )
    shards_uri = Storage(spark, folder).uri(f"{folder}/shards")

    def read_partition(batches: Batches) -> Batches:
        reader = _ShardReader(shards_uri)
        entries = (row.values() for batch in batches for row in batch.to_pylist())
        rows = (
            (reader.read(*location), document_id, start)
            for document_id, start, *location in entries
        )
        schema = pa.schema(
            {"ids": pa.binary(), "doc_id": pa.int64(), "start": pa.int64()}
        )
        return to_batches(rows, schema)

    sorted_locations = doc_locations.repartition("shard").sortWithinPartitions("start")
    documents = map_batches(
        sorted_locations, read_partition, "ids binary, doc_id long, start long"
    )
    return documents.select("doc_id", "start", "ids")


def pack_chunk(ids: np.ndarray, plane_bits: int) -> bytes:
    """Serialize a non-empty array of token ids as one compressed chunk."""
    compress = zstandard.ZstdCompressor().compress
    frames = []
    for shift in range(0, int(ids.max()).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        frames.append(compress(np.packbits(plane & 1) if plane_bits == 1 else plane))
    sizes = np.array([len(frame) for frame in frames], "<u4").tobytes()
    return b"".join(
        [struct.pack(_HEADER_FORMAT, len(ids), plane_bits, len(frames)), sizes, *frames]
    )


def unpack_chunk(stream) -> np.ndarray:
    """Read one chunk's token ids from the stream, leaving it positioned at the next chunk."""
    count, plane_bits, n_planes = struct.unpack(
        _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
    )
    ids = np.zeros(count, TOKEN_ID_DTYPE)
    for i, size in enumerate(struct.unpack(f"<{n_planes}I", stream.read(4 * n_planes))):
        plane = np.frombuffer(zstandard.decompress(stream.read(size)), np.uint8)
        values = np.unpackbits(plane, count=count) if plane_bits == 1 else plane
        ids |= values.astype(TOKEN_ID_DTYPE) << (i * plane_bits)
    return ids


class _ShardWriter:
    def __init__(self, stream, name: str, chunk_ids: int, plane_bits: int):
        self._stream, self._name = stream, name
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._waiting = bytearray()
        self._added = self._written = 0
        self._entries: list[dict] = []

    def add(self, number: int | None, ids: bytes) -> None:
        count = len(ids) // TOKEN_ID_DTYPE.itemsize
        self._note("document", self._added, count, doc_id=number)
        self._waiting += ids
        self._added += count
        self.write_chunks(at_least=self._chunk_ids)

    def write_chunks(self, at_least: int) -> None:
        while self._added - self._written >= at_least:
            ids = np.frombuffer(
                self._waiting[: self._chunk_ids * TOKEN_ID_DTYPE.itemsize],
                TOKEN_ID_DTYPE,
            )
            del self._waiting[: ids.nbytes]
            self._note(
                "chunk", self._written, len(ids), byte_offset=self._stream.tell()
            )
            self._stream.write(pack_chunk(ids, self._plane_bits))
            self._written += len(ids)

    def new_entries(self) -> pa.RecordBatch:
        entries, self._entries = self._entries, []
        return pa.RecordBatch.from_pylist(entries, _INDEX_ARROW_SCHEMA)

    def _note(self, kind: str, token_offset: int, count: int, **extra_fields) -> None:
        location = {
            "shard": self._name,
            "chunk": token_offset // self._chunk_ids,
            "first": token_offset,
        }
        self._entries.append(
            {"kind": kind, "n_tokens": count, **location, **extra_fields}
        )


class _ShardReader:
    """Shard reader that caches the last chunk, so sequential reads decompress each chunk once."""

    def __init__(self, shards_uri: str):
        self._files, self._folder = FileSystem.from_uri(shards_uri)
        self._name = self._stream = self._offset = self._ids = None

    def read(self, name: str, offset: int, skip: int, count: int) -> bytes:
        if name != self._name:
            self._stream = self._files.open_input_file(f"{self._folder}/{name}")
            self._name, self._offset = name, None
        parts = []
        while count:
            if offset != self._offset:
                self._stream.seek(offset)
                self._offset, self._ids = offset, unpack_chunk(self._stream)
            parts.append(self._ids[skip : skip + count])
            offset = self._stream.tell()
            skip = 0
            count = count - len(parts[-1])
        return b"".join(parts)
