"""Token ids in seekable binary shards.

A shard is a row of independent zstandard frames, each with the ids of a few
documents as little-endian unsigned 32-bit integers, then a seek table in a
skippable frame: per frame its compressed size, its size and a checksum
(xxHash64's low half), and a footer that ends with the seekable format's magic
number. Any zstandard reader can decompress a shard whole; ours seeks to the
frames that hold the documents it is asked for, and checks them.

Documents lie in ascending ``doc_id`` order over all shards. An index table
beside the shards says which shard and place each document has. Only shards
that the index names count, so a task that is run again leaves at most an
unused file.

Cases: a null or empty text is just the end id; documents with equal ids are
ordered by text; an empty table gives an empty index; further columns are
ignored.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubehouse.llm.tables import read_table, text_bytes
from tubehouse.llm.text_ids import TextCoder
from tubehouse.session import fresh_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "shard_no int, shard string, doc_id long, first long, n_tokens long"


class ShardWriter:
    """Writes ids to a stream, a frame each time ``frame_bytes`` have gathered."""

    def __init__(self, stream, frame_bytes: int = 1 << 20):
        import xxhash
        import zstandard

        self.stream, self.frame_bytes = stream, frame_bytes
        self.compress, self.hash = zstandard.ZstdCompressor(level=1, write_checksum=True).compress, xxhash.xxh64_intdigest
        self.waiting, self.size, self.table, self.written = [], 0, [], 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        self.written += len(ids) // 4
        if self.size >= self.frame_bytes:
            self._frame()

    def _frame(self) -> None:
        data = b"".join(self.waiting)
        packed = self.compress(data)
        self.stream.write(packed)
        self.table.append(struct.pack("<III", len(packed), len(data), self.hash(data) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._frame()
        body = b"".join(self.table) + struct.pack("<IBI", len(self.table), 0x80, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(body)) + body)


class ShardReader:
    """Reads any run of ids of a shard, decompressing only the frames it touches."""

    def __init__(self, file):
        import xxhash
        import zstandard

        self.file, self.open, self.hash = file, zstandard.ZstdDecompressor().decompress, xxhash.xxh64_intdigest
        end = file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable shard")
        self.table = np.frombuffer(file.read_at(12 * frames, end - 9 - 12 * frames), "<u4").reshape(-1, 3)
        packed, size = (np.concatenate(([0], np.cumsum(self.table[:, k], dtype=np.int64))) for k in (0, 1))
        self.packed, self.start, self.held = packed, size, (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self.held[0] != k:
            data = self.open(self.file.read_at(int(self.table[k, 0]), int(self.packed[k])), max_output_size=int(self.table[k, 1]))
            if self.hash(data) & 0xFFFFFFFF != self.table[k, 2]:
                raise ValueError(f"frame {k} is damaged")
            self.held = (k, data)
        return self.held[1]

    def read(self, first: int, n: int) -> bytes:
        """The bytes of ids ``first`` to ``first + n``."""
        at, end, out = 4 * first, 4 * (first + n), []
        while at < end:
            k = int(np.searchsorted(self.start, at, "right")) - 1
            stop = min(end, int(self.start[k + 1]))
            out.append(self._frame(k)[at - int(self.start[k]) : stop - int(self.start[k])])
            at = stop
        return b"".join(out)


def _place(path: str):
    """The file system of a path or URI, and the path in it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def write_shards(docs: DataFrame, target: str, tokenizer: str, end_id: int = 0, shard_bytes: int = 32 << 20) -> DataFrame:
    """Write the ids of every row's whole ``text`` below ``target``; returns the index.

    ``tokenizer`` is a tokenizer's JSON text. ``shard_bytes`` is about how much
    input goes to one shard.
    """
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-text_bytes(docs) // shard_bytes))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder = TextCoder(tokenizer, end_id)
        number, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids.zst"
        system, folder = _place(target)
        stream = writer = None
        for rows, ids, n in coder.coded(batches):
            if writer is None:
                system.create_dir(folder, recursive=True)
                stream = system.open_output_stream(f"{folder}/{name}", compression=None)
                writer = ShardWriter(stream)
            data, ends = memoryview(ids.astype("<u4", copy=False)).cast("B"), np.cumsum(n)
            first = writer.written + ends - n
            for end, size in zip(ends.tolist(), n.tolist()):
                writer.add(data[4 * (end - size) : 4 * end])
            yield pa.record_batch([pa.array([number] * len(n), pa.int32()), pa.array([name] * len(n)), rows, pa.array(first), pa.array(n)], names=["shard_no", "shard", "doc_id", "first", "n_tokens"])
        if writer:
            writer.close()
            stream.close()

    index = f"{target}/index"
    ordered.mapInArrow(write, INDEX).write.parquet(index)
    return docs.sparkSession.read.schema(INDEX).parquet(index)


def read_shards(index: DataFrame, source: str) -> DataFrame:
    """``(doc_id, start, ids)`` of the indexed documents: the ids before each one, and its own as bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _place(source)
        name, reader = None, None
        for b in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            ids = []
            for shard, first, n in zip(b["shard"].to_pylist(), b["first"].to_pylist(), b["n_tokens"].to_pylist()):
                if shard != name:
                    name, reader = shard, ShardReader(system.open_input_file(f"{folder}/{shard}"))
                ids.append(reader.read(first, n))
            yield pa.record_batch([b["doc_id"], b["start"], pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    sizes = index.groupBy("shard_no").agg(F.sum("n_tokens").alias("size"))  # a row per shard
    before = Window.orderBy("shard_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard_no", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = index.join(F.broadcast(offsets), "shard_no")
    return placed.select("shard", "first", "n_tokens", "doc_id", (F.col("before") + F.col("first")).alias("start")).mapInArrow(read, "doc_id long, start long, ids binary")


def document_shards(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents of a folder as shards, and describe each as read back from them.

    ``tokenizers`` is the folder that holds ``byte_bpe_50k.json``, by default
    the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    target = fresh_dir(spark, "token-shards")
    index = write_shards(read_table(spark, folder, "documents"), target, tokenizer)
    return read_shards(index, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
