"""Token files as wavelet matrices: one compressed, searchable row per shard.

A shard holds the ids of consecutive documents as bit-planes, highest bit
first.  After each plane the ids are reordered, those with a 0 before those
with a 1, both in their old order.  With the number of ones before every block
of a plane stored beside it, reading an id, counting an id's occurrences and
finding the n-th one each take one step per plane, without unpacking the rest.

Shards are rows of a Parquet folder, so any store that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.packing import END_ID
from tablekit.llm.tokens import slices, worker_encoder

#: Ids after which a shard ends with its current document.
SHARD_IDS = 1_000_000

#: Bits between two stored counts of ones.
BLOCK_BITS = 512

#: doc_ids and doc_ends: 64-bit numbers; doc_ends counts the shard's ids up to
#: each document's end.  planes and ones: one entry per bit, highest first.
SHARD = ("part int, shard int, n_ids bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
         "planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """A sequence of ids as bit-planes with counts of ones."""

    def __init__(self, size: int, planes: list[bytes], ones: list[bytes]):
        self.size = size
        self._packed = [np.frombuffer(p, np.uint8) for p in planes]
        self._ones = [np.frombuffer(o, "<u4") for o in ones]
        self._zeros = [size - self._rank(level, size) for level in range(len(planes))]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        planes, ones = [], []
        width = max(int(ids.max(initial=0)).bit_length(), 1)
        ids = ids.astype(np.uint16) if width <= 16 else ids
        for level in reversed(range(width)):
            bit = (ids >> level & 1).astype(bool)
            packed = np.packbits(bit)
            planes.append(packed.tobytes())
            blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK_BITS // 8),
                                     dtype=np.uint32) if len(packed) else np.zeros(0, np.uint32)
            ones.append(np.r_[0, np.cumsum(blocks)].astype("<u4").tobytes())
            ids = np.concatenate([ids.compress(~bit), ids.compress(bit)])
        return cls(len(bit), planes, ones)

    def parts(self) -> tuple[list[bytes], list[bytes]]:
        return [p.tobytes() for p in self._packed], [o.tobytes() for o in self._ones]

    def _rank(self, level: int, at: int) -> int:
        """Ones in a plane before position ``at``."""
        block = at // BLOCK_BITS
        rest = np.unpackbits(self._packed[level][block * BLOCK_BITS // 8:(at + 7) // 8])[:at - block * BLOCK_BITS]
        return int(self._ones[level][block]) + int(np.count_nonzero(rest))

    def _select(self, level: int, bit: int, n: int) -> int:
        """Position of the ``n``-th (from 0) such bit in a plane."""
        before = self._ones[level].astype(np.int64)
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.size) - before
        block = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self._packed[level][block * BLOCK_BITS // 8:(block + 1) * BLOCK_BITS // 8])
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[n - before[block]])

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self._packed)):
            bit = self._packed[level][at // 8] >> (7 - at % 8) & 1
            ones = self._rank(level, at)
            at = self._zeros[level] + ones if bit else at - ones
            value = 2 * value + int(bit)
        return value

    def rank(self, token: int, at: int | None = None) -> int:
        """Occurrences of an id before a position (by default, in all)."""
        start, end = self._range(token, self.size if at is None else at)
        return end - start

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start, width = 0, len(self._packed)
        if token >> width:
            return 0, 0
        for level in range(width):
            ones = self._rank(level, start), self._rank(level, end)
            if token >> (width - 1 - level) & 1:
                start, end = (self._zeros[level] + o for o in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def select(self, token: int, n: int) -> int:
        """Position of the ``n``-th (from 0) occurrence of an id."""
        start, end = self._range(token, self.size)
        if not 0 <= n < end - start:
            raise IndexError(f"id {token} occurs {end - start} times")
        at, width = start + n, len(self._packed)
        for level in reversed(range(width)):
            bit = token >> (width - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros[level] if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids, in order."""
        width = len(self._packed)
        ids = np.zeros(self.size, np.uint16 if width <= 16 else np.uint32)
        for level in reversed(range(width)):
            bit = np.unpackbits(self._packed[level], count=self.size).astype(bool)
            ordered = np.empty_like(ids)
            ordered[np.flatnonzero(~bit)] = ids[:self._zeros[level]]
            ordered[np.flatnonzero(bit)] = ids[self._zeros[level]:]
            ids = ordered | (bit.astype(ids.dtype) << ids.dtype.type(width - 1 - level))
        return ids


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of all rows of ``docs`` to a new folder, by rising ``doc_id``.

    A document is its tokenizer's ids and then ``END_ID``; a null text is that
    one id.  Rows without ``doc_id`` come first; rows that share one follow each
    other by text.  A document is never divided between shards.
    """
    end = END_ID.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, held, count, shard = [], [], 0, 0

        def finished() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(held), "<u4"))
            ends = np.cumsum([len(h) // 4 for h in held]).tolist()
            row = dict(zip(pa_schema.names, (part, shard, matrix.size, doc_ids, ends, *matrix.parts())))
            return pa.RecordBatch.from_pylist([row], pa_schema)

        for batch in batches:
            for rows in slices(batch):
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    count += len(ids) // 4 + 1
                    if count >= shard_ids:
                        yield finished()
                        doc_ids, held, count, shard = [], [], 0, shard + 1
        if held:
            yield finished()

    numbers, blobs = pa.list_(pa.int64()), pa.list_(pa.binary())
    pa_schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", numbers),
                           ("doc_ends", numbers), ("planes", blobs), ("ones", blobs)])
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the little-endian unsigned 32-bit ids) of every document
    in the shards at ``path``."""
    stored = spark.read.schema(SHARD).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    starts = stored.select("part", "shard", (F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")).alias("before_shard"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for part in slices(batch, 1) for r in part.to_pylist()):
                ids = WaveletMatrix(row["n_ids"], row["planes"], row["ones"]).ids()
                ends = row["doc_ends"]
                begins = [0, *ends[:-1]]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begins, ends)]
                columns = [[row["part"]] * len(ends), [row["shard"]] * len(ends), row["doc_ids"], begins,
                           [b - a for a, b in zip(begins, ends)], sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i < 2 else pa.int64()) for i, c in enumerate(columns)],
                    names=["part", "shard", "doc_id", "begin", "n_tokens", "ids_crc32"])

    read = stored.mapInArrow(documents, "part int, shard int, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(starts, ["part", "shard"]).join(parts, "part").select(
        "doc_id", (F.col("before_part") + F.col("before_shard") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def count_id(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``part``, ``shard`` and ``occurrences`` of an id, without unpacking the shards."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for part in slices(batch, 1) for r in part.to_pylist()):
                n = WaveletMatrix(row["n_ids"], row["planes"], row["ones"]).rank(token)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]], pa.int32()), pa.array([row["shard"]], pa.int32()), pa.array([n], pa.int64())],
                    names=["part", "shard", "occurrences"])

    return spark.read.schema(SHARD).parquet(path).select("part", "shard", "n_ids", "planes", "ones").mapInArrow(
        counted, "part int, shard int, occurrences bigint")
