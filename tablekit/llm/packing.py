"""Packing of token streams into training sequences by binary lengths.

Each document's ids are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one piece for each set bit of the
rest.  Every piece is a sequence of its own, so no sequence crosses documents
and none needs padding; a trainer draws each batch from one length bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.tokens import slices, worker_encoder

#: The id that ends every document.
END_ID = 0

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


def binary_lengths(n: int, longest: int) -> list[int]:
    """Lengths that add up to ``n``: ``longest`` as often as it fits, then
    falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: str, longest: int = 1024) -> DataFrame:
    """One row per piece of every document: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0).

    A document is its tokenizer's ids and then ``END_ID``.  A null or empty
    text is that one id.  Rows are taken one by one, so repeated rows and null
    ids each give their own pieces.  ``longest`` is a power of two.  See
    ``write_by_length`` for a trainer's input.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = END_ID.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    ids, start = ids + end, 0
                    for length in binary_lengths(len(ids) // 4, longest):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                        start += length
                columns = zip(*rows)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["doc_id", "start", "length", "ids", "doc_tokens"])

    cut = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, PIECES)
    return cut.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Write packed pieces into one folder per length, so that a batch of equal
    sequences is read from one of them.  Tasks write straight to the folders,
    without a shuffle."""
    pieces.write.partitionBy("length").parquet(path)
