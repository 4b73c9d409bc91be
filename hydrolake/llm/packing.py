"""Packing of tokenised documents into fixed windows: concatenate and cut.

The first pass tokenises every document once, notes where it starts within its
partition and stores the tokens. Summing up the partitions' totals gives every
partition, and so every document, its offset in one long stream of tokens. The
second pass cuts the stream at every multiple of the window. A document that
crosses such a boundary leaves one record on each side, so only the very last
window has room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm import bpe
from hydrolake.sources.staging import staged

#: Bytes of one token id as stored: unsigned, 32 bits, little-endian.
ID_BYTES = 4

#: Characters of text tokenised before their tokens leave the Python worker.
CHUNK_CHARS = 4_000_000


def tokenise(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Tokens of every document, followed by ``end_id``, and their place in the partition.

    Returns the id column, ``part`` (the partition), ``part_start`` (tokens before the
    document in it), ``doc_tokens`` and ``ids`` (binary, see :data:`ID_BYTES`).
    """
    source = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("_text"))
    id_type = source.schema[id_col].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = bpe.load(vocabulary), TaskContext.get().partitionId(), 0

        def packed(keys: pa.Array, encoded: list[bytes], first: int) -> pa.RecordBatch:
            counts = np.array([len(x) // ID_BYTES for x in encoded], dtype=np.int64)
            starts = first + np.cumsum(counts) - counts
            return pa.RecordBatch.from_arrays(
                [keys, pa.array(np.full(len(encoded), part), pa.int64()), pa.array(starts),
                 pa.array(counts), pa.array(encoded, pa.binary())],
                names=[id_col, "part", "part_start", "doc_tokens", "ids"])

        for batch in batches:
            encoded, chars, begin, first = [], 0, 0, start
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                encoded.append(tokenizer.encode(text).astype("<u4", copy=False).tobytes() + end)
                start += len(encoded[-1]) // ID_BYTES
                chars += len(text)
                if chars >= CHUNK_CHARS or i == batch.num_rows - 1:
                    yield packed(batch.column(0).slice(begin, len(encoded)), encoded, first)
                    encoded, chars, begin, first = [], 0, i + 1, start

    return source.mapInArrow(
        encode, f"`{id_col}` {id_type}, part long, part_start long, doc_tokens long, ids binary")


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    Returns one row per piece of a document: the id column, ``start`` (the
    document's tokens before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (tokens before the piece in its sequence) and ``ids`` (binary,
    unsigned little-endian 32-bit token ids). Every token is in exactly one
    piece, and all sequences but the last are full. Null and empty texts
    consist of ``end_id`` alone; repeated rows are packed as often as they come.
    """
    tokens = staged(tokenise(docs, vocabulary, end_id, id_col, text_col), "tokens")
    # One row per partition: small enough to send everywhere and to sum up in one place.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    offsets = totals.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_offset"))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn(
        "_at", F.col("part_offset") + F.col("part_start"))
    width, at, n = F.lit(window).cast("long"), F.col("_at"), F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * width - at, F.lit(0).cast("long"))
        length = F.least((sequence + 1) * width - at, n) - start
        return F.struct(
            start.alias("start"), length.alias("length"), sequence.alias("sequence_id"),
            (at + start - sequence * width).alias("offset"),
            F.substring("ids", (start * ID_BYTES + 1).cast("int"),
                        (length * ID_BYTES).cast("int")).alias("ids"))

    first = F.floor(at / width).cast("long")
    last = F.floor((at + n - 1) / width).cast("long")
    return placed.select(
        F.col(f"`{id_col}`"), "doc_tokens",
        F.inline(F.transform(F.sequence(first, last), piece))).select(
        F.col(f"`{id_col}`"), "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
