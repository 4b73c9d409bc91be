"""Compression of vectors into short codes: one codebook entry per part of a vector.

Components become integers, so that every result is exact and the same on any
number of machines. Each vector is cut into equal parts, and every part position
has a codebook of at most 256 entries, refined over a few rounds.

The nearest entry of a part is looked up by the coarse grid cell that the part
lies in. For a cell seen for the first time, every entry's least and greatest
distance to the cell's box is computed. An entry whose least distance exceeds
another's greatest one is never nearest within the box, so only the others are
remembered for the cell and evaluated exactly for each part that lies in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A component x counts as the integer floor(SCALE * x).
SCALE = 1024

#: Vectors with a component of this size or more are left out: their squared distances may not fit a long.
LARGEST = float(2**17)

#: Entries of one codebook, so that an entry's index fits one byte.
ENTRIES = 256

#: Side of a grid cell, as a share of the spread of a codebook's components.
CELL_SHARE = 0.25

#: Cells that one codebook remembers; beyond it the memory starts anew.
CELLS = 20_000

#: Parts that are evaluated at once.
BLOCK_PARTS = 2048


class Codebook:
    """The entries of one part position and what is known about the grid cells around them."""

    def __init__(self, entries: np.ndarray, cells: int = CELLS):
        self.entries, self.most_cells = entries, cells
        spread = float(entries.std(axis=0).mean()) if entries.size else 0.0
        self.side = max(1, round(spread * CELL_SHARE))
        self.candidates: dict[bytes, np.ndarray] = {}

    def _explore(self, cells: np.ndarray) -> Iterator[np.ndarray]:
        """For each cell, the entries that can be nearest to some point of its box, in order."""
        near = np.zeros((len(cells), len(self.entries)), dtype=np.int64)
        far = np.zeros_like(near)
        for column, values in zip(cells.T, self.entries.T):
            low = (column * self.side)[:, None]
            below, above = low - values, values - (low + self.side - 1)
            near += np.maximum(np.maximum(below, above), 0) ** 2
            far += np.maximum(np.abs(below), np.abs(above)) ** 2
        for open_entries in near <= far.min(axis=1)[:, None]:
            yield np.flatnonzero(open_entries)

    def _candidates(self, parts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The candidates of every distinct cell, and each part's cell among them."""
        cells = np.ascontiguousarray(parts // self.side)
        keys = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        _, first, cell_of = np.unique(keys, return_index=True, return_inverse=True)
        names = [keys[i].tobytes() for i in first]
        if len(self.candidates) + len(names) > self.most_cells:
            self.candidates.clear()
        unknown = [i for i, name in enumerate(names) if name not in self.candidates]
        if unknown:
            self.candidates.update(zip([names[i] for i in unknown], self._explore(cells[first[unknown]])))
        return [self.candidates[name] for name in names], cell_of

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, ties to the lower one, and the squared distance."""
        if not parts.shape[1]:
            return np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
        found = [self._nearest(parts[i:i + BLOCK_PARTS]) for i in range(0, len(parts), BLOCK_PARTS)]
        return tuple(np.concatenate(column) for column in zip(*found))

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, cell_of = self._candidates(parts)
        counts = np.array([len(x) for x in lists])
        starts = np.cumsum(counts) - counts
        n = counts[cell_of]
        begin = np.cumsum(n) - n
        # Every part beside each candidate of its cell.
        entry = np.concatenate(lists)[np.arange(n.sum()) + np.repeat(starts[cell_of] - begin, n)]
        gap = np.repeat(parts, n, axis=0) - self.entries[entry]
        distance = np.einsum("ij,ij->i", gap, gap)
        least = np.minimum.reduceat(distance, begin)
        at_least = np.where(distance == np.repeat(least, n), entry, len(self.entries))
        return np.minimum.reduceat(at_least, begin), least


@dataclass
class Codes:
    """The coded vectors and the codebooks, an array (part, entry, position within the part)."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components, in order, as decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _usable(vector: Column) -> Column:
    """Whether a vector has components that are all known, finite and below :data:`LARGEST`."""
    # NaN counts as greater than every number.
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))


def _parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Rows of doubles as an array (part, vector, position within the part) of integers."""
    rows, length = vectors.shape
    return np.floor(vectors * SCALE).astype(np.int64).reshape(rows, parts, length // parts).transpose(1, 0, 2)


def _sums(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Number and componentwise sum of the parts nearest to each entry, by part and entry."""
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        counts = np.zeros(codebooks.shape[:2], dtype=np.int64)
        sums = np.zeros_like(codebooks)
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                for part, values in enumerate(_parts(vectors, parts)):
                    entry, _ = books[part].nearest(values)
                    np.add.at(counts[part], entry, 1)
                    np.add.at(sums[part], entry, values)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    partial = rows.select("vector").mapInArrow(assign, "part int, entry int, n long, sums array<long>")
    return partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))


def compress(vectors: DataFrame, parts: int = 4, rounds: int = 4, id_col: str = "vec_id",
             vector_col: str = "embedding") -> Codes:
    """Learn codebooks from all vectors and give every vector its code.

    The codebooks start as the parts of the :data:`ENTRIES` vectors with the smallest ids
    (equal ids: by vector), or of all vectors if there are fewer. In each round every part
    goes to its nearest entry (squared Euclidean distance, ties to the lower index), and
    each entry becomes the mean of its parts, rounded down; entries without parts stay.

    The rows hold the input's columns, ``code`` (binary, one byte per part) and ``error``
    (the squared distances to the chosen entries, summed up). Input columns of these two
    names are replaced. Vectors that are null, hold a null or non-finite component or one
    of 131,072 or more in size are left out, and so are vectors of another length than the
    first one's. Repeated rows are coded and counted as often as they come. A table without
    usable vectors gives no rows and empty codebooks.
    """
    key, value = F.col(f"`{id_col}`"), F.col(f"`{vector_col}`").cast("array<double>")
    usable = vectors.where(_usable(value))
    ordered = usable.select(key.alias("id"), value.alias("vector")).orderBy(F.asc_nulls_last("id"), "vector")
    first = ordered.first()
    length = len(first.vector) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    entries = [r.vector for r in ordered.where(F.size("vector") == length).limit(ENTRIES).collect()]
    codebooks = _parts(np.array(entries, dtype=np.float64).reshape(len(entries), length), parts)
    usable = usable.where(F.size(value) == length)
    if length:
        for _ in range(rounds):
            codebooks = codebooks.copy()
            # One row per entry at most, whatever the number of vectors.
            for r in _sums(usable.select(value.alias("vector")), codebooks).collect():
                codebooks[r.part, r.entry] = np.array(r.sums, dtype=np.int64) // r.n
    return Codes(encode(usable, codebooks, vector_col), codebooks)


def encode(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Add ``code`` and ``error`` to vectors that are all as long as the codebooks' ones."""

    @F.pandas_udf("code binary, error long")
    def found(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        books = [Codebook(entries) for entries in codebooks]
        for column in columns:
            values = _parts(np.stack(column), len(books)) if len(column) else ()
            chosen = [book.nearest(own) for book, own in zip(books, values)]
            codes = np.array([entry for entry, _ in chosen], dtype=np.uint8).T
            yield pd.DataFrame({"code": [c.tobytes() for c in codes],
                                "error": np.array([error for _, error in chosen], dtype=np.int64).sum(axis=0)}
                               if chosen else {"code": [], "error": []})

    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in ("code", "error")]
    value = F.col(f"`{vector_col}`").cast("array<double>")
    return vectors.select(F.struct(*kept).alias("row"), found(value).alias("coded")).select("row.*", "coded.*")


def decode(code: Column, codebooks: np.ndarray) -> Column:
    """The vector that a column of codes stands for, back on the scale of the original components."""

    @F.pandas_udf("array<double>")
    def restored(codes: pd.Series) -> pd.Series:
        part = np.arange(len(codebooks))
        return pd.Series([None if c is None else (codebooks[part, np.frombuffer(c, np.uint8)] / SCALE).ravel()
                          for c in codes], dtype=object)

    return restored(code)
