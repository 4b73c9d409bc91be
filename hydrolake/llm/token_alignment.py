"""Alignment of two tokenizers' tokens over the same texts, with corpus-wide link counts.

One tokenizer is a byte-level BPE, the other a sentencepiece model. A text is
tokenised whole by both. The bytes between neighbouring token ends, of either side, lie
in one token of each: these two are linked. Where a space-marked token of each begins at
the same byte, the tokens before them end together: these anchors split the text into
windows, mostly of one word, whose links often repeat.

Documents are handled in blocks. A block keeps each distinct window once and names it
by number in its documents, so that the corpus-wide counts travel to a block once per
token pair and not once per occurrence.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm import bpe
from hydrolake.sources.staging import staged

#: Tokens after which a block of documents is complete, and remembered windows after which the memory starts anew.
BLOCK_TOKENS = 1_000_000
MOST_WINDOWS = 400_000

#: Blocks that a task rates, on average. A block takes several megabytes.
BLOCKS_PER_TASK = 4

#: Pairs of token ids are stored as one long: the first id above the lowest 32 bits, the second in them.
ID_BITS = 32
PAIR_TYPE = np.dtype("i8")


class Aligner:
    """Both tokenizers and the windows seen so far, numbered by their linked pairs of ids (see :data:`PAIR_TYPE`)."""

    def __init__(self, vocabulary: str, model: str):
        import sentencepiece

        ranks = bpe.ranks_from_json(vocabulary)[0] if vocabulary.endswith(".json") else bpe.ranks_from_tiktoken(vocabulary)
        self._bpe = bpe.ByteBpe(ranks)  # without special tokens, their strings are ordinary text
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        self._left = np.full(max(ranks.values()) + 1, b"", dtype=object)
        for token, rank in ranks.items():
            self._left[rank] = token
        self._right = np.empty(self._pieces.get_piece_size(), dtype=object)
        for i in range(len(self._right)):
            piece = self._pieces.id_to_piece(i)
            self._right[i] = bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else \
                piece.replace("▁", " ").encode()
        self._sizes = [np.array([len(t) for t in tokens]) for tokens in (self._left, self._right)]
        # Each id as it is written within a group, then each as it is written at the end of its side.
        self._written = [np.array([f"{i}{mark}" for mark in (",", end) for i in range(len(tokens))], dtype=object)
                         for tokens, end in ((self._left, "|"), (self._right, ";"))]
        self._spaced = [np.array([t.startswith(b" ") for t in tokens]) for tokens in (self._left, self._right)]
        self.forget()

    def forget(self) -> None:
        """Start the memory of windows anew."""
        self.windows: defaultdict[bytes, int] = defaultdict()
        self.windows.default_factory = self.windows.__len__

    def _encode(self, text: str | None) -> list[np.ndarray] | None:
        """The ids of both sides, or nothing for a text without tokens.

        Such a text is null, empty, or not restored byte by byte, with a space before it,
        by the tokens of either side.
        """
        if not text:
            return None
        data = f" {text}".encode()
        sides = [self._bpe.encode(f" {text}").astype(np.int64), np.array(self._pieces.encode(text), dtype=np.int64)]
        if any(b"".join(tokens[ids].tolist()) != data for tokens, ids in zip((self._left, self._right), sides)):
            return None
        return sides

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """Number of tokens on both sides, number of groups, the groups, and the windows' numbers.

        Groups are written as ``a1,a2|b1;a3|b2,b3``. All are zero or empty for a text without tokens.
        """
        sides = self._encode(text)
        if sides is None:
            return 0, 0, 0, "", np.zeros(0, dtype=np.int64)
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self._sizes, sides)]
        ending = np.zeros((2, ends[0][-1] + 1), dtype=bool)
        for side, end in zip(ending, ends):
            side[end] = True
        cuts, together = np.flatnonzero(ending[0] | ending[1]), ending[0] & ending[1]
        # A link's tokens are those that end first at its last byte or after it.
        left, right = (ids[np.searchsorted(end, cuts)] for ids, end in zip(sides, ends))
        links = (left << ID_BITS | right).astype(PAIR_TYPE).tobytes()
        starts = [(end - sizes[ids])[spaced[ids]]
                  for end, sizes, spaced, ids in zip(ends, self._sizes, self._spaced, sides)]
        marked = np.zeros(ending.shape[1], dtype=bool)
        marked[starts[0]] = True
        anchors = starts[1][marked[starts[1]]]
        edges = (np.append(np.searchsorted(cuts, anchors, "right"), len(cuts)) * PAIR_TYPE.itemsize).tolist()
        known = self.windows
        numbers = np.array([known[links[a:b]] for a, b in zip(edges, edges[1:])])
        return len(sides[0]), len(sides[1]), int(together.sum()), self._groups(sides, ends, together), numbers

    def _groups(self, sides: list[np.ndarray], ends: list[np.ndarray], together: np.ndarray) -> str:
        """The groups of both sides' ids, which end at the bytes where tokens end ``together``."""
        last = [together[end] for end in ends]
        written = np.concatenate([texts[ids + at_end * (len(texts) // 2)]
                                  for texts, ids, at_end in zip(self._written, sides, last)])
        # The left tokens of a group come before its right ones, and both before the next group.
        places = [2 * (np.cumsum(at_end) - at_end) + side for side, at_end in enumerate(last)]
        return "".join(written[np.argsort(np.concatenate(places), kind="stable")].tolist())[:-1]


@functools.lru_cache(maxsize=2)
def load(vocabulary: str, model: str) -> Aligner:
    """Both tokenizers, loaded once per process."""
    return Aligner(vocabulary, model)


def groups_column(text: Column, vocabulary: str, model: str) -> Column:
    """The groups of token ids that end together, as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""

    @F.pandas_udf("string")
    def groups(texts: pd.Series) -> pd.Series:
        aligner = load(vocabulary, model)
        aligner.forget()
        return pd.Series([aligner.align(t)[3] for t in texts], dtype=object)

    return groups(text)


def _blocks(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Blocks of aligned documents, from rows of ``id`` and ``text``.

    ``docs`` holds the documents' measures. ``windows`` numbers their windows, one document
    after the other, within the block. ``pairs`` are the block's distinct pairs of linked
    token ids and ``times`` how often each is linked. ``links`` gives the places in ``pairs``
    of all windows' links in turn, and ``sizes`` their number in each window.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    names = ["id", "n_left", "n_right", "n_groups", "n_links", "n_windows", "groups_sha256"]
    fields = ", ".join(f"{n}: {t}" for n, t in zip(names, [id_type, *["long"] * 5, "string"]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first_block, done = load(vocabulary, model), TaskContext.get().partitionId() << 32, 0
        rows, windows, tokens, id_field = [], [], 0, None

        def block() -> pa.RecordBatch:
            known = list(aligner.windows)
            own, numbers, times = np.unique(np.concatenate(windows), return_inverse=True, return_counts=True)
            lists = list(map(known.__getitem__, own.tolist()))
            sizes = np.fromiter(map(len, lists), np.int64) // PAIR_TYPE.itemsize
            edges = np.append(0, np.cumsum([len(x) for x in windows]))
            n_links = np.diff(np.append(0, np.cumsum(sizes[numbers]))[edges])
            pairs, links = np.unique(np.frombuffer(b"".join(lists), PAIR_TYPE), return_inverse=True)
            linked = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(linked, links, np.repeat(times, sizes))
            columns = [pa.array(column, kind) for column, kind in zip(
                (*list(zip(*rows))[:4], n_links, np.diff(edges), [r[4] for r in rows]),
                [id_field, *[pa.int64()] * 5, pa.string()])]
            documents = pa.StructArray.from_arrays(columns, names=names)
            return pa.RecordBatch.from_arrays(
                [pa.array([first_block + done]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), documents),
                 pa.array([numbers.astype("<i4").tobytes()]), pa.array([pairs]), pa.array([linked]),
                 pa.array([links.astype("<i4").tobytes()]), pa.array([sizes.astype("<i4").tobytes()])],
                names=["block", "docs", "windows", "pairs", "times", "links", "sizes"])

        for batch in batches:
            id_field = batch.schema.field("id").type
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                n_left, n_right, n_groups, groups, numbers = aligner.align(text.as_py())
                rows.append((key, n_left, n_right, n_groups,
                             hashlib.sha256(groups.encode()).hexdigest() if n_left else ""))
                windows.append(numbers)
                tokens += n_left
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    rows, windows, tokens, done = [], [], 0, done + 1
                    if len(aligner.windows) > MOST_WINDOWS:
                        aligner.forget()
        if rows:
            yield block()

    return docs.mapInArrow(
        encode, f"block long, docs array<struct<{fields}>>, windows binary, "
        "pairs array<long>, times array<long>, links binary, sizes binary")


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of blocks whose pairs have their corpus-wide counts, with the sums over their links."""
    for batch in batches:
        for i in range(batch.num_rows):
            windows, links, sizes = (np.frombuffer(batch[c][i].as_py(), "<i4") for c in ("windows", "links", "sizes"))
            documents = batch["docs"][i].values
            edges = np.append(0, np.cumsum(documents.field("n_windows").to_numpy()))
            sums = []
            for column in ("best", "n"):
                of_pair = batch[column][i].values.to_numpy(zero_copy_only=False).astype(np.int64) if len(links) else links
                of_window = np.add.reduceat(of_pair[links], np.cumsum(sizes) - sizes) if len(links) else links
                total = np.append(0, np.cumsum(of_window[windows], dtype=np.int64))
                sums.append(pa.array(total[edges[1:]] - total[edges[:-1]]))
            names = ["id", "n_left", "n_right", "n_groups", "n_links", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*(documents.field(n) for n in names), *sums],
                                             names=[*names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of every document and rate the links by their counts.

    ``vocabulary`` is the file of the byte-level BPE (left), ``model`` that of the sentencepiece
    model (right). Texts are tokenised with a space before them and without special tokens.
    Tokens that share bytes are linked; places where tokens of both sides end cut them into
    groups. A pair of ids counts as often as it is linked in the whole table.

    Returns the id column, ``n_left``, ``n_right``, ``n_groups``, ``n_links``, ``groups_sha256``
    (of the string that :func:`groups_column` gives), ``n_best`` (links that no pair with the
    same right id outnumbers) and ``count_sum`` (the counts of all links' pairs). A text that is
    null, empty or not restored by both tokenizers has no tokens: zeros and an empty digest.
    Repeated rows count and come back as often as they are there; an empty table gives no rows.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    blocks = staged(_blocks(source, vocabulary, model), "aligned-blocks")
    counts = blocks.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("n"))
    # At most as many rows for each right id as the left vocabulary has tokens.
    same_right = Window.partitionBy(F.col("pairs").bitwiseAND((1 << ID_BITS) - 1))
    rated = counts.select("pairs", "n", (F.col("n") == F.max("n").over(same_right)).alias("best"))
    # A larger table has more tasks, not more blocks in each: a task holds all its blocks at once.
    tasks = max(1, math.ceil(blocks.count() / BLOCKS_PER_TASK))
    of_block = (blocks.select("block", F.posexplode("pairs").alias("at", "pairs")).join(rated, "pairs")
                .select("block", "at", "n", "best").repartition(tasks, "block")
                .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("rated")))
    found = blocks.drop("pairs", "times").repartition(tasks, "block").join(of_block, "block", "left").select(
        "docs", "windows", "links", "sizes", F.col("rated.n").alias("n"), F.col("rated.best").alias("best"))
    return found.mapInArrow(
        _rate, f"id {id_type}, n_left long, n_right long, n_groups long, n_links long, groups_sha256 string, "
        "n_best long, count_sum long").withColumnRenamed("id", id_col)
