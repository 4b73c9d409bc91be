"""Removal of passages that repeat across documents.

Every paragraph is a fixed number of words. Paragraphs start where lines, sentences and capitalised
words start, end where lines and sentences end, and in long stretches without a sentence end start at
words that a hash of the text picks, so that copies are cut alike wherever they stand. The digests are
grouped over all documents. The earliest paragraph of each digest stays, and every later one is removed,
with its place in the original text on record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.sources.staging import staged

#: Words of a paragraph.
LEAST_WORDS = 30

#: Among so many words in a row, a paragraph starts at one at least.
STRIDE = 20

CAPITALS = frozenset(map(chr, [*range(65, 91), *range(0xC0, 0xDF)]))
SENTENCE_ENDS = frozenset(".!?")

#: Odd factors of the two halves of a digest, and their inverses modulo 2**64.
FACTORS = [(np.uint64(f), np.uint64(pow(f, -1, 2**64))) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def window_hashes(hashes: np.ndarray, width: int, factor: np.uint64, inverse: np.uint64) -> np.ndarray:
    """A hash of every ``width`` neighbours in ``hashes``, which depends on their order but not on their place."""
    powers = np.full(len(hashes), factor).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return (sums[width:] - sums[:-width]) * np.full(len(sums) - width, inverse).cumprod()


def paragraphs(text: str, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The paragraphs of ``text``: numbers of their first words, and digests as two columns.

    Case and the width of white space don't count in digests. Any ``n_words`` + ``STRIDE`` words that two
    texts share hold a whole paragraph of both.
    """
    lines = [line.split() for line in text.split("\n")]
    words = [w for line in lines for w in line]
    last = len(words) - n_words
    if last < 0:
        return np.empty(0, np.int64), np.empty((0, 2), np.int64)
    sentence = np.array([False, *[w[-1] in SENTENCE_ENDS for w in words]])
    edge = sentence.copy()
    edge[np.cumsum([0, *map(len, lines)])] = True
    capital = np.array([w[0] in CAPITALS for w in words[:last + 1]])
    chosen = edge[:last + 1] | capital | edge[n_words:]
    hashes = pd.util.hash_array(np.array(text.lower().split(), dtype=object), categorize=False)
    digests = np.stack([window_hashes(hashes, n_words, *f) for f in FACTORS], axis=1)
    if last + 1 >= STRIDE:
        ends = np.concatenate([[0], sentence[:last + 1].cumsum()])
        bare = np.flatnonzero(ends[STRIDE:] == ends[:-STRIDE])
        windows = np.lib.stride_tricks.sliding_window_view(digests[:, 0], STRIDE)
        for i in range(0, len(bare), 4096):
            at = bare[i:i + 4096]
            chosen[at + windows[at].argmin(axis=1)] = True
    first = np.flatnonzero(chosen)
    return first, digests[first].view(np.int64)


def remove_words(text: str, firsts: list[int], originals: list[int], n_words: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without repeated paragraphs, and the removed character ranges.

    ``firsts`` are the paragraphs' first words. ``originals`` gives the first word of the
    same paragraph's first occurrence if that lies in this text too, and -1 otherwise.
    Such occurrences may overlap their own repeats, so they stay whole unless an earlier
    document holds their words.
    """
    bounds = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    bounds[0] = 0
    gone = np.zeros(len(bounds) + 1, dtype=bool)  # with a word that stays before the first and after the last
    own = [(first, original) for first, original in zip(firsts, originals) if original >= 0]
    elsewhere = [first for first, original in zip(firsts, originals) if original < 0]
    for starts, state in (([f for f, _ in own], True), ({o for _, o in own}, False), (elsewhere, True)):
        for start in starts:
            gone[start + 1:start + 1 + n_words] = state
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    removed = [(bounds[a], bounds[b]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
    cuts = [0, *(x for span in removed for x in span), len(text)]
    return "".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), removed


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` without passages that an earlier document or an earlier place already holds.

    Documents rank by id. All columns stay; the text column loses repeated
    paragraphs of at least ``least_words`` words, and ``removed`` (added or
    replaced) lists the character ranges, from 0, that the original text lost.
    Null and empty texts stay as they are, and so do rows whose text is all
    new. A text of ``least_words`` or more that an earlier document holds in
    full becomes empty. A passage's first occurrence stays whole also where it
    overlaps a repeat of its own, as in a refrain. Where a repeated passage starts
    or ends within a sentence, up to ``STRIDE`` of its words can stay at that end.
    Ids must be unique; rows repeated as a whole count as one document and are
    treated alike. An empty table gives no rows.
    """
    key = F.col(f"`{id_col}`")
    source = docs.select(key.alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [paragraphs(text.as_py() or "", least_words) for text in part.column(1)]
                owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(first) for first, _ in found])
                digests = np.concatenate([d for _, d in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)),
                     pa.array(np.concatenate([first for first, _ in found]).astype(np.int32)),
                     pa.array(digests[:, 0]), pa.array(digests[:, 1])], names=["id", "first", "d1", "d2"])

    found = source.mapInArrow(split, f"id {id_type}, first int, d1 long, d2 long")
    digest = ["d1", "d2"]
    # Stored before the join, so that adaptive execution can split a digest that very many documents share.
    originals = staged(found.groupBy(*digest).agg(
        F.min(F.struct("id", "first")).alias("original"), F.count("*").alias("n")).where("n > 1")
        .select(*digest, "original"), "repeated-passages")
    repeats = staged(found.join(originals, digest).where(F.struct("id", "first") != F.col("original"))
                     .select("id", "first", F.when(F.col("id") == F.col("original.id"), F.col("original.first"))
                             .otherwise(-1).alias("of")), "passage-copies")
    spans = repeats.groupBy("id").agg(F.collect_list(F.struct("first", "of")).alias("spans"))

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, firsts: pd.Series, originals: pd.Series) -> pd.DataFrame:
        rows = [(t, []) if t is None or f is None else remove_words(t, f.tolist(), o.tolist(), least_words)
                for t, f, o in zip(texts, firsts, originals)]
        return pd.DataFrame({"text": pd.Series([r[0] for r in rows], dtype=object),
                             "removed": [[{"start": a, "end": b} for a, b in r[1]] for r in rows]})

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("id"))
    done = rows.join(spans, "id", "left").select("row", cut(F.col(f"row.`{text_col}`"), "spans.first", "spans.of").alias("cut"))
    return done.select(*[F.col("cut.text").alias(c) if c == text_col else F.col(f"row.`{c}`")
                         for c in docs.columns if c != "removed"], F.col("cut.removed").alias("removed"))
