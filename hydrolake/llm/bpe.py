"""Byte-level BPE encoding and decoding as a reduction over text halves.

Encodings form a monoid under "join": a long text is halved until a piece is
small enough to encode at once, and neighbours are joined by encoding the text
around the cut again. The window around the cut grows until both of its ends
are certain token boundaries, so all tokens outside it stand. Decoding
concatenates the halves' bytes. Each text is encoded whole and on its own, so
repeated rows get equal ids and an empty table an empty result.
"""

from __future__ import annotations

import base64
import functools
import json
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before merging; each match is encoded on its own.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

#: No match of the split pattern holds white space after another character, so
#: a word's end followed by white space always ends a match.
CERTAIN = re.compile(r"(?<=\S)(?=[ \n])")

#: Characters that are encoded in one go.
LEAF_CHARS = 1024


def ranks_from_tiktoken(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def ranks_from_json(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE ``tokenizer.json`` file.

    The file writes each byte as one printable character: printable Latin-1
    characters stand for themselves, all other bytes for U+0100 onwards.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return ranks, special


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte-level BPE ranks.

    ``special`` tokens, if given, are recognised in texts; without them their
    strings are ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None,
                 leaf_chars: int = LEAF_CHARS):
        import tiktoken

        self.special = set(special or ())
        self.leaf_chars = max(1, leaf_chars)
        # Encoding to arrays needs some special token; this one is never allowed in a text.
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special or {"\0\0": max(ranks.values()) + 1})
        # An array of objects: it looks up many ids at once.
        self._tokens = np.full(max([*ranks.values(), *(special or {}).values()]) + 1, b"", dtype=object)
        self.n_ids = len(self._tokens)
        for token, rank in [*ranks.items(), *((t.encode(), i) for t, i in (special or {}).items())]:
            self._tokens[rank] = token
        self._bytes_in = np.array([len(t) for t in self._tokens])

    def _leaf(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(
            text, allowed_special=self.special, disallowed_special=()).astype(np.uint32, copy=False)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text`` as unsigned 32-bit integers."""
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of ``text`` from those of its parts before and after ``cut``."""
        reach, start, end = 32, 0, len(text)
        while reach < cut:
            found = [m.start() for m in CERTAIN.finditer(text, cut - reach, cut)]
            if found and found[-1] < cut and self._apart(text, found[-1]):
                start = found[-1]
                break
            reach *= 2
        reach = 32
        while cut + reach < len(text):
            found = next((m.start() for m in CERTAIN.finditer(text, cut + 1, cut + reach)
                          if self._apart(text, m.start())), None)
            if found is not None:
                end = found
                break
            reach *= 2
        return np.concatenate([
            left[:len(left) - self._count(left[::-1], text[start:cut])],
            self._leaf(text[start:end]),
            right[self._count(right, text[cut:end]):]])

    def _apart(self, text: str, at: int) -> bool:
        """Whether no special token's string covers the position ``at``."""
        return not any(text.find(s, max(0, at - len(s) + 1), at + len(s) - 1) >= 0
                       for s in self.special)

    def _count(self, ids: np.ndarray, part: str) -> int:
        """How many of the first ``ids`` encode ``part``."""
        size = len(part.encode())
        return int(np.searchsorted(np.cumsum(self._bytes_in[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for."""
        ids = np.asarray(ids)
        if len(ids) <= self.leaf_chars:
            return b"".join(self._tokens[ids].tolist()) if len(ids) else b""
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The vocabulary file at ``path``, loaded once per process.

    A ``.json`` file brings its special tokens; a ``.tiktoken`` file has none.
    """
    if path.endswith(".json"):
        return ByteBpe(*ranks_from_json(path))
    return ByteBpe(ranks_from_tiktoken(path))


def encode_column(text: Column, vocabulary: str) -> Column:
    """Token ids (array<int>) of a text column; a null text has none."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = load(vocabulary)
        return pd.Series([bpe.encode(t or "").view(np.int32) for t in texts], dtype=object)

    return encode(text)


def decode_column(ids: Column, vocabulary: str) -> Column:
    """The bytes that a column of token ids stands for; null ids give none."""

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        bpe = load(vocabulary)
        return pd.Series([b"" if ids is None else bpe.decode(ids) for ids in column], dtype=object)

    return decode(ids)
