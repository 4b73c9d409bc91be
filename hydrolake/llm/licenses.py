"""License detection by ordered signature rules.

A text is reduced to lower-case words. Cheap keyword tests decide which rules
can match at all; only those run their regular expression. Each rule has a
priority, and a match that lies within the words of a match of the same or a
higher priority is dropped, so "apache license version 2.0" is not also
reported as an unversioned Apache license.

Each text is scanned on its own and whole, so repeated rows get equal results
and an empty table an empty one.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrolake.llm.license_signatures import NAMES, NOTICES, TEXTS

#: Phrases that always count, wherever their words stand in a row.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: No match reaches further than this many bytes from a keyword in it.
REACH = 512

#: Everything that separates words, and lower-casing, byte by byte.
_WORD = {*range(48, 58), *range(97, 123), *range(128, 256)}
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD else 32 for b in range(256))


def _keywords(name: str) -> tuple[bytes, ...]:
    """For each way to write a name, a word it cannot do without."""
    words = re.findall(r"[a-z0-9]{2,}", re.sub(r"\([^()]*\)\?", " ", name))
    head = re.match(r"(?:\([^()]*\)\? ?)*\(([^()]*)\)", name)
    options = head[1].split("|") if head else words[:1]
    return tuple(max(re.findall(r"[a-z0-9]+", o), key=len).encode() for o in options)


def _longest_word(sentence: str) -> bytes:
    """A word that every match of a sentence's pattern holds."""
    fixed = re.sub(r"\([^()]*\)[?*]?|\.\{.*?\}|\S*[\[?]\S*", " ", sentence)
    return max(fixed.split(), key=len).encode()


@functools.lru_cache(maxsize=1)
def rules() -> list[tuple[int, tuple[bytes, ...], re.Pattern, str]]:
    """All rules as (priority, keywords, pattern, label), highest priority first.

    License texts go before notices. Among notices a longer name, which also
    tells the version, goes before a shorter one.
    """
    found = [(3, (_longest_word(s),), re.compile(f" {s}(?= )".encode()), label) for s, label in TEXTS.items()]
    for name, label in NAMES.items():
        versioned = 2 if re.search(r"\d$", label) or label.startswith("cc-") else 1
        found += [(versioned, _keywords(name), re.compile(f" {n.format(name)}(?= )".encode()), label)
                  for n in NOTICES]
    return sorted(found, key=lambda rule: -rule[0])


def _places(words: bytes, part: bytes) -> list[int]:
    """Where ``part`` stands in ``words``."""
    found, at = [], words.find(part)
    while at >= 0:
        found.append(at)
        at = words.find(part, at + 1)
    return found


def _stretches(places: list[int]) -> Iterator[tuple[int, int]]:
    """Separate stretches that hold everything within reach of ``places``."""
    first = last = None
    for at in sorted(places):
        if first is not None and at - last > 2 * REACH:
            yield max(0, first - REACH), last + REACH
            first = None
        first, last = at if first is None else first, at
    if first is not None:
        yield max(0, first - REACH), last + REACH


def _matches(words: bytes) -> list[tuple[int, str]]:
    """(priority, label) of all rules with a match outside those of earlier rules."""
    found, keyword_places = [], {}
    # Accepted matches by start, and the furthest end among each one and those before it.
    starts = ends = reached = np.empty(0, dtype=np.int64)
    for priority, keywords, pattern, label in rules():
        for k in keywords:
            if k not in keyword_places:
                keyword_places[k] = _places(words, k)
        places = [at for k in keywords for at in keyword_places[k]]
        spans = [m.span() for first, last in _stretches(places) for m in pattern.finditer(words, first, last)]
        if not spans:
            continue
        new = np.array(spans, dtype=np.int64)
        if len(starts):
            before = np.searchsorted(starts, new[:, 0], "right") - 1
            new = new[(before < 0) | (reached[before] < new[:, 1])]
        if len(new):
            found.append((priority, label))
            starts, ends = np.concatenate([starts, new[:, 0]]), np.concatenate([ends, new[:, 1]])
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], ends[order]
            reached = np.maximum.accumulate(ends)
    return found


def scan(text: str | None) -> tuple:
    """Licenses named in one text.

    Returns (n_words, n_base, first_word, last_word, base_labels, labels, score).
    A family's name alone, such as "gpl", is left out where one of its versions
    is found. A text without words has no labels and score 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        if found := _places(joined, f" {phrase} ".encode()):
            places += found
            base.add(label)
    matches = _matches(joined)
    labels = {label for _, label in matches}
    labels = base | {a for a in labels if "-" in a or not any(b.startswith(f"{a}-") for b in labels)}
    score = max([0.95 if base else 0.0, *(0.35 + 0.2 * priority for priority, _ in matches)])
    first, last = (joined.count(b" ", 0, at) if places else None
                   for at in (min(places, default=0), max(places, default=0)))
    return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score)


def license_column(text: Column) -> Column:
    """What :func:`scan` finds in a text column, as one struct."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, "
                  "base_labels string, labels string, score double")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64", "base_labels": object, "labels": object})

    return find(text)
