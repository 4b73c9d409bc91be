"""Line-first cleaning and document quality rules.

Every line is judged on its own: lines of symbols, navigation, shouting,
stuttering or boilerplate fail, and so do repeats of long lines. Failed lines are removed.
A document is rejected if too much of its text went with them, or if it is
too short or repeats itself too much as a whole.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Phrases of web pages around their text, lower-cased.
BOILERPLATE = re.compile(
    r"lorem ipsum|\bcookies?\b.{0,40}\b(policy|settings|accept|consent)\b"
    r"|\b(accept|use)( all)? cookies\b|\bterms of (use|service)\b|\bprivacy policy\b"
    r"|\ball rights reserved\b|\bclick here\b|\bread more\b|\bsign (in|up)\b|\blog ?in\b"
    r"|\bsubscribe (now|to our)\b|\benable javascript\b|\bskip to (main )?content\b"
    r"|\bshare (this|on (facebook|twitter))\b|\bpowered by\b|\bback to top\b")

#: Boilerplate phrases only condemn lines of at most this many words.
BOILERPLATE_WORDS = 30

#: A document is rejected when its failed lines hold more than this share of its words.
MOST_LOST = 0.3

FEWEST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated windows
REPEAT_WINDOW = 5


def repeated_words(words: list) -> int:
    """How many words lie in a window of five words that the list holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, until = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            end = start + REPEAT_WINDOW
            covered += end - max(start, until)
            until = end
    return covered


def line_fails(line: str, words: list[bytes]) -> bool:
    """Whether a line with these words is no running text."""
    n = len(words)
    symbols = sum(map(line.count, SYMBOLS))
    if symbols > 2 and symbols > 0.3 * n:  # navigation bars, tables, markup, noise
        return True
    if n >= 4:
        letters = sum(map(str.isalpha, line))
        if 4 * letters < len(line) - n:  # mostly digits and punctuation
            return True
        if line.upper() == line and line.lower() != line:
            return True
        if line.count("!") + line.count("?") > 0.5 * n:
            return True
        if n >= 12 and 3 * sum(a == b for a, b in zip(words, words[1:])) > n:
            return True
    return n <= BOILERPLATE_WORDS and bool(BOILERPLATE.search(line.lower()))


def clean(text: str | None) -> tuple:
    """Measure and clean one text.

    Returns (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, text without its failed lines).
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    n_symbols = sum(map(text.count, SYMBOLS))
    seen, good, n_dup, lost = set(), [], 0, 0
    for line in text.split("\n"):
        line_words = line.encode("utf-8", "surrogatepass").split()
        if not line_words:
            good.append(line)
            continue
        again = line in seen
        n_dup += again
        seen.add(line)
        if again and len(line_words) >= REPEAT_WINDOW or line_fails(line, line_words):
            lost += len(line_words)
        else:
            good.append(line)
    n_repeat = repeated_words(words)
    base_failed = n_words < FEWEST_WORDS or 100 * n_repeat > MOST_REPEATED * n_words
    kept = not base_failed and lost <= MOST_LOST * n_words
    return (n_words, word_chars, n_symbols, n_dup, n_repeat, base_failed, kept,
            text if not lost else "\n".join(good))


def quality_column(text: Column) -> Column:
    """The measures, verdict and cleaned text of a text column as one struct.

    Null and empty texts have no words and fail. The whole text counts,
    however long it is.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept", "cleaned"]

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean, kept boolean, cleaned string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([clean(t) for t in texts], columns=names)
        return found.astype({"cleaned": object})

    # Evaluated once even if a filter and a projection both use it.
    return judge.asNondeterministic()(text)
