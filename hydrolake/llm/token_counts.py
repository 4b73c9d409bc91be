"""Token counts of texts, each distinct text encoded once and for all.

Counts are kept in a stored cache under two digests: that of the text and that
of the tokenizer's file, so another version of the file never meets old counts.
A run joins its texts to the cache, encodes one copy of every text that is not
there yet, appends those counts and reads all counts from the cache.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.sources.lake import path_exists

CACHE_SCHEMA = "text_digest binary, n_tokens long, tokenizer string"

#: Characters of text handed to the tokenizer at once.
CHUNK_CHARS = 1_000_000


@functools.lru_cache(maxsize=4)
def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts with the tokenizer file at ``path``.

    ``.json`` files are read by tokenizers, ``.model`` files by sentencepiece. No begin, end
    or other special tokens are added, and texts are neither cut nor padded. Strings of
    special tokens inside a text are treated as the library does by default.
    """
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]


def tokenizer_digest(path: str) -> str:
    """SHA-256 of a tokenizer's file, which names its version in the cache."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def text_digest(text: Column) -> Column:
    """SHA-256 of a text; a null text counts as an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _chunks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in lists of about :data:`CHUNK_CHARS` characters."""
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text)
        chars += len(text)
        if chars >= CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def count_column(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a column of texts without nulls, encoding every row."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = load_counter(tokenizer)
        return pd.Series([n for chunk in _chunks(texts) for n in counter(chunk)], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each text, from the counts stored in ``cache``.

    ``cache`` is a folder that this and later runs share; it is created when absent, and
    counts of new texts are appended before this function returns. An append that broke off
    leaves no counts, and two runs that add the same text store the same count, which is read
    once. Null texts count as empty ones and repeated rows as often as they come. The input's
    columns stay, except that a column ``n_tokens`` is replaced; an empty table gives no rows.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    text = F.col(f"`{text_col}`")

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache) if path_exists(spark, cache) \
            else spark.createDataFrame([], CACHE_SCHEMA)
        return stored.where(F.col("tokenizer") == version).groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    # Copies of a text meet on its digest, most of them before the shuffle.
    distinct = docs.groupBy(text_digest(text).alias("text_digest")).agg(
        F.first(F.coalesce(text, F.lit(""))).alias("text"))
    missing = distinct.join(known(), "text_digest", "left_anti")
    missing.select("text_digest", count_column(F.col("text"), tokenizer).alias("n_tokens"),
                   F.lit(version).alias("tokenizer")).write.mode("append").partitionBy("tokenizer").parquet(cache)

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "n_tokens"]
    key = "text_digest"
    while key in docs.columns:
        key += "_"
    rows = docs.select(*kept, text_digest(text).alias(key))
    return rows.join(known().withColumnRenamed("text_digest", key), key).select(*kept, "n_tokens")
