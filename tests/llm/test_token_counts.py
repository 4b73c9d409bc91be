"""Cached token counts against direct calls of the tokenizer libraries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hydrolake.llm import token_counts

TEXTS = ["", None, "one two", "one two", "<|endoftext|> </s> x", "a" * 70_000, "ñandú\n\n  ▁ 日本語 \U0001f600\0",
         " leading", "word " * 30_000]


def counts(texts, path):
    texts = [t or "" for t in texts]
    if path.endswith(".model"):
        import sentencepiece

        return [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    from tokenizers import Tokenizer

    return [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_the_library(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(i, t, "old", b"x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, text_digest binary")
    found = token_counts.count_tokens(docs, path, str(tmp_path / "cache"))
    assert found.columns == ["doc_id", "text", "text_digest", "n_tokens"]
    assert [r.n_tokens for r in found.orderBy("doc_id").collect()] == counts(TEXTS, path)


def test_only_new_texts_are_encoded(spark, tmp_path):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), str(tmp_path / "cache")
    docs = spark.createDataFrame([(i, f"text {i % 5}") for i in range(40)], "id long, text string")
    assert token_counts.count_tokens(docs.limit(0), path, cache).count() == 0
    assert token_counts.count_tokens(docs, path, cache).count() == 40
    stored = spark.read.parquet(cache)
    assert stored.count() == 5
    # A count changed by hand shows that the next run takes it from the cache.
    changed = stored.withColumn("n_tokens", F.col("n_tokens") + 1000).collect()
    other = str(tmp_path / "changed")
    spark.createDataFrame(changed, stored.schema).write.partitionBy("tokenizer").parquet(other)
    more = docs.unionByName(spark.createDataFrame([(99, "a new text")], docs.schema))
    found = {r.text: r.n_tokens for r in token_counts.count_tokens(more, path, other).collect()}
    assert all((n > 1000) == (text != "a new text") for text, n in found.items())
    assert spark.read.parquet(other).count() == 6
    # Another tokenizer starts with no counts.
    json_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert all(r.n_tokens < 1000 for r in token_counts.count_tokens(docs, json_path, other).collect())
    assert spark.read.parquet(other).groupBy("tokenizer").count().count() == 2
