"""The operators applied to the stored tables ``documents``, ``pages``, ``embeddings`` and ``labels``.

Each function takes (spark, folder of tables) and returns one row per document,
page, piece or neighbour with the measures that let a reader check the result.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm import bpe, licenses, near_dups, packing, passages, quality, shards, token_alignment, \
    token_counts, toxicity, urls, vector_codes, vectors
from hydrolake.llm.staging import read_table
from hydrolake.operators.joins import join_dimension
from hydrolake.session import scratch_path
from hydrolake.sources.staging import staged


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = shards.shuffle_into_shards(read_table(spark, base_dir, "documents"), shards=8)
    return rows.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document's words and lines and decide whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", quality.quality_column(F.col("text")).alias("found")).select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
        "found.n_repeat_words", "found.base_failed", "found.kept")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(read_table(spark, base_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "template", "rate")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode the tokens again and return digests of both."""
    vocabulary = vocabulary_path("byte_bpe_multi_50k.tiktoken")

    # One function for all columns, so that each text is encoded once and only its digests leave the worker.
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec, found = bpe.load(vocabulary), []
        decimals = np.array([str(i) for i in range(codec.n_ids)], dtype=object)
        for text in texts:
            ids = codec.encode(text or "")
            found.append((len(ids), hashlib.sha256(",".join(decimals[ids].tolist()).encode()).hexdigest(),
                          hashlib.sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learned from two thirds of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    labelled = docs.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", F.col("toxic").alias("label"))
    return toxicity.fit(labelled)(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the licenses that every document names."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", licenses.license_column(F.col("text")).alias("found")).select("doc_id", "found.*")


def neighbors_by_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vectors.nearest_neighbors(read_table(spark, base_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages that an earlier document already holds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_dups.near_duplicates(read_table(spark, base_dir, "documents"), width=3, percent=85)


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code every vector in four bytes, with the squared error of each vector and each label."""
    coded = vector_codes.compress(read_table(spark, base_dir, "embeddings"))
    rows = staged(coded.rows.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "codes")
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return join_dimension(rows, labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(coded.digest()).alias("codebooks_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align two tokenizers over every document and rate their links by corpus-wide counts."""
    found = token_alignment.align_tokens(
        read_table(spark, base_dir, "documents"), vocabulary_path("byte_bpe_50k.json"),
        vocabulary_path("piece_bpe_32k.model"))
    return found.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links",
                        "n_best", "count_sum", "groups_sha256")


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every document's bytes and tokens and tell which have more than 4096 tokens."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, vocabulary_path("piece_bpe_32k.model"), scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
