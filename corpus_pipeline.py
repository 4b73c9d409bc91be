"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept. All but the last return the
columns of ``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm import near_dups, packing, passages, quality, toxicity
from hydrolake.llm.queries import vocabulary_path
from hydrolake.llm.staging import read_table
from hydrolake.sources.staging import staged

#: Documents with at least this score count as toxic.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the folder's labels scores as toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").withColumnRenamed("doc_id", "id")
    return toxicity.fit(labelled)(docs).where(F.col("score") < TOXIC).select(*docs.columns)


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with another text and its length in the columns of ``documents``."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in columns])


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines and drop documents that the quality rules reject."""
    judged = docs.withColumn("_found", quality.quality_column(F.col("text"))).where("_found.kept")
    return _with_text(judged, F.col("_found.cleaned"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    kept = near_dups.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document already holds."""
    return _with_text(passages.drop_repeated_passages(docs), F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.pack(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
