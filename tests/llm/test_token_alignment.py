"""Token alignment against a plain comparison of all tokens' byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hydrolake.llm import token_alignment


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(text):
    """(id, first byte, byte after the last) of both libraries' tokens; nothing if they lose a byte."""
    import sentencepiece
    from tokenizers import Tokenizer

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    if not text:
        return [], []
    left, right = Tokenizer.from_file(paths()[0]), sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    left.encode_special_tokens = True
    sides = ([(i, bytes(byte_of[c] for c in left.id_to_token(i)))
              for i in left.encode(f" {text}", add_special_tokens=False).ids],
             [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
               else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text)])
    found = []
    for side in sides:
        if b"".join(t for _, t in side) != f" {text}".encode():
            return [], []
        at, out = 0, []
        for i, token in side:
            out.append((i, at, at + len(token)))
            at += len(token)
        found.append(out)
    return found


def plain_alignment(texts):
    cut = [spans(t) for t in texts]
    links = [[(a, b) for a, s, e in left for b, t, f in right if s < f and t < e] for left, right in cut]
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = []
    for (left, right), own in zip(cut, links):
        groups, begin = [], 0
        for end in sorted({e for _, _, e in left} & {e for _, _, e in right}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if begin <= s < end) for side in (left, right)))
            begin = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(left), len(right), len(groups), len(own), digest,
                     sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own)))
    return rows


@pytest.mark.parametrize("block_tokens, most_windows", [(1_000_000, 200_000), (30, 5)])
def test_alignment_equals_plain_comparison(spark, monkeypatch, block_tokens, most_windows):
    monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(token_alignment, "MOST_WINDOWS", most_windows)
    rng = random.Random(2)
    alphabet = ["a", "the", "Überraschung", "  ", "\n", " ", " ", "\t", "日本", "\U0001f600", "1234", "don't", "</s>",
                "<|endoftext|>", ".", ",", "zxqvw", "<0x0A>", "é"]
    texts = ["", None, " ", "\n\n", "one", "a ▁ b", "x" * 300, "the the the"]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(40)] + ["the the the"] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    expected = plain_alignment(texts)
    columns = ["n_left", "n_right", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = token_alignment.align_tokens(docs.repartition(3), *paths())
    assert found.columns == ["doc_id", *columns]
    assert [tuple(r[c] for c in columns) for r in found.orderBy("doc_id").collect()] == expected
    # The shown groups are those that the digest stands for.
    shown = docs.select(token_alignment.groups_column(F.col("text"), *paths()).alias("g")).collect()
    assert [hashlib.sha256(r.g.encode()).hexdigest() if r.g else "" for r in shown] == [r[4] for r in expected]


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert token_alignment.align_tokens(docs.limit(0), *paths()).count() == 0
    found = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in token_alignment.align_tokens(docs, *paths()).collect())
    assert found == [(0, 0, 0), (1, 2, 4), (1, 2, 4)]
    only_empty = token_alignment.align_tokens(docs.where("text is null"), *paths()).collect()
    assert [(r.n_left, r.n_best, r.groups_sha256) for r in only_empty] == [(0, 0, "")]


def test_tasks_rate_few_blocks_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", 1)
    rate, most = token_alignment._rate, 12

    def few(batches):
        blocks = 0
        for batch in batches:
            blocks += batch.num_rows
            assert blocks <= most, "a task holds too many blocks"
            yield from rate([batch])

    monkeypatch.setattr(token_alignment, "_rate", few)
    docs = spark.range(80).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text")).repartition(2)
    found = token_alignment.align_tokens(docs, *paths()).collect()
    assert len(found) == 80 and len({r.count_sum for r in found}) == 1


def test_new_words_take_no_python_calls_of_their_own():
    aligner = token_alignment.load(*paths())

    def calls(text):
        events = []
        sys.setprofile(lambda frame, event, arg: events.append(event) if event == "call" else None)
        try:
            aligner.align(text)
        finally:
            sys.setprofile(None)
        return len(events)

    calls("a first text")
    few, many = (" ".join(f"{letter}q{i}zx" for i in range(n)) for letter, n in (("a", 5), ("b", 100)))
    assert calls(many) == calls(few)
