"""Vector codes against a plain implementation that measures every distance."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolake.llm import vector_codes


def plain_codes(rows: list[tuple[int, list[float]]], parts: int, rounds: int):
    """Codes, errors and codebooks by the definition, in whole numbers of any size."""
    cut = {}
    for key, vector in rows:
        values = [math.floor(1024 * x) for x in vector]
        width = len(values) // parts
        cut.setdefault(key, []).append([values[i * width:(i + 1) * width] for i in range(parts)])
    flat = [v for key in sorted(cut) for v in sorted(cut[key])]
    books = [[v[p] for v in flat[:256]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in flat:
                members.setdefault(nearest(book, v[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else entry
                        for i, entry in enumerate(book)]
    found = []
    for key, vectors in cut.items():
        for v in vectors:
            chosen = [nearest(book, part) for book, part in zip(books, v)]
            found.append((key, bytes(i for _, i in chosen), sum(d for d, _ in chosen)))
    return sorted(found), books


@pytest.mark.parametrize("n, length, step", [(700, 8, 0.01), (400, 16, 0.25), (90, 4, 1.0)])
def test_codes_equal_the_plain_definition(spark, n, length, step):
    rng = random.Random(n)
    # Coarse steps make many ties and repeated vectors.
    rows = [(i, [round(rng.gauss(0, 0.5) / step) * step for _ in range(length)]) for i in range(n)]
    rows += rows[:20]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string")
    coded = vector_codes.compress(table.repartition(5))
    expected, books = plain_codes(rows, 4, 4)
    assert coded.rows.columns == ["vec_id", "embedding", "code", "error"]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.rows.collect()) == expected
    assert coded.codebooks.tolist() == books
    back = coded.rows.select("code", vector_codes.decode(F.col("code"), coded.codebooks).alias("v")).first()
    assert back.v == [x / 1024 for p, i in enumerate(back.code) for x in books[p][i]]


def test_unusable_vectors_are_left_out(spark):
    rows = [(0, None), (1, [1.0, None, 0.0, 0.0]), (2, [float("nan"), 0.0, 0.0, 0.0]), (3, [float("inf")] * 4),
            (None, [0.5] * 4), (5, [0.25, 0.5, -0.5, 0.0]), (6, [1.0] * 8), (7, [1e30] * 4), (8, []), (5, [0.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    coded = vector_codes.compress(table)
    assert {(r.vec_id, r.error) for r in coded.rows.collect()} == {(None, 0), (5, 0)}
    assert coded.codebooks[0].tolist() == [[0], [256], [512]]
    empty = vector_codes.compress(table.where("vec_id < 4"))
    assert empty.rows.count() == 0 and empty.codebooks.size == 0
    only_empty = vector_codes.compress(table.where("vec_id = 8")).rows.collect()
    assert [(r.vec_id, bytes(r.code), r.error) for r in only_empty] == [(8, bytes(4), 0)]
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 6)], "vec_id long, embedding array<double>"))


def test_cells_keep_every_entry_that_can_be_nearest():
    rng = np.random.default_rng(4)
    entries = rng.integers(-300, 300, size=(200, 6))
    book = vector_codes.Codebook(entries, cells=100)
    points = rng.integers(-900, 900, size=(5000, 6))
    distances = ((points[:, None] - entries) ** 2).sum(-1)
    entry, error = book.nearest(points)
    assert (entry == distances.argmin(1)).all() and (error == distances.min(1)).all()
    assert any(len(c) < len(entries) / 2 for c in book.candidates.values())
