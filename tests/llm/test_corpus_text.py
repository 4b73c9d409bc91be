"""Encoding, packing, cleaning, license and toxicity operators on small texts made up here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolake.llm import bpe, licenses, packing, quality, toxicity

#: Odd texts: blank, long without spaces, mixed scripts, control characters, repeated symbols.
TEXTS = [None, "", " ", "\n\n \t x", "it's  two   spaces \n\n and\x1cmore", "日本語のテキスト" * 40, "a" * 3000,
         "naïve café №5   wide space " * 30, "!?" * 500 + " end", "tab\tand\r\nbreaks \x85 here ",
         "word " * 2000, "<|endoftext|> is text", "🙂🙃 emoji" * 50]


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("leaf_chars", [1, 7, 64, 100_000])
def test_joined_halves_equal_the_whole_text(leaf_chars):
    import tiktoken

    ranks = bpe.ranks_from_tiktoken(vocabulary("byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tree = bpe.ByteBpe(ranks, leaf_chars=leaf_chars)
    rng = random.Random(3)
    noise = ["".join(rng.choice("ab 'st\n\t é1.,日") for _ in range(300)) for _ in range(40)]
    for text in [t for t in TEXTS if t is not None] + noise:
        ids = tree.encode(text)
        assert ids.tolist() == whole.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_json_vocabulary_encodes_like_its_own_library():
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    expected, own = Tokenizer.from_file(path), bpe.ByteBpe(*bpe.ranks_from_json(path), leaf_chars=50)
    for text in TEXTS:
        assert own.encode(text or "").tolist() == expected.encode(text or "", add_special_tokens=False).ids


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, ids string").repartition(5)
    rows = packing.pack(docs, path, window=100).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length > 0
    for i, text in enumerate(TEXTS * 2):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        joined = b"".join(part for _, part in sorted(pieces[i]))
        assert np.frombuffer(joined, "<u4").tolist() == ids
    fill = {s: sum(n for _, n in parts) for s, parts in sequences.items()}
    assert sorted(fill) == list(range(len(fill)))
    assert all(fill[s] == 100 for s in list(range(len(fill) - 1)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, vocabulary("byte_bpe_50k.json")).count() == 0


def brute_repeats(words):
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    return len({j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)})


def test_quality_measures_equal_their_definition():
    rng = random.Random(1)
    texts = [t for t in TEXTS if t] + [
        "".join(rng.choice(["a ", "b ", "c ", "d\n", "#"]) for _ in range(rng.randrange(80))) for _ in range(200)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        found = quality.clean(text)
        assert found[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                             len(lines) - len(set(lines)), brute_repeats(words))
        assert found[5] == (len(words) < 10 or 100 * found[4] > 20 * len(words))


def test_failed_lines_go_and_costly_ones_reject_the_document():
    good = "The river rose by two metres overnight and fell again before noon on the next day."
    menu = "Home | News | Sports | Weather | Contact | About | Search | Login"
    more = ["Farmers moved their cattle to higher ground before the second storm arrived.",
            "Engineers opened both gates of the reservoir once its level passed the mark.",
            "Nobody in the valley had seen so much water since the winter of that flood."]
    kept = quality.clean("\n".join([good, *more, menu]))
    assert kept[6] and menu not in kept[7] and good in kept[7]
    assert not quality.clean(f"{good}\n{menu}\n{menu.lower()}\nREAD ALL ABOUT IT RIGHT NOW AND HERE AND THERE")[6]
    assert not quality.clean(None)[6]
    assert quality.clean(good)[6:] == (True, good)


def test_quality_column_handles_nulls_and_clashing_names(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("a b " * 8, 3)], "text string, kept int")
    rows = df.select("kept", quality.quality_column(F.col("text")).alias("found")).collect()
    assert [r.found.n_words for r in sorted(rows, key=lambda r: r.kept)] == [0, 0, 16]


def test_license_phrases_stand_at_their_words():
    text = "Code: under THE mit-license. Under the MIT License!  Data: CC-BY-NC 4.0"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    n_words, n_base, first, last, base, labels, score = licenses.scan(text)
    assert (n_words, n_base, first, last, base) == (len(words), 3, 1, 10, "cc-by-nc,mit")
    assert set(base.split(",")) <= set(labels.split(",")) and 0 < score <= 1
    assert licenses.scan(None) == (0, 0, None, None, "", "", 0.0)


@pytest.mark.parametrize(("text", "label"), [
    ("Licensed under the Apache License, Version 2.0.", "apache-2"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
    ("Released under the MIT License.", "mit"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3"),
    ("All rights reserved.", "all-rights-reserved"),
    ("available under the Creative Commons Attribution-ShareAlike license", "cc-by-sa"),
    ("Released with the GNU GPL v3", "gpl-3"),
    ("Everyone is permitted to copy and distribute verbatim copies", "gpl"),
    ("We met under the old bridge to use our rights.", ""),
])
def test_one_license_one_label(text, label):
    assert licenses.scan(text)[5] == label


#: Parts of license texts, as their files hold them.
LICENSE_TEXTS = {
    "gpl-3": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-3": """Redistribution and use in source and binary forms, with or without modification, are permitted. Neither
        the name of the copyright holder nor the names of its contributors may be used to endorse products.""",
    "zlib": "The origin of this software must not be misrepresented; you must not claim that you wrote it.",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0""",
}


@pytest.mark.parametrize("label", LICENSE_TEXTS)
def test_license_texts_are_recognised(label):
    assert licenses.scan(LICENSE_TEXTS[label])[5] == label


def plain_labels(text: str) -> set[str]:
    """Labels by trying every rule everywhere and comparing each match with all accepted ones."""
    words = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())) + " "
    accepted = []
    for _, _, pattern, label in licenses.rules():
        accepted += [(*m.span(), label) for m in pattern.finditer(words.encode())
                     if not any(a <= m.start() and m.end() <= b for a, b, _ in accepted)]
    found = {label for *_, label in accepted}
    return {a for a in found if "-" in a or not any(b.startswith(a + "-") for b in found)}


def test_license_scan_equals_trying_every_rule_everywhere():
    rng = random.Random(8)
    parts = [*LICENSE_TEXTS.values(), "licensed under the", "terms of the", "GNU GPL", "v2", "Apache License", "version 2.0",
             "BSD 3-Clause", "MIT", "license", "CC BY-NC", "4.0", "SPDX-License-Identifier:", "MPL", "all rights reserved",
             "no commercial use", "a plain sentence about rivers " * 40]
    for _ in range(150):
        text = " ".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        found = licenses.scan(text)
        assert set(filter(None, found[5].split(","))) - set(found[4].split(",")) == \
            plain_labels(text) - set(found[4].split(","))


def test_very_long_license_lists_are_scanned():
    text = "File: released under the MIT license, or GPL version 2. " * 40_000
    assert licenses.scan(text)[:6] == (400_000, 40_000, 2, 399_992, "mit", "mit")


def test_license_column_on_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([("MIT licensed, all rights reserved", 1)] * 2 + [(None, 1), ("", 1)], "text string, labels int")
    found = docs.select(licenses.license_column(F.col("text")).alias("found"), "labels").select("found.*")
    assert sorted(r.labels for r in found.collect()) == ["", "", "all-rights-reserved", "all-rights-reserved"]
    assert docs.limit(0).select(licenses.license_column(F.col("text"))).count() == 0


def test_toxicity_is_learned_from_labels(spark):
    # Made-up labels: texts with one of two invented words count as toxic.
    rng = random.Random(2)
    calm = ["river", "level", "rain", "gauge", "station", "hour", "cloud", "valley"]
    rows = []
    for i in range(1500):
        words = [rng.choice(calm) for _ in range(30)]
        label = int(i % 4 == 0)
        if label:
            words[rng.randrange(30)] = rng.choice(["grubnik", "zorfels"]) + rng.choice(["", "en", "s"])
        rows.append((i, " ".join(words), label))
    train = spark.createDataFrame(rows[:1000], "id long, text string, label int")
    test = spark.createDataFrame([*rows[1000:], (-1, None, 0), (-2, "", 0)], "id long, text string, score int")
    scored = {r.id: r.score for r in toxicity.fit(train)(test).collect()}
    assert len(scored) == 502 and all(0 <= s <= 1 for s in scored.values())
    right = sum((scored[i] >= 0.7) == bool(label) for i, _, label in rows[1000:])
    assert right >= 0.97 * 500


def test_toxicity_without_both_classes_gives_the_share(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "id long, text string")
    none = spark.createDataFrame([], "id long, text string, label int")
    assert {r.score for r in toxicity.fit(none)(docs).collect()} == {0.0}
    clean = docs.withColumn("label", F.lit(0))
    assert {r.score for r in toxicity.fit(clean)(docs).collect()} == {0.0}
