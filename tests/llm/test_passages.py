"""First occurrences of repeated passages stay whole, also where they overlap their own repeats."""

from __future__ import annotations

import random
import re

from hydrolake.llm import passages


def test_refrains_keep_their_first_passage(spark):
    refrain = "Row row row your boat gently down the stream and sing it."
    assert len(refrain.split()) == 12
    texts = [" ".join([refrain] * 6), "la " * 100, "Own words " + " ".join(f"w{i}" for i in range(80)), None]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, _cut string, _spans int")
    found = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert found[0].asDict().keys() == {"doc_id", "text", "_cut", "_spans", "removed"} and found[0]._cut == "x"
    words = found[0].text.split()
    assert 30 <= len(words) < 72 and words == texts[0].split()[:len(words)]
    assert found[1].text.split() == ["la"] * 30
    assert (found[2].text, found[3].text) == (texts[2], None)
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_what_goes_equals_a_plain_comparison(spark):
    rng = random.Random(12)
    verses = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.randint(4, 25))).capitalize() + "."
              for _ in range(12)]
    texts = [" ".join(rng.choice(verses) for _ in range(rng.randint(1, 14))) for _ in range(40)]
    texts[7] += " " + " ".join(texts[:30] * 20)  # a very long text of repeats
    found = {r.doc_id: r for r in passages.drop_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    first, own, originals, elsewhere = {}, set(), set(), set()
    for i, text in enumerate(texts):
        starts, digests = passages.paragraphs(text, 30)
        for start, digest in zip(starts.tolist(), map(tuple, digests.tolist())):
            words = {(i, w) for w in range(start, start + 30)}
            doc, at = first.setdefault(digest, (i, start))
            if doc != i:
                elsewhere |= words
            elif at != start:
                own |= words
                originals |= {(i, w) for w in range(at, at + 30)}
    counts = {i: len(t.split()) for i, t in enumerate(texts)}
    gone = elsewhere | (own - originals)
    assert gone and len(gone) < sum(counts.values())
    for i, text in enumerate(texts):
        kept = [w for n, w in enumerate(re.findall(r"\S+", text)) if (i, n) not in gone]
        assert found[i].text.split() == kept
