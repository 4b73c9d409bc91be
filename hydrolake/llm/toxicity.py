"""Toxicity scores from gradient-boosted trees over dense text features.

Labelled documents are split into three parts by a hash. The first teaches
the lexicon: word stems that toxic documents hold far more often than others.
The second grows the trees on features of the text alone: lexicon densities,
distance to second-person pronouns, capitals, punctuation and disguised words.
The third calibrates the trees' output by isotonic regression.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.sources.staging import staged

#: Most labelled documents that a model is fitted on, drawn evenly by hash.
SAMPLE_ROWS = 20_000

#: Most stems in the lexicon, and the fewest toxic documents that back one.
LEXICON_SIZE = 2_000
LEAST_SUPPORT = 4

#: Insults that count before any label is seen.
INSULTS = ("idiot moron stupid dumb imbecile scum trash garbage loser pathetic worthless disgusting "
           "clown freak pig vermin bastard bitch asshole whore slut retard kill die hate "
           "arschloch trottel hurensohn abschaum connard salope ordure cretino gilipollas puta basura").split()

SECOND_PERSON = frozenset("you your yours you're u ur du dich dir dein deine ihr euch tu te toi ton ta "
                          "vous votre tú ti tus usted ustedes vosotros".split())

#: Symbols and digits inside words that stand for letters.
DISGUISE = str.maketrans("013457@$!*", "oieastasi ")
DISGUISED = re.compile(r"[^\W\d_]+[\d@$!*][^\W\d_]+")
WORD = re.compile(r"[^\W_]+(?:[@$!*'][^\W_]+)*")

NEAR = 3  # words between an insult and the person it is meant for
STEMS = (4, 5, 6)

FEATURES = ("listed_density", "learned_density", "learned_weight", "learned_peak", "near_person",
            "person_density", "capitals", "exclamations", "punctuation", "disguised", "log_words",
            "learned_count")


def stems(word: str) -> set[str]:
    """The forms under which a lower-cased word may be in the lexicon.

    Stems of several lengths catch inflected and compounded forms; the whole
    word is marked by a final ``=``.
    """
    return {word + "=", *(word[:n] for n in STEMS if len(word) >= n)}


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values of :data:`FEATURES` for one text; all zero if it has no word."""
    text = text or ""
    raw = WORD.findall(text)
    if not raw:
        return [0.0] * len(FEATURES)
    words = [w.lower() for w in raw]
    disguised = len(DISGUISED.findall(text))
    if disguised:
        words = [w.translate(DISGUISE).replace(" ", "") if DISGUISED.search(w) else w for w in words]
    n, counts = len(words), Counter(words)
    listed = sum(counts[w] for w in INSULTS)
    weights = {w: max((lexicon[s] for s in stems(w) if s in lexicon), default=0.0) for w in counts}
    hits = {w for w, x in weights.items() if x > 0}
    learned = sum(counts[w] for w in hits)
    persons = sum(counts[w] for w in SECOND_PERSON)
    near = 0
    if persons and (hits or listed):
        bad = hits.union(INSULTS)
        near = sum(1 for i, w in enumerate(words) if w in bad
                   and not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]))
    letters = sum(map(len, raw))
    return [listed / n, learned / n, sum(weights[w] * counts[w] for w in hits) / n,
            max(weights.values()), near / n, persons / n,
            sum(w.isupper() and len(w) > 1 for w in raw) / n, text.count("!") / n,
            (len(text) - letters - text.count(" ")) / len(text), disguised / n,
            math.log1p(n), math.log1p(learned)]


def feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    """:func:`text_features` of a text column as an array."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicon) for t in texts], dtype=object)

    return features(text)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Stems of ``labelled`` (text, label) that mark toxic texts, with their log-odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                found = set().union(*map(stems, {w.lower() for w in WORD.findall(text.as_py() or "")}))
                (toxic if label.as_py() else clean).update(found)
        found = list(toxic | clean)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([toxic[s] for s in found], pa.int64()),
             pa.array([clean[s] for s in found], pa.int64())], names=["stem", "toxic", "clean"])

    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    marks = (labelled.select("text", "label").mapInArrow(count, "stem string, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= LEAST_SUPPORT).withColumn("odds", odds).where("odds > 2")
             .orderBy(F.desc(F.col("odds") * F.col("toxic")), "stem").limit(LEXICON_SIZE))
    return {r["stem"]: r["odds"] for r in marks.select("stem", "odds").collect()}


def fit(labelled: DataFrame, seed: int = 7,
        sample_rows: int = SAMPLE_ROWS) -> Callable[[DataFrame], DataFrame]:
    """Fit a model on ``labelled`` (id, text, label 0 or 1) and return its scorer.

    The scorer adds a column ``score`` (0 to 1) to a DataFrame for its column
    ``text``. At most about ``sample_rows`` labelled rows are used. Rows
    without a label are ignored. If a part of the sample lacks either class,
    every text gets the share of toxic labels as its score (0 without labels).
    """
    labelled = labelled.where("label in (0, 1)")
    size = labelled.select("label").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not size["n"]:
        return lambda docs: docs.withColumn("score", F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(3_000_000))
    sample = staged(labelled.withColumn("_draw", draw)
                    .where(F.floor(F.col("_draw") / 3) < 1_000_000 * sample_rows / size["n"])
                    .select("text", F.col("label").cast("double"), F.pmod("_draw", F.lit(3)).alias("part")),
                    "toxicity-sample")
    classes = {(r["part"], r["label"]) for r in sample.select("part", "label").distinct().collect()}
    if len(classes) < 6:
        return lambda docs: docs.withColumn("score", F.lit(size["toxic"] / size["n"]))
    lexicon = learn_lexicon(sample.where("part = 0"))
    measured = staged(sample.where("part > 0").select(
        "part", "label", feature_column(F.col("text"), lexicon).alias("values")), "toxicity-features")
    vectors = measured.withColumn("features", array_to_vector("values"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=seed, predictionCol="side").fit(
        vectors.where("part = 1").coalesce(4))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("margin", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="margin").fit(
        raw(vectors.where("part = 2")).select("margin", "label"))

    def score(docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``; its other columns stay as they are."""
        features = array_to_vector(feature_column(F.col("text"), lexicon))
        inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "score"]).alias("row"),
                            features.alias("features"))
        found = calibration.transform(raw(inner))
        return found.select("row.*", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))

    return score
