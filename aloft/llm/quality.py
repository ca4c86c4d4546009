"""Document quality learnt from preferences: a Bradley-Terry model over features of the text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.text import id_and_text
from aloft.operators.ordinal import positioned

PAIRS = 50_000
THRESHOLD = 0.7
SIGNS = b"#*$%&|<>"
SIGN, UPPER, DIGIT, SPACE, PUNCTUATION = (
    np.array([test(byte) for byte in range(256)]) for test in (
        lambda byte: byte in SIGNS, lambda byte: 65 <= byte <= 90, lambda byte: 48 <= byte <= 57,
        lambda byte: byte == 32 or 9 <= byte <= 13, lambda byte: 32 < byte < 127 and not chr(byte).isalnum()))
N_FEATURES = 12


def features(text: bytes) -> np.ndarray:
    """Shares that tell prose from junk: signs, capitals, digits, repeated words and lines, and lengths."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n_words, n_bytes = max(len(words), 1), max(len(text), 1)
    inked = max(n_bytes - counts[SPACE].sum(), 1)
    return np.array([
        min(counts[SIGN].sum() / n_words, 1), counts[UPPER].sum() / inked, counts[DIGIT].sum() / inked,
        counts[PUNCTUATION].sum() / inked, min(counts[ord("!")] / n_words, 1), min(counts[ord("|")] / n_words, 1),
        sum(map(eq, words, words[1:])) / n_words, len(set(words)) / n_words ** 0.9, 1 - len(set(lines)) / len(lines),
        min(inked / n_words, 20) / 20, np.log1p(len(words)) / 10, len(words) < 5])


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardised features, and the raw score at which a document passes."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; exactly ``THRESHOLD`` at the cut."""
        raw = np.clip((rows - self.centre) / self.spread, -8, 8) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def train(docs: DataFrame, labels: DataFrame, pairs: int = PAIRS) -> QualityModel | None:
    """Fit a model on all labelled documents; none if either label is missing.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are left out). The model
    learns from pairs of a good and a bad document that the good one should score higher: the chance
    that one document is preferred to another is the logistic function of the difference of their
    scores. Every labelled document is in a pair. The cut is the score that leaves as large a share of
    the labelled documents below it as are bad.
    """
    labelled = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    # Features are far smaller than texts, so only they are matched with the labels.
    known = _with_features(docs).join(labelled, "doc_id").persist()
    each = [F.col("features")[at] for at in range(N_FEATURES)]
    facts = known.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"),
                      F.array(*map(F.avg, each)).alias("centre"), F.array(*map(F.stddev_pop, each)).alias("spread")).first()
    if not facts["good"] or not facts["bad"]:
        known.unpersist()
        return None
    centre, spread = np.array(facts["centre"]), np.array(facts["spread"]) + 1e-3
    scaled = F.array(*[F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (value - float(mean)) / float(width)))
                       for value, mean, width in zip(each, centre, spread)])
    rows = known.select("doc_id", "good", scaled.alias("features"))
    differences = preferences(rows, facts["good"], facts["bad"], pairs).select(
        F.lit(1.0).alias("label"), array_to_vector(F.zip_with("better", "worse", lambda a, b: a - b)).alias("features"))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=0.001).fit(differences)
    weights = model.coefficients.toArray()
    raw = sum((F.col("features")[at] * float(weight) for at, weight in enumerate(weights)), F.lit(0.0))
    # Halfway between the last score below the cut and the next one.
    sides = [(facts["bad"] + side) / (facts["good"] + facts["bad"]) for side in (-0.5, 0.5)]
    cut = rows.agg(F.percentile_approx(raw, sides, 100_000)).first()[0]
    known.unpersist()
    return QualityModel(centre, spread, weights, sum(cut) / 2)


def preferences(rows: DataFrame, n_good: int, n_bad: int, pairs: int = PAIRS) -> DataFrame:
    """``better`` and ``worse``: the features of a good and a bad document, for every document of ``rows`` at least once.

    Documents of each label are numbered in the order of a hash. Each of the commoner label meets as many
    neighbouring numbers of the other as it takes to get about ``pairs`` pairs, but at least one.
    """
    order = F.xxhash64("doc_id")
    numbered, *_ = positioned(rows, ["good"], [order, F.col("features")], F.shiftright(order, 52))
    many, few = max(n_good, n_bad), min(n_good, n_bad)
    common = F.col("good") if n_good >= n_bad else ~F.col("good")
    partners = F.transform(F.sequence(F.lit(0), F.lit(min(-(-pairs // many), few) - 1)), lambda step: (F.col("pos") + step) % few)
    ours = numbered.where(common).select(F.col("features").alias("ours"), F.explode(partners).alias("pos"))
    met = ours.join(numbered.where(~common).select("pos", F.col("features").alias("theirs")), "pos")
    better, worse = ("ours", "theirs") if n_good >= n_bad else ("theirs", "ours")
    return met.select(F.col(better).alias("better"), F.col(worse).alias("worse"))


def rate(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and ``predicted`` (1 from ``THRESHOLD`` on) for every row of ``docs``.

    Null and empty texts are scored as texts without words. Without a model nothing speaks
    against a document, and all score 1. Repeated rows and rows without an id are scored like any
    other; an empty table gives no rows.
    """
    scored = _over_texts(lambda rows: pd.Series(model.score(rows) if model else np.ones(len(rows))), "double")
    rated = id_and_text(docs).select("doc_id", scored("content").alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _with_features(docs: DataFrame) -> DataFrame:
    measured = _over_texts(lambda rows: pd.Series(list(rows), dtype=object), "array<double>")
    return id_and_text(docs).select("doc_id", measured("content").alias("features"))


def _over_texts(function: Callable[[np.ndarray], pd.Series], kind: str):
    @F.pandas_udf(kind)
    def apply(content: pd.Series) -> pd.Series:
        return function(np.array([features(text) for text in content]).reshape(-1, N_FEATURES))

    return apply
