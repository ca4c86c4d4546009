"""Language identification: averaged embeddings of hashed subwords under a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.text import rolling_hashes

SUBWORD_BYTES = (2, 3, 4)
BUCKETS = 1 << 13
DIMENSIONS = 16
SAMPLE_ROWS = 2000
#: A text in two known languages gives each a half or somewhat less; below this, no language stands out.
REJECT_BELOW = 0.35
#: A bucket is common in a language that gives it this share of its subwords, a quarter of an even share.
COMMON_SHARE = 1 / (4 * BUCKETS)
#: With each of four languages left out in turn, nearly all its texts have fewer common subwords, and those of the others more.
LEAST_COMMON = 0.9
#: So many rows must be held back to tell how few common subwords a text in a known language can have.
LEAST_HELD = 20
UNDETERMINED = "und"
BLOCK = 1 << 20
#: Signs, digits and white space part words; letters of ASCII and all other bytes stay.
WORDS_ONLY = bytes(byte if chr(byte).isalpha() or byte > 127 else 32 for byte in range(256))


def subwords(text: bytes) -> np.ndarray:
    """How often each bucket is hit by the hashed byte n-grams of the text's words, as shares that add up to 1.

    Words are in lower case with a space at both ends. All zero if the text has no letter.
    """
    hits = np.zeros(BUCKETS)
    text = text.decode("utf-8", "replace")
    if any(map(str.isalpha, text)):
        line = b" ".join((" " + text.lower() + " ").encode().translate(WORDS_ONLY).split())
        codes = np.frombuffer(b" " + line + b" ", np.uint8)
        for at in range(0, len(codes), BLOCK):
            block = codes[at:at + BLOCK + max(SUBWORD_BYTES) - 1].astype(np.uint64) + np.uint64(1)
            for length in SUBWORD_BYTES:
                grams = rolling_hashes(block, length)[:BLOCK]
                hits += np.bincount((grams % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    return hits / max(hits.sum(), 1)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each bucket's contribution to each language: its embedding times the output layer.

    ``common`` marks the buckets that are common in any of the languages; a text in one of them,
    or in several, has at least the share ``least_common`` of its subwords there.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    common: np.ndarray
    least_common: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax((shares @ self.table + self.bias) / self.temperature)

    def is_foreign(self, shares: np.ndarray) -> bool:
        return bool(shares @ self.common < self.least_common)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(shares: np.ndarray, labels: list[str], steps: int = 2000, batch: int = 32, rate: float = 20.0,
        seed: int = 7) -> LanguageModel:
    """Train by stochastic gradient descent on rows of :func:`subwords` and their languages.

    Every fifth row is held back to calibrate: the temperature that makes their true languages
    likeliest divides all scores, so that a probability can be read as one. They also lower
    ``least_common`` where few rows to learn from leave common subwords out.
    """
    languages = tuple(sorted(set(labels)))
    truth = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    held = np.arange(len(truth)) % 5 == 4
    train = np.flatnonzero(~held)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for done in range(steps):
        pace = rate * (1 - done / steps)
        rows = rng.choice(train, min(batch, len(train)), replace=False)
        inputs = shares[rows]
        hidden = inputs @ embeddings
        error = _softmax(hidden @ output + bias)
        error[np.arange(len(rows)), truth[rows]] -= 1
        error /= len(rows)
        back = inputs.T @ (error @ output.T)
        output -= 0.05 * pace * (hidden.T @ error)
        bias -= 0.01 * pace * error.sum(axis=0)
        embeddings -= pace * back
    common = np.any([shares[train[truth[train] == at]].mean(axis=0) > COMMON_SHARE for at in np.unique(truth[train])], axis=0)
    least_common = 0.0
    if held.sum() >= LEAST_HELD:
        low, middle = np.quantile(shares[held] @ common, [0.01, 0.5])
        least_common = min(LEAST_COMMON, 2 * low - middle)
    model = LanguageModel(languages, embeddings @ output, bias, 1.0, common, least_common)
    if not held.any():
        return model
    scores = shares[held] @ model.table + bias
    loss = {t: -np.log(_softmax(scores / t)[np.arange(held.sum()), truth[held]] + 1e-12).mean()
            for t in np.geomspace(0.5, 10, 31)}
    return LanguageModel(languages, model.table, bias, min(loss, key=loss.get), common, least_common)


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model on the rows of ``docs`` with a ``lang``; none if there are none.

    At most about ``sample_rows`` rows are used, chosen by a hash of ``doc_id``. Their texts stay
    on the executors: the driver gets the bucket shares, whose size does not depend on the
    length of a text.
    """
    labelled = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    share = sample_rows / max(labelled.count(), 1)

    @F.pandas_udf("binary")
    def shares(content: pd.Series) -> pd.Series:
        return pd.Series([subwords(text).astype(np.float32).tobytes() for text in content], dtype=object)

    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    rows = chosen.select("doc_id", "lang", shares(F.col("text").cast("binary")).alias("shares")).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row["doc_id"], row["lang"]))
    return fit(np.array([np.frombuffer(row["shares"], np.float32) for row in rows]), [row["lang"] for row in rows])


def identify(docs: DataFrame, model: LanguageModel | None, reject_below: float = REJECT_BELOW) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``docs``.

    ``score`` is the calibrated probability of the language. A text that is null or has no letter
    is ``und`` with score 0. ``rejected`` marks texts whose best language is less likely than
    ``reject_below`` or whose subwords are too rare in all known languages, and all that are ``und``; without a model that is every text. Repeated rows
    and rows without an id are judged like any other; an empty table gives no rows.
    """
    return docs.select("doc_id", verdict(model, reject_below)(F.col("text").cast("binary")).alias("verdict")) \
        .select("doc_id", "verdict.*")


def verdict(model: LanguageModel | None, reject_below: float = REJECT_BELOW):
    """The function of a binary text column behind :func:`identify`, for use in a filter."""
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def judge(content: pd.Series) -> pd.DataFrame:
        rows = []
        for text in content:
            shares = subwords(text) if model and text else np.zeros(BUCKETS)
            if not shares.any():
                rows.append((UNDETERMINED, 0.0, True))
                continue
            chances = model.probabilities(shares)
            rows.append((model.languages[chances.argmax()], float(chances.max()), bool(chances.max() < reject_below) or model.is_foreign(shares)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return judge
