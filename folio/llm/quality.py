"""A text quality classifier learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents that a classifier is fitted on, at most: trusted good ones, and as many of all.
FIT_ROWS = 20_000

FEATURES = (
    "log_bytes", "spaces", "digits", "sentence_marks", "symbols", "capitals", "non_ascii",
    "word_length", "log_words", "repeats", "distinct", "lines", "repeated_lines",
)

# Byte classes: 0 letters, 1 white space, 2 digits, 3 sentence marks, 4 symbols, 5 capitals, 6 non-ASCII.
_CLASSES = np.array([
    6 if c >= 128 else 1 if c == 32 or 9 <= c <= 13 else 2 if 48 <= c <= 57 else 5 if 65 <= c <= 90
    else 0 if 97 <= c <= 122 else 3 if chr(c) in ".,;:?'\"()-" else 4
    for c in range(256)
], np.uint8)


def features(text: str | None) -> list[float]:
    """Shape measures of a whole text, in the order of FEATURES. Null and empty texts give zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * len(FEATURES)
    share = np.zeros(7)
    for at in range(0, len(data), 1 << 20):
        share += np.bincount(_CLASSES[np.frombuffer(data, np.uint8, min(1 << 20, len(data) - at), at)], minlength=7)
    share /= len(data)
    words = data.split()
    n = max(1, len(words))
    lines = data.splitlines()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log1p(len(data)), share[1], share[2], share[3], share[4], share[5], share[6],
        len(data) / n, np.log1p(len(words)), repeats / n, len(set(words)) / n,
        len(lines) / n, 1 - len(set(lines)) / max(1, len(lines)),
    ]


def text_features(text: Column) -> Column:
    """`features` of a text column, as an array of doubles."""

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    measure.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(measure, "array<double>")(text)


def _inputs(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features and their squares, kept within a fixed range, and a constant."""
    z = np.clip((x - mean) / scale, -6, 6)
    return np.concatenate([z, z * z / 6, np.ones((len(x), 1))], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Weights of a logistic score over text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; higher means good text is likelier."""
        return 1 / (1 + np.exp(-np.clip(_inputs(x, self.mean, self.scale) @ self.weights, -40, 40)))


def fit_positive_unlabelled(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.03, decay: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic score.

    With class prior p, the risk of calling bad text good is the unlabelled texts' risk less p
    times the good texts'. That difference estimates a risk, so it can't truly be negative: where
    it falls below zero the fit steps back from the texts it has begun to memorise.
    """
    every = np.concatenate([good, unlabelled])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-6
    p, u = _inputs(good, mean, scale), _inputs(unlabelled, mean, scale)
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        up, uu = 1 / (1 + np.exp(-np.clip(zp, -40, 40))), 1 / (1 + np.exp(-np.clip(zu, -40, 40)))
        # Logistic loss is log(1 + exp(-z)) for good and log(1 + exp(z)) for bad.
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        bad_slope = u.T @ uu / len(u) - prior * (p.T @ up) / len(p)
        good_slope = prior * (p.T @ (up - 1)) / len(p)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + decay * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope * slope
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones.

    A score that tells the two sets apart is learned on half of each. On the other halves, the share
    of unlabelled texts above a score, by that of good ones, comes closest to the share looked for
    where hardly any bad text is left; the bound that sampling errors allow picks that score.
    """
    model = fit_positive_unlabelled(good[::2], unlabelled[::2], 0.5)
    g, u = (np.sort(model.score(x[1::2] if len(x) > 1 else x)) for x in (good, unlabelled))
    above_g, above_u = 1 - np.arange(len(g)) / len(g), 1 - np.searchsorted(u, g) / len(u)
    error = np.sqrt(np.log(40) / 2 / len(g)) + np.sqrt(np.log(40) / 2 / len(u))
    at = np.argmin((above_u + error) / above_g)
    return float(np.clip(above_u[at] / above_g[at], 1e-3, 1 - 1e-3))


def in_fold(doc_id: Column, fold: int = 2, folds: int = 4) -> Column:
    """True for the documents of one fold, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def _features_of(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Features of the documents whose ids are in `sample`, one row for each id at most, by id."""
    # The sample is bounded, so it can be broadcast and no text is shuffled.
    met = docs.join(F.broadcast(sample), docs[id_col] == sample["id"]).select("id", text_features(docs[text_col]).alias("x"))
    drawn = met.groupBy("id").agg(F.min("x").alias("x")).toArrow().sort_by("id")
    return drawn["x"].combine_chunks().flatten().to_numpy().reshape(len(drawn), len(FEATURES))


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", rows: int = FIT_ROWS, seed: int = 7,
) -> QualityModel:
    """Fit on trusted good texts and unlabelled ones, `rows` documents of each at most.

    Documents labelled 1 are the trusted good texts; other labels are not used. The unlabelled set is
    drawn from all of `docs`, whatever their labels, and the share of good texts in it is estimated
    (see `estimate_prior`). Both samples follow a seeded hash of the ids. Rows without an id or a label
    are left out; of documents that share an id, one counts. With no good text to learn from, nothing
    speaks against any text, and all score 1.
    """
    order = F.xxhash64("id", F.lit(seed))

    def drawn(ids: DataFrame) -> np.ndarray:
        ids = ids.select(F.col(id_col).alias("id")).filter("id IS NOT NULL").distinct()
        return _features_of(docs, ids.orderBy(order, "id").limit(rows), id_col, text_col)

    good = drawn(labels.filter(F.col(label_col) == 1))
    if not len(good):
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.append(np.zeros(2 * len(FEATURES)), 40.0))
    unlabelled = drawn(docs)
    return fit_positive_unlabelled(good, unlabelled, estimate_prior(good, unlabelled))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's score of a whole text; null and empty texts are scored as empty ones."""

    def score(texts: pa.Array) -> pa.Array:
        x = np.array([features(t.as_py()) for t in texts]).reshape(len(texts), len(FEATURES))
        return pa.array(model.score(x))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)
