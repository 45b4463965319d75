"""Text quality classifier: a linear SVM over naive-Bayes-weighted n-grams.

Whether an n-gram occurs in a text is a feature.  Its weight is the log ratio of
how often good and poor texts have it, which makes rare but telling n-grams
count; a linear model with hinge loss is then fitted to the weighted features by
dual coordinate descent, one text at a time.  A logistic curve, fitted to texts
that the model has not seen, turns margins into scores from 0 to 1.

N-grams are single words and symbols, and pairs and triples of word *shapes*
(lower case, capitalised, upper case, number, the symbol itself), which carry
layout and junk patterns over to words never seen before.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import with_columns_from_text

TOKENS = re.compile(r"\w+|[^\w\s]+")
FEATURE_BITS = 20
#: Parts of the labelled texts that are left out in turn to fit the logistic curve.
CURVE_FOLDS = 4


class _Shapes(dict):
    """Shape of each token, worked out once per distinct token."""

    def __missing__(self, token: str) -> str:
        if len(self) > 500_000:
            self.clear()
        if token.islower():
            shape = "a"
        elif token.isupper():
            shape = "AA" if len(token) > 1 else "A"
        elif token.istitle():
            shape = "Aa"
        elif token.isdigit():
            shape = "0"
        else:
            shape = "x" if token[0].isalnum() else token[:3]
        self[token] = shape
        return shape


_shapes = _Shapes()


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a text; a null or empty text has one of its own."""
    tokens = TOKENS.findall(text or "")
    shapes = [_shapes[t] for t in tokens]
    grams = {t.lower() for t in set(tokens)}
    grams |= {" ".join(g) for g in set(zip(shapes, shapes[1:]))}
    grams |= {" ".join(g) for g in set(zip(shapes, shapes[1:], shapes[2:]))}
    crc = zlib.crc32
    hashed = np.array([crc(g.encode()) for g in grams or {""}], np.uint32)
    return np.unique(hashed >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Weights per feature, and the logistic curve over margins."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(len(found)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -50, 50))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, least: int = 3) -> np.ndarray:
    """Per feature, the log of its share in good texts over its share in poor ones."""
    counts = [
        np.bincount(np.concatenate([np.zeros(0, np.int32), *(r for r, g in zip(rows, good) if g == kind)]),
                    minlength=1 << FEATURE_BITS)
        for kind in (1, 0)
    ]
    n_good, n_poor = max(1, int(good.sum())), max(1, int((1 - good).sum()))
    ratio = np.log((counts[0] + 1) / (n_good + 2)) - np.log((counts[1] + 1) / (n_poor + 2))
    ratio[counts[0] + counts[1] < least] = 0
    return ratio


def descend(
    rows: list[np.ndarray], values: list[np.ndarray], sides: np.ndarray, cost: float, passes: int
) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent over sparse rows; sides are 1 or -1."""
    weights, duals = np.zeros(1 << FEATURE_BITS), np.zeros(len(rows))
    squares = [float(v @ v) for v in values]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            if squares[i] > 0:
                slack = 1 - sides[i] * float(weights[rows[i]] @ values[i])
                new = min(max(duals[i] + slack / squares[i], 0.0), cost)
                weights[rows[i]] += (new - duals[i]) * sides[i] * values[i]
                duals[i] = new
    return weights


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    n_good, n_poor = good.sum(), len(good) - good.sum()
    aim = np.where(good == 1, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -50, 50)))
        slope = x.T @ (p - aim) + 1e-3 * curve
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve = curve - np.clip(np.linalg.solve(bend, slope), -5, 5)
    return float(curve[0]), float(curve[1])


def fit_quality(labelled: DataFrame, sample: int = 20_000) -> QualityModel:
    """Fit to ``(text, quality)`` rows, quality 1 for good and 0 for poor.

    At most about ``sample`` texts take part, chosen by a hash of the text; that
    bounds what reaches the driver, which gets feature numbers only.  A text that
    occurs many times with the same quality counts once.  Rows with a null quality
    are left out.  Without rows of both kinds the model gives every
    text the share of good rows (0.5 without any).
    """
    known = labelled.where("quality in (0, 1)").select("text", F.col("quality").cast("int").alias("quality"))
    total = max(1, known.count())
    share = min(1.0, sample / total)
    place = F.xxhash64("text")
    chosen = known.where(F.pmod(place, F.lit(1_000_000)) < int(share * 1_000_000)).withColumn("place", place)
    found = with_columns_from_text(
        chosen.distinct(),
        lambda texts: [pa.array([features(t) for t in texts], pa.list_(pa.int32()))],
        "found array<int>",
    ).select("row.place", "row.quality", "found").toArrow()
    found = found.sort_by([("place", "ascending"), ("quality", "ascending")])
    good = found.column("quality").to_numpy().astype(np.int64)
    rows = [np.asarray(x.values) for x in found.column("found")]
    if not 0 < good.sum() < len(good):
        share_good = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0, 50.0 * (2 * share_good - 1))

    def fitted(part: np.ndarray) -> np.ndarray:
        own = [rows[i] for i in np.flatnonzero(part)]
        ratio = log_count_ratios(own, good[part])
        values = [ratio[r] / np.sqrt(len(r)) for r in own]
        return (ratio * descend(own, values, 2.0 * good[part] - 1, 1.0, 10)).astype(np.float32)

    folds, margins = np.arange(len(rows)) % CURVE_FOLDS, np.zeros(len(rows))
    for fold in range(CURVE_FOLDS):
        trial = QualityModel(fitted(folds != fold), 1.0, 0.0)
        for i in np.flatnonzero(folds == fold):
            margins[i] = trial.margin(rows[i])
    return QualityModel(fitted(np.ones(len(rows), bool)), *logistic_curve(margins, good))


def score_quality(docs: DataFrame, model: QualityModel, keep_text: bool = False) -> DataFrame:
    """``row`` (the columns of ``docs``) and ``score``, 0 to 1, higher for better texts.

    Only the text is looked at, all of it.  Null and empty texts get the score of
    an empty text, and repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_columns_from_text(
        docs, lambda texts: [pa.array([shared.value.score(t) for t in texts], pa.float64())],
        "score double", keep_text,
    )
