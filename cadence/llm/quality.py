"""Score documents for quality with a naive-Bayes support vector machine.

Features are indicators of hashed byte n-grams. Each is scaled by the log of how much more
often it occurs in good than in bad labelled texts (naive Bayes), and a linear classifier with
hinge loss is fitted on the scaled indicators by dual coordinate descent. It is fitted on a
sample of labelled rows with a fixed bound and then scores every document in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3, 4)
BITS = 17
FEATURES = 1 << BITS
#: Labelled texts of each class that the classifier is fitted on at most, the first by hash of id.
PER_CLASS = 3000
EPOCHS = 30
_CHUNK = 1 << 20
_MIX = np.uint32(0x9E3779B1)


def ngrams(text: str | None) -> np.ndarray:
    """The distinct hashed byte n-grams of a text, in order, end marks included."""
    data = np.frombuffer(b"\x02" + (text or "").encode() + b"\x03", np.uint8)
    held = np.zeros(FEATURES, bool)
    for at in range(0, len(data), _CHUNK):
        codes = data[at:at + _CHUNK + max(ORDERS) - 1].astype(np.uint32)
        gram = np.zeros(len(codes), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            gram = (gram[:len(codes) - n + 1] << np.uint32(8)) | codes[n - 1:]
            if n in ORDERS:
                held[((gram + np.uint32(n)) * _MIX) >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(held)


@dataclass
class Classifier:
    """Linear weights by n-gram, and the slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum() / np.sqrt(max(len(grams), 1)) + self.bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.offset, -30, 30))))


def _descend(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: np.ndarray, seed: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss: ``w`` and bias that minimise |w|^2 / 2 + sum of cost * loss."""
    w, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    norm = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        most = 0.0
        for i in rng.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), cost[i])
            step = (new - alpha[i]) * y[i]
            if step:
                w[rows[i]] += step * values[i]
                bias += step
                most = max(most, abs(step) * norm[i])
                alpha[i] = new
        if most < 1e-3:
            break
    return w, bias


def _calibrated(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of a good label, by Newton's method."""
    slope, offset = 1.0, 0.0
    x = np.stack([margins, np.ones_like(margins)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        gradient = x @ (weight * (good - p)) - 1e-2 * np.array([slope, 0])
        step = np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 1e-2 * np.eye(2), gradient)
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return max(float(slope), 1e-3), float(offset)


def fit(grams: list[np.ndarray], good: np.ndarray, share_good: float, regularisation: float = 1.0, seed: int = 7) -> Classifier:
    """The classifier for labelled texts given by their n-grams; ``share_good`` is the share of good ones among all labels."""
    counts = [np.ones(FEATURES) for _ in range(2)]
    for g, label in zip(grams, good):
        counts[int(label)][g] += 1
    texts = [max((good == k).sum(), 1) + 2 for k in (0, 1)]
    ratio = np.log(counts[1] / texts[1]) - np.log(counts[0] / texts[0])
    values = [ratio[g] / np.sqrt(max(len(g), 1)) for g in grams]
    y = np.where(good == 1, 1.0, -1.0)
    cost = np.full(len(y), regularisation)
    # Margins of texts that the classifier did not see, from two halves, set the probabilities.
    half, margins = np.arange(len(y)) % 2, np.zeros(len(y))
    for k in (0, 1):
        seen, unseen = np.flatnonzero(half != k), np.flatnonzero(half == k)
        w, bias = _descend([grams[i] for i in seen], [values[i] for i in seen], y[seen], cost[seen], seed)
        margins[unseen] = [w[grams[i]] @ values[i] + bias for i in unseen]
    weight = np.where(good == 1, share_good / max(good.mean(), 1e-9), (1 - share_good) / max(1 - good.mean(), 1e-9))
    slope, offset = _calibrated(margins, good.astype(float), weight)
    w, bias = _descend(grams, values, y, cost, seed)
    return Classifier(w * ratio, bias, slope, offset)


def fitted(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "quality", per_class: int = PER_CLASS) -> Classifier | None:
    """A classifier for ``labels(id, 0 or 1)``, or None if they name no document of either class.

    It is fitted on at most ``per_class`` documents of each class, those whose ids hash lowest,
    so that its cost does not grow with the corpus. Other labels and null ids are ignored.
    """
    named = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_lid"), F.col(label_col).cast("int").alias("_good"))
    classes = {r["_good"]: r["count"] for r in named.where("_good in (0, 1)").groupBy("_good").count().collect()}
    order = [F.xxhash64("_lid"), F.col("_lid")]
    picked = [named.where(F.col("_good") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]))  # 2 * per_class ids

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t).astype("<i4").tobytes() for t in texts])

    rows = (docs.join(sample, docs[id_col] == sample._lid).select("_lid", "_good", features(F.col(text_col)).alias("grams"))
            .toPandas().sort_values(["_lid", "_good", "grams"]))
    if not len(rows):
        return None
    good = rows["_good"].to_numpy()
    return fit([np.frombuffer(g, "<i4") for g in rows["grams"]], good, classes.get(1, 0) / sum(classes.values()))


def quality_scores(docs: DataFrame, classifier: Classifier | None, text_col: str = "text") -> Column:
    """The probability (0 to 1) that each text is good; 0.5 without a classifier. Null texts count as empty."""
    if classifier is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(docs[text_col])


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` that the classifier fitted on ``labels`` does not reject (score 0.5 or more)."""
    return docs.where(quality_scores(docs, fitted(docs, labels, id_col, text_col, label_col), text_col) >= 0.5)
