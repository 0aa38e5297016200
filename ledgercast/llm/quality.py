"""Document quality by positive-unlabelled learning.

Trusted good documents are the positives; web text of unknown quality is the
unlabelled set, a mixture whose share of good text is the class prior.  The
classifier minimises the non-negative unbiased risk: the risk on positives, plus
the unlabelled set's risk as negatives less the part that its good documents
cause, which is held at zero or more so that the model can't profit from
over-fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType

from ledgercast.llm.names import free_name

SHAPES = 5


def features(text: bytes) -> np.ndarray:
    """How often each byte occurs (square roots of shares), and the text's shape.

    The shape: log length, mean word length, shares of different words and of
    different lines, and a flag for texts without words.
    """
    out = np.zeros(256 + SHAPES, np.float32)
    words = text.split()
    if not words:
        out[-1] = 1
        return out
    out[:256] = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text))
    lines = text.split(b"\n")
    out[256:-1] = (np.log1p(len(words)) / 10, min(len(text) / len(words), 50) / 10,
                   len(set(words)) / len(words), len(set(lines)) / len(lines))
    return out


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """A linear model of :func:`features`; scores are between 0 and 1, higher is better."""

    centre: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _logistic((rows - self.centre) @ self.weights + self.bias)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800,
                            rate: float = 0.05, decay: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk of a logistic model by gradient steps (Adam).

    When the estimated risk on negatives falls below zero, a step raises it
    again instead of lowering the total.
    """
    centre = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.01
    p = np.column_stack([(positive - centre) / scale, np.ones(len(positive))]).astype(np.float32)
    u = np.column_stack([(unlabelled - centre) / scale, np.ones(len(unlabelled))]).astype(np.float32)
    w = np.zeros(p.shape[1], np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_p, at_u = _logistic(p @ w), _logistic(u @ w)
        as_negative = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        gradient = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        if as_negative < 0:
            gradient = -gradient
        else:
            gradient -= prior * (p.T @ (1 - at_p)) / len(p)
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, w[:-1] / scale, float(w[-1]))


@F.arrow_udf(ArrayType(FloatType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.list_(pa.float32()))


def train(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
          sample: int = 5_000) -> QualityModel:
    """Learn quality from the documents whose key is ``usable``.

    ``labels`` has ``quality`` (1 good, 0 bad) for some keys.  Good ones are the
    positives; their share among labelled documents estimates the class prior.
    At most ``sample`` positives and ``sample`` unlabelled documents are used,
    chosen by a hash of the key.  With nothing to learn from, every text scores the
    share of good ones among labelled documents, or 1 if none is labelled.
    """
    known = labels.where(usable).where("quality is not null")
    good, total = known.agg(F.sum("quality"), F.count("*")).first()
    share = (good or 0) / total if total else 1.0
    order = F.xxhash64(F.col(key).cast("string"))
    chosen = (known.where("quality = 1").select(key, F.lit(True).alias("positive")).orderBy(order, key).limit(sample)
              .unionByName(docs.where(usable).select(key, F.lit(False).alias("positive"))
                           .orderBy(order, key).limit(sample)))
    rows = (docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
            .select("positive", _features("text").alias("features")).toArrow())
    x = np.array(rows["features"].to_pylist(), np.float32)
    positive = np.array(rows["positive"].to_pylist(), bool)
    if not positive.any() or positive.all():
        width = len(features(b""))
        return QualityModel(np.zeros(width), np.zeros(width), float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))))
    order = np.lexsort(x.T)
    x, positive = x[order], positive[order]
    return fit_positive_unlabelled(x[positive], x[~positive], share)


def with_score(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with each whole text's quality score; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [features(t.as_py() or b"") for t in texts.cast(pa.binary())]
        return pa.array(model.score(np.stack(rows).astype(np.float64)) if rows else [], pa.float64())

    return docs.withColumn(name, score(F.col(text)))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by CRC-32 of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, accept: float = 0.7, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(key, held_out, score, predicted)`` for every row: ``predicted`` is 1 from ``accept`` on."""
    model = train(docs, labels, ~held_out(key), key, text)
    return (with_score(docs.select(F.col(key).alias(key), F.col(text).alias("text")), model)
            .select(key, held_out(key).alias("held_out"), "score",
                    (F.col("score") >= accept).cast("int").alias("predicted")))


def accepted(docs: DataFrame, labels: DataFrame, accept: float = 0.7, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accept``, all their columns unchanged."""
    name = free_name(docs, "_quality_score")
    model = train(docs, labels, ~held_out(key), key, text)
    return with_score(docs, model, text, name).where(F.col(name) >= accept).drop(name)
