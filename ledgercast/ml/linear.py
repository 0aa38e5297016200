"""Least squares on Spark: minimum-norm OLS by distributed TSQR, and the lasso.

Minimum-norm OLS: the features and label are centred by their means (one
aggregate), each partition QR-factorizes its centred rows into a small
triangular ``R`` (``mapInPandas``), and the ``R`` blocks are combined by
further QRs, first in a bounded fan-in on the executors and then on the
driver.  The solution ``w = pinv(R_xx) r_xy`` is the minimum-norm minimizer;
working on ``R`` rather than the Gram matrix keeps the condition number from
being squared.  Only ``(p+1)^2`` numbers per block leave the executors.

Lasso: features and label are standardized over the fit rows, and Spark ML's
``LinearRegression`` (L1, normal-equation statistics) solves
``1/(2n)·|y - b - Xw|^2 + α|w|_1`` exactly as posed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.ml.design import Design

INTERCEPT = "(intercept)"
FAN_IN = 16


def _triangular_blocks(wide: DataFrame, cols: list[str], means: list[float]) -> DataFrame:
    """One ``R`` factor per partition of the centred ``cols``."""
    mu = np.asarray(means, dtype=float)
    width = len(cols)

    def factor(batches):
        r = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            block = pdf[cols].to_numpy(dtype=float) - mu
            stacked = block if r is None else np.vstack([r, block])
            r = np.linalg.qr(stacked, mode="r")
        if r is not None:
            full = np.zeros((width, width))
            full[: r.shape[0], :] = r
            yield pd.DataFrame({"r": [full.ravel().tolist()]})

    return wide.select(*cols).mapInPandas(factor, "r array<double>")


def _combine(blocks: DataFrame, width: int) -> np.ndarray:
    """Reduce ``R`` blocks with QR in a bounded fan-in, then finish on the driver."""
    def merge(pdf):
        stacked = np.vstack([np.asarray(v, dtype=float).reshape(width, width) for v in pdf["r"]])
        r = np.linalg.qr(stacked, mode="r")
        full = np.zeros((width, width))
        full[: r.shape[0], :] = r
        return pd.DataFrame({"r": [full.ravel().tolist()]})

    reduced = (blocks.withColumn("g", F.abs(F.xxhash64(F.col("r"))) % FAN_IN)
               .groupBy("g").applyInPandas(lambda pdf: merge(pdf), "r array<double>"))
    parts = [np.asarray(row.r, dtype=float).reshape(width, width) for row in reduced.collect()]
    if not parts:
        return np.zeros((width, width))
    return np.linalg.qr(np.vstack(parts), mode="r")


@dataclass
class LinearModel:
    """``prediction = intercept + sum(w_i * feature_i)`` over a fixed design."""

    design: Design
    coefficients: np.ndarray
    intercept: float

    def predict_column(self) -> Column:
        expr = F.lit(float(self.intercept))
        for w, c in zip(self.coefficients, self.design.columns()):
            if w != 0.0:
                expr = expr + F.lit(float(w)) * c
        return expr

    def coefficient_rows(self) -> list[tuple]:
        rows = [(n, float(w)) for n, w in zip(self.design.names, self.coefficients)]
        return rows + [(INTERCEPT, float(self.intercept))]

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame(self.coefficient_rows(), "feature string, coefficient double")

    @classmethod
    def from_table(cls, design: Design, table: DataFrame) -> "LinearModel":
        values = {r.feature: r.coefficient for r in table.collect()}
        return cls(design, np.array([values[n] for n in design.names]), values[INTERCEPT])


def min_norm_ols(df: DataFrame, design: Design, label: str = "target") -> LinearModel:
    """Minimum-norm least squares with intercept over the rows of ``df``."""
    wide = design.expand(df, keep=(label,)).withColumn("y", F.col(label).cast("double"))
    cols = [f"f{i}" for i in range(len(design.names))] + ["y"]
    row = wide.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = row["n"]
    p = len(design.names)
    if n == 0:
        return LinearModel(design, np.zeros(p), 0.0)
    means = [row[c] for c in cols]
    r = _combine(_triangular_blocks(wide, cols, means), p + 1)
    rxx, rxy = r[:p, :p], r[:p, p]
    u, s, vt = np.linalg.svd(rxx)
    cutoff = np.finfo(float).eps * p * (s[0] if s.size else 0.0)
    inv = np.where(s > cutoff, 1.0 / np.where(s > cutoff, s, 1.0), 0.0)
    w = vt.T @ (inv * (u.T @ rxy))
    intercept = means[-1] - float(np.dot(means[:-1], w))
    return LinearModel(design, w, intercept)


@dataclass
class Standardizer:
    """Per-column mean and population deviation over the fit rows (constant columns give 0)."""

    means: list
    stds: list

    def column(self, i: int, c: Column) -> Column:
        m, s = self.means[i], self.stds[i]
        if not s:
            return F.lit(0.0)
        return (c - F.lit(m)) / F.lit(s)


def standardizer(df: DataFrame, columns: list[Column]) -> Standardizer:
    """Fit per-column means and population deviations over the rows of ``df``."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    k = len(columns)
    return Standardizer([row[f"m{i}"] for i in range(k)], [row[f"s{i}"] for i in range(k)])


def standardized_lasso(df: DataFrame, design: Design, alpha: float = 1.0, label: str = "target",
                       max_iter: int = 1000, tol: float = 1e-12) -> tuple[DataFrame, LinearModel]:
    """Lasso on standardized features and label; coefficients in standardized units."""
    cols = design.columns() + [F.col(label).cast("double")]
    st = standardizer(df, cols)
    z = df.select(*[st.column(i, c).alias(f"z{i}") for i, c in enumerate(cols)])
    p = len(design.names)
    vec = VectorAssembler(inputCols=[f"z{i}" for i in range(p)], outputCol="features").transform(z)
    lr = LinearRegression(featuresCol="features", labelCol=f"z{p}", regParam=alpha, elasticNetParam=1.0,
                          standardization=False, fitIntercept=True, solver="normal",
                          maxIter=max_iter, tol=tol)
    fitted = lr.fit(vec)
    model = LinearModel(design, np.asarray(fitted.coefficients.toArray()), float(fitted.intercept))
    return vec, model
