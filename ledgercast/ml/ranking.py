"""How well probabilities tell two classes apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BUCKETS = 1 << 16


def class_metrics(scored: DataFrame, actual: str = "actual", probability: str = "probability",
                  threshold: float = 0.5) -> DataFrame:
    """One row: ``n``, ``accuracy``, ``precision``, ``recall``, ``log_loss`` and ``auc`` (area under the ROC curve).

    Precision is null if nothing is predicted as class 1, recall if nothing is, and the
    area if a class is missing.  The area is exact: it is the share of pairs of rows of
    the two classes in which class 1 has the higher probability, ties counting half.
    Rows are counted by probability, and these counts are put in order bucket by
    bucket, so no task holds them all.
    """
    y, p = F.col(actual) == 1, F.col(probability)
    guess = p >= threshold
    clipped = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), F.when(y, p).otherwise(1 - p)))
    plain = scored.agg(F.count("*").alias("n"), F.avg((y == guess).cast("int")).alias("accuracy"),
                       F.try_divide(F.count_if(y & guess), F.count_if(guess)).alias("precision"),
                       F.try_divide(F.count_if(y & guess), F.count_if(y)).alias("recall"), F.avg(-F.log(clipped)).alias("log_loss"))
    counts = scored.groupBy(p.alias("p")).agg(F.count_if(y).alias("ones"), F.count_if(~y).alias("zeros")).withColumn(
        "bucket", F.floor(F.col("p") * BUCKETS))
    below = (counts.groupBy("bucket").agg(F.sum("zeros").alias("zeros"))
             .selectExpr("bucket", "sum(zeros) OVER (ORDER BY bucket) - zeros AS lower"))
    inside = counts.selectExpr("*", "sum(zeros) OVER (PARTITION BY bucket ORDER BY p) - zeros / 2 AS beaten")
    area = inside.join(F.broadcast(below), "bucket").agg(F.try_divide(
        F.sum(F.col("ones") * (F.col("lower") + F.col("beaten"))), F.sum("ones").cast("double") * F.sum("zeros")).alias("auc"))
    return plain.crossJoin(area)
