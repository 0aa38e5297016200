"""Profiles of the raw and enriched ledger: frequencies, nulls, constants, distributions.

Distribution profiles are exact.  Quartiles come from a distributed rank
search (bucket counts refined until each wanted rank is pinned to one value),
so no task ever holds a group's values; histograms decide bin membership in
integer cents; the density is a sum over distinct amounts and a fixed grid.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import EXPENSE, INCOME
from ledgercast.operators.ledger import distinct_entries, enriched_ledger
from ledgercast.operators.lookups import Lookups
from ledgercast.session import shared_dir

PROFILED_CATEGORIES = ["transaction_type", "mcc_group", "dataset_transaction", "dataset_user"]
DIRECTIONS = [INCOME, EXPENSE]


def value_counts(ledger: DataFrame, columns=PROFILED_CATEGORIES) -> DataFrame:
    """Frequency of every non-null value of the categorical columns, as delivered."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    long = ledger.select(F.inline(cells)).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def null_counts(ledger: DataFrame) -> DataFrame:
    """Number of null cells in every column, as delivered."""
    one = ledger.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ledger.columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                      for c in ledger.columns])
    return one.select(F.inline(cells))


def constant_columns(ledger: DataFrame) -> DataFrame:
    """Columns holding one single value (null counting as a value) in every row."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(ledger.columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).cast("string").alias(f"lo{i}"),
                 F.max(c).cast("string").alias(f"hi{i}")]
    one = ledger.agg(*aggs)
    cells = []
    for i, c in enumerate(ledger.columns):
        rows, n = F.col("_rows"), F.col(f"n{i}")
        constant = (rows == 0) | (n == 0) | ((n == rows) & (F.col(f"lo{i}") == F.col(f"hi{i}")))
        value = F.when(n == rows, F.col(f"lo{i}"))
        cells.append(F.struct(F.lit(c).alias("column_name"), value.alias("value"),
                              constant.alias("constant")))
    return one.select(F.inline(F.array(*cells))).where("constant").drop("constant")


def directed_amounts(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Non-null amounts of In and Out entries, each entry once, with integer cents."""
    rows = distinct_entries(ledger.select("entry_id", "transaction_type", "amount"), merge=False)
    types = lookups.entry_types.select("type", "direction")
    rows = rows.join(types, rows["transaction_type"] == types["type"])
    rows = rows.where(F.col("direction").isin(*DIRECTIONS) & F.col("amount").isNotNull())
    return rows.select("direction", "amount",
                       (F.col("amount") * 100).cast("bigint").alias("cents"))


def amount_counts(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """How often each amount occurs: ``direction, cents, n``, written once.

    All distribution profiles derive from this table, so copies are removed from
    the ledger only once.
    """
    shared_dir(ledger.sparkSession)
    return directed_amounts(ledger, lookups).groupBy("direction", "cents").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()


def _moments(counts: DataFrame) -> dict[str, dict]:
    """Per direction: count, mean and sample deviation in currency, lowest and highest cents."""
    wide = "decimal(18,0)"
    first = counts.groupBy("direction").agg(
        F.sum("n").alias("n"), F.sum(F.col("cents").cast(wide) * F.col("n").cast(wide)).alias("total"),
        F.min("cents").alias("lo"), F.max("cents").alias("hi")).collect()
    out = {r["direction"]: {"n": r["n"], "mean": float(r["total"] / r["n"]) / 100, "std": None,
                            "lo": r["lo"], "hi": r["hi"]} for r in first}
    if out:
        mean = F.coalesce(*[F.when(F.col("direction") == d, F.lit(m["mean"])) for d, m in out.items()])
        squares = counts.groupBy("direction").agg(F.sum(F.col("n") * F.pow(F.col("cents") / 100 - mean, 2)).alias("s"))
        for r in squares.collect():
            m = out[r["direction"]]
            if m["n"] >= 2:
                m["std"] = 0.0 if m["lo"] == m["hi"] else math.sqrt(r["s"] / (m["n"] - 1))
    return out


def exact_rank_values(rows: DataFrame, group: str, value: str, ranks: dict,
                      spans: dict, buckets: int = 4096) -> dict:
    """Values at given 0-based ranks per group, found by refining bucket counts.

    ``value`` is an integer column that occurs ``n`` times, and ``spans`` holds
    each group's (min, max).  Each pass counts values per bucket of the candidate range (one partial
    aggregate; only ``buckets`` counts per wanted rank reach the driver) and
    narrows every wanted rank to one bucket, until buckets are single values.
    """
    todo = {(g, r): spans[g] for g, rs in ranks.items() for r in rs}
    found = {}
    below = {key: 0 for key in todo}
    while todo:
        ranges = {}
        for (g, r), (lo, hi) in todo.items():
            ranges.setdefault((g, lo, hi), []).append(r)
        conds, keys = [], []
        for (g, lo, hi) in ranges:
            width = max(1, -(-(hi - lo + 1) // buckets))
            keys.append((g, lo, hi, width))
        parts = []
        for idx, (g, lo, hi, width) in enumerate(keys):
            part = rows.where((F.col(group) == g) & F.col(value).between(lo, hi)).select(
                F.lit(idx).alias("range_id"),
                F.floor((F.col(value) - F.lit(lo)) / F.lit(width)).cast("bigint").alias("bucket"), "n")
            parts.append(part)
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = {}
        for row in union.groupBy("range_id", "bucket").agg(F.sum("n").alias("n")).collect():
            counts.setdefault(row["range_id"], []).append((row["bucket"], row["n"]))
        next_todo = {}
        for idx, (g, lo, hi, width) in enumerate(keys):
            hist = sorted(counts.get(idx, []))
            for r in ranges[(g, lo, hi)]:
                offset = below[(g, r)]
                cum = offset
                for b, n in hist:
                    if cum + n > r:
                        blo = lo + b * width
                        bhi = min(hi, blo + width - 1)
                        if width == 1 or blo == bhi:
                            found[(g, r)] = blo
                        else:
                            next_todo[(g, r)] = (blo, bhi)
                            below[(g, r)] = cum
                        break
                    cum += n
        todo = next_todo
    return found


def amount_summary(counts: DataFrame) -> DataFrame:
    """Per direction of :func:`amount_counts`: count, mean, sample deviation, extremes and interpolated quartiles."""
    spark: SparkSession = counts.sparkSession
    info = _moments(counts)
    qs = [0.25, 0.5, 0.75]
    ranks, spans = {}, {}
    for d, r in info.items():
        n = r["n"]
        ranks[d] = sorted({int(math.floor(q * (n - 1))) for q in qs} |
                          {int(math.ceil(q * (n - 1))) for q in qs})
        spans[d] = (r["lo"], r["hi"])
    values = exact_rank_values(counts, "direction", "cents", ranks, spans) if info else {}
    out = []
    for d in DIRECTIONS:
        r = info.get(d)
        if r is None:
            out.append((d, 0, None, None, None, None, None, None, None))
            continue
        n = r["n"]
        quart = []
        for q in qs:
            pos = q * (n - 1)
            lo_r, hi_r = int(math.floor(pos)), int(math.ceil(pos))
            v_lo, v_hi = values[(d, lo_r)] / 100.0, values[(d, hi_r)] / 100.0
            quart.append(v_lo + (pos - lo_r) * (v_hi - v_lo))
        out.append((d, n, r["mean"], r["std"], r["lo"] / 100.0, *quart, r["hi"] / 100.0))
    schema = ("direction string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")
    return spark.createDataFrame(out, schema)


def category_counts(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Row counts of the enriched ledger by type label, agent, merchant label and month."""
    rows = enriched_ledger(ledger, lookups, merge=False)
    cells = F.array(
        F.struct(F.lit("type_label").alias("dimension"), F.col("type_label").alias("value")),
        F.struct(F.lit("agent").alias("dimension"), F.col("agent").alias("value")),
        F.struct(F.lit("mcc_label").alias("dimension"), F.col("mcc_label").alias("value")),
        F.struct(F.lit("month").alias("dimension"),
                 F.date_format("period", "yyyy-MM").alias("value")))
    return rows.select(F.inline(cells)).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("rows"))


def amount_histogram(counts: DataFrame, bins: int = 20, max_amount=None) -> DataFrame:
    """Equal-width amount bins per direction of :func:`amount_counts`, empty bins included.

    Bin ``b`` holds amounts in ``[lo + b*w, lo + (b+1)*w)`` with the maximum
    in the last bin; membership is decided on integer cents
    (``(c - lo) * bins div (hi - lo)``), so no rounding moves a boundary value.
    """
    spark: SparkSession = counts.sparkSession
    rows = counts if max_amount is None else counts.where(F.col("cents") <= F.lit(max_amount) * 100)
    spans = {r["direction"]: (r["lo"], r["hi"]) for r in
             rows.groupBy("direction").agg(F.min("cents").alias("lo"), F.max("cents").alias("hi")).collect()}
    if not spans:
        return spark.createDataFrame([], "direction string, bin int, lower double, upper double, rows bigint")
    lo = F.coalesce(*[F.when(F.col("direction") == d, F.lit(s[0])) for d, s in spans.items()])
    width = F.coalesce(*[F.when(F.col("direction") == d, F.lit(s[1] - s[0])) for d, s in spans.items()])
    binned = rows.select("direction", "cents", "n", lo.alias("lo"), width.alias("width"))
    binned = binned.select("direction", "n", F.when(F.col("width") == 0, F.lit(0)).otherwise(
        F.least(F.expr(f"((cents - lo) * {bins}) div width"), F.lit(bins - 1))).cast("int").alias("bin"))
    filled = binned.groupBy("direction", "bin").agg(F.sum("n").alias("rows"))
    grid = []
    for d, (lo_c, hi_c) in spans.items():
        w = (hi_c - lo_c) / 100.0 / bins
        for k in range(bins):
            grid.append((d, k, lo_c / 100.0 + k * w, lo_c / 100.0 + (k + 1) * w))
    frame = spark.createDataFrame(grid, "direction string, bin int, lower double, upper double")
    out = frame.join(filled, ["direction", "bin"], "left")
    return out.select("direction", "bin", "lower", "upper",
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# Grid points summed per aggregate; well below the codegen field limit of 100.
DENSITY_CHUNK = 50


def amount_density(counts: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of :func:`amount_counts` per direction on an evenly spaced grid.

    Bandwidth ``s * n**(-1/5)`` (Scott's rule with the sample deviation).
    Each grid point's weighted kernel is summed as its own column, in chunks of
    DENSITY_CHUNK points so every aggregate stays within whole-stage codegen,
    and each map task emits one partial row per direction and chunk.
    """
    keep = {d: m for d, m in _moments(counts).items() if m["std"]}
    spark: SparkSession = counts.sparkSession
    if not keep:
        return spark.createDataFrame([], "direction string, point int, amount double, density double")

    def grid(r):
        lo, hi = r["lo"] / 100, r["hi"] / 100
        return [hi if i == points - 1 else lo + i * (hi - lo) / (points - 1) for i in range(points)]

    grids = {d: grid(r) for d, r in keep.items()}
    bandwidth = {d: r["std"] * r["n"] ** -0.2 for d, r in keep.items()}

    def per_dir(values: dict):
        return F.coalesce(*[F.when(F.col("direction") == d, F.lit(float(v))) for d, v in values.items()])

    kept = counts.where(F.col("direction").isin(*keep))
    xs = F.col("cents") / 100
    two_h2 = per_dir({d: 2 * h * h for d, h in bandwidth.items()})
    out = None
    for lo in range(0, points, DENSITY_CHUNK):
        chunk = range(lo, min(points, lo + DENSITY_CHUNK))
        sums = kept.groupBy("direction").agg(*[
            F.sum(F.col("n") * F.exp(-F.pow(per_dir({d: g[i] for d, g in grids.items()}) - xs, 2) / two_h2))
            .alias(f"k{i}") for i in chunk])
        cells = F.array(*[F.struct(F.lit(i).alias("point"), F.col(f"k{i}").alias("k")) for i in chunk])
        part = sums.select("direction", F.inline(cells))
        out = part if out is None else out.unionByName(part)
    norm = per_dir({d: keep[d]["n"] * bandwidth[d] * math.sqrt(2 * math.pi) for d in keep})
    grid_col = {d: F.array(*[F.lit(float(v)) for v in g]) for d, g in grids.items()}
    amount = F.coalesce(*[F.when(F.col("direction") == d, F.element_at(arr, F.col("point") + 1))
                          for d, arr in grid_col.items()])
    return out.select("direction", F.col("point").cast("int").alias("point"), amount.alias("amount"),
                      (F.col("k") / norm).alias("density"))
