"""Find licence notices and licence texts in documents by comparing them with templates.

The measure is the Dice coefficient of the two sets of word pairs.  A template is
compared with every single line of fitting size and with every run of as many
words as it has, wherever lines break.  Half of a template's pairs, those of the
longest words, tell beforehand which documents can reach the threshold at all; few
documents of prose can.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgercast.plans.common import write_table

#: Usual short notices of common licences.  Whole licences and the headers they
#: propose for source files are in :data:`TEXTS`.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("BSD-2-Clause", "Use of this source code is governed by the BSD 2-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
#: ``<licence>.txt`` and ``<licence>.header.txt``.
TEXTS = Path(__file__).resolve().parent / "license_texts"
BROADCAST_ROWS = 1_000_000
#: Matches on each side, in order of their first word, that may be the same passage under another template.
NEIGHBOURS = 16


def default_templates(spark: SparkSession) -> DataFrame:
    texts = [(p.name.removesuffix(".txt").removesuffix(".header"), p.read_text()) for p in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame([*TEMPLATES, *texts], "license string, text string")


def _words(text: str) -> str:
    """SQL for the hashes of a text's words: runs of letters and digits, in lower case."""
    return rf"transform(array_remove(split(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), ''), w -> xxhash64(w))"


def _pairs(words: str) -> str:
    """SQL for the hashes of neighbouring words' pairs, in order."""
    return (f"transform(array({words}), h -> if(size(h) < 2, cast(array() as array<bigint>), "
            "transform(sequence(0, size(h) - 2), i -> xxhash64(h[i], h[i + 1]))))[0]")


def _sized(templates: DataFrame, least_dice: float) -> DataFrame:
    """Templates with their pairs, and those that show whether a document can match.

    A match shares at least ``needed`` pairs, so it lacks at most the others; of
    the ``telling`` pairs it has ``least`` or more.
    """
    words = r"array_remove(split(lower(text), '[^\\p{L}\\p{N}]+'), '')"
    ranked = ("transform(sort_array(array_distinct(transform(sequence(0, size(w) - 2), i -> struct("
              "length(w[i]) + length(w[i + 1]) as n, xxhash64(xxhash64(w[i]), xxhash64(w[i + 1])) as p))), false), x -> x.p)")
    return (templates.distinct().withColumn("w", F.expr(words)).where("size(w) > 1")
            .select(F.xxhash64("license", "text").alias("id"), "license", (F.size("w") - 1).alias("span"),
                    F.expr(ranked).alias("template"))
            .withColumn("pairs", F.size("template"))
            .withColumn("needed", F.ceil(F.col("pairs") * (least_dice / (2 - least_dice)) - 1e-9).cast("int"))
            .withColumn("telling", F.expr("greatest(pairs - needed + 1, pairs div 2)"))
            .withColumn("least", F.expr("telling - (pairs - needed)")))


def _candidates(rows: DataFrame, sized: DataFrame) -> DataFrame:
    """``(row, ids)``: the templates that each document can match, for documents that can match any."""
    telling = sized.select("id", "least", F.explode(F.expr("slice(template, 1, telling)")).alias("pair"))
    found = (rows.select("row", F.explode(F.array_distinct(F.expr(_pairs(_words("text"))))).alias("pair"))
             .join(F.broadcast(telling), "pair").groupBy("row", "id", "least").agg(F.count("*").alias("n"))
             .where("n >= least").groupBy("row").agg(F.collect_set("id").alias("ids")))
    return write_table(rows.sparkSession, found, "license-candidates")


def _line_matches(texts: DataFrame, sized: DataFrame, least_dice: float) -> DataFrame:
    """Single lines that match a template."""
    starts = "filter(sequence(0, size(w) - 1), i -> i = 0 or w[i].line != w[i - 1].line)"
    lines = (texts.withColumn("starts", F.expr(starts))
             .select("row", "key", "ids", F.explode(F.expr(
                 "transform(starts, (a, j) -> struct(w[a].line as line, a as start, coalesce(get(starts, j + 1), size(w)) "
                 "as stop, array_distinct(slice(p, a + 1, coalesce(get(starts, j + 1), size(w)) - a - 1)) as own))")).alias("l"))
             .select("row", "key", F.explode("ids").alias("id"), "l.*"))
    return (lines.join(F.broadcast(sized.select("id", "license", "template", "pairs", "needed")), "id")
            .where(f"size(own) >= needed and size(own) * {least_dice / (2 - least_dice)} <= pairs + 1e-9")
            .withColumn("dice", 2 * F.size(F.array_intersect("own", "template")) / (F.size("own") + F.col("pairs")))
            .where(F.col("dice") >= least_dice)
            .select("row", "key", "id", "license", "line", "start", "stop", "dice"))


def _run_matches(texts: DataFrame, sized: DataFrame, least_dice: float) -> DataFrame:
    """Runs of as many words as a template has that match it better than the runs overlapping them.

    A pair counts once in a run: at its first place there.  So place ``i`` counts
    in runs that start after the pair's previous place and up to ``i``; sums over
    these starts and ends give each run's number of different pairs.
    """
    ordered = "sort_array(transform(p, (x, i) -> struct(x as pair, i as i)))"
    places = (texts.where("size(p) > 0").withColumn("o", F.expr(ordered))
              .select("row", "key", "ids", F.explode(F.expr(
                  "transform(o, (x, j) -> struct(x.pair as pair, x.i as i, w[x.i].line as line, "
                  "if(j > 0 and o[j - 1].pair = x.pair, o[j - 1].i, -1) as before))")).alias("x"))
              .select("row", "key", F.explode("ids").alias("id"), "x.*"))
    members = sized.select("id", F.explode("template").alias("pair"), F.lit(1).alias("member"))
    changes = (places.join(F.broadcast(sized.select("id", "license", "span", "pairs")), "id")
               .join(F.broadcast(members), ["id", "pair"], "left").withColumn("m", F.coalesce("member", F.lit(0)))
               .select("row", "key", "id", "license", "span", "pairs", F.explode(F.expr(
                   "array(struct(greatest(before + 1, i - span + 1) as start, 1 as own, m as shared, null as line), "
                   "struct(i + 1 as start, -1 as own, -m as shared, null as line), "
                   "struct(i as start, 0 as own, 0 as shared, if(m = 1, line, null) as line))")).alias("c"))
               .groupBy("row", "key", "id", "license", "span", "pairs", "c.start")
               .agg(F.sum("c.own").alias("own"), F.sum("c.shared").alias("shared"), F.max("c.line").alias("line")))
    runs = Window.partitionBy("row", "key", "id").orderBy("start")
    overlapping = (Window.partitionBy("row", "key", "id").orderBy(F.col("start") / (F.col("span") + 0.5)).rangeBetween(-1, 1))
    order = F.struct("dice", -F.col("start"))
    return (changes.withColumn("own", F.sum("own").over(runs)).withColumn("shared", F.sum("shared").over(runs))
            .withColumn("dice", 2 * F.col("shared") / (F.col("own") + F.col("pairs")))
            # A run starts with a pair of the template.
            .where((F.col("dice") >= least_dice) & F.col("line").isNotNull())
            .withColumn("best", F.max(order).over(overlapping)).where(F.col("best") == order)
            .select("row", "key", "id", "license", "line", "start", (F.col("start") + F.col("span") + 1).alias("stop"), "dice"))


def license_notices(docs: DataFrame, templates: DataFrame, least_dice: float = 0.8, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(key, license, line, dice)``: the passages of each document that match a licence template.

    ``line`` is the passage's first line and counts from 0.  A passage that fits
    several templates is listed once, under the closest (ties: the first by
    name), and so is a line where several begin.  Notices inside a whole licence
    text have their own rows.  Documents without a notice are not listed; null
    and empty texts have none.
    """
    sized = write_table(docs.sparkSession, _sized(templates, least_dice), "license-templates")
    rows = docs.select(F.xxhash64(F.col(key).cast("string"), F.col(text)).alias("row"), F.col(key).alias("key"),
                       F.col(text).alias("text"))
    candidates = _candidates(rows, sized)
    if candidates.count() <= BROADCAST_ROWS:
        candidates = F.broadcast(candidates)
    placed = f"flatten(transform(split(text, '\\n'), (l, n) -> transform({_words('l')}, h -> struct(h as h, n as line))))"
    texts = (rows.join(candidates, "row").dropDuplicates(["row"]).withColumn("w", F.expr(placed))
             .withColumn("p", F.expr(_pairs("w.h"))).select("row", "key", "ids", "w", "p"))
    found = _line_matches(texts, sized, least_dice).unionByName(_run_matches(texts, sized, least_dice))
    near = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    closer = ("exists(near, o -> 2 * (least(o.stop, stop) - greatest(o.start, start)) > greatest(o.stop - o.start, stop - start) "
              "and (o.dice > dice or (o.dice = dice and o.license < license)))")
    return (found.withColumn("near", F.collect_list(F.struct("start", "stop", "dice", "license")).over(near))
            .where(f"not {closer}")
            .groupBy("key", "line").agg(F.min(F.struct((-F.col("dice")).alias("order"), "license")).alias("best"))
            .select(F.col("key").alias(key), "best.license", "line", (-F.col("best.order")).alias("dice")))
