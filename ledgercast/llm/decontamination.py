"""Find benchmark passages in training texts, word substitutions included.

Spaced seeds are masks over a few neighbouring words: the hash of a place covers
the words that the mask selects and ignores the others, so a changed word under a
gap does no harm.  Places whose hashes also occur in a benchmark text are hits.
Around each hit the two texts are laid side by side and compared word by word.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from ledgercast.llm.names import free_name
from ledgercast.plans.common import write_table

#: Selected places of each mask.  Whichever two words of 13 are changed, one of the
#: masks has a place among the 13 that ignores both.
MASKS = ((0, 1, 3, 6, 7, 8), (0, 2, 3, 4, 7, 8), (0, 1, 2, 3, 5, 7))
MASKED_WORDS, MASKED_CHANGES = 13, 2
BROADCAST_SEEDS = 1_000_000


def _words(text: str) -> str:
    """SQL for the hashes of a text's words: runs of letters and digits, in lower case."""
    return rf"transform(array_remove(split(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), ''), w -> xxhash64(w))"


def masks_for(width: int, changes: int) -> list[tuple[int, ...]]:
    """Masks of which one ignores all changed words, whichever ``changes`` of ``width`` words these are.

    The places are dealt to two groups more than there can be changes; each mask
    leaves out as many groups as there can be changes.
    """
    if width >= MASKED_WORDS and changes <= MASKED_CHANGES:
        return list(MASKS)
    groups = min(changes + 2, width)
    kept = [[i for i in range(width) if i * groups // width not in out] for out in combinations(range(groups), changes)]
    return sorted({tuple(i - k[0] for i in k) for k in kept if k})


def _hits(rows: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """``(row, place, seed)`` from rows with ``row`` and ``text``: hashes of all places under all masks."""
    fields = ", ".join(f"if(i + {mask[-1]} < size(h), xxhash64('{'.'.join(map(str, mask))}', "
                       + ", ".join(f"get(h, i + {o})" for o in mask) + f"), null) as m{n}" for n, mask in enumerate(masks))
    seeds = F.expr(f"transform(array({_words('text')}), h -> if(size(h) = 0, null, "
                   f"transform(sequence(0, size(h) - 1), i -> struct({fields}))))[0]")
    places = rows.select("row", F.posexplode(seeds).alias("place", "seeds"))
    return (places.select("row", "place", F.explode(F.array(*[f"seeds.m{n}" for n in range(len(masks))])).alias("seed"))
            .where("seed is not null"))


def leaks(docs: DataFrame, benchmark: DataFrame, passage_words: int = 13, similarity: float = 0.8,
          key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``(row, key, item, matched_words, passage_start)`` of documents that hold a benchmark passage.

    A document leaks an item if, side by side, ``passage_words`` neighbouring
    words (or the whole item, if shorter) agree in at least ``similarity`` of
    their places.  ``matched_words`` counts all equal words of that alignment, and
    ``passage_start`` is the document's word at which the item would begin; the
    best alignment per document and item is kept.  ``row`` identifies a row by
    key and text.  Null and empty texts leak nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    rows = docs.select(_row(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    sized = items.withColumn("width", F.least(F.lit(passage_words), F.size(F.expr(_words("text"))))).where("width > 0")
    # Items shorter than a passage have masks of their own length; most benchmarks have none.
    masks = {r.width: masks_for(r.width, int(r.width * (1 - similarity) + 1e-9))
             for r in sized.select("width").distinct().collect()}
    if not masks:
        masks = {passage_words: list(MASKS)}
    seeds = write_table(spark, reduce(DataFrame.unionByName, [
        _hits(sized.where(F.col("width") == width).select(F.col("item").alias("row"), "text"), own)
        for width, own in masks.items()])
        .select(F.col("row").alias("item"), F.col("place").alias("item_place"), "seed").distinct(), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    found = write_table(spark, _hits(rows, sorted({m for own in masks.values() for m in own})).join(seeds, "seed")
                        .select("row", "item", (F.col("place") - F.col("item_place")).alias("start")).distinct(),
                        "benchmark-hits")
    equal = ("transform(sequence(0, size(b) - 1), k -> if(get(a, start + k) = b[k], 1, 0))")
    width = f"least({passage_words}, size(e))"
    best = (f"array_max(transform(sequence(0, size(e) - {width}), s -> "
            f"aggregate(slice(e, s + 1, {width}), 0, (n, x) -> n + x))) / {width}")
    return (rows.join(found, "row").join(items.withColumnRenamed("text", "item_text"), "item")
            .withColumn("a", F.expr(_words("text"))).withColumn("b", F.expr(_words("item_text"))).where("size(b) > 0")
            .select("row", "key", "item", "start", F.expr(f"transform(array(struct(a, b)), z -> transform(array(z.a), a -> "
                    f"transform(array(z.b), b -> {equal})[0])[0])[0]").alias("e"))
            .where(F.expr(f"{best} >= {similarity}"))
            .groupBy("row", "key", "item").agg(F.max(F.struct(F.expr("aggregate(e, 0, (n, x) -> n + x)").alias("n"),
                                                              F.col("start"))).alias("top"))
            .select("row", F.col("key").alias(key), F.col("item").alias(item),
                    F.col("top.n").alias("matched_words"), F.col("top.start").alias("passage_start")))


def _row(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"), F.col(text))


def decontaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, all their columns unchanged."""
    leaking = write_table(docs.sparkSession, leaks(docs, benchmark, key=key, text=text, **options)
                          .select("row").distinct(), "leaking-rows")
    name = free_name(docs, "_row")
    return (docs.withColumn(name, _row(key, text)).join(leaking.withColumnRenamed("row", name), name, "left_anti")
            .select(docs.columns))
