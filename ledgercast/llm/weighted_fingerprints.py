"""Document fingerprints by consistent weighted sampling of their words.

A word's weight is how often it occurs.  For each of the fingerprint's places,
gamma-distributed numbers drawn from the hash of word and place turn the weights of
all words into sample values, and the word with the least value is the sample,
together with the step its weight has reached.  Two texts have the same sample in a
place with a probability equal to their generalised Jaccard similarity (shared weight
over combined weight), so the share of equal places estimates it.

Everything runs as built-in functions; the samples are drawn in compiled expressions.
Logarithms cost most, so they are left out for words that a plain product shows to be
too far from the least value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgercast.plans.common import write_table

PLACES = 64
#: Places whose samples one row computes together; more would make compiled methods too long for the JVM to optimise.
TOGETHER = 8
#: A sample packed into a long, so that the least long has the least value: value
#: (40 bits), and the code that goes into the fingerprint.
VALUE_SHIFT, CODE_DIGITS, VALUE_UNIT = 16, 4, 4294967296.0
#: Values up to this number over a text's words are near.  A place has none with a probability of exp(-NEAR).
NEAR = 16.0
#: Documents with neighbouring keys that share their key's higher bits stand in one window.
WINDOW_BITS, GROUP_BITS = 10, 16


def _uniform(bits: Column, lowest_bit: int) -> Column:
    """A number between 0 and 1 from 20 bits of a hash."""
    return (F.shiftrightunsigned(bits, lowest_bit).bitwiseAND(F.lit(1048575)) + 0.5) / 1048576.0


def _sample(p: Column, q: Column, near: bool) -> Column:
    """A weighted word's sample from two hashes: its value above, and the code for the fingerprint below.

    With ``near`` it is null for words whose value is surely above the text's limit.
    """
    # ln(sample value) = ln c - r (t - b) - r, where r and c are gamma (2, 1), b is
    # uniform and t = floor(ln weight / r + b).
    x, y, b = _uniform(q, 0) * _uniform(q, 20), _uniform(p, 0) * _uniform(p, 20), _uniform(q, 40)
    r, c = -F.ln(y), -F.ln(x)
    t = F.floor(F.col("log_weight") / r + b)
    value = F.greatest(F.ln(c) - r * (t - b + 1.0), F.lit(-200.0)) + 220.0
    code = (F.shiftrightunsigned(p, 48) + t * 40503).bitwiseAND(F.lit(65535))
    sample = F.shiftleft((value * VALUE_UNIT).cast("long"), VALUE_SHIFT).bitwiseOR(code)
    if not near:
        return sample
    # The value is at least c y / weight, for single words c y^(1 - b); and
    # c >= 2 (1 - x) / (1 + x), y^(1 - b) >= y / (1 - b + b y).
    return F.when((1.0 - x) * y * 2.0 < F.col("reach") * (x + 1.0) * (1.0 - b * F.col("single") * (1.0 - y)), sample)


def _weighted_words(text: str) -> Column:
    """The different words of a text as hashes, each with the logarithm of its number of occurrences.

    ``total`` counts all words of the text, ``reach`` is the limit of near values times
    the word's occurrences, and ``single`` is 1 for words that occur once, else 0.
    """
    hashes = rf"sort_array(transform(array_remove(split({text}, '[\\x20\\x09-\\x0D]+'), ''), w -> xxhash64(w)))"
    ends = "filter(sequence(1, size(h)), i -> i = size(h) or h[i - 1] != h[i])"
    counted = "transform(e, (x, j) -> struct(h[x - 1] as word, x - if(j = 0, 0, e[j - 1]) as n))"
    weighted = (f"transform({counted}, w -> struct(w.word as word, ln(w.n) as log_weight, size(h) as total, "
                f"{NEAR}D * w.n / size(h) as reach, if(w.n = 1, 1D, 0D) as single))")
    return F.expr(f"transform(array({hashes}), h -> if(size(h) = 0, null, transform(array({ends}), e -> {weighted})[0]))[0]")


def _drawn(texts: DataFrame, keys: list[str], text: str, near: bool) -> DataFrame:
    """``keys`` and each text's ``fingerprint`` as bytes.

    Words are spread over rows, where compiled code draws their samples; the least ones
    are found before anything is shuffled.  With ``near`` only near words are drawn, and
    the fingerprint is null if any place's least value may belong to another word.
    """
    first = F.sequence(F.lit(0), F.lit(PLACES - TOGETHER), F.lit(TOGETHER))
    words = texts.select(*keys, F.inline_outer(_weighted_words(text))).withColumn("first", F.explode(first))
    hashed = words.select(*keys, "first", "total", "log_weight", "reach", "single",
                          *[F.xxhash64("word", F.col("first") + i + draw * PLACES).alias(f"{name}{i}")
                            for i in range(TOGETHER) for draw, name in enumerate("pq")])
    least = (hashed.groupBy(*keys, "first", "total")
             .agg(*[F.min(_sample(F.col(f"p{i}"), F.col(f"q{i}"), near)).alias(f"s{i}") for i in range(TOGETHER)]))
    samples = [F.col(f"s{i}") for i in range(TOGETHER)]
    codes = F.unhex(F.concat(*[F.lpad(F.hex(F.coalesce(s, F.lit(0)).bitwiseAND(F.lit(65535))), CODE_DIGITS, "0") for s in samples]))
    if near:
        # A little below the limit, for rounding.
        limit = F.shiftleft(((F.ln(F.lit(NEAR) / F.col("total")) + 219.999999) * VALUE_UNIT).cast("long"), VALUE_SHIFT)
        sure = F.greatest(*[F.coalesce(s, F.lit((1 << 63) - 1)) for s in samples]) < limit
        codes = F.when(F.col("total").isNull() | sure, codes)
    parts = least.select(*keys, F.struct("first", codes.alias("codes")).alias("part"))
    ordered = parts.groupBy(*keys).agg(F.array_sort(F.collect_list("part"))["codes"].alias("codes"))
    return ordered.select(*keys, F.concat(*[F.col("codes")[i] for i in range(PLACES // TOGETHER)]).alias("fingerprint"))


def _packed_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and each text's ``fingerprint`` as bytes, in a written table.

    Nearly all texts have a near word in every place; the others' words are all drawn.
    """
    spark = texts.sparkSession
    found = write_table(spark, _drawn(texts, keys, text, True), "fingerprints")
    open_keys = found.where("fingerprint is null").select(*[F.col(k).alias(f"open_{i}") for i, k in enumerate(keys)])
    if open_keys.isEmpty():
        return found
    same = [texts[k].eqNullSafe(F.col(f"open_{i}")) for i, k in enumerate(keys)]
    rest = _drawn(texts.join(F.broadcast(open_keys), same, "left_semi"), keys, text, False)
    return write_table(spark, found.where("fingerprint is not null").unionByName(rest), "fingerprints")


def _digits(packed: str) -> Column:
    return F.lower(F.hex(packed))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and each text's ``fingerprint`` in hex digits; texts without words have all zeros.

    ``keys`` tell the texts apart.
    """
    return _packed_fingerprints(texts, keys, text).withColumn("fingerprint", _digits("fingerprint"))


def likeness(a: str, b: str, width: int = CODE_DIGITS) -> Column:
    """Share of places in which two fingerprints agree; a place takes ``width`` digits, or bytes."""
    place = f"substr({{}}, {width} * i + 1, {width})"
    return F.expr(f"if({a} = {b}, 1D, size(filter(sequence(0, {PLACES - 1}), i -> {place.format(a)} = {place.format(b)})) "
                  f"/ {PLACES}D)")


def _following(keys: DataFrame, levels: int = 2) -> DataFrame:
    """``(k, following)``: the next larger of the different values ``k``; null after the largest.

    Values that share their higher bits are put in order together; each such group
    then continues with the first value of the group after it.
    """
    if not levels:
        return keys.withColumn("following", F.lead("k").over(Window.orderBy("k")))
    keys = keys.withColumn("group", F.shiftright("k", GROUP_BITS))
    firsts = keys.groupBy("group").agg(F.min("k").alias("first"))
    after = (_following(firsts.select(F.col("group").alias("k")), levels - 1)
             .join(firsts.select(F.col("group").alias("following"), "first"), "following")
             .select(F.col("k").alias("group"), "first"))
    inside = keys.withColumn("following", F.lead("k").over(Window.partitionBy("group").orderBy("k")))
    return inside.join(after, "group", "left").select("k", F.coalesce("following", "first").alias("following"))


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare each text's fingerprint with that of an edited copy and of the next document.

    The edited text has its last half (``floor(n_chars / 2)`` code points)
    replaced by as many from the start of the next document in key order; the
    first follows the last.  Returns ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    one row per row.  Null texts count as empty; null keys come first.

    Whole texts are shuffled once, by the higher bits of their keys.  Only the
    last document of each such group is joined to the first of the next group.
    """
    spark = docs.sparkSession
    near = Window.partitionBy("bucket").orderBy("key", "text")
    head = F.substring("next_text", F.lit(1), F.floor(F.col("n_chars") / 2).cast("int"))
    placed = write_table(spark, docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                         .withColumn("n_chars", F.char_length("text").cast("long"))
                         .withColumn("bucket", F.coalesce(F.shiftright("key", WINDOW_BITS), F.lit(-(1 << 62))))
                         .withColumn("place", F.row_number().over(near)).withColumn("next_text", F.lead("text").over(near))
                         .select("key", "bucket", "place", "n_chars", "text", head.alias("head"),
                                 F.col("next_text").isNull().alias("closes")), "placed_texts")
    opening = placed.where("place = 1")
    buckets = write_table(spark, _following(opening.select(F.col("bucket").alias("k"))), "buckets")
    lowest = buckets.agg(F.min("k")).first()[0]
    after = buckets.select(F.col("k").alias("bucket"), F.coalesce("following", F.lit(lowest).cast("long")).alias("next_bucket"))
    closing = (placed.where("closes").drop("head").join(after, "bucket")
               .join(opening.select(F.col("bucket").alias("next_bucket"), F.col("text").alias("next_text")), "next_bucket")
               .withColumn("head", head).withColumn("next_place", F.lit(1)))
    columns = ["key", "bucket", "place", "next_bucket", "next_place", "n_chars", "text",
               F.expr("concat(left(text, cast(n_chars - floor(n_chars / 2) as int)), head)").alias("edited_text")]
    rows = (placed.where("not closes").withColumn("next_bucket", F.col("bucket")).withColumn("next_place", F.col("place") + 1)
            .select(columns).unionByName(closing.select(columns)))
    sides = rows.select("bucket", "place", F.expr("inline(array(struct(false as edited, text), struct(true as edited, edited_text as text)))"))
    found = _packed_fingerprints(sides, ["bucket", "place", "edited"])
    own = found.where("not edited").select("bucket", "place", "fingerprint")
    edited = found.where("edited").select("bucket", "place", F.col("fingerprint").alias("edited_fingerprint"))
    following = own.toDF("next_bucket", "next_place", "next_fingerprint")
    return (rows.select("key", "bucket", "place", "next_bucket", "next_place", "n_chars",
                        F.unhex(F.sha2("edited_text", 256)).alias("edited_sha256"))
            .join(own, ["bucket", "place"]).join(edited, ["bucket", "place"]).join(following, ["next_bucket", "next_place"])
            .select(F.col("key").alias(key), "n_chars",
                    *[_digits(c).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")],
                    likeness("fingerprint", "edited_fingerprint", CODE_DIGITS // 2).alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint", CODE_DIGITS // 2).alias("near_next")))
