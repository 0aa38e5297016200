"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, payment card and telephone numbers are found by
their form.  Words in the same document can identify a value's owner as well as the
value itself.  How much a word reveals is measured over the whole corpus: the
pointwise mutual information between word and value, as a share of the value's own
information, is 1 when the word occurs only in documents with the value and falls to
0 when the two are independent.  Words above a threshold are treated as personal data
wherever they stand, in documents without the value too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ledgercast.llm.names import free_name
from ledgercast.plans.common import write_table

KINDS = ("email", "ip", "card", "phone")
REVEALING = "term"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
#: Up to this many words on each side of a value are its context, by which copies are told.
CONTEXT_WORDS = 10
CONTEXT_CHARACTERS = 400
BROADCAST_TERMS = 100_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of :data:`EMAIL`, looked for around each ``@`` only."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    digits = _digits(text)
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def find_values(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal values, by kind and start, in code points."""
    found = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m[0])]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _terms(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """``(term, start, end)`` of the words outside all values: runs of three letters or more, in lower case."""
    inside = sorted((a, b) for _, a, b in spans)
    at = 0
    for m in WORD.finditer(text):
        while at < len(inside) and inside[at][1] <= m.start():
            at += 1
        if at == len(inside) or inside[at][0] >= m.end():
            yield m[0].lower(), m.start(), m.end()


def _context(text: str, start: int, end: int) -> int:
    """Hash of the words beside a value."""
    before = WORD.findall(text, max(0, start - CONTEXT_CHARACTERS), start)[-CONTEXT_WORDS:]
    after = WORD.findall(text, end, end + CONTEXT_CHARACTERS)[:CONTEXT_WORDS]
    digest = hashlib.blake2b(" ".join(before + after).lower().encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
TERMS = pa.list_(pa.string())
HELD = pa.struct([("value", pa.string()), ("context", pa.int64())])
PLACE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _with_values(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``values`` (spans found by form), ``held`` (the values with their contexts) and, if any, the text's ``words``."""

    @F.arrow_udf("struct<values: array<struct<kind: string, start: long, end: long>>, "
                 "held: array<struct<value: string, context: long>>, words: array<string>>")
    def find(texts: pa.Array) -> pa.Array:
        values, held, words = [], [], []
        for t in texts.to_pylist():
            t = t or ""
            spans = find_values(t)
            values.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            held.append([{"value": f"{k}:{t[a:b].lower()}", "context": _context(t, a, b)} for k, a, b in spans])
            words.append(sorted({w for w, _, _ in _terms(t, spans)}) if spans else [])
        return pa.StructArray.from_arrays([pa.array(values, pa.list_(SPAN)), pa.array(held, pa.list_(HELD)), pa.array(words, TERMS)],
                                          ["values", "held", "words"])

    return docs.withColumn("found", find(F.col(text)))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _different_terms(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({w for w, _, _ in _terms(t or "", find_values(t or ""))}) for t in texts.to_pylist()],
                    pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "end")])))
def _places(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """Where each text has the terms listed for it."""
    return pa.array([[{"start": a, "end": b} for w, a, b in _terms(t, find_values(t)) if w in wanted]
                     for t, wanted in zip(texts.to_pylist(), map(set, terms.to_pylist()))], pa.list_(PLACE))


def revealing_terms(rows: DataFrame, found: DataFrame, threshold: float, support: int) -> DataFrame | None:
    """``term``: the terms whose disclosure of any value is at least ``threshold``.

    ``found`` lists each row's values, and the words of rows with values.  A term and a value need ``support``
    different contexts together, so copies of one text prove nothing.  Disclosure
    is 1 + ln P(value | term) / -ln P(value) over the documents of the corpus.
    None if no value has enough contexts.
    """
    spark = rows.sparkSession
    held = found.select("row", F.explode("held").alias("h")).select("row", "h.*")
    with_value = write_table(spark, held.groupBy("value").agg(
        F.countDistinct("context").alias("contexts"), F.countDistinct("row").alias("with_value"))
        .where(F.col("contexts") >= support).drop("contexts"), "repeated-values")
    if not with_value.limit(1).count():
        return None
    held = held.join(with_value, "value", "left_semi").distinct()
    holders = found.where(F.size("words") > 0).select("row", "words").dropDuplicates(["row"])
    pairs = write_table(spark, holders.join(held, "row").select("row", "value", "context", F.explode("words").alias("term"))
                        .groupBy("value", "term").agg(F.countDistinct("context").alias("contexts"),
                                                      F.countDistinct("row").alias("together"))
                        .where(F.col("contexts") >= support), "revealing-pairs")
    terms = pairs.select("term").distinct()
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    with_term = (rows.select(F.explode(_different_terms("text")).alias("term")).join(terms, "term", "left_semi")
                 .groupBy("term").agg(F.count("*").alias("with_term")))
    share = F.least(F.lit(1.0), F.col("together") / F.col("with_term"))
    information = F.greatest(F.log(F.lit(float(rows.count())) / F.col("with_value")), F.lit(1e-9))
    return write_table(spark, pairs.join(with_term, "term").join(with_value, "value")
                       .where(1 + F.log(share) / information >= threshold).select("term").distinct(), "revealing-terms")


def _search(docs: DataFrame, key: str, text: str, threshold: float,
            support: int) -> tuple[DataFrame, DataFrame, DataFrame | None, Callable[[], frozenset] | None]:
    """Rows told apart by key and text, their values, and the revealing words: a table, or a set in each task if they are few."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key).cast("string"), F.col(text)).alias("row"),
                       F.col(text).alias("text"))
    found = write_table(spark, _with_values(rows, "text").select("key", "row", "found.*"), "personal-values")
    terms = revealing_terms(rows, found, threshold, support)
    if terms is None:
        return rows, found, None, frozenset
    if terms.count() > BROADCAST_TERMS:
        return rows, found, terms, None
    sent = spark.sparkContext.broadcast(frozenset(r.term for r in terms.collect()))
    return rows, found, terms, lambda: sent.value


def _term_places(rows: DataFrame, terms: DataFrame | None, wanted: Callable[[], frozenset] | None) -> DataFrame:
    """The places of revealing words in all rows that have any; rows repeated whole share theirs."""
    if wanted is None:
        named = (rows.select("row", F.explode(_different_terms("text")).alias("term")).join(terms, "term", "left_semi")
                 .groupBy("row").agg(F.collect_set("term").alias("wanted")))
        placed = rows.join(named, "row").select("row", _places("text", "wanted").alias("terms"))
    else:
        @F.arrow_udf(T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
        def places(texts: pa.Array) -> pa.Array:
            return pa.array([[{"start": a, "end": b} for _, a, b in _terms_in(t or "", wanted())] for t in texts.to_pylist()],
                            pa.list_(PLACE))

        placed = rows.select("row", places("text").alias("terms")).where(F.size("terms") > 0)
    return write_table(rows.sparkSession, placed.dropDuplicates(["row"]), "revealing-words")


def _terms_in(text: str, wanted: frozenset) -> list[tuple[str, int, int]]:
    """Where a text has any of the words, outside of values."""
    return [(REVEALING, a, b) for w, a, b in _terms(text, find_values(text)) if w in wanted] if wanted else []


def _listed(spans: str) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                  support: int = 3) -> DataFrame:
    """Personal data in every whole text, one row per row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count values found by form.
    ``spans`` lists ``kind:start:end`` (code points, end exclusive) of these
    values and of revealing words (kind ``term``); ``base_sha256`` is the digest
    of the list without the words.  Null and empty texts have no spans.
    """
    rows, found, terms, wanted = _search(docs, key, text, threshold, support)
    terms = _term_places(rows, terms, wanted)
    counts = [F.size(F.expr(f"filter(values, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in KINDS]
    words = F.transform(F.coalesce("terms", F.array()), lambda s: F.concat_ws(":", F.lit(REVEALING), s["start"], s["end"]))
    return (found.drop("held", "words").join(terms, "row", "left")
            .select(F.col("key").alias(key), *counts, F.sha2(_listed("values"), 256).alias("base_sha256"),
                    F.concat_ws(",", F.when(F.size("values") > 0, _listed("values")),
                                F.when(F.size(words) > 0, F.array_join(words, ","))).alias("spans")))


def _masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if end > at:
            out += [text[at:max(at, start)], f"[{kind.upper()}]" if start >= at else ""]
            at = end
    return "".join([*out, text[at:]])


def sanitised(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
              support: int = 3) -> DataFrame:
    """``docs`` with personal values and revealing words replaced by their kind in brackets.

    All rows and columns stay; texts without personal data are unchanged.
    """
    rows, _, terms, wanted = _search(docs, key, text, threshold, support)
    if wanted is not None:
        @F.arrow_udf("string")
        def mask_all(texts: pa.Array) -> pa.Array:
            return pa.array([t if t is None else _masked(t, find_values(t) + _terms_in(t, wanted())) for t in texts.to_pylist()],
                            pa.string())

        return docs.withColumn(text, mask_all(F.col(text)))
    terms = _term_places(rows, terms, wanted)

    @F.arrow_udf("string")
    def mask(texts: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array([t if t is None else _masked(t, find_values(t) + [(REVEALING, s["start"], s["end"]) for s in w or []])
                         for t, w in zip(texts.to_pylist(), words.to_pylist())], pa.string())

    row = F.xxhash64(F.col(key).cast("string"), F.col(text))
    row_name, terms_name = free_name(docs, "_row"), free_name(docs, "_terms")
    named = terms.select(F.col("row").alias(row_name), F.col("terms").alias(terms_name))
    return (docs.withColumn(row_name, row).join(named, row_name, "left")
            .withColumn(text, mask(F.col(text), F.col(terms_name))).select(docs.columns))
