"""Finds personal data and the words that give it away, with DataFrame operations only.

Patterns find protected values.  The words of their documents are then weighed by what they tell
about them: the pointwise mutual information of word and value, as a share of the value's own
information.  A word over the disclosure threshold identifies the value about as well as the value
itself, so it is private wherever it stands.

Protected values are found row by row.  Only hashes, values and words are shuffled to weigh them;
a text moves at most once, to meet the private words that it holds.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequal.llm.tables import saved

#: Patterns in reporting order.  Look-behinds keep them from starting inside a run, so they stay linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
CONTEXT = 60
_NO_LETTERS = r"[^\p{L}]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def running_totals(numbers: Column) -> Column:
    """The sum of an array of integers up to each place.

    Blocks are summed first, so long arrays don't take time with the square of their length.
    """
    width = F.greatest(F.cbrt(F.size(numbers)).cast("int"), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), width)
    blocks = F.transform(starts, lambda k: F.slice(numbers, k, width))

    def within(sums: Column) -> Callable[[Column, Column], Column]:
        return lambda block, k: _let(
            _total(F.slice(sums, 1, k)),
            lambda before: F.transform(block, lambda _, j: before + _total(F.slice(block, 1, j + 1))),
        )

    return _let(blocks, lambda parts: _let(F.transform(parts, _total), lambda sums: F.flatten(F.transform(parts, within(sums)))))


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """Every match in a text: ``start``, ``rank``, ``end``, ``kind``, ``value`` and a hash of its surroundings."""
    cut = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def place(parts: Column, ends: Column) -> Callable[[Column, Column], Column]:
        return lambda value, k: F.struct(
            (ends[k] - F.length(value)).alias("start"),
            F.lit([*PATTERNS, TERM].index(kind)).alias("rank"),
            ends[k].alias("end"),
            F.lit(kind).alias("kind"),
            value.alias("value"),
            F.xxhash64(F.right(parts["gaps"][k], F.lit(CONTEXT)), F.left(parts["gaps"][k + 1], F.lit(CONTEXT))).alias("context"),
        )

    def places(parts: Column) -> Column:
        sizes = F.transform(parts["values"], lambda value, k: F.length(parts["gaps"][k]) + F.length(value))
        return _let(sizes, lambda s: _let(running_totals(s), lambda ends: F.transform(parts["values"], place(parts, ends))))

    return F.when(F.regexp_like(text, pattern), _let(cut, places)).otherwise(F.array())


def _valid(kind: str, match: Column) -> Column:
    value, digits = match["value"], F.regexp_replace(match["value"], "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def protected_values(text: Column) -> Column:
    """Every valid match of a pattern in a text, kind by kind."""
    found = [F.filter(_matches(text, F.lit(pattern), kind), functools.partial(_valid, kind)) for kind, pattern in PATTERNS.items()]
    return F.concat(*found)


def _words(text: Column) -> Column:
    return F.explode(F.array_remove(F.array_distinct(F.split(F.lower(text), _NO_LETTERS)), "")).alias("term")


def _surroundings(texts: DataFrame) -> DataFrame:
    """``entity`` (a value with its kind) of each text, one ``context`` of it, and the number of ``docs`` with that text.

    A text counts for one context of each of its values, however often it repeats them.
    """
    found = texts.select("text_hash", F.explode(protected_values(F.col("text"))).alias("found"))
    found = found.select("text_hash", F.concat_ws(":", "found.kind", "found.value").alias("entity"), "found.start", "found.context")
    copies = found.groupBy("text_hash", "entity", "start").agg(F.count("*").alias("docs"), F.min("context").alias("context"))
    return copies.groupBy("text_hash", "entity").agg(F.max("docs").alias("docs"), F.min("context").alias("context"))


def telling_terms(texts: DataFrame, disclosure: float, least_contexts: int) -> DataFrame:
    """The words (``term``) that reveal a protected value at least to the share ``disclosure``.

    A word must stand with the value in ``least_contexts`` texts that differ around the value, so
    neither copies of one passage nor a text that repeats a value prove anything.  Since few
    documents prove little, each word is taken to occur once more without the value, and a pair must
    be too frequent to be the luckiest of all pairs.
    """
    seen = saved(_surroundings(texts), "surroundings")
    often = seen.groupBy("entity").agg(F.count_distinct("context").alias("contexts"), F.sum("docs").alias("with_entity"))
    often = saved(often.where(F.col("contexts") >= least_contexts).drop("contexts"), "recurring-values")
    total = texts.count()
    entities, most = often.agg(F.count("*"), F.coalesce(F.max("with_entity"), F.lit(0))).first()

    def most_with_term(with_entity: Column) -> Column:
        """Words in more documents can't reach the threshold, even if all documents with the value have them."""
        return F.pow(with_entity, F.lit(disclosure)) * float(total) ** (1 - disclosure) - 1

    known = texts.select(_words(F.col("text"))).groupBy("term").agg(F.count("*").alias("with_term"))
    known = saved(known.where(F.col("with_term").between(least_contexts, most_with_term(F.lit(most)))), "word-counts")
    chances = math.log(max(1, entities * known.count()))
    holders = saved(seen.join(often, "entity"), "texts-with-values")
    # Words inside e-mail addresses don't count.
    plain = F.regexp_replace("text", PATTERNS["email"], " ")
    private = functools.reduce(operator.or_, (F.col("text").rlike(pattern) for pattern in PATTERNS.values()))
    spoken = texts.where(private).select("text_hash", _words(plain))
    spoken = spoken.join(holders.select("text_hash").distinct(), "text_hash", "left_semi").join(known, "term").distinct()
    pairs = spoken.join(holders, "text_hash").where(F.col("with_term") <= most_with_term(F.col("with_entity")))
    # Texts with the same surroundings may differ elsewhere, so the words of each are counted.
    by_context = pairs.groupBy("entity", "term", "with_entity", "with_term", "context").agg(F.sum("docs").alias("docs"))
    pairs = by_context.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.count("*").alias("contexts"), F.sum("docs").alias("docs"))
    own = F.log(F.lit(float(total)) / F.col("with_entity"))
    mutual = F.log(F.col("docs") * float(total) / ((F.col("with_term") + 1) * F.col("with_entity")))
    telling = (F.col("contexts") >= least_contexts) & (own > 0) & (mutual >= disclosure * own) & (F.col("contexts") * own >= chances)
    return pairs.where(telling).select("term").distinct()


def find_personal_data(docs: DataFrame, disclosure: float = 0.9, least_contexts: int = 3) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end of everything private, by start and then kind.

    Kinds are email, ip, card and phone, and ``term`` for words that disclose one of them.  Places
    are in code points; ends are exclusive.  Null texts count as empty and have no spans; repeated
    rows each get theirs.  A column of ``docs`` named ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop("spans").select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_hash"))
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("text_hash"))
    terms = saved(telling_terms(texts, disclosure, least_contexts), "telling-terms")
    held = texts.select("text_hash", _words(F.col("text"))).join(terms, "term", "left_semi")
    held = saved(held.groupBy("text_hash").agg(F.collect_set("term").alias("terms")), "private-words")
    # An e-mail address is matched whole, so that a name in it isn't marked again.
    words = F.concat(F.lit(f"(?iu){PATTERNS['email']}|(?<!\\p{{L}})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    text = F.coalesce("row.text", F.lit(""))
    marked = F.when(F.col("terms").isNotNull(), F.filter(_matches(text, words, TERM), lambda m: ~F.contains(m["value"], F.lit("@"))))
    spans = F.array_sort(F.concat(protected_values(text), F.coalesce(marked, F.array())))
    spans = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(held, "text_hash", "left").select("row.*", spans.alias("spans"))


def remove_personal_data(found: DataFrame) -> DataFrame:
    """The result of ``find_personal_data`` with each span of ``text`` generalised to its kind, such as ``[email]``."""
    clean = """aggregate(spans, struct('' as done, 0L as upto), (a, s) -> if(s.start < a.upto, a, struct(
        concat(a.done, substring(text, cast(a.upto as int) + 1, cast(s.start - a.upto as int)), '[', s.kind, ']') as done,
        cast(s.end as bigint) as upto)), a -> concat(a.done, substring(text, cast(a.upto as int) + 1)))"""
    return found.withColumn("text", F.expr(clean))
