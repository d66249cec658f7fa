"""Finds benchmark passages in documents through a positional inverted index, with DataFrame operations only.

The index holds the positions of the benchmark's rarest terms in all documents.  Positions less a
term's place in an item give the alignments that several rare terms agree on; those are then
compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carequal.llm.tables import saved

WINDOW_WORDS = 13
#: Rare terms of each window that an alignment must agree on.
WINDOW_TERMS = 2


def words(text: Column) -> Column:
    """Runs of letters and digits, with A-Z as lower case; bytes outside ASCII are letters."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(low, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def spoken(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the words of each text with one space between them, stored for several readers.

    Finding words takes far more time than splitting them again at spaces, which no word has.
    """
    return saved(docs.select("doc_id", F.array_join(words(F.col("text")), " ").alias("spoken")), "spoken-words")


def _split(joined: Column) -> Column:
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, " "))


def item_terms(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each word of each item with its place and how often all documents have it (``occurs``).

    ``docs`` come from ``spoken``, here and in ``postings``.
    ``item`` is a hash of the item's id and words.
    """
    texts = items.select("item_id", words(F.col("text")).alias("item_words")).where("size(item_words) > 0").distinct()
    texts = texts.withColumn("item", F.xxhash64("item_id", "item_words"))
    terms = saved(texts.select("*", F.posexplode("item_words").alias("place", "term")), "item-terms")
    found = docs.select(F.explode(_split(F.col("spoken"))).alias("term"))
    counts = found.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").count()
    return saved(
        terms.join(counts, "term", "left").select(
            "item", "item_id", "item_words", "place", "term", F.coalesce("count", F.lit(0)).alias("occurs")
        ),
        "item-terms-counted",
    )


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term``, ``doc_id`` and ``position`` wherever a document has one of the terms."""
    found = docs.select("doc_id", F.posexplode(_split(F.col("spoken"))).alias("position", "term"))
    return saved(found.join(terms.select("term").distinct(), "term", "left_semi"), "postings")


def _anchors(terms: DataFrame, width: int) -> DataFrame:
    """The rarest words of every window of every item."""
    last = F.greatest(F.size("item_words") - width, F.lit(0))
    starts = F.sequence(F.greatest(F.col("place") - width + 1, F.lit(0)), F.least(F.col("place"), last))
    ranked = terms.select("*", F.explode(starts).alias("window")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item", "window").orderBy("occurs", "place"))
    )
    return ranked.where(F.col("rank") <= WINDOW_TERMS).select("item", "term", "place").distinct()


def phrase_matches(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` for each document.

    ``matches`` lists the occurrences of every window of ``width`` consecutive item words (the whole
    item, if shorter) as ``start`` and ``end`` in document words, with ``item_id``.

    Null or empty texts have no words and no matches.  Items without words are ignored; repeated
    items count once.  Rows that repeat an id are each compared with what any of them may match.
    """
    docs, items = spoken(docs), items.select("item_id", "text")
    terms = item_terms(docs, items)
    anchors = saved(_anchors(terms, width), "anchors")
    found = postings(docs, anchors).join(anchors, "term")
    aligned = found.groupBy("doc_id", "item", (F.col("position") - F.col("place")).alias("shift"))
    aligned = aligned.agg(F.countDistinct("place").alias("agree"))
    wanted = terms.where("place = 0").select("item", "item_id", "item_words")
    aligned = aligned.join(wanted, "item").where(F.col("agree") >= F.least(F.size("item_words"), F.lit(WINDOW_TERMS)))
    by_doc = aligned.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("aligned"))
    by_doc = by_doc.withColumnRenamed("doc_id", "aligned_id")
    read = docs.join(by_doc, docs["doc_id"].eqNullSafe(by_doc["aligned_id"]), "left")
    read = read.select("doc_id", "aligned", _split(F.col("spoken")).alias("words"))
    matches = f"""flatten(transform(coalesce(aligned, array()), a -> transform(
        filter(
            sequence(0, greatest(size(a.item_words) - {width}, 0)),
            i -> a.shift + i >= 0
                and slice(words, greatest(a.shift + i, 0) + 1, least(size(a.item_words), {width}))
                    = slice(a.item_words, i + 1, {width})),
        i -> struct(a.shift + i as start, a.shift + i + least(size(a.item_words), {width}) as end, a.item_id as item_id))))"""
    return read.select("doc_id", F.size("words").cast("long").alias("n_words"), F.expr(matches).alias("matches"))


def proximity_matches(docs: DataFrame, items: DataFrame, span: int = 20, rare_terms: int = 3) -> DataFrame:
    """``item_id``, ``doc_id``, ``start`` and ``end`` where an item's rarest words stand close together.

    All of an item's ``rare_terms`` rarest distinct words lie within ``span`` words of the rarest
    one, in any order.  Items with fewer distinct words need all of them.
    """
    docs, items = spoken(docs), items.select("item_id", "text")
    terms = item_terms(docs, items).select("item_id", "term", "occurs").distinct()
    by_item = Window.partitionBy("item_id")
    rare = terms.withColumn("rank", F.row_number().over(by_item.orderBy("occurs", "term")))
    rare = saved(rare.where(F.col("rank") <= rare_terms).withColumn("needed", F.count("*").over(by_item)), "rare-terms")
    found = postings(docs, rare).join(rare, "term")
    rarest = found.where("rank = 1").select("item_id", "doc_id", F.col("position").alias("at"))
    near = rarest.join(found, ["item_id", "doc_id"]).where(F.abs(F.col("position") - F.col("at")) <= span)
    spans = near.groupBy("item_id", "doc_id", "at", "needed").agg(
        F.countDistinct("term").alias("terms"), F.min("position").alias("start"), (F.max("position") + 1).alias("end")
    )
    return spans.where("terms = needed").select("item_id", "doc_id", "start", "end").distinct()


def mark_contaminated(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, least_share: float = 0.05) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for each document.

    ``n_hit`` counts the words inside any match of ``phrase_matches``; ``items`` lists the matching
    items' ids.  A document is contaminated when hits make up at least ``least_share`` of its words.
    """
    covered = """aggregate(
        array_sort(transform(matches, m -> struct(m.start as start, m.end as end))),
        struct(0L as hit, 0 as upto),
        (a, m) -> struct(a.hit + greatest(m.end - greatest(m.start, a.upto), 0) as hit, greatest(a.upto, m.end) as upto),
        a -> a.hit)"""
    found = phrase_matches(docs, items, width).select(
        "doc_id", "n_words", F.expr(covered).alias("n_hit"), F.expr("array_distinct(matches.item_id)").alias("items")
    )
    share = F.lit(round(1 / least_share)) * F.col("n_hit") >= F.col("n_words")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & share)
