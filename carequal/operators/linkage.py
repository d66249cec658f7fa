"""Finds people registered twice, by names and birth dates that agree, or nearly do.

Each field of two records agrees, nearly agrees or doesn't.  How often fields of one person's two
records do so is learned from the records themselves, without known pairs; how easily two people
agree by chance follows from how common the very values are.  Both together give the probability
that the records are one person's.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carequal.session import work_dir

FIELDS = ("last", "first", "born")
#: Share of all slips of a kind that lead to one certain value: a changed letter, a shortened name, another date.
ONE_SLIP = {"last": 0.02, "first": 0.1, "born": 0.02}
#: Shares of a field's outcomes among true pairs, before any are learned.
FIRST_GUESS = {"same": 0.7, "near": 0.15, "exchanged": 0.1, "other": 0.05}


def _identities(people: DataFrame) -> DataFrame:
    """Distinct names and birth dates with their number of records, and how common each value is."""
    known = people.select(
        F.upper(F.trim("last")).alias("last"), F.upper(F.trim("first")).alias("first"), "born",
    ).where("last != '' and first != '' and born is not null")
    identities = known.groupBy(*FIELDS).agg(F.count("*").alias("records"))
    for field in FIELDS:
        common = identities.groupBy(F.col(field).alias("_value")).agg(F.sum("records").alias(f"{field}_records"))
        identities = identities.join(common, F.col(field) == F.col("_value")).drop("_value")
    return identities


def _candidates(identities: DataFrame) -> DataFrame:
    """Pairs of identities ``a`` and ``b`` that differ in one field at most, or have their names exchanged.

    A difference in a name leaves its first letter, one in a birth date the day and month.
    """
    initial = {name: F.substring(name, 1, 1) for name in ("last", "first")}
    names = F.array_sort(F.array("last", "first"))
    keys = F.array(
        F.struct(F.lit("last").alias("open"), F.col("first").alias("x"), initial["last"].alias("y"), F.col("born").cast("string").alias("z")),
        F.struct(F.lit("first").alias("open"), F.col("last").alias("x"), initial["first"].alias("y"), F.col("born").cast("string").alias("z")),
        F.struct(F.lit("born").alias("open"), names[0].alias("x"), names[1].alias("y"), F.date_format("born", "MM-dd").alias("z")),
    )
    whole = F.struct(*identities.columns)
    a = identities.select(whole.alias("a"), F.explode(keys).alias("key"))
    b = identities.select(whole.alias("b"), F.explode(keys).alias("key"))
    alike = a.join(b, "key").where(F.col("a") < F.col("b")).select("a", "b").distinct()
    return alike.unionByName(identities.where("records > 1").select(whole.alias("a"), whole.alias("b")))


def _outcomes(pairs: DataFrame, records: int) -> DataFrame:
    """Add each field's outcome, and ``rarity``: how much more likely one person gives these values than chance does, in bits."""

    def share(field: str) -> Column:
        return F.least(f"a.{field}_records", f"b.{field}_records") / records

    exchanged = (F.col("a.last") == F.col("b.first")) & (F.col("a.first") == F.col("b.last"))
    near = {
        "last": F.levenshtein("a.last", "b.last") == 1,
        "first": F.col("a.first").startswith(F.col("b.first")) | F.col("b.first").startswith(F.col("a.first")),
        "born": F.date_format("a.born", "MM-dd") == F.date_format("b.born", "MM-dd"),
    }
    rarity = F.lit(0.0)
    for field in FIELDS:
        outcome = F.when(F.col(f"a.{field}") == F.col(f"b.{field}"), "same")
        if field != "born":
            outcome = outcome.when(exchanged, "exchanged")
        pairs = pairs.withColumn(field, outcome.when(near[field], "near").otherwise("other"))
        expected = F.when(F.col(field) == "near", ONE_SLIP[field]).otherwise(1.0)
        rarity += F.when(F.col(field) == "other", 0.0).otherwise(F.log2(expected / share(field)))
    return pairs.withColumn("rarity", rarity)


def learned_weights(patterns: list[Row], records: int, rounds: int = 50) -> tuple[float, dict[str, dict[str, float]]]:
    """The logarithm of the odds that any two records are one person's, and each outcome's share among true pairs.

    ``patterns`` count candidate pairs by outcomes and rounded rarity, so they are few at any size.
    Expectation-maximisation: the pairs' probabilities give the shares, and those the probabilities.
    """
    every_pair = max(records * (records - 1) / 2, 1)
    true_pairs, shares = float(sum(p["pairs"] for p in patterns)), {field: dict(FIRST_GUESS) for field in FIELDS}
    for _ in range(rounds):
        expected = {field: defaultdict(lambda: 1e-3) for field in FIELDS}
        odds, true_pairs = math.log2(max(true_pairs, 1e-9) / every_pair), 0.0
        for p in patterns:
            bits = odds + p["rarity"] + sum(math.log2(shares[field][p[field]]) for field in FIELDS)
            weight = p["pairs"] / (1 + 2.0 ** min(-bits, 900))
            true_pairs += weight
            for field in FIELDS:
                expected[field][p[field]] += weight
        for field in FIELDS:
            whole = sum(expected[field][outcome] for outcome in FIRST_GUESS)
            shares[field] = {outcome: expected[field][outcome] / whole for outcome in FIRST_GUESS}
    return math.log2(max(true_pairs, 1e-9) / every_pair), shares


def duplicate_people(people: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of records that are one person's with a probability above ``least``: ``low_id, high_id, probability``.

    ``people`` needs ``id, last, first`` and ``born``.  Letter case and outer spaces don't matter.
    Records without both names and a birth date are paired with none.  Identities are compared, not
    records, so placeholder names that many records share are judged once, and as too common to tell.
    """
    work_dir(people.sparkSession)
    people = people.select("id", *FIELDS).distinct()
    identities = _identities(people).checkpoint()
    records = identities.agg(F.sum("records")).first()[0] or 0
    pairs = _outcomes(_candidates(identities), max(records, 1)).checkpoint()
    patterns = pairs.groupBy(*FIELDS, F.round("rarity").alias("rarity")).agg(F.count("*").alias("pairs")).collect()
    odds, shares = learned_weights(patterns, records)
    bits = F.lit(odds) + F.col("rarity")
    for field in FIELDS:
        weights = F.create_map(*[F.lit(x) for outcome, share in shares[field].items() for x in (outcome, math.log2(share))])
        bits += weights[F.col(field)]
    judged = pairs.select("a", "b", (1 / (1 + F.pow(F.lit(2.0), -bits))).alias("probability")).where(F.col("probability") > least)

    for side, name in (("a", "_one"), ("b", "_two")):
        rows = people.select(F.col("id").alias(name), *[F.upper(F.trim(n)).alias(f"_{n}") for n in ("last", "first")],
                             F.col("born").alias("_born"))
        judged = judged.join(rows, [F.col(f"{side}.{field}") == F.col(f"_{field}") for field in FIELDS]).drop(
            *[f"_{field}" for field in FIELDS])
    # Two records of one identity meet twice, once in each order.
    once = (F.col("a") != F.col("b")) | (F.col("_one") < F.col("_two"))
    return judged.where(once).select(
        F.least("_one", "_two").alias("low_id"), F.greatest("_one", "_two").alias("high_id"), "probability",
    )
