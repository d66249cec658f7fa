"""Depression care episodes: chaining qualifying events into episode starts.

An account's first event starts episode 1; episode k+1 starts at the first
event strictly more than ``gap_months`` after the start of episode k.  The gap
is measured from the previous *start*, not from the previous event, so this is
not gap-based sessionisation, and it needs all history: cutting events to a
window first would change which dates start episodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequal.operators.observations import account_patients


def chain_starts(dates: Column, gap_months: int) -> Column:
    """Greedy left fold over a sorted array of dates, keeping each date past the gap."""
    def step(starts: Column, d: Column) -> Column:
        open_new = (F.size(starts) == 0) | (d > F.add_months(F.element_at(starts, -1), gap_months))
        return F.when(open_new, F.concat(starts, F.array(d))).otherwise(starts)

    return F.aggregate(dates, F.array().cast("array<date>"), step)


def index_episodes(events: DataFrame, gap_months: int = 14, key: str = "account_no",
                   date: str = "event_date") -> DataFrame:
    """Episode starts per account over all history: ``account_no, episode_no, index_date``.

    One shuffle by account.  Dates are made distinct per account first (with a
    map-side partial aggregate), so the array an account carries holds at most
    one entry per calendar day, however many visits a busy account has: a
    decade of history is under 4,000 dates.  The chain itself is a JVM-side
    array fold, so no Python runs per account.
    """
    per_account = (
        events.select(key, date).where(F.col(date).isNotNull()).distinct()
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(date)).alias("dates"))
    )
    starts = per_account.select(key, F.posexplode(chain_starts(F.col("dates"), gap_months)).alias("pos", "index_date"))
    return starts.select(
        F.col(key).alias("account_no"),
        (F.col("pos") + 1).cast("int").alias("episode_no"),
        F.col("index_date"),
    )


def first_qualifying_event(events: DataFrame) -> DataFrame:
    """Earliest qualifying event per account over all history, with its number of event days."""
    return events.groupBy("account_no").agg(
        F.min("event_date").alias("first_event_date"),
        F.count_distinct("event_date").alias("events"),
    )


def episode_recurrence_summary(episodes: DataFrame) -> DataFrame:
    """How many accounts have exactly k episodes, with the first and last start among them."""
    per_account = episodes.groupBy("account_no").agg(
        F.count("*").cast("int").alias("episodes"),
        F.min("index_date").alias("first_start"),
        F.max("index_date").alias("last_start"),
    )
    return per_account.groupBy("episodes").agg(
        F.count("*").alias("accounts"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
    )


def episode_patients(episodes: DataFrame, patients: DataFrame) -> DataFrame:
    """Each episode joined to every patient holding its account number (shared numbers give several)."""
    accounts = account_patients(patients).select(
        F.col("pid").alias("patient_id"), F.col("account_no").alias("acct"),
    )
    return episodes.join(accounts, episodes["account_no"] == accounts["acct"], "inner").drop("acct")


def episodes_in_window(episodes: DataFrame, patients: DataFrame, periods: DataFrame) -> DataFrame:
    """Patients whose account has an episode starting inside a period's index window.

    ``periods`` is a small frame of measure runs (see ``plans.periods``); its
    size is set by the caller's parameters, never by the data, so it is
    broadcast and the window test is a range condition on the broadcast side.
    """
    in_window = episodes.join(
        F.broadcast(periods),
        F.col("index_date").between(F.col("index_start"), F.col("index_end")),
        "inner",
    )
    return episode_patients(in_window, patients)
