"""Qualifying events and episode chaining: hand-made cases and a brute-force comparison."""

from __future__ import annotations

import datetime as dt
import random

from carequal.operators.episodes import index_episodes
from carequal.operators.observations import qualifying_phq_events
from carequal.spec import add_months
from helpers import D, base_clinic


def events_of(clinic):
    return sorted((r.account_no, r.event_date) for r in qualifying_phq_events(clinic.tables()).collect())


def starts_of(spark, pairs):
    df = spark.createDataFrame(pairs, "account_no string, event_date date")
    return sorted((r.account_no, r.episode_no, r.index_date) for r in index_episodes(df).collect())


def test_which_scores_qualify(spark):
    c = base_clinic(spark)
    good = ["10", "100", "12/27"]
    bad = ["9", "9.5", "N/A", "", None, " 12"]
    for i, s in enumerate(good + bad):
        pid = c.patient(1 + i)
        c.visit(pid, D(2019, 3, 15), scores=[s], codes=["F32.1"])
    assert [a for a, _ in events_of(c)] == ["A1", "A2", "A3"]


def test_score_and_code_must_share_the_visit(spark):
    c = base_clinic(spark)
    pid = c.patient(1)
    c.visit(pid, D(2019, 3, 15), scores=["15"])
    c.visit(pid, D(2019, 3, 15), codes=["F32.1"])
    c.visit(c.patient(2), D(2019, 3, 15), scores=["15"], codes=["F32.8"])
    c.visit(c.patient(3), D(2019, 3, 15), scores=["15"], codes=["F32.1"], prop=14)
    c.visit(c.patient(4), D(2019, 3, 15), scores=["15"], codes=["f32.1 "])
    assert events_of(c) == [("A4", D(2019, 3, 15))]


def test_two_codes_and_repeats_give_one_event(spark):
    c = base_clinic(spark)
    pid = c.patient(1)
    c.visit(pid, D(2019, 3, 15), scores=["15", "15"], codes=["F32.1", "F33.1", "F32.1"])
    assert events_of(c) == [("A1", D(2019, 3, 15))]


def test_shared_and_missing_account_numbers(spark):
    c = base_clinic(spark)
    c.visit(c.patient(1, control="X7"), D(2019, 3, 15), scores=["15"], codes=["F32.1"])
    c.visit(c.patient(2, control="x7 "), D(2019, 4, 15), scores=["15"], codes=["F32.1"])
    c.visit(c.patient(3, control=None), D(2019, 3, 15), scores=["15"], codes=["F32.1"])
    c.visit(c.patient(4), None, scores=["15"], codes=["F32.1"])
    assert events_of(c) == [("X7", D(2019, 3, 15)), ("X7", D(2019, 4, 15))]


def test_chain_cases(spark):
    pairs = [
        ("gap", D(2018, 1, 15)), ("gap", D(2019, 3, 15)), ("gap", D(2019, 3, 16)),
        ("not_sessions", D(2017, 12, 1)), ("not_sessions", D(2018, 8, 1)), ("not_sessions", D(2019, 3, 15)),
        ("clamp", D(2018, 12, 31)), ("clamp", D(2020, 2, 29)), ("clamp", D(2020, 3, 1)),
        ("repeat", D(2019, 1, 1)), ("repeat", D(2019, 1, 1)), ("repeat", None),
    ]
    assert starts_of(spark, pairs) == [
        ("clamp", 1, D(2018, 12, 31)), ("clamp", 2, D(2020, 3, 1)),
        ("gap", 1, D(2018, 1, 15)), ("gap", 2, D(2019, 3, 16)),
        ("not_sessions", 1, D(2017, 12, 1)), ("not_sessions", 2, D(2019, 3, 15)),
        ("repeat", 1, D(2019, 1, 1)),
    ]


def greedy(dates, gap=14):
    starts = []
    for d in sorted(set(dates)):
        if not starts or d > add_months(starts[-1], gap):
            starts.append(d)
    return starts


def test_chain_equals_plain_loop_on_random_histories(spark):
    rng = random.Random(7)
    pairs, expected = [], []
    for a in range(300):
        account = f"acct{a}"
        n = rng.choice([1, 2, 5, 30, 200])
        dates = [D(2015, 1, 1) + dt.timedelta(days=rng.randrange(0, 4000)) for _ in range(n)]
        pairs += [(account, d) for d in dates] + [(account, d) for d in dates[: n // 3]]
        expected += [(account, i + 1, s) for i, s in enumerate(greedy(dates))]
    rng.shuffle(pairs)
    assert starts_of(spark, pairs) == sorted(expected)


def test_chain_ignores_partitioning(spark):
    rng = random.Random(3)
    pairs = [(f"a{rng.randrange(40)}", D(2016, 1, 1) + dt.timedelta(days=rng.randrange(3000))) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "account_no string, event_date date")
    one = sorted(index_episodes(df.coalesce(1)).collect())
    many = sorted(index_episodes(df.repartition(13, "event_date")).collect())
    assert one == many
