"""Care pathways against a search that lists every order of events in every episode."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from carequal import jobs
from carequal.plans.pathways import frequent_pathways
from carequal.plans.severity import remission_times
from carequal.sources.tables import clinical_tables


def _frequent(episodes: dict, least: int) -> dict:
    """Pathways in at least ``least`` remitted episodes; ``episodes`` maps to (remitted, [(day, event)])."""
    def contains(days, pathway):
        reached = None
        for event in pathway:
            later = [day for day, e in days if e == event and (reached is None or day > reached)]
            if not later:
                return False
            reached = min(later)
        return True

    names, found, last = {e for _, days in episodes.values() for _, e in days}, {}, [()]
    while last:
        longer = []
        for pathway in (p + (e,) for p in last for e in sorted(names)):
            counts = Counter(remitted for remitted, days in episodes.values() if contains(days, pathway))
            if counts[True] >= least:
                found[pathway] = (counts[True], counts[False])
                longer.append(pathway)
        if len(longer) and len(longer[0]) == 1:
            names = {p[0] for p in longer}
        last = longer
    return found


def test_every_frequent_order_is_found(spark):
    # Made-up events: few names and days, so names repeat and often share a day.
    rng = np.random.default_rng(5)
    start = dt.date(2025, 1, 1)
    episodes = {k: (bool(rng.random() < 0.6), sorted({(int(d), "abcd"[e]) for d, e in zip(rng.integers(0, 6, 7), rng.integers(0, 4, 7))}))
                for k in range(40)}
    rows = [(k, start, remitted, event, start + dt.timedelta(day)) for k, (remitted, days) in episodes.items() for day, event in days]
    events = spark.createDataFrame(rows, "patient_id long, index_date date, remitted boolean, event string, day date")
    got = {tuple(r.pathway): (r.remitted, r.not_remitted) for r in frequent_pathways(events, 4).collect()}
    assert got == _frequent(episodes, 4) and max(map(len, got)) >= 3
    assert frequent_pathways(events.filter("false"), 4).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pathways_of_the_clinic(spark, data_root, tables):
    folder = str(data_root / tables)
    events = defaultdict(set)
    for r in jobs.patient_event_timeline(spark, folder).collect():
        if r.event_type in ("diagnosis", "claim_diagnosis") and r.detail is not None:
            events[r.patient_id].add((r.event_date, r.detail))
    for r in jobs.phq_score_answers(spark, folder).collect():
        if r.parsed_score is not None and r.visit_date is not None:
            low = next(low for low in (20, 15, 10, 5, 0) if r.parsed_score >= low)
            events[r.patient_id].add((r.visit_date, "score 20+" if low == 20 else f"score {low}-{low + 4}"))
    episodes = {}
    for r in remission_times(clinical_tables(spark, folder)).collect():
        ends = r.index_date + dt.timedelta(r.last_scored if r.remitted_on is None else r.remitted_on)
        episodes[r.patient_id, r.index_date] = (
            r.remitted_on is not None, [e for e in events[r.patient_id] if r.index_date <= e[0] < ends])
    least = max(10, 0.05 * sum(remitted for remitted, _ in episodes.values()))
    got = jobs.care_pathways(spark, folder, min_percent=5).collect()
    assert len(got) == len({tuple(r.pathway) for r in got})
    assert {tuple(r.pathway): (r.remitted, r.not_remitted) for r in got} == _frequent(episodes, least)
