"""Hand-made cases for remission by index severity and for episode incidence per clinic.

The 6-month measure run on 2020-12-15 (index window 2019) with the base clinic of
the helpers.  All people, dates and values are made up.
"""

from __future__ import annotations

from decimal import Decimal

from carequal.plans import measure, outcomes
from carequal.spec import REMISSION_6M
from helpers import D, base_clinic

AS_OF = D(2020, 12, 15)


def _severity(c):
    run = measure.measure_run(c.tables(), 6, AS_OF)
    return {r.severity_band: (r.denominator, r.numerator, r.rate)
            for r in outcomes.remission_by_initial_severity(run).collect()}


def test_bands_use_the_highest_elevated_score_of_the_index_day(spark):
    c = base_clinic(spark)
    # Patient 1: two qualifying visits on the index day (12 and 21) -> band 20+, remits.
    c.patient(1)
    c.visit(1, D(2019, 3, 15), scores=["12"], codes=["F32.1"])
    c.visit(1, D(2019, 3, 15), scores=["21/27"], codes=["F33.1"])
    c.visit(1, D(2019, 9, 15), scores=["2"])
    # Patient 2: 17 with a diagnosis, plus 25 on a visit without one the same day -> band 15-19.
    c.patient(2)
    c.visit(2, D(2019, 4, 1), scores=["17"], codes=["F32.1"])
    c.visit(2, D(2019, 4, 1), scores=["25"])
    # Patient 3: 10 and a blank answer on one visit -> band 10-14, no follow-up.
    c.patient(3)
    c.visit(3, D(2019, 5, 1), scores=["10", ""], codes=["F32.1"])
    # Patient 4: shares patient 3's account number (upper/lower case); the account's day score is shared.
    c.patient(4, control="a3 ")
    c.visit(4, D(2019, 10, 15), scores=["3"])   # inside its band, 2019-09-02 .. 2019-12-31
    assert _severity(c) == {
        "20+": (1, 1, Decimal("1.00")),
        "15-19": (1, 0, Decimal("0.00")),
        "10-14": (2, 1, Decimal("0.50")),
    }


def test_severity_bands_add_up_to_the_scorecard(spark, data_root):
    from carequal.sources.tables import clinical_tables
    run = measure.measure_run(clinical_tables(spark, str(data_root / "odd")), 6)
    bands = outcomes.remission_by_initial_severity(run).collect()
    pooled = run.org_rates.collect()
    assert sum(b.denominator for b in bands) == sum(r.denominator for r in pooled)
    assert sum(b.numerator for b in bands) == sum(r.numerator for r in pooled)


def _incidence(c, **kw):
    rows = outcomes.clinic_episode_incidence(c.tables(), REMISSION_6M, **kw).collect()
    return {(r.clinic, r.month): (r.active_patients, r.new_episodes, r.per_1000) for r in rows}


def test_incidence_counts_active_patients_in_the_age_band(spark):
    c = base_clinic(spark)
    north = "NORTHFIELD FAMILY MEDICINE"
    c.patient(1)                                   # starts an episode in March 2019
    c.visit(1, D(2019, 3, 15), scores=["15"], codes=["F32.1"])
    c.visit(1, D(2019, 3, 20))                     # a second March visit counts once
    c.patient(2)                                   # seen in March, no episode
    c.visit(2, D(2019, 3, 2))
    c.patient(3, delflag=1)                        # deleted user record: not counted
    c.visit(3, D(2019, 3, 2), scores=["20"], codes=["F32.1"])
    c.patient(4, dob=D(1990, 1, 1))                # too old for the measure
    c.visit(4, D(2019, 3, 2))
    c.patient(5, doctor=901)                       # credited to RIVERBEND
    c.visit(5, D(2019, 4, 2), scores=["11"], codes=["F32.1"])
    c.visit(1, D(2019, 6, 1), scores=["12"], codes=["F32.1"])   # within 14 months: same episode
    got = _incidence(c)
    assert got[(north, D(2019, 3, 1))] == (2, 1, Decimal("500.00"))
    assert got[(north, D(2019, 6, 1))] == (1, 0, Decimal("0.00"))
    assert got[("RIVERBEND CLINIC", D(2019, 4, 1))] == (1, 1, Decimal("1000.00"))
    assert len(got) == 3


def test_incidence_month_bounds_keep_episodes_chained_over_all_history(spark):
    c = base_clinic(spark)
    c.patient(1)
    c.visit(1, D(2018, 1, 10), scores=["15"], codes=["F32.1"])   # episode 1
    c.visit(1, D(2019, 1, 10), scores=["15"], codes=["F32.1"])   # 12 months later: not a new episode
    got = _incidence(c, first_month=D(2019, 1, 1), last_month=D(2019, 1, 31))
    assert got == {("NORTHFIELD FAMILY MEDICINE", D(2019, 1, 1)): (1, 0, Decimal("0.00"))}


def test_outreach_lists_open_bands_closing_within_the_horizon(spark):
    # Run on 2020-12-15, 6-month measure, 30-day horizon: bands ending 2020-12-15 .. 2021-01-14.
    c = base_clinic(spark)
    cases = {
        1: (D(2020, 4, 20), [], True),                          # band ends 2020-12-19, no score
        2: (D(2020, 4, 20), [(D(2020, 10, 1), "7")], False),    # scored inside the band already
        3: (D(2020, 4, 20), [(D(2020, 12, 17), "7")], True),    # score after the run date is ignored
        4: (D(2020, 4, 20), [(D(2020, 10, 1), "")], True),      # a blank answer is no score
        5: (D(2020, 3, 1), [], False),                          # band closed on 2020-10-30
        6: (D(2020, 5, 16), [], False),                         # band ends 2021-01-15, past the horizon
        7: (D(2020, 5, 15), [], True),                          # band ends 2021-01-14, the last day
        8: (D(2020, 4, 16), [], True),                          # band ends on the run date
        9: (D(2020, 4, 15), [], False),                         # band ended the day before
        10: (D(2020, 4, 20), [(D(2020, 8, 1), "3")], True),     # score before the band opened
    }
    for pid, (index, scores, _) in cases.items():
        c.patient(pid)
        c.visit(pid, index, scores=["16"], codes=["F32.1"])
        for day, score in scores:
            c.visit(pid, day, scores=[score])
    c.patient(11, delflag=1)                                    # inactive record: never listed
    c.visit(11, D(2020, 4, 20), scores=["16"], codes=["F32.1"])
    c.patient(12, deceased=1, deceased_date="2020-09-01")       # died before the run date: never listed
    c.visit(12, D(2020, 4, 20), scores=["16"], codes=["F32.1"])
    rows = {r.patient_id: r for r in outcomes.followup_outreach(c.tables(), 6, D(2020, 12, 15)).collect()}
    assert set(rows) == {pid for pid, (_, _, listed) in cases.items() if listed}
    assert (rows[1].band_end, rows[1].days_left) == (D(2020, 12, 19), 4)
    assert (rows[7].days_left, rows[8].days_left) == (30, 0)
    assert (rows[1].provider, rows[1].clinic) == ("Smith, Ann", "NORTHFIELD FAMILY MEDICINE")
