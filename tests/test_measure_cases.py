"""Hand-made cases for follow-up, population rules, exclusions and the scorecard.

Unless stated: the 6-month measure run on 2020-12-15 (index window 2019), a base
patient who is active, alive, born 2004-06-01, with provider 900 at NORTHFIELD
FAMILY MEDICINE, scoring 15 with F32.1 on 2019-03-15.  Their follow-up band is
2019-07-17 to 2019-11-14.  All people and values are made up.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from carequal.plans import measure
from helpers import D, base_clinic

AS_OF = D(2020, 12, 15)


def base_patient(c, pid, **kw):
    c.patient(pid, **kw)
    c.visit(pid, D(2019, 3, 15), scores=["15"], codes=["F32.1"])
    return pid


def detail(c, months=6, score_order="text"):
    run = measure.measure_run(c.tables(), months, AS_OF, score_order)
    return {r.patient_id: r for r in measure.patient_detail(run).collect()}


FOLLOWUP_CASES = [
    ([], "", False),
    ([(D(2019, 7, 17), ["4"])], "4", True),
    ([(D(2019, 11, 14), ["4"])], "4", True),
    ([(D(2019, 7, 16), ["4"])], "", False),
    ([(D(2019, 11, 15), ["4"])], "", False),
    ([(D(2019, 9, 1), ["5"])], "5", False),
    ([(D(2019, 9, 15), ["2"]), (D(2019, 11, 1), ["11"])], "11", False),
    ([(D(2019, 9, 15), ["3", "12"])], "12", False),
    ([(D(2019, 9, 15), ["3", ""])], "", False),
    ([(D(2019, 9, 15), ["3", None])], "3", True),
    ([(D(2019, 9, 15), ["3"]), (D(2019, 10, 1), [""])], "3", True),
    ([(D(2019, 9, 15), ["N/A"])], "N/", False),
]


@pytest.fixture(scope="module")
def followup_detail(spark):
    """One clinic, one patient per follow-up case (patient id = case number + 1)."""
    c = base_clinic(spark)
    for i, (visits, _, _) in enumerate(FOLLOWUP_CASES):
        pid = base_patient(c, i + 1)
        for day, scores in visits:
            c.visit(pid, day, scores=scores)
    return detail(c)


@pytest.mark.parametrize("case", range(len(FOLLOWUP_CASES)))
def test_followup_cases(followup_detail, case):
    _, score, remission = FOLLOWUP_CASES[case]
    row = followup_detail[case + 1]
    assert (row.latest_phq_score, row.remission) == (score, remission)


def test_followup_on_visit_without_diagnosis_counts(spark):
    c = base_clinic(spark)
    pid = base_patient(c, 1)
    c.visit(pid, D(2019, 9, 1), scores=["0"])
    row = detail(c)[pid]
    assert (row.follow_up_date, row.latest_phq_score, row.remission) == ("09/01/2019", "0", True)
    assert row.initial_phq == "03/15/2019" and row.provider == "Smith, Ann"


def test_twelve_month_band(spark):
    c = base_clinic(spark)
    # 12-month run on 2020-12-15: index window 2018-06-01 .. 2019-05-31, band 2020-01-15 .. 2020-05-14
    for pid, day in ((1, D(2020, 1, 15)), (2, D(2020, 5, 14)), (3, D(2020, 5, 15))):
        base_patient(c, pid)
        c.visit(pid, day, scores=["4"])
    rows = detail(c, months=12)
    assert [rows[p].remission for p in (1, 2, 3)] == [True, True, False]


def test_numeric_score_order(spark):
    c = base_clinic(spark)
    for pid, scores in ((1, ["3", "12"]), (2, ["3", ""]), (3, ["N/A"])):
        base_patient(c, pid)
        c.visit(pid, D(2019, 9, 15), scores=scores)
    rows = detail(c, score_order="numeric")
    assert [(rows[p].latest_phq_score, rows[p].remission) for p in (1, 2, 3)] == [
        ("3", True), ("3", True), ("", False)]


POPULATION_CASES = [
    (dict(dob=D(2001, 1, 1)), True), (dict(dob=D(2014, 1, 1)), True),
    (dict(dob=D(2000, 12, 31)), False), (dict(dob=D(2014, 1, 2)), False), (dict(dob=None), False),
    (dict(deceased=1, deceased_date="2020-01-01"), True), (dict(deceased=1, deceased_date="01/01/2020"), True),
    (dict(deceased=1, deceased_date="2019-12-31"), False), (dict(deceased=1, deceased_date=""), False),
    (dict(deceased=1, deceased_date="unknown"), False), (dict(deceased=None), False),
    (dict(deceased=0, deceased_date="2001-01-01"), True),
    (dict(delflag=1), False), (dict(status=1), False), (dict(user_type=1), False), (dict(user_row=False), False),
    (dict(home=3), True), (dict(doctor=902), False), (dict(doctor=903), False), (dict(doctor=None), False),
    (dict(doctor=12345), False), (dict(doctor=904), True),
    (dict(control=None), False),
]


@pytest.fixture(scope="module")
def population_detail(spark):
    c = base_clinic(spark)
    for i, (kw, _) in enumerate(POPULATION_CASES):
        base_patient(c, i + 1, **kw)
    return detail(c)


@pytest.mark.parametrize("case", range(len(POPULATION_CASES)))
def test_population_rules(population_detail, case):
    _, included = POPULATION_CASES[case]
    assert (case + 1 in population_detail) == included


EXCLUSION_CASES = [
    (lambda c, p: c.problem(p, "F31.9", "2020-01-01"), True),
    (lambda c, p: c.problem(p, "F31.9", "2019-12-31"), False),
    (lambda c, p: c.problem(p, "F31.9", "2005-01-01"), False),
    (lambda c, p: c.problem(p, "F31.9", ""), False),
    (lambda c, p: c.problem(p, "F31.9", None), True),
    (lambda c, p: c.problem(p, "F31.9", "2019-02-30"), True),
    (lambda c, p: c.problem(p, "F31.9", "2019-01-01", deleted=1), True),
    (lambda c, p: c.problem(p, "F31.9", "2019-01-01", deleted=None), True),
    (lambda c, p: c.problem(p, "F60.3", "12/31/2019"), False),
    (lambda c, p: c.problem(p, "295.45", "1/2/2019"), False),
    (lambda c, p: c.visit(p, D(2019, 5, 1), codes=["F31.9"]), True),
    (lambda c, p: c.directive(p, "HOSPICE", D(2019, 12, 31)), False),
    (lambda c, p: c.directive(p, "hospice ", D(2019, 12, 31)), False),
    (lambda c, p: c.directive(p, "HOSPICE", D(2020, 1, 1)), True),
    (lambda c, p: c.directive(p, "HOSPICE", D(2019, 6, 1), deleted=1), True),
    (lambda c, p: c.directive(p, "DNR", D(2019, 6, 1)), True),
    (lambda c, p: c.directive(p, "Hospice Care", D(2019, 6, 1)), True),
    (lambda c, p: c.directive(p, "HOSPICE", None), True),
    (lambda c, p: c.claim(p, D(2019, 1, 1), ["Z51.5"]), False),
    (lambda c, p: c.claim(p, D(2019, 12, 31), ["Z51.5"]), False),
    (lambda c, p: c.claim(p, D(2018, 12, 31), ["Z51.5"]), True),
    (lambda c, p: c.claim(p, D(2020, 1, 1), ["Z51.5"]), True),
    (lambda c, p: c.claim(p, D(2019, 6, 1), ["Z51.51"]), True),
]


@pytest.fixture(scope="module")
def exclusion_detail(spark):
    c = base_clinic(spark)
    for i, (add, _) in enumerate(EXCLUSION_CASES):
        base_patient(c, i + 1)
        add(c, i + 1)
    return detail(c)


@pytest.mark.parametrize("case", range(len(EXCLUSION_CASES)))
def test_exclusions(exclusion_detail, case):
    _, included = EXCLUSION_CASES[case]
    assert (case + 1 in exclusion_detail) == included


def test_shared_account_counts_both_patients(spark):
    c = base_clinic(spark)
    base_patient(c, 1, control="SHARED")
    c.patient(2, control="shared ")
    assert sorted(detail(c)) == [1, 2]


def test_index_date_before_window_is_out(spark):
    c = base_clinic(spark)
    c.patient(1)
    c.visit(1, D(2018, 11, 1), scores=["15"], codes=["F32.1"])
    c.visit(1, D(2019, 3, 15), scores=["15"], codes=["F32.1"])
    assert detail(c) == {}


def _scored(c, pid, clinic_provider, remitted):
    base_patient(c, pid, doctor=clinic_provider)
    c.visit(pid, D(2019, 9, 15), scores=["2" if remitted else "20"])


def test_scorecard_rates_and_pivot(spark):
    c = base_clinic(spark)
    c.facility(12, "CLINIC_10")
    c.provider(905, "Ten", "Doc", 12)
    pid = 1
    for provider, total, remitted in ((900, 8, 1), (901, 2, 0), (905, 2, 2)):
        for i in range(total):
            _scored(c, pid, provider, i < remitted)
            pid += 1
    run = measure.measure_run(c.tables(), 6, AS_OF)
    (card,) = measure.scorecard(run).collect()
    assert card.org_score == Decimal("0.25")
    assert (card.northfield, card.riverbend) == (Decimal("0.13"), Decimal("0.00"))
    assert [card[col] for col in ("cedar_hills", "maple_grove", "eastgate", "willow_creek", "pine_ridge",
                                  "stonebridge", "harbor_view", "summit_park")] == [None] * 8
    assert card.date_span == "08/01/2019 - 07/30/2020"
    rates = {r.clinic: (r.numerator, r.denominator, r.rate) for r in measure.clinic_remission_rates(run).collect()}
    assert rates["CLINIC_10"] == (2, 2, Decimal("1.00"))
    assert sum(n for n, _, _ in rates.values()) == 3 and sum(d for _, d, _ in rates.values()) == 12
    (org,) = measure.org_remission_rate(run).collect()
    assert (org.numerator, org.denominator, org.org_score) == (3, 12, Decimal("0.25"))


def test_unlisted_clinic_only_and_empty_cohort(spark):
    c = base_clinic(spark)
    base_patient(c, 1, doctor=904)
    run = measure.measure_run(c.tables(), 6, AS_OF)
    (card,) = measure.scorecard(run).collect()
    assert card.org_score == Decimal("0.00") and card.northfield is None
    empty = measure.measure_run(base_clinic(spark).tables(), 6, AS_OF)
    assert measure.scorecard(empty).count() == 0
    assert measure.org_remission_rate(empty).count() == 0
    assert measure.clinic_remission_rates(empty).count() == 0


def test_funnel_counts_add_up(spark):
    c = base_clinic(spark)
    base_patient(c, 1)
    base_patient(c, 2, dob=None)
    base_patient(c, 3, doctor=902)
    c.visit(1, D(2019, 9, 15), scores=["2"])
    run = measure.measure_run(c.tables(), 6, AS_OF)
    steps = {r.step: r.patients for r in measure.measure_funnel(run).collect()}
    assert steps["in_window"] == 3 and steps["fails_age"] == 1 and steps["fails_facility"] == 1
    assert steps["denominator"] == 1 and steps["numerator"] == 1 and steps["with_followup"] == 1
    reasons = {r.patient_id: r.in_denominator for r in measure.exclusion_reasons(run).collect()}
    assert reasons == {1: True, 2: False, 3: False}
