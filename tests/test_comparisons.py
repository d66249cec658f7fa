"""Fair comparisons, condition periods and relapses against plain loops over the collected inputs."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from carequal import jobs
from carequal.functions.codesets import CODE_SETS
from carequal.plans.comparisons import common_beta, proportional_hazards
from carequal.plans.severity import remission_times
from carequal.sources.tables import clinical_tables
from carequal.spec import add_months


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def times(spark, folder):
    return {(r.patient_id, r.index_date): r for r in remission_times(clinical_tables(spark, folder)).collect()}


@pytest.fixture(scope="module")
def born(spark, folder):
    return {r.uid: r.ptDob for r in clinical_tables(spark, folder).users.collect() if r.ptDob}


def test_matches_are_the_nearest_episodes_of_other_clinics(spark, folder, born):
    eligible = {r.clinic_key for r in jobs.facility_name_filter(spark, folder).collect() if r.eligible}
    clinic = {r.pid: (r.clinic or "").rstrip(" ").upper() for r in jobs.provider_clinic_attribution(spark, folder).collect()}
    t = clinical_tables(spark, folder)
    account = {r.pid: (r.ControlNo or "").rstrip(" ").upper() for r in t.patients.collect()}
    top = defaultdict(int)
    for r in jobs.phq_score_answers(spark, folder).collect():
        if r.parsed_score is not None and r.patient_id in account:
            key = account[r.patient_id], r.visit_date
            top[key] = max(top[key], r.parsed_score)
    rows = [(clinic[r.patient_id], top[r.account_no, r.index_date], (r.index_date - born[r.patient_id]).days, r.rem6)
            for r in jobs.episode_outcomes_all_history(spark, folder).distinct().collect()
            if r.patient_id in born and clinic.get(r.patient_id) in eligible]
    want = defaultdict(list)
    for place, score, age, remitted in rows:
        others = [(365 * abs(score - s) + abs(age - a), rem) for c, s, a, rem in rows if c != place]
        least = min(d for d, _ in others)
        near = [rem for d, rem in others if d == least]
        want[place].append((remitted, sum(near) / len(near), least))
    got = {r.clinic: tuple(r)[1:] for r in jobs.matched_clinic_comparison(spark, folder).collect()}
    assert got == {c: pytest.approx((len(v), *np.mean(v, axis=0))) for c, v in want.items()}


def test_matching_reads_no_window_ahead_of_each_row(spark, folder):
    plan = jobs.matched_clinic_comparison(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedfollowing" not in plan.lower()


def test_periods_end_after_a_gap_measured_from_the_latest_date(spark, folder):
    sets = {code: name for name, codes in CODE_SETS.items() for code in codes}
    dates = defaultdict(set)
    for r in jobs.patient_event_timeline(spark, folder).collect():
        if r.event_type in ("diagnosis", "problem", "claim_diagnosis") and r.detail is not None:
            dates[r.patient_id, sets.get(r.detail, r.detail)].add(r.event_date)
    want = set()
    for key, days in dates.items():
        periods = []
        for day in sorted(days):
            if not periods or day > add_months(periods[-1][-1], 14):
                periods.append([])
            periods[-1].append(day)
        want |= {(*key, k, p[0], p[-1], len(p)) for k, p in enumerate(periods, 1)}
    got = [tuple(r) for r in jobs.condition_periods(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_periods_are_read_off_sorted_dates_without_grouping_them(spark, folder):
    plan = jobs.condition_periods(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Window")[0]


def test_relapses_are_counted_once_per_remission(spark, folder, times):
    clinic = {r.pid: r.clinic and r.clinic.rstrip(" ").upper() for r in jobs.provider_clinic_attribution(spark, folder).collect()}
    days = defaultdict(list)
    for r in jobs.daily_phq_scores(spark, folder).filter("has_nonblank").collect():
        text = r.min_prefix.strip(" ")
        days[r.patient_id].append((r.visit_date, int(text) if text.isdigit() else 0))
    want = defaultdict(lambda: [0, 0, 0])
    for (patient, start), r in times.items():
        if r.remitted_on is not None:
            on = start + (start.resolution * r.remitted_on)
            later = [score for day, score in days[patient] if on < day <= add_months(on, 12)]
            for group in (clinic[patient], "ALL"):
                want[group] = [a + b for a, b in zip(want[group], (1, bool(later), any(s > 9 for s in later)))]
    got = {r.clinic: [r.remissions, r.rescored, r.relapsed] for r in jobs.relapse_after_remission(spark, folder).collect()}
    assert got == dict(want)


def test_factors_maximise_the_partial_likelihood(spark, folder, times, born):
    got = {r.factor: r for r in jobs.remission_factors(spark, folder).collect()}
    sets = {r.itemID for r in jobs.diagnosis_code_lookup(spark, folder).collect() if r.code_set in ("bipolar", "personality")}
    onset = defaultdict(list)
    for r in jobs.problem_onset_dates(spark, folder).collect():
        if r.deleteFlag == 0 and r.asmtId in sets and r.onset_date:
            onset[r.patientId].append(r.onset_date)
    known = [r for (patient, _), r in times.items() if patient in born]
    x = np.array([[r.baseline, (r.index_date - born[r.patient_id]).days / 365.25, r.episode_no > 1,
                   any(d <= r.index_date for d in onset[r.patient_id])] for r in known], float)
    time = np.array([r.last_scored if r.remitted_on is None else r.remitted_on for r in known])
    remitted = np.array([r.remitted_on is not None for r in known])

    def likelihood(w):
        risk = x @ w
        return sum(risk[i] - math.log(np.exp(risk[time >= time[i]]).sum()) for i in np.flatnonzero(remitted))

    w = np.log([got[f].hazard_ratio for f in ("baseline", "age", "repeat", "other_condition")])
    best = likelihood(w)
    for k, factor in enumerate(("baseline", "age", "repeat", "other_condition")):
        step = np.zeros(4)
        step[k] = 0.01 * math.log(got[factor].high / got[factor].low) / (2 * 1.96)
        up, down = likelihood(w + step), likelihood(w - step)
        assert up < best and down < best and abs(up - down) < 1e-6
        assert got[factor].low < got[factor].hazard_ratio < got[factor].high


def test_no_fit_without_a_finite_maximum(spark):
    # Made-up pairs: every higher value remits earlier, so the weight could grow without end.
    pairs = spark.createDataFrame([(10 - k, True, float(k)) for k in range(9)], "time int, remitted boolean, x double")
    assert proportional_hazards(pairs, ["x"]) is None


def _log_likelihood(a, b, k, n):
    g = np.vectorize(math.lgamma)
    return (g(k + a) + g(n - k + b) - g(n + a + b) - g(np.full(len(k), a)) - g(np.full(len(k), b)) + g(np.full(len(k), a + b))).sum()


@pytest.mark.parametrize("seed", range(6))
def test_common_beta_is_the_likeliest(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(1, 400, 25)
    k = rng.binomial(n, rng.beta(2 + seed, 6, 25))
    mean, spread = common_beta(k, n)
    a, b = mean / spread, (1 - mean) / spread
    best = _log_likelihood(a, b, k, n)
    for da in (0.98, 1, 1.02):
        for db in (0.98, 1, 1.02):
            assert _log_likelihood(a * da, b * db, k, n) <= best + 1e-9


def test_rates_without_more_than_chance_between_them_are_pooled():
    assert common_beta(np.array([5, 10, 20]), np.array([10, 20, 40])) == (pytest.approx(0.5), 0.0)
    assert common_beta(np.array([0, 0]), np.array([3, 9])) == (0.0, 0.0)
    assert common_beta(np.array([1, 0, 1]), np.array([1, 1, 1])) == (pytest.approx(2 / 3), 0.0)
    assert common_beta(np.array([0, 9]), np.array([9, 9]))[1] == np.inf
