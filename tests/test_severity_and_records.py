"""Stored episodes, lasting histories, restated rates and the extract without identities.

All people, dates and values are made up.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from carequal import jobs
from carequal.plans import history, measure, records, severity, staging
from carequal.sources.tables import clinical_tables
from helpers import D, as_bag, base_clinic


def test_measures_read_stored_episodes_with_unchanged_results(spark, data_root, tmp_path):
    t = clinical_tables(spark, str(data_root / "sf0.01"))
    path = str(tmp_path / "episodes")
    first = as_bag(staging.stage_episodes(t, D(2026, 12, 15), path).collect())
    again = staging.stage_episodes(t, D(2026, 12, 15), path)
    assert first == as_bag(again.collect()) == as_bag(staging.staged_episodes(spark, path).collect())
    for months in (6, 12):
        dates = [D(2026, 12, 15)]
        found = measure.patient_detail(measure.multi_month_run(t, months, dates)).collect()
        read = measure.patient_detail(measure.multi_month_run(t, months, dates, staged=again)).collect()
        assert found and as_bag(found) == as_bag(read)


def test_a_run_that_did_not_finish_is_not_read(spark, tmp_path):
    c = base_clinic(spark)
    c.patient(1)
    c.visit(1, D(2019, 3, 15), scores=["15"], codes=["F32.1"])
    path = str(tmp_path / "episodes")
    stored = as_bag(staging.stage_episodes(c.tables(), D(2020, 12, 15), path).collect())
    (tmp_path / "episodes" / "run=99990101T000000000000").mkdir()
    assert as_bag(staging.staged_episodes(spark, path).collect()) == stored


def test_lasting_history_keeps_earlier_rows(spark, data_root, tmp_path):
    folder, target = str(data_root / "sf0.01"), str(tmp_path / "history")
    first = as_bag(jobs.lasting_score_history(spark, folder, [D(2026, 11, 15)], target).collect())
    both = jobs.lasting_score_history(spark, folder, [D(2026, 12, 15)], target)
    rows = both.collect()
    assert not first - as_bag(rows)
    assert sorted({(r.months, r.report_start) for r in rows}) == [
        (6, D(2025, 7, 1)), (6, D(2025, 8, 1)), (12, D(2025, 6, 1)), (12, D(2025, 7, 1))]
    assert len(both.columns) == 17


def test_history_tables_exist_without_a_cohort(spark, tmp_path):
    assert history.lasting_score_history(base_clinic(spark).tables(), [D(2020, 12, 15)], str(tmp_path)).count() == 0
    assert (tmp_path / "6m").is_dir() and (tmp_path / "12m").is_dir()


def test_trend_of_one_month_equals_that_months_rates(spark, data_root):
    folder = str(data_root / "sf0.01")
    trend = jobs.remission_rate_trend(spark, folder, D(2026, 12, 1), D(2026, 12, 1))
    for months, clinics, overall in ((6, jobs.clinic_remission_rates_6m, jobs.org_remission_rate_6m),
                                     (12, jobs.clinic_remission_rates_12m, jobs.org_remission_rate_12m)):
        want = clinics(spark, folder).select("clinic", "numerator", "denominator", "rate").union(
            overall(spark, folder).select(F.lit("ALL"), "numerator", "denominator", "org_score"))
        got = trend.filter(F.col("months") == months).select("clinic", "numerator", "denominator", "rate")
        assert as_bag(got.collect()) == as_bag(want.collect())


def test_restated_rates_list_changed_and_one_sided_groups(spark):
    schema = "as_of_month date, months int, clinic string, numerator long, denominator long, rate decimal(5,2)"
    day = D(2026, 12, 1)
    old = spark.createDataFrame([(day, 6, "SAME", 1, 2, None), (day, 6, "MORE", 1, 2, None), (day, 6, "GONE", 0, 1, None)],
                                schema)
    new = spark.createDataFrame([(day, 6, "SAME", 1, 2, None), (day, 6, "MORE", 1, 3, None), (day, 12, "SAME", 1, 2, None)],
                                schema)
    got = {(r.months, r.clinic): (r.published_denominator, r.current_denominator)
           for r in history.restated_rates(old, new).collect()}
    assert got == {(6, "MORE"): (2, 3), (6, "GONE"): (1, None), (12, "SAME"): (None, 2)}


def test_curve_lets_patients_leave_who_stop_being_scored(spark):
    c = base_clinic(spark)
    scores = {1: [(D(2019, 1, 11), "3")], 2: [(D(2019, 1, 21), "9")], 3: [(D(2019, 1, 11), "8"), (D(2019, 1, 31), "4")],
              4: []}
    for pid, later in scores.items():
        c.patient(pid)
        c.visit(pid, D(2019, 1, 1), scores=["12"], codes=["F32.1"])
        for day, score in later:
            c.visit(pid, day, scores=[score])
    rows = {r.day: r for r in severity.time_to_remission_curve(c.tables()).filter("severity = 'ALL'").collect()}
    assert {day: (r.at_risk, r.remissions) for day, r in rows.items()} == {10: (3, 1), 30: (1, 1)}
    assert abs(rows[10].not_remitted - 2 / 3) < 1e-9 and rows[30].not_remitted == 0


def test_extract_codes_need_the_secret(spark):
    c = base_clinic(spark)
    c.patient(1, dob=D(2004, 2, 29))
    c.visit(1, D(2019, 2, 28), scores=["15"], codes=["F32.1"])
    c.visit(1, D(2020, 4, 28), scores=[" 7"])     # the last day, 14 months on
    c.visit(1, D(2020, 4, 29), scores=["5"])      # a day too late
    c.visit(1, D(2019, 5, 1), scores=["N/A"])     # unreadable
    c.patient(2, dob=D(1915, 1, 1))
    c.visit(2, D(2019, 3, 1), scores=["20"], codes=["F33.1"])
    got = records.deidentified_score_extract(c.tables(), "made-up secret")
    key = hashlib.sha256(b"made-up secret").digest()
    one, two = (hmac.new(key, pid, "sha256").hexdigest() for pid in (b"1", b"2"))
    assert as_bag(got.collect()) == as_bag([(one, 1, 2019, 15, 0, 15), (one, 1, 2019, 15, 425, 7), (two, 1, 2019, 90, 0, 20)])
    other = records.deidentified_score_extract(c.tables(), "another made-up secret").collect()
    assert not {r.person for r in other} & {one, two}


def _plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_missed_diagnoses_read_visits_once(spark, data_root):
    assert _plan(jobs.undiagnosed_elevated_scores(spark, str(data_root / "odd"))).count("Relation [encounterID#") == 1


def test_broken_links_are_counted_without_joins(spark, data_root):
    assert "Join" not in _plan(jobs.referential_integrity_report(spark, str(data_root / "odd")))


def test_a_monthly_run_finds_the_scores_of_both_measures_once(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr("carequal.plans.measure.phq_score_answers", None)
    clinic = clinical_tables(spark, str(data_root / "sf0.01"))
    assert history.monthly_measure_run(clinic, D(2026, 12, 15), f"{tmp_path}/6", f"{tmp_path}/12").count() > 0
