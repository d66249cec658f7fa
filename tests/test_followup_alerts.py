"""Follow-up alerts kept by a stream, against a plain loop over episodes and scored days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from carequal import jobs
from carequal.sources.tables import clinical_tables
from carequal.spec import add_months
from carequal.streaming import jobs as streams
from helpers import base_clinic

D = dt.date


def _expected(spark, folder, as_of, months, days):
    scored = defaultdict(list)
    for r in jobs.daily_phq_scores(spark, folder).filter("has_nonblank").collect():
        if r.visit_date <= as_of:
            scored[r.patient_id].append(r.visit_date)
    doctor = {r.pid: r.doctorId for r in clinical_tables(spark, folder).patients.collect()}
    rows = set()
    for r in jobs.episode_outcomes_all_history(spark, folder).collect():
        middle = add_months(r.index_date, months)
        first, end = middle - dt.timedelta(60), middle + dt.timedelta(60)
        alert = end - dt.timedelta(days)
        if max(alert, r.index_date) <= as_of and not any(first <= day <= alert for day in scored[r.patient_id]):
            answered = min((day for day in scored[r.patient_id] if alert < day <= end), default=None)
            rows.add((r.patient_id, r.index_date, doctor[r.patient_id], alert, end, answered))
    return rows


@pytest.mark.parametrize("months,days", [(6, 30), (12, 45)])
def test_alerts_follow_late_visits_and_the_calendar(spark, data_root, tmp_path, months, days):
    folder = str(data_root / "sf0.01")
    t = clinical_tables(spark, folder)
    visits = tmp_path / "visits"
    # Visits arrive in files by id, not by date, so each file holds visits from long ago.
    t.enc.repartition(4, "encounterID").write.parquet(str(visits))

    def alerts(as_of):
        found = streams.run_followup_alerts(spark, (str(visits), "*.parquet"), t, str(tmp_path / "table"), str(tmp_path / "progress"),
                                            as_of, months, days, files_per_batch=1).collect()
        assert len(found) == len(set(found))
        return {tuple(r) for r in found}

    # The second and third call find no new visits, but more alerts are due.
    counts = []
    for as_of in (D(2024, 3, 1), D(2025, 9, 15), D(2026, 12, 15)):
        got = alerts(as_of)
        assert got == _expected(spark, folder, as_of, months, days)
        counts.append(len(got))
    assert 0 < counts[0] < counts[1] < counts[2]


def test_a_late_score_withdraws_or_answers_an_alert(spark, tmp_path):
    c = base_clinic(spark)
    for pid in (1, 2):
        c.patient(pid)
        c.visit(pid, D(2025, 1, 10), ["15"], ["F32.1"])
    first = len(c.rows["enc"])
    c.visit(1, D(2025, 7, 1), ["3"])
    c.visit(2, D(2025, 9, 1), ["3"])
    t = c.tables()
    visits = tmp_path / "visits"

    def alerts(rows):
        spark.createDataFrame(rows, t.enc.schema).coalesce(1).write.mode("append").parquet(str(visits))
        return [(r.patient_id, r.answered_date) for r in streams.run_followup_alerts(
            spark, (str(visits), "*.parquet"), t, str(tmp_path / "table"), str(tmp_path / "progress"), D(2025, 12, 1)).collect()]

    assert sorted(alerts(c.rows["enc"][:first])) == [(1, None), (2, None)]
    assert alerts(c.rows["enc"][first:]) == [(2, D(2025, 9, 1))]
