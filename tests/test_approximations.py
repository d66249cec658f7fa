"""Approximate dashboard queries stay within their stated error of exact answers computed in DuckDB."""

from __future__ import annotations

import pytest

from carequal import jobs
from carequal.reference_sql import PHQ_FILTER, PROVIDER_CLINIC_ATTRIBUTION, reference_queries, score_of
from helpers import duck_views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = data_root / request.param
    return str(folder), duck_views(folder)


def test_screened_patients_estimate_within_five_percent(spark, dataset):
    folder, con = dataset
    exact = dict(((r[0], r[1]), (r[2], r[3])) for r in con.sql(f"""
        WITH pa AS ({PROVIDER_CLINIC_ATTRIBUTION}),
        s AS (SELECT DISTINCT h.encounterId FROM structhpi h
              WHERE {PHQ_FILTER} AND h.value IS NOT NULL AND rtrim(h.value) <> '')
        SELECT upper(rtrim(pa.clinic)), CAST(date_trunc('month', e.date) AS DATE),
               count(DISTINCT e.patientID) FILTER (WHERE s.encounterId IS NOT NULL), count(DISTINCT e.encounterID)
        FROM enc e JOIN pa ON pa.pid = e.patientID LEFT JOIN s ON s.encounterId = e.encounterID
        WHERE e.date IS NOT NULL GROUP BY 1, 2""").fetchall() if r[2] > 0)
    got = {(r.clinic, r.visit_month): (r.screened_patients, r.visits)
           for r in jobs.approx_screened_patients_monthly(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, (estimate, visits) in got.items():
        true_patients, true_visits = exact[key]
        assert visits == true_visits
        assert abs(estimate - true_patients) <= 0.05 * true_patients


def test_diagnosed_patients_estimate_within_five_percent(spark, dataset):
    folder, con = dataset
    exact = {(r[0], r[1]): (r[2], r[4]) for r in con.sql(reference_queries()["code_set_diagnoses"]).fetchall()}
    got = {(r.code_set, r.visit_year): (r.diagnosis_rows, r.patients_estimate)
           for r in jobs.approx_distinct_diagnosed_patients(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, (rows, estimate) in got.items():
        assert rows == exact[key][0]
        assert abs(estimate - exact[key][1]) <= 0.05 * exact[key][1]


def test_score_quantiles_within_one_percent_of_rank(spark, dataset):
    folder, con = dataset
    hist = {}
    for clinic, score, n in con.sql(f"""
        WITH pa AS ({PROVIDER_CLINIC_ATTRIBUTION}),
        a AS (SELECT e.patientID AS pid, {score_of('h.value')} AS s FROM structhpi h
              JOIN enc e ON e.encounterID = h.encounterId
              WHERE {PHQ_FILTER} AND h.value IS NOT NULL AND rtrim(h.value) <> '')
        SELECT upper(rtrim(pa.clinic)), a.s, count(*) FROM a JOIN pa ON pa.pid = a.pid
        WHERE a.s BETWEEN 0 AND 27 GROUP BY 1, 2""").fetchall():
        hist.setdefault(clinic, {})[score] = n
    got = {r.clinic: r for r in jobs.approx_phq_score_quantiles(spark, folder).collect()}
    assert got.keys() == hist.keys()
    for clinic, counts in hist.items():
        total = sum(counts.values())
        assert got[clinic].answers == total
        for q, value in ((0.5, got[clinic].p50), (0.9, got[clinic].p90)):
            below = sum(n for s, n in counts.items() if s < value)
            first, last = below + 1, below + counts.get(value, 0)
            target = q * total
            assert first - 0.01 * total <= target <= last + 0.01 * total
