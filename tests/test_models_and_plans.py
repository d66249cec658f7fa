"""Models learn a planted signal; measure plans stay on the JVM and push filters into scans."""

from __future__ import annotations

import contextlib
import io
import random

import pytest

from carequal import jobs
from carequal.plans import measure
from carequal.plans.models import (
    FEATURES,
    episode_features,
    fit_logistic,
    open_cohort,
    positive_probability,
    training_set,
)
from carequal.sources.tables import clinical_tables
from helpers import D, base_clinic


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, by rank."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_logistic_model_recovers_planted_signal_on_held_out_rows(spark):
    # Made-up episodes: a high index score and many prior visits raise the odds of the label.
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        f = {name: float(rng.randrange(0, 10)) for name in FEATURES}
        f["index_score"] = float(rng.randrange(10, 28))
        logit = 0.4 * (f["index_score"] - 18) + 0.3 * (f["visit_days_prior_year"] - 5)
        label = 1.0 if rng.random() < 1 / (1 + 2.718281828 ** -logit) else 0.0
        rows.append((i, label, *[f[n] for n in FEATURES]))
    df = spark.createDataFrame(rows, ["row_id", "label", *FEATURES])
    train, held_out = df.filter("row_id % 5 != 0"), df.filter("row_id % 5 = 0")
    model = fit_logistic(train, "label")
    scored = positive_probability(model, held_out, "p").select("p", "label").collect()
    assert _auc([(r.p, r.label) for r in scored]) > 0.8


def test_models_score_open_followups_and_learn_from_closed_ones(spark):
    # Made-up patients by the start of their episode, for a run on 2020-12-15.
    starts = {1: D(2020, 4, 20), 2: D(2020, 12, 1),        # follow-up band still open, or ahead
              3: D(2020, 4, 15), 4: D(2019, 3, 1),         # band closed: outcome known
              5: D(2020, 12, 20)}                          # not yet started on the run date
    c = base_clinic(spark)
    for pid, day in starts.items():
        c.patient(pid)
        c.visit(pid, day, scores=["16"], codes=["F32.1"])
    c.patient(6, deceased=1, deceased_date="2020-09-01")
    c.visit(6, D(2020, 5, 1), scores=["16"], codes=["F32.1"])
    c.patient(7, dob=D(1980, 1, 1))                        # older than the measure's patients
    c.visit(7, D(2019, 3, 1), scores=["16"], codes=["F32.1"])
    c.visit(4, D(2019, 9, 1), scores=["3"])
    t, as_of = c.tables(), D(2020, 12, 15)
    assert {r.patient_id for r in open_cohort(t, as_of).collect()} == {1, 2}
    learned = {r.patient_id: (r.attended, r.not_remitted) for r in training_set(t, as_of).collect()}
    assert learned == {3: (0, 1), 4: (1, 0)}


def test_features_hold_nothing_from_after_the_start(spark):
    start = D(2019, 3, 15)
    c = base_clinic(spark)
    c.patient(1, dob=D(2004, 3, 16))
    c.visit(1, start, scores=["12", "17"], codes=["F32.1"])
    for day in (D(2019, 1, 2), D(2019, 1, 2), D(2018, 12, 1), D(2017, 1, 1)):
        c.visit(1, day)
    c.claim(1, D(2019, 2, 1))
    c.problem(1, "F41.1", "2018-05-01")
    episode = spark.createDataFrame([(1, start, 1)], "patient_id long, index_date date, episode_no int")
    before = episode_features(c.tables(), episode).select(*FEATURES).collect()
    assert before == [(17, 14, 1, 2, 1, 1)]
    c.visit(1, D(2019, 3, 16), scores=["27"], codes=["F33.1"])
    c.claim(1, D(2019, 3, 16))
    c.problem(1, "F41.1", "2019-03-16")
    assert episode_features(c.tables(), episode).select(*FEATURES).collect() == before


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_measure_plan_has_no_python_and_pushes_filters(spark, data_root):
    t = clinical_tables(spark, str(data_root / "sf0.001"))
    run = measure.measure_run(t, 6, D(2026, 12, 15))
    text = _plan(measure.scorecard(run))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "CartesianProduct" not in text
    assert "EqualTo(catId,257803)" in text and "EqualTo(itemId,12325)" in text


def test_followup_reads_only_visits_near_the_band(spark, data_root):
    t = clinical_tables(spark, str(data_root / "sf0.001"))
    run = measure.measure_run(t, 6, D(2026, 12, 15))
    text = _plan(measure.patient_detail(run))
    # index window 2025 plus 6 months, widened by 60 days on each side
    assert "GreaterThanOrEqual(date,2025-05-02)" in text and "LessThanOrEqual(date,2026-08-29)" in text


def test_user_scan_reads_only_needed_columns(spark, data_root):
    t = clinical_tables(spark, str(data_root / "sf0.001"))
    run = measure.measure_run(t, 6, D(2026, 12, 15))
    text = _plan(measure.org_remission_rate(run))
    blocks = [b for b in text.split("\n\n") if "users.parquet" in b and "ReadSchema" in b]
    assert blocks
    for block in blocks:
        schema = block[block.index("ReadSchema: struct<") + 19:].split(">")[0]
        assert len(schema.split(",")) < 8


@pytest.mark.parametrize("job", [jobs.nonremission_risk_model, jobs.followup_attendance_model])
def test_predictions_leave_no_table_to_read_again(spark, data_root, job):
    plan = job(spark, str(data_root / "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan
