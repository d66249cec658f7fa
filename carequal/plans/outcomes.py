"""Outcome reports beside the scorecards: remission by starting severity, and episode incidence.

Both reuse the measure's building blocks (qualifying events, episodes, the
patient detail, provider attribution) and end in aggregates keyed by a small
number of groups, so their shuffles are partial aggregates and joins by patient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequal.functions.expressions import norm_key, rate_per_thousand, rounded_rate
from carequal.operators.episodes import index_episodes
from carequal.operators.followup import band_end, band_start
from carequal.operators.observations import (
    account_patients,
    daily_phq_scores,
    index_day_scores,
    phq_score_answers,
    qualifying_phq_events,
)
from carequal.operators.population import in_age_band, is_active_user, provider_clinic_attribution
from carequal.plans.measure import MeasureRun
from carequal.plans.periods import index_envelope
from carequal.sources.tables import ClinicalTables
from carequal.spec import REMISSION_6M, MeasureSpec, Period, add_months, as_date, spec_for

# Total-score bands of the index visit: lower bound and label, highest band first.
SEVERITY_BANDS: tuple[tuple[int, str], ...] = ((20, "20+"), (15, "15-19"), (10, "10-14"))


def severity_band(score: Column) -> Column:
    """Band label of an index score; scores below the lowest band read ``below 10``."""
    expr = None
    for low, label in SEVERITY_BANDS:
        expr = F.when(score >= low, label) if expr is None else expr.when(score >= low, label)
    return expr.otherwise(f"below {SEVERITY_BANDS[-1][0]}")


def remission_by_initial_severity(run: MeasureRun) -> DataFrame:
    """Denominator, numerator and remission rate per run and index-score band.

    The index score is the highest elevated score on the account's qualifying
    visits of the index day.  Every denominator patient's index date is such a
    day, so each patient falls in exactly one band and the bands add up to the
    scorecard's pooled counts.  Scores are only looked up for days inside the
    runs' index windows (a literal range pushed to the visit scan).
    """
    scores = index_day_scores(run.tables, run.spec.elevated_above, index_envelope(run.periods))
    scores = scores.select(F.col("account_no").alias("score_account"), "event_date", "index_score")
    detail = run.detail.select("period_id", norm_key("account_no").alias("account_key"), "index_date", "remission")
    banded = detail.join(
        scores,
        (detail["account_key"] == scores["score_account"]) & (detail["index_date"] == scores["event_date"]),
        "inner",
    ).withColumn("severity_band", severity_band(F.col("index_score")))
    counts = banded.groupBy("period_id", "severity_band").agg(
        F.count("*").alias("denominator"), F.count_if("remission").alias("numerator"),
    ).withColumn("rate", rounded_rate("numerator", "denominator"))
    return run.with_periods(counts, "report_start", "report_end").select(
        "severity_band", "denominator", "numerator", "rate", "report_start", "report_end",
    )


def clinic_episode_incidence(t: ClinicalTables, spec: MeasureSpec = REMISSION_6M,
                             first_month: dt.date | None = None,
                             last_month: dt.date | None = None) -> DataFrame:
    """New depression episodes per clinic and month, per 1,000 active patients of the measure's ages.

    A clinic's patients in a month are the distinct patients with a dated
    visit that month whose user record is active, who are in the measure's
    age band on the first of the month, and whose provider is credited to the
    clinic.  New episodes count those of them whose account starts an episode
    (over all history) that month; an episode start is itself a visit, so the
    counted patients are part of the population.  ``first_month`` and
    ``last_month`` optionally bound the months (pushed to the visit scan);
    episodes are always chained over all history.

    Visits reach the patient join as distinct (patient, month) pairs after a
    map-side partial aggregate, so a patient with a huge share of visits adds
    at most one row per month.
    """
    visits = t.enc.filter(F.col("date").isNotNull())
    if first_month is not None:
        visits = visits.filter(F.col("date") >= F.lit(first_month.replace(day=1)))
    if last_month is not None:
        visits = visits.filter(F.col("date") < F.add_months(F.lit(last_month.replace(day=1)), 1))
    seen = visits.select(F.col("patientID").alias("pid"), F.trunc("date", "month").alias("month")).distinct()

    people = t.users.filter(is_active_user(F.col("delFlag"), F.col("UserType"), F.col("status"))).select(
        F.col("uid"), F.col("ptDob").alias("dob"))
    credited = provider_clinic_attribution(t.patients.select(F.col("pid").alias("patient"), "doctorId"),
                                           t.users, t.edi_facilities).select("patient", "clinic")
    population = (
        seen.join(people, seen["pid"] == people["uid"], "inner")
        .filter(in_age_band(F.col("dob"), F.col("month"), spec.age_min_years, spec.age_max_years))
        .join(credited, F.col("pid") == credited["patient"], "inner")
        .select("pid", "month", norm_key("clinic").alias("clinic"))
    )

    episodes = index_episodes(qualifying_phq_events(t, spec.elevated_above), spec.episode_gap_months)
    accounts = account_patients(t.patients).select(F.col("pid").alias("holder"), F.col("account_no").alias("acct"))
    starts = (
        episodes.join(accounts, episodes["account_no"] == accounts["acct"], "inner")
        .select("holder", F.trunc("index_date", "month").alias("start_month"))
        .distinct()
        .withColumn("new_episode", F.lit(True))
    )
    flagged = population.join(
        starts, (population["pid"] == starts["holder"]) & (population["month"] == starts["start_month"]), "left",
    )
    counts = flagged.groupBy("clinic", "month").agg(
        F.count("*").alias("active_patients"),
        F.count_if(F.col("new_episode").isNotNull()).alias("new_episodes"),
    )
    return counts.select(
        "clinic", "month", "active_patients", "new_episodes",
        rate_per_thousand("new_episodes", "active_patients").alias("per_1000"),
    )


def followup_outreach(t: ClinicalTables, months: int, as_of: dt.date | str, horizon_days: int = 30) -> DataFrame:
    """Per provider, eligible episode patients whose follow-up band closes within ``horizon_days``
    of ``as_of`` and who have no real score in the band on or before ``as_of``.

    The episodes considered are those whose band (index date + N months, plus or
    minus the tolerance) ends between ``as_of`` and ``as_of + horizon_days``.
    They are scored like a measure run with a window that ends on ``as_of``, so
    the population rules and exclusions, deaths among them, hold as of that
    date.  Scores recorded after ``as_of`` are ignored, so a past run date
    gives the list as it stood then.

    Columns: provider_id, provider, clinic, patient_id, last_name, first_name,
    index_date, band_start, band_end, days_left (days from ``as_of`` to the
    band's last day).  The score check is an anti join partitioned by patient
    with a range test, never a nested loop.
    """
    spec = spec_for(months)
    as_of = as_date(as_of)
    tol = dt.timedelta(days=spec.followup_tolerance_days)
    last_close = as_of + dt.timedelta(days=horizon_days)
    # Month-end clamping moves index date + N months by at most three days.
    slack = dt.timedelta(days=3)
    lo = add_months(as_of - tol, -months) - slack
    run = MeasureRun(t, spec, [Period(as_of, months, lo, as_of, lo, as_of)])

    closing = (
        run.eligibility.filter("in_denominator")
        .select("provider_id", "provider", "clinic", "patient_id", "last_name", "first_name", "index_date")
        .withColumn("band_start", band_start(F.col("index_date"), months, spec.followup_tolerance_days))
        .withColumn("band_end", band_end(F.col("index_date"), months, spec.followup_tolerance_days))
        .filter(F.col("band_end").between(F.lit(as_of), F.lit(last_close)))
    )
    answers = phq_score_answers(t, visit_dates=(add_months(lo, months) - tol, as_of))
    scored_days = daily_phq_scores(t, answers).filter("has_nonblank").select(
        F.col("patient_id").alias("_scored_patient"), F.col("visit_date").alias("_scored_day"))
    scored = (closing["patient_id"] == scored_days["_scored_patient"]) & scored_days["_scored_day"].between(
        closing["band_start"], F.lit(as_of))
    return closing.join(scored_days, scored, "left_anti").withColumn(
        "days_left", F.datediff(F.col("band_end"), F.lit(as_of)))
