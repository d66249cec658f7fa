"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

The folder holds one Parquet file or folder per source table
(``structhpi``, ``enc``, ``patients``, ...).  Every job returns a DataFrame;
jobs that also write (score history, typed tables, stream sinks) write under
the session's shared work folder (``spark.checkpoint.dir``) unless given a
path.  Defaults: run date 2026-12-15, the 6-month measure.
"""

from __future__ import annotations

import datetime as dt
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carequal.operators import episodes as ep
from carequal.operators import exclusions as ex
from carequal.operators import observations as ob
from carequal.operators import population as pop
from carequal.operators.followup import followup_band_matches
from carequal.operators.linkage import duplicate_people
from carequal.plans import audits, comparisons, history, measure, outcomes, pathways, publication, records, severity, staging
from carequal.plans.models import followup_attendance_model as _attendance_model
from carequal.plans.models import nonremission_risk_model as _risk_model
from carequal.plans.periods import followup_envelope
from carequal.session import fresh_path
from carequal.sources.ingest import ingest_clinical_tables
from carequal.sources.tables import clinical_tables
from carequal.spec import DEFAULT_AS_OF, add_months, as_date, measure_periods, month_range, spec_for
from carequal.streaming import jobs as streams

TREND_FIRST = dt.date(2025, 1, 1)
TREND_LAST = dt.date(2026, 12, 1)


def _source(spark: SparkSession, location: str, table: str) -> tuple[str, str]:
    """Stream source of one table: its folder of part files, or the tables folder and the table's file name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return str(path), "*.parquet"
    return location.rstrip("/"), f"{table}.parquet"


def _lasting_history(spark: SparkSession, months: int) -> str:
    """The score history that separate monthly runs share: a folder of the warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/score_history_{months}m"


# ---- sources -------------------------------------------------------------------------------

def clinical_tables_ingest(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Load the eleven tables with declared schemas, quarantine bad keyed rows, write typed tables."""
    return ingest_clinical_tables(spark, location, output or fresh_path(spark, "typed-tables"))


# ---- answers, codes and events -------------------------------------------------------------

def phq_score_answers(spark: SparkSession, location: str) -> DataFrame:
    """Every total-score answer with its visit, patient, date and parsed score."""
    return ob.phq_score_answers(clinical_tables(spark, location))


def phq_value_profile(spark: SparkSession, location: str) -> DataFrame:
    """How often each raw total-score text occurs and how it is read."""
    return audits.phq_value_profile(clinical_tables(spark, location))


def diagnosis_code_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Normalised ICD code and measure code set of every diagnosis item."""
    return ob.diagnosis_code_lookup(clinical_tables(spark, location).itemdetail)


def code_set_diagnoses(spark: SparkSession, location: str) -> DataFrame:
    """Visit diagnoses per code set and visit year: rows, visits, patients."""
    return audits.code_set_diagnoses(clinical_tables(spark, location))


def approx_distinct_diagnosed_patients(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct diagnosed patients per code set and year."""
    return audits.approx_distinct_diagnosed_patients(clinical_tables(spark, location))


def qualifying_phq_events(spark: SparkSession, location: str) -> DataFrame:
    """Distinct account-days with an elevated score and a depression diagnosis on one visit."""
    return ob.qualifying_phq_events(clinical_tables(spark, location))


def first_qualifying_event(spark: SparkSession, location: str) -> DataFrame:
    """Earliest qualifying event per account over all history."""
    return ep.first_qualifying_event(ob.qualifying_phq_events(clinical_tables(spark, location)))


def index_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Episode starts per account over all history."""
    return ep.index_episodes(ob.qualifying_phq_events(clinical_tables(spark, location)))


def episode_recurrence_summary(spark: SparkSession, location: str) -> DataFrame:
    """Accounts by number of episodes over all history."""
    return ep.episode_recurrence_summary(index_episodes(spark, location))


def daily_phq_scores(spark: SparkSession, location: str) -> DataFrame:
    """Per patient and day: smallest score prefix and whether a real answer exists."""
    return ob.daily_phq_scores(clinical_tables(spark, location))


def episode_outcomes_all_history(spark: SparkSession, location: str) -> DataFrame:
    """6- and 12-month outcome of every episode in all history."""
    return audits.episode_outcomes_all_history(clinical_tables(spark, location))


def patient_demographics(spark: SparkSession, location: str) -> DataFrame:
    """Episode accounts linked to their patients and person records."""
    return audits.patient_demographics(clinical_tables(spark, location))


def shared_account_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Account numbers held by more than one patient."""
    return pop.shared_account_numbers(clinical_tables(spark, location).patients)


# ---- population ----------------------------------------------------------------------------

def active_patient_users(spark: SparkSession, location: str) -> DataFrame:
    """Active patient user records."""
    return pop.active_patient_users(clinical_tables(spark, location).users)


def alive_at_period_end(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Per patient, alive at the end of the index window."""
    p = measure_periods(as_of, spec_for(months))
    return pop.alive_at_period_end(clinical_tables(spark, location).patients, p.index_end)


def age_band_patients(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """People born 5 to 18 years before the index window starts."""
    spec = spec_for(months)
    p = measure_periods(as_of, spec)
    return pop.age_band_patients(clinical_tables(spark, location).users, p.index_start,
                                 spec.age_min_years, spec.age_max_years)


def facility_name_filter(spark: SparkSession, location: str) -> DataFrame:
    """Facilities that may be credited, with their clinic key."""
    return pop.facility_name_filter(clinical_tables(spark, location).edi_facilities)


def provider_clinic_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Each patient credited to their provider's primary facility."""
    t = clinical_tables(spark, location)
    return pop.provider_clinic_attribution(t.patients.select("pid", "doctorId"), t.users, t.edi_facilities).select(
        "pid", "provider_id", "provider", "clinic_id", "clinic")


def patient_home_facility(spark: SparkSession, location: str) -> DataFrame:
    """Each patient's own facility next to the credited provider facility."""
    t = clinical_tables(spark, location)
    return pop.patient_home_facility(t.patients, t.users, t.edi_facilities)


def death_date_profile(spark: SparkSession, location: str) -> DataFrame:
    """Patients by death flag and death-date form."""
    return audits.death_date_profile(clinical_tables(spark, location).patients)


def registered_people(users: DataFrame) -> DataFrame:
    """Patients' records as ``id, last, first, born``."""
    return users.where("UserType = 3").select(
        F.col("uid").alias("id"), F.col("ulname").alias("last"), F.col("ufname").alias("first"), F.col("ptDob").alias("born"))


def duplicate_patients(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of patient records that are probably one person's, whose episodes are therefore split."""
    return duplicate_people(registered_people(clinical_tables(spark, location).users))


# ---- exclusions ----------------------------------------------------------------------------

def problem_onset_dates(spark: SparkSession, location: str) -> DataFrame:
    """Onset date of every standing problem."""
    t = clinical_tables(spark, location)
    return ex.problem_onset_dates(t.problemlist, t.enc)


def problem_visit_link(spark: SparkSession, location: str) -> DataFrame:
    """Each standing problem linked to the visit it was added on."""
    t = clinical_tables(spark, location)
    return ex.problem_visit_link(t.problemlist, t.enc)


def live_problems_as_of(spark: SparkSession, location: str, cutoff=dt.date(2025, 12, 31)) -> DataFrame:
    """Undeleted standing problems added on or before ``cutoff``."""
    return ex.live_problems_as_of(clinical_tables(spark, location).problemlist, cutoff)


def _problem_exclusions(spark, location, code_set, as_of, months):
    t = clinical_tables(spark, location)
    p = measure_periods(as_of, spec_for(months))
    return ex.problem_exclusions(t.problemlist, t.itemdetail, t.enc, code_set, p.index_end)


def bipolar_exclusions(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Patients excluded for a live bipolar problem."""
    return _problem_exclusions(spark, location, "bipolar", as_of, months)


def personality_exclusions(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Patients excluded for a live personality, psychotic or developmental problem."""
    return _problem_exclusions(spark, location, "personality", as_of, months)


def hospice_exclusions(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Patients excluded for a live hospice directive."""
    p = measure_periods(as_of, spec_for(months))
    return ex.hospice_exclusions(clinical_tables(spark, location).pt_adv_directives, p.index_end)


def palliative_exclusions(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Patients excluded for a palliative-care claim inside the index window."""
    t = clinical_tables(spark, location)
    p = measure_periods(as_of, spec_for(months))
    return ex.palliative_exclusions(t.edi_invoice, t.edi_inv_diagnosis, t.itemdetail, p.index_start, p.index_end)


# ---- the measures --------------------------------------------------------------------------

def _run(spark, location, months, as_of=DEFAULT_AS_OF, score_order="text") -> measure.MeasureRun:
    return measure.measure_run(clinical_tables(spark, location), months, as_of, score_order)


def episodes_in_window_6m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patients with an episode starting in the 6-month index window."""
    return measure.episodes_in_window(_run(spark, location, 6, as_of))


def episodes_in_window_12m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patients with an episode starting in the 12-month index window."""
    return measure.episodes_in_window(_run(spark, location, 12, as_of))


def followup_band_matches_6m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every candidate follow-up day of each 6-month episode patient."""
    run = _run(spark, location, 6, as_of)
    daily = ob.daily_phq_scores(run.tables, visit_dates=followup_envelope(run.periods, run.spec))
    return followup_band_matches(measure.episodes_in_window(run), daily, 6)


def latest_followup_6m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest follow-up score of each 6-month episode patient."""
    return measure.latest_followup_report(_run(spark, location, 6, as_of))


def latest_followup_12m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest follow-up score of each 12-month episode patient."""
    return measure.latest_followup_report(_run(spark, location, 12, as_of))


def remission_6m_patient_detail(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient-level list behind the 6-month measure."""
    return measure.patient_detail(_run(spark, location, 6, as_of))


def remission_12m_patient_detail(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient-level list behind the 12-month measure."""
    return measure.patient_detail(_run(spark, location, 12, as_of))


def patient_detail_preview(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, rows: int = 1000) -> DataFrame:
    """The first ``rows`` patients of the 6-month detail by patient id (a top-k, not a full sort)."""
    return remission_6m_patient_detail(spark, location, as_of).orderBy("patient_id").limit(rows)


def _scorecard(spark, location, months, as_of, history_path, score_order="text"):
    run = _run(spark, location, months, as_of, score_order)
    path = history_path or _lasting_history(spark, months)
    return history.publish_scorecard(run, path, "append")


def remission_6m_scorecard(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                           history_path: str | None = None) -> DataFrame:
    """The 6-month scorecard row, appended to its history."""
    return _scorecard(spark, location, 6, as_of, history_path)


def remission_12m_scorecard(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                            history_path: str | None = None) -> DataFrame:
    """The 12-month scorecard row, appended to its history."""
    return _scorecard(spark, location, 12, as_of, history_path)


def remission_6m_scorecard_numeric(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 6-month scorecard with follow-up scores compared as numbers."""
    return measure.scorecard(_run(spark, location, 6, as_of, "numeric"))


def remission_12m_scorecard_numeric(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 12-month scorecard with follow-up scores compared as numbers."""
    return measure.scorecard(_run(spark, location, 12, as_of, "numeric"))


def clinic_remission_rates_6m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Long-form 6-month counts and rates for every clinic."""
    return measure.clinic_remission_rates(_run(spark, location, 6, as_of))


def clinic_remission_rates_12m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Long-form 12-month counts and rates for every clinic."""
    return measure.clinic_remission_rates(_run(spark, location, 12, as_of))


def org_remission_rate_6m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pooled 6-month remission rate."""
    return measure.org_remission_rate(_run(spark, location, 6, as_of))


def org_remission_rate_12m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pooled 12-month remission rate."""
    return measure.org_remission_rate(_run(spark, location, 12, as_of))


def measure_funnel_6m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient counts at each step of the 6-month measure."""
    return measure.measure_funnel(_run(spark, location, 6, as_of))


def measure_funnel_12m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient counts at each step of the 12-month measure."""
    return measure.measure_funnel(_run(spark, location, 12, as_of))


def exclusion_reasons_6m(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which rules each 6-month in-window patient passes."""
    return measure.exclusion_reasons(_run(spark, location, 6, as_of))


def provider_remission_rates(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Remission counts and rates per provider."""
    return measure.provider_remission_rates(_run(spark, location, months, as_of))


def age_at_index_breakdown(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Remission counts and rates by age at the window start."""
    return measure.age_at_index_breakdown(_run(spark, location, months, as_of))


def followup_completion_rates(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Share of denominator patients with a follow-up score, per clinic and overall."""
    return measure.followup_completion_rates(_run(spark, location, months, as_of))


def remission_by_initial_severity(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                                  months: int = 6) -> DataFrame:
    """Remission counts and rates by the index visit's score band (10-14, 15-19, 20+)."""
    return outcomes.remission_by_initial_severity(_run(spark, location, months, as_of))


def clinic_episode_incidence(spark: SparkSession, location: str, first_month=None, last_month=None,
                             months: int = 6) -> DataFrame:
    """New depression episodes per clinic and month per 1,000 active patients of the measure's ages."""
    first = dt.date.fromisoformat(str(first_month)) if first_month else None
    last = dt.date.fromisoformat(str(last_month)) if last_month else None
    return outcomes.clinic_episode_incidence(clinical_tables(spark, location), spec_for(months), first, last)


def provider_panel_followup_gaps(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6,
                                 horizon_days: int = 30) -> DataFrame:
    """Outreach list per provider: eligible patients whose follow-up band closes soon with no score yet."""
    return outcomes.followup_outreach(clinical_tables(spark, location), months, as_of, horizon_days)


def remission_rate_trend(spark: SparkSession, location: str, first_month=TREND_FIRST,
                         last_month=TREND_LAST) -> DataFrame:
    """Clinic and overall rates for every run month in a range, both measures, long form."""
    return measure.remission_rate_trend(clinical_tables(spark, location), month_range(first_month, last_month))


def depression_response_rates(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Share of patients whose score at least halved by follow-up, per clinic and overall."""
    return severity.depression_response_rates(_run(spark, location, months, as_of))


def severity_adjusted_clinic_rates(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                                   months: int = 6) -> DataFrame:
    """Remissions per clinic against those expected from its patients' starting severity."""
    return severity.severity_adjusted_clinic_rates(_run(spark, location, months, as_of))


def time_to_remission_curve(spark: SparkSession, location: str) -> DataFrame:
    """How long episodes take to reach remission, by starting severity."""
    return severity.time_to_remission_curve(clinical_tables(spark, location))


def stabilised_clinic_rates(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Clinics' remission rates drawn towards the overall level, the more so the fewer patients they have."""
    return comparisons.stabilised_clinic_rates(_run(spark, location, months, as_of))


def matched_clinic_comparison(spark: SparkSession, location: str, months: int = 6) -> DataFrame:
    """Each clinic's remission rate beside that of the most similar patients of other clinics."""
    return comparisons.matched_clinic_comparison(clinical_tables(spark, location), months)


def remission_factors(spark: SparkSession, location: str) -> DataFrame:
    """What speeds up or slows down remission, each factor with the others held equal."""
    return comparisons.remission_factors(clinical_tables(spark, location))


def relapse_after_remission(spark: SparkSession, location: str) -> DataFrame:
    """How many remitted patients score high again within a year, per clinic and overall."""
    return comparisons.relapse_after_remission(clinical_tables(spark, location))


def safe_rate_tables(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Remission rates by clinic and starting severity for publication, with small groups hidden."""
    return publication.safe_rate_tables(_run(spark, location, months, as_of))


def care_pathways(spark: SparkSession, location: str, min_percent: float = 1) -> DataFrame:
    """Orders of diagnoses and scores that often precede remission."""
    return pathways.care_pathways(clinical_tables(spark, location), min_percent)


# ---- patients' records ---------------------------------------------------------------------

def stage_episodes(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Find all episodes once and store them for both measures."""
    return staging.stage_episodes(clinical_tables(spark, location), as_of, output or fresh_path(spark, "episodes"))


def diagnosed_patient_monitoring(spark: SparkSession, location: str) -> DataFrame:
    """Share of patients seen for depression who were scored in the same four months, per clinic."""
    return records.diagnosed_patient_monitoring(clinical_tables(spark, location))


def undiagnosed_elevated_scores(spark: SparkSession, location: str) -> DataFrame:
    """Visits with an elevated score that the measures miss for want of a listed diagnosis."""
    return records.undiagnosed_elevated_scores(clinical_tables(spark, location))


def patient_event_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Every patient's dated events in one list."""
    return records.patient_event_timeline(clinical_tables(spark, location))


def condition_periods(spark: SparkSession, location: str, gap_months: int = 14) -> DataFrame:
    """Continuous periods in which each of a patient's conditions was recorded."""
    return records.condition_periods(clinical_tables(spark, location), gap_months)


def deidentified_score_extract(spark: SparkSession, location: str, secret: str | None = None) -> DataFrame:
    """Scores of every episode without identities; without ``secret``, codes that no later run can repeat."""
    return records.deidentified_score_extract(clinical_tables(spark, location), secret or token_hex(32))


# ---- score history -------------------------------------------------------------------------

def scorecard_history_read(spark: SparkSession, location: str, as_of_dates: list[dt.date] | None = None,
                           history_path: str | None = None) -> DataFrame:
    """Build the 6-month history for a list of run dates, then read it newest first."""
    dates = as_of_dates or [m.replace(day=15) for m in month_range(TREND_FIRST, TREND_LAST)]
    path = history_path or fresh_path(spark, "score-history-6m")
    return history.append_runs(clinical_tables(spark, location), 6, dates, path)


def scorecard_replace_period(spark: SparkSession, location: str, history_path: str | None = None) -> DataFrame:
    """Rerun a period in replace mode: one history row per period, holding the last run."""
    dates = [dt.date(2026, 11, 15), dt.date(2026, 12, 15), dt.date(2026, 12, 15)]
    path = history_path or fresh_path(spark, "score-history-6m")
    return history.replace_period_runs(clinical_tables(spark, location), 6, dates, path)


def scorecard_backfill(spark: SparkSession, location: str, first_month=TREND_FIRST, last_month=TREND_LAST,
                       months: int = 6, history_path: str | None = None) -> DataFrame:
    """Fill the history for a range of run months; restartable without gaps or repeats."""
    path = history_path or fresh_path(spark, f"score-history-{months}m")
    return history.backfill_history(clinical_tables(spark, location), months, first_month, last_month, path)


def monthly_measure_run(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
                        history_6m: str | None = None, history_12m: str | None = None) -> DataFrame:
    """Both scorecards for one run date, each appended to its own history."""
    return history.monthly_measure_run(
        clinical_tables(spark, location), as_of,
        history_6m or _lasting_history(spark, 6), history_12m or _lasting_history(spark, 12))


def lasting_score_history(spark: SparkSession, location: str, run_dates: list[dt.date] | None = None,
                          target: str | None = None) -> DataFrame:
    """One lasting history table per measure, added to by a run for each date."""
    dates = run_dates or [add_months(DEFAULT_AS_OF, -n) for n in (2, 1, 0)]
    return history.lasting_score_history(clinical_tables(spark, location), dates,
                                         target or fresh_path(spark, "lasting-history"))


# ---- audits and dashboards -----------------------------------------------------------------

def referential_integrity_report(spark: SparkSession, location: str, horizon=dt.date(2026, 12, 31)) -> DataFrame:
    """Rows breaking the links the measures rely on, per check."""
    return audits.referential_integrity_report(clinical_tables(spark, location), horizon)


def phq_screening_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Share of visits with a recorded total score per clinic and month."""
    return audits.phq_screening_coverage(clinical_tables(spark, location))


def approx_screened_patients_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct screened patients per clinic and month."""
    return audits.approx_screened_patients_monthly(clinical_tables(spark, location))


def approx_phq_score_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of total scores per clinic."""
    return audits.approx_phq_score_quantiles(clinical_tables(spark, location))


# ---- streams -------------------------------------------------------------------------------

def phq_answers_stream_ingest(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stream the answers table, keep total-score answers joined to visits, append exactly once."""
    t = clinical_tables(spark, location)
    base = output or fresh_path(spark, "phq-answers-stream")
    return streams.run_phq_answers_ingest(spark, _source(spark, location, "structhpi"), t.enc, f"{base}/table",
                                          f"{base}/checkpoint")


def daily_phq_scores_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Per-day scores kept current as answers stream in."""
    t = clinical_tables(spark, location)
    base = output or fresh_path(spark, "daily-scores-stream")
    return streams.run_daily_scores(spark, _source(spark, location, "structhpi"), t.enc, t.users, f"{base}/table",
                                    f"{base}/checkpoint")


def qualifying_events_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Qualifying events maintained as visits stream in."""
    t = clinical_tables(spark, location)
    base = output or fresh_path(spark, "qualifying-events-stream")
    return streams.run_qualifying_events(spark, _source(spark, location, "enc"), t, f"{base}/table", f"{base}/checkpoint")


def episode_starts_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Episode starts kept current as qualifying events stream in."""
    t = clinical_tables(spark, location)
    base = output or fresh_path(spark, "episode-starts-stream")
    return streams.run_episode_starts(spark, _source(spark, location, "enc"), t, f"{base}/table", f"{base}/checkpoint")


def clinic_screening_counts_stream(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Running visit and screening counts per clinic and month as visits stream in."""
    t = clinical_tables(spark, location)
    base = output or fresh_path(spark, "screening-counts-stream")
    return streams.run_clinic_screening_counts(spark, _source(spark, location, "enc"), t, f"{base}/table",
                                               f"{base}/checkpoint")


def overdue_followup_alerts(spark: SparkSession, location: str, months: int = 6, days: int = 30, as_of=DEFAULT_AS_OF,
                            output: str | None = None) -> DataFrame:
    """Episodes whose follow-up band is about to close without a score, for their patients' providers."""
    t = clinical_tables(spark, location)
    base = output or fresh_path(spark, "followup-alerts-stream")
    return streams.run_followup_alerts(spark, _source(spark, location, "enc"), t, f"{base}/table", f"{base}/checkpoint",
                                       as_date(as_of), months, days)


# ---- models --------------------------------------------------------------------------------

def nonremission_risk_model(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk of not reaching remission for each current 6-month episode patient."""
    return _risk_model(clinical_tables(spark, location), as_of)


def followup_attendance_model(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Probability that each denominator patient has a follow-up score in their band."""
    return _attendance_model(clinical_tables(spark, location), as_of)
