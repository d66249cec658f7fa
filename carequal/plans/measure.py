"""The remission measure as one DataFrame plan over any number of run months.

A run is a row of the periods frame.  Episodes, daily scores and exclusion
summaries do not depend on the run date, so they are computed once and tested
against every run's window with plain comparisons: scoring 24 months costs
about as much as scoring one.

Shuffles, at scale:

    answers + visits + diagnoses -> qualifying events      by visit id
    events                       -> episode starts         by account
    episodes x periods (broadcast, size = runs asked for)  no shuffle
    in-window patients + people, exclusions, follow-up     by patient id
    provider attribution                                   by provider id
    counts                                                 by run and clinic (tiny)
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carequal.functions.expressions import (
    completed_years,
    is_remission,
    norm_key,
    parse_text_date,
    rounded_rate,
    us_date_text,
)
from carequal.operators.episodes import index_episodes
from carequal.operators.exclusions import (
    hospice_summary,
    palliative_claim_days,
    problem_exclusion_summary,
    problem_excludes,
)
from carequal.operators.followup import attach_latest_followup, attach_latest_numeric_followup
from carequal.operators.observations import (
    account_patients,
    daily_numeric_scores,
    daily_phq_scores,
    phq_score_answers,
    qualifying_phq_events,
)
from carequal.operators.population import (
    facility_eligible,
    in_age_band,
    is_active_user,
    is_alive,
    provider_clinic_attribution,
)
from carequal.plans.periods import (
    PERIOD_COLUMNS,
    followup_envelope,
    index_envelope,
    periods_for,
    periods_frame,
)
from carequal.sources.tables import ClinicalTables
from carequal.spec import DEFAULT_AS_OF, SCORECARD_CLINICS, MeasureSpec, Period, spec_for

RULES = ("active", "alive", "in_age_band", "clinic_eligible",
         "no_bipolar", "no_personality", "no_hospice", "no_palliative")

DETAIL_COLUMNS = ("patient_id", "clinic", "provider", "account_no", "last_name", "first_name",
                  "initial_phq", "follow_up_date", "latest_phq_score", "remission")


@dataclass
class MeasureRun:
    """One remission measure scored for one or more run dates.

    ``score_order`` is ``"text"`` (the day's smallest score text, as the
    measure has always read it) or ``"numeric"`` (the day's smallest parseable
    score, ignoring answers that do not parse).  ``staged`` optionally holds
    episodes stored by an earlier step (see ``plans.staging``), and ``answers``
    total-score answers of all follow-up bands; they are then read instead of
    being found again.
    """

    tables: ClinicalTables
    spec: MeasureSpec
    periods: list[Period]
    score_order: str = "text"
    clinics: tuple[tuple[str, str], ...] = SCORECARD_CLINICS
    staged: DataFrame | None = None
    answers: DataFrame | None = None

    @property
    def spark(self):
        return self.tables.spark

    @cached_property
    def periods_df(self) -> DataFrame:
        return periods_frame(self.spark, self.periods)

    @cached_property
    def events(self) -> DataFrame:
        return qualifying_phq_events(self.tables, self.spec.elevated_above)

    @cached_property
    def episodes(self) -> DataFrame:
        if self.staged is not None:
            return self.staged.select("account_no", "episode_no", "index_date").distinct()
        return index_episodes(self.events, self.spec.episode_gap_months)

    @cached_property
    def in_window(self) -> DataFrame:
        """(run, patient) pairs whose account starts an episode in the run's index window.

        Episodes outside every window are dropped by a literal range first,
        then each remaining episode meets the (broadcast) runs whose window holds it.
        """
        lo, hi = index_envelope(self.periods)
        episodes = self.episodes.filter(F.col("index_date").between(F.lit(lo), F.lit(hi)))
        runs = self.periods_df.select("period_id", "index_start", "index_end")
        windowed = episodes.join(
            F.broadcast(runs), F.col("index_date").between(F.col("index_start"), F.col("index_end")), "inner",
        )
        accounts = account_patients(self.tables.patients).select(
            F.col("pid").alias("patient_id"), F.col("account_no").alias("acct"),
            F.col("ControlNo").alias("control_no"), "doctorId", "deceased", "deceasedDate",
        )
        return windowed.join(accounts, windowed["account_no"] == accounts["acct"], "inner").drop("acct")

    @cached_property
    def eligibility(self) -> DataFrame:
        """Every in-window patient with one boolean per rule and ``in_denominator``."""
        t = self.tables
        lo, hi = index_envelope(self.periods)
        people = t.users.select(
            F.col("uid"), F.col("ulname").alias("last_name"), F.col("ufname").alias("first_name"),
            F.col("ptDob").alias("dob"), "delFlag", "UserType", "status",
        )
        base = self.in_window.join(people, self.in_window["patient_id"] == people["uid"], "left").drop("uid")
        base = provider_clinic_attribution(base, t.users, t.edi_facilities)

        problems = problem_exclusion_summary(t.problemlist, t.itemdetail)
        hospice = hospice_summary(t.pt_adv_directives)
        # Palliative claims are matched to runs, not to the cohort: (patient, day) pairs
        # meet the broadcast run table, so the cohort plan is not evaluated twice.
        palliative_days = palliative_claim_days(t.edi_invoice, t.edi_inv_diagnosis, t.itemdetail, (lo, hi))
        runs = self.periods_df.select("period_id", F.col("index_start").alias("run_start"),
                                      F.col("index_end").alias("run_end"))
        palliative_hits = (
            palliative_days.join(F.broadcast(runs),
                                 F.col("service_date").between(F.col("run_start"), F.col("run_end")), "inner")
            .select("period_id", "patient_id").distinct()
            .withColumn("palliative_claim", F.lit(True))
        )

        s = self.spec
        end = F.col("index_end")
        flagged = (
            base.join(problems, "patient_id", "left")
            .join(hospice, "patient_id", "left")
            .join(palliative_hits, ["period_id", "patient_id"], "left")
            .select(
                "period_id", "index_start", "index_end", "patient_id", "account_no", "index_date",
                "episode_no", "control_no", "provider_id", "provider", "clinic_id", "clinic",
                norm_key("clinic").alias("clinic_key"), "last_name", "first_name", "dob",
                is_active_user(F.col("delFlag"), F.col("UserType"), F.col("status")).alias("active"),
                is_alive(F.col("deceased"), parse_text_date("deceasedDate"), end).alias("alive"),
                in_age_band(F.col("dob"), F.col("index_start"), s.age_min_years, s.age_max_years).alias("in_age_band"),
                facility_eligible(F.col("clinic")).alias("clinic_eligible"),
                (~problem_excludes(F.col("bipolar_blank"), F.col("bipolar_first"), end)).alias("no_bipolar"),
                (~problem_excludes(F.col("personality_blank"), F.col("personality_first"), end)).alias("no_personality"),
                (~F.coalesce(F.col("first_hospice") <= end, F.lit(False))).alias("no_hospice"),
                F.col("palliative_claim").isNull().alias("no_palliative"),
            )
        )
        passes = F.lit(True)
        for rule in RULES:
            passes = passes & F.col(rule)
        return flagged.withColumn("in_denominator", passes)

    def with_followup(self, frame: DataFrame, keys: list[str]) -> DataFrame:
        """Add the latest follow-up (date, score text, remission) to each row of ``frame``."""
        t, s = self.tables, self.spec
        answers = self.answers
        if answers is None:
            answers = phq_score_answers(t, visit_dates=followup_envelope(self.periods, s))
        if self.score_order == "numeric":
            out = attach_latest_numeric_followup(frame, daily_numeric_scores(t, answers), s.months, keys,
                                                 s.followup_tolerance_days)
            return out.withColumn("latest_score", F.coalesce(F.col("latest_value").cast("string"), F.lit(""))) \
                .withColumn("remission", F.coalesce(F.col("latest_value") < s.remission_below, F.lit(False))) \
                .drop("latest_value")
        if self.score_order != "text":
            raise ValueError(f"unknown score_order {self.score_order!r}")
        out = attach_latest_followup(frame, daily_phq_scores(t, answers), s.months, keys, s.followup_tolerance_days)
        return out.withColumn("remission", is_remission(F.col("latest_score"), s.remission_below))

    @cached_property
    def detail(self) -> DataFrame:
        """Denominator patients of every run, with clinic, provider, dates and latest score.

        Follow-up is looked up only for patients who pass every rule.
        """
        eligible = self.eligibility.filter("in_denominator")
        return self.with_followup(eligible, ["period_id", "patient_id"]).select(
            "period_id", "index_start", "index_end", "patient_id", "clinic", "clinic_key", "provider",
            "provider_id", F.col("control_no").alias("account_no"), "last_name", "first_name", "dob",
            "index_date", "episode_no", us_date_text("index_date").alias("initial_phq"),
            F.col("follow_up_date").alias("follow_up"),
            us_date_text("follow_up_date").alias("follow_up_date"),
            F.col("latest_score").alias("latest_phq_score"),
            "remission",
        )

    def with_periods(self, df: DataFrame, *columns: str) -> DataFrame:
        """Attach run columns (as_of, months, the four dates, date_span) by run id."""
        runs = self.periods_df.select("period_id", *columns)
        return df.join(F.broadcast(runs), "period_id", "inner")

    @cached_property
    def clinic_counts(self) -> DataFrame:
        """Numerator and denominator per run and clinic key (the detail's only aggregation)."""
        return self.detail.groupBy("period_id", "clinic_key").agg(
            F.count_if("remission").alias("numerator"),
            F.count("*").alias("denominator"),
        )

    @cached_property
    def clinic_rates(self) -> DataFrame:
        """Long form: one row per run and clinic, with the run's pooled org score on each row."""
        per_run = Window.partitionBy("period_id")
        rates = self.clinic_counts.select(
            "period_id", F.col("clinic_key").alias("clinic"), "numerator", "denominator",
            rounded_rate("numerator", "denominator").alias("rate"),
            rounded_rate(F.sum("numerator").over(per_run), F.sum("denominator").over(per_run)).alias("org_score"),
        )
        return self.with_periods(rates, *PERIOD_COLUMNS, "as_of", "run_month", "months")

    @cached_property
    def org_rates(self) -> DataFrame:
        """One row per run with a non-empty cohort: pooled numerator, denominator and rate."""
        pooled = self.clinic_counts.groupBy("period_id").agg(
            F.sum("numerator").alias("numerator"), F.sum("denominator").alias("denominator"),
        ).withColumn("org_score", rounded_rate("numerator", "denominator"))
        return self.with_periods(pooled, *PERIOD_COLUMNS, "as_of", "run_month", "months")

    @cached_property
    def scorecards(self) -> DataFrame:
        """One scorecard row per run with a non-empty cohort; a listed clinic without patients is NULL.

        Counts add up, so the clinic counts are aggregated once more per run for
        the pooled rate and the pivot; an empty cohort leaves no group and no row.
        """
        aggs = [F.sum("numerator").alias("_n"), F.sum("denominator").alias("_d")]
        for column, key in self.clinics:
            aggs.append(F.max(F.when(F.col("clinic_key") == key,
                                     rounded_rate("numerator", "denominator"))).alias(column))
        pivot = self.clinic_counts.groupBy("period_id").agg(*aggs)
        cards = pivot.select(
            "period_id", rounded_rate("_n", "_d").alias("org_score"), *[c for c, _ in self.clinics],
        )
        return self.with_periods(cards, *PERIOD_COLUMNS, "as_of", "run_month", "months")

    def scorecard_columns(self) -> list[str]:
        return [*PERIOD_COLUMNS, "org_score", *[c for c, _ in self.clinics]]


def measure_run(tables: ClinicalTables, months: int = 6, as_of: dt.date | str = DEFAULT_AS_OF,
                score_order: str = "text") -> MeasureRun:
    """The measure with a ``months`` follow-up for a single run date."""
    spec = spec_for(months)
    return MeasureRun(tables, spec, periods_for([as_of], spec), score_order)


def multi_month_run(tables: ClinicalTables, months: int, as_of_dates: list[dt.date],
                    score_order: str = "text", staged: DataFrame | None = None,
                    answers: DataFrame | None = None) -> MeasureRun:
    """The measure scored for many run dates in one plan."""
    spec = spec_for(months)
    return MeasureRun(tables, spec, periods_for(as_of_dates, spec), score_order, staged=staged, answers=answers)


def patient_detail(run: MeasureRun) -> DataFrame:
    return run.detail.select(*DETAIL_COLUMNS)


def scorecard(run: MeasureRun) -> DataFrame:
    return run.scorecards.select(*run.scorecard_columns())


def clinic_remission_rates(run: MeasureRun) -> DataFrame:
    return run.clinic_rates.select(
        "clinic", "numerator", "denominator", "rate", "org_score", "index_start", "index_end",
        "report_start", "report_end", "date_span",
    )


def remission_rate_trend(t: ClinicalTables, as_of_dates: list[dt.date]) -> DataFrame:
    """Clinic and overall (``ALL``) counts and rates of both measures for every run date, long form."""
    columns = (F.col("run_month").alias("as_of_month"), "months", "clinic", "numerator", "denominator", "rate")
    out = None
    for months in (6, 12):
        run = multi_month_run(t, months, as_of_dates)
        overall = run.org_rates.withColumn("clinic", F.lit("ALL")).withColumnRenamed("org_score", "rate")
        part = run.clinic_rates.select(*columns).unionByName(overall.select(*columns))
        out = part if out is None else out.unionByName(part)
    return out


def org_remission_rate(run: MeasureRun) -> DataFrame:
    return run.org_rates.select("numerator", "denominator", "org_score", "report_start", "report_end")


def episodes_in_window(run: MeasureRun) -> DataFrame:
    return run.in_window.select("patient_id", "account_no", "index_date")


def latest_followup_report(run: MeasureRun) -> DataFrame:
    """Latest follow-up of every in-window patient, before population rules and exclusions."""
    win = run.in_window.select("period_id", "patient_id", "account_no", "index_date")
    return run.with_followup(win, ["period_id", "patient_id"]).select(
        "patient_id", "account_no", "index_date", "follow_up_date", "latest_score", "remission")


def exclusion_reasons(run: MeasureRun) -> DataFrame:
    return run.eligibility.select("patient_id", "account_no", "index_date", *RULES, "in_denominator")


def measure_funnel(run: MeasureRun) -> DataFrame:
    """Patient counts at each step, from qualifying events to numerator, for auditing the rules.

    Each ``fails_*`` step counts in-window patients failing that rule on its
    own, so those counts overlap.  The rule and denominator steps come from
    one pass over the in-window patients with their follow-up attached (a
    row's follow-up depends on that row alone, so the denominator counts equal
    the patient detail's); all steps are global counts (partial aggregates).
    """
    listed = [key for _, key in run.clinics]
    fails = ("fails_active", "fails_alive", "fails_age", "fails_facility",
             "fails_bipolar", "fails_personality", "fails_hospice", "fails_palliative")
    counted = F.col("in_denominator")
    cohort = run.with_followup(run.eligibility, ["period_id", "patient_id"])
    parts = [
        (run.events, [("qualifying_events", F.count("*"))]),
        (run.episodes, [("episodes_all_history", F.count("*"))]),
        (cohort, [
            ("in_window", F.count("*")),
            *[(name, F.count_if(~F.col(rule))) for rule, name in zip(RULES, fails)],
            ("denominator", F.count_if(counted)),
            ("unlisted_clinic",
             F.count_if(counted & ~F.coalesce(F.col("clinic_key").isin(*listed), F.lit(False)))),
            ("with_followup", F.count_if(counted & F.col("follow_up_date").isNotNull())),
            ("numerator", F.count_if(counted & F.col("remission"))),
        ]),
    ]
    out = None
    for df, steps in parts:
        stacked = ", ".join(f"'{name}', `{name}`" for name, _ in steps)
        long = df.agg(*[expr.alias(name) for name, expr in steps]).selectExpr(
            f"stack({len(steps)}, {stacked}) as (step, patients)")
        out = long if out is None else out.unionByName(long)
    return out


def age_at_index_breakdown(run: MeasureRun) -> DataFrame:
    """Remission counts and rates by completed age at the start of the index window."""
    aged = run.detail.withColumn("age_years", completed_years("dob", "index_start"))
    return aged.groupBy("age_years").agg(
        F.count("*").alias("denominator"), F.count_if("remission").alias("numerator"),
    ).select("age_years", "denominator", "numerator", rounded_rate("numerator", "denominator").alias("rate"))


def provider_remission_rates(run: MeasureRun) -> DataFrame:
    """Remission counts and rates per provider; provider counts add up to the overall counts."""
    return run.detail.groupBy("provider_id").agg(
        F.max("provider").alias("provider"), F.max("clinic").alias("clinic"),
        F.count_if("remission").alias("numerator"), F.count("*").alias("denominator"),
    ).withColumn("rate", rounded_rate("numerator", "denominator"))


def followup_completion_rates(run: MeasureRun) -> DataFrame:
    """Share of denominator patients with any follow-up score, per clinic key and overall (``ALL``)."""
    d = run.detail
    per_clinic = d.groupBy(F.col("clinic_key").alias("clinic")).agg(
        F.count("*").alias("denominator"), F.count_if(F.col("follow_up").isNotNull()).alias("with_followup"),
    )
    overall = per_clinic.groupBy().agg(
        F.sum("denominator").alias("denominator"), F.sum("with_followup").alias("with_followup"),
    ).filter(F.col("denominator") > 0).select(F.lit("ALL").alias("clinic"), "denominator", "with_followup")
    return per_clinic.unionByName(overall).withColumn(
        "completion_rate", rounded_rate("with_followup", "denominator"))
