"""Outcomes read against how severe each episode was at its start.

An episode's baseline is the highest score recorded on its first day, over all
patients with its account number.  The reports end in small groups (clinic,
severity band, day of follow-up), so their windows run over aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carequal.functions.expressions import norm_key, parse_int, rounded_rate
from carequal.operators.episodes import episode_patients, index_episodes
from carequal.operators.observations import account_day_scores, daily_phq_scores, qualifying_phq_events
from carequal.plans.measure import MeasureRun
from carequal.plans.outcomes import severity_band
from carequal.plans.periods import index_envelope
from carequal.sources.tables import ClinicalTables


def with_baseline(episodes: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``baseline`` to rows with ``account_key`` and ``index_date``."""
    scores = scores.select(F.col("account_no").alias("_account"), F.col("visit_date").alias("_day"),
                           F.col("top_score").alias("baseline"))
    same_day = (episodes["account_key"] == scores["_account"]) & (episodes["index_date"] == scores["_day"])
    return episodes.join(scores, same_day, "left").drop("_account", "_day")


def detail_with_baseline(run: MeasureRun) -> DataFrame:
    """The runs' scored patients with their clinic, latest score, remission and ``baseline``."""
    detail = run.detail.select("period_id", F.col("clinic_key").alias("clinic"),
                               norm_key("account_no").alias("account_key"), "index_date", "latest_phq_score",
                               "remission")
    return with_baseline(detail, account_day_scores(run.tables, index_envelope(run.periods)))


def depression_response_rates(run: MeasureRun) -> DataFrame:
    """Share of patients whose latest follow-up score is at most half their baseline, per clinic and overall (``ALL``).

    Patients without a readable follow-up score count as not responding.
    """
    responded = F.coalesce(parse_int("latest_phq_score") * 2 <= F.col("baseline"), F.lit(False))
    groups = detail_with_baseline(run).select(
        F.explode(F.array("clinic", F.lit("ALL"))).alias("clinic"), responded.alias("responded"), "remission")
    return groups.groupBy("clinic").agg(
        F.count("*").alias("denominator"), F.count_if("responded").alias("responders"),
        F.count_if("remission").alias("remitters"),
    ).withColumn("response_rate", rounded_rate("responders", "denominator"))


def severity_adjusted_clinic_rates(run: MeasureRun) -> DataFrame:
    """Remissions per clinic against those expected from its patients' starting severity.

    A patient's expected value is the share of all patients in their severity
    band who reached remission.  ``ratio`` is observed over expected, and
    ``adjusted_rate`` that ratio times the overall remission rate; both are
    NULL where nothing was expected.
    """
    counts = detail_with_baseline(run).groupBy(
        "period_id", "clinic", severity_band(F.col("baseline")).alias("band"),
    ).agg(F.count("*").alias("n"), F.count_if("remission").alias("remitted"))
    band, everyone = Window.partitionBy("period_id", "band"), Window.partitionBy("period_id")
    shares = counts.select(
        "*",
        (F.col("n") * F.sum("remitted").over(band) / F.sum("n").over(band)).alias("_expected"),
        (F.sum("remitted").over(everyone) / F.sum("n").over(everyone)).alias("_overall"),
    )
    ratio = F.when(F.col("expected") > 0, F.col("observed") / F.col("expected"))
    return (
        shares.groupBy("period_id", "clinic")
        .agg(F.sum("n").alias("patients"), F.sum("remitted").alias("observed"),
             F.sum("_expected").alias("expected"), F.max("_overall").alias("_overall"))
        .select("clinic", "patients", "observed", "expected", ratio.alias("ratio"),
                (ratio * F.col("_overall")).alias("adjusted_rate"))
    )


def remission_times(t: ClinicalTables, followed_months: int = 14) -> DataFrame:
    """Each patient's episodes with ``baseline``, ``remitted_on`` and ``last_scored``, in days since the start.

    Episodes with no score in the ``followed_months`` after their start are left out.
    """
    keys = ("patient_id", "account_key", "episode_no", "index_date")
    episodes = episode_patients(index_episodes(qualifying_phq_events(t)), t.patients).withColumnRenamed(
        "account_no", "account_key").select(*keys).distinct()
    days = daily_phq_scores(t).filter("has_nonblank").select(
        F.col("patient_id").alias("_scored"), "visit_date", parse_int("min_prefix").alias("score"))
    followed = (episodes["patient_id"] == days["_scored"]) & (days["visit_date"] > episodes["index_date"]) & (
        days["visit_date"] <= F.add_months(episodes["index_date"], followed_months))
    since_start = F.datediff("visit_date", "index_date")
    times = episodes.join(days, followed, "inner").groupBy(*keys).agg(
        F.min(F.when(F.col("score") < 5, since_start)).alias("remitted_on"), F.max(since_start).alias("last_scored"))
    return with_baseline(times, account_day_scores(t))


def time_to_remission_curve(t: ClinicalTables, followed_months: int = 14) -> DataFrame:
    """Share of episodes not yet in remission by day since their start, per severity band and overall (``ALL``).

    A Kaplan-Meier estimate: an episode whose patient is no longer scored
    leaves the patients at risk on the day of its last score, so it counts
    neither as a remission nor as a failure.
    """
    bands = F.array(severity_band(F.col("baseline")), F.lit("ALL"))
    leaving = (
        remission_times(t, followed_months)
        .select(F.explode(bands).alias("severity"), "remitted_on",
                F.coalesce("remitted_on", "last_scored").alias("day"))
        .groupBy("severity", "day").agg(F.count("*").alias("leaving"), F.count("remitted_on").alias("remissions"))
    )
    this_day_or_later = Window.partitionBy("severity").orderBy(F.desc("day"))
    up_to_day = Window.partitionBy("severity").orderBy("day")
    return (
        leaving.withColumn("at_risk", F.sum("leaving").over(this_day_or_later))
        .filter("remissions > 0")
        .withColumn("not_remitted", F.product(1 - F.col("remissions") / F.col("at_risk")).over(up_to_day))
        .select("severity", "day", "at_risk", "remissions", "not_remitted")
    )
