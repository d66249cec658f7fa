"""Care pathways: which orders of diagnoses and scores often precede remission."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequal.operators.observations import phq_score_answers
from carequal.plans.outcomes import severity_band
from carequal.plans.records import patient_events
from carequal.plans.severity import remission_times
from carequal.session import work_dir
from carequal.sources.tables import ClinicalTables

EPISODE = ["patient_id", "index_date"]


def score_event(score: Column) -> Column:
    """``score 0-4``, ``score 5-9`` or the severity band of a higher score; NULL without a score."""
    band = F.when(score < 5, "0-4").when(score < 10, "5-9").otherwise(severity_band(score))
    return F.when(score.isNotNull(), F.concat(F.lit("score "), band))


def episode_events(t: ClinicalTables, episodes: DataFrame) -> DataFrame:
    """The distinct ``event`` and ``day`` pairs of each episode, from its start until the day before ``ends``."""
    codes = patient_events(t).filter(F.col("event_type").isin("diagnosis", "claim_diagnosis")).select(
        F.col("patient_id").alias("_patient"), F.col("event_date").alias("day"), F.col("detail").alias("event"))
    scores = phq_score_answers(t).select(
        F.col("patient_id").alias("_patient"), F.col("visit_date").alias("day"), score_event(F.col("parsed_score")).alias("event"))
    # Distinct before the join: a patient with very many rows reaches it as one row per day and event.
    events = codes.unionByName(scores).filter("event is not null and day is not null").distinct()
    during = (F.col("patient_id") == F.col("_patient")) & (F.col("day") >= F.col("index_date")) & (F.col("day") < F.col("ends"))
    return episodes.join(events, during).select(*EPISODE, "remitted", "event", "day")


def frequent_pathways(events: DataFrame, least: int) -> DataFrame:
    """Every order of events that at least ``least`` remitted episodes contain, with its counts.

    Pathways grow by one event at a time.  For each episode and pathway only the earliest day on
    which the pathway can be complete is kept, since any later event can follow from there.  A
    pathway is as rare as its rarest part, so only frequent ones grow, and only by frequent events.
    Each length is checkpointed, so a lost executor never costs more than one step.
    """
    work_dir(events.sparkSession)

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*EPISODE, "remitted", "pathway").agg(F.min("day").alias("reached")).checkpoint()

    def frequent(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pathway").agg(
            F.count_if("remitted").alias("remitted"), F.count_if(~F.col("remitted")).alias("not_remitted"),
        ).filter(F.col("remitted") >= least).checkpoint()

    complete = earliest(events.withColumn("pathway", F.array("event")))
    found = [frequent(complete)]
    next_events = events.join(found[0].select(F.col("pathway")[0].alias("event")), "event", "left_semi").drop("remitted").checkpoint()
    while not found[-1].isEmpty():
        growing = complete.join(found[-1].select("pathway"), "pathway", "left_semi")
        complete = earliest(growing.join(next_events, EPISODE).filter("day > reached").select(
            *EPISODE, "remitted", F.concat("pathway", F.array("event")).alias("pathway"), "day"))
        found.append(frequent(complete))
    return reduce(DataFrame.unionByName, found)


def care_pathways(t: ClinicalTables, min_percent: float = 1) -> DataFrame:
    """Orders of diagnoses and scores that often precede remission, and how often the same orders end without it.

    An episode lasts until its remission, or else until its last score.  A pathway's events fall on
    different days, with any others between them.  Listed are those in at least ``min_percent`` % of
    the remitted episodes, and in at least ten.
    """
    work_dir(t.spark)
    episodes = remission_times(t).select(
        *EPISODE, F.col("remitted_on").isNotNull().alias("remitted"),
        F.date_add("index_date", F.coalesce("remitted_on", "last_scored")).alias("ends")).distinct().checkpoint()
    remitted = episodes.filter("remitted").count()
    least = max(10, -int(-remitted * min_percent // 100))
    return frequent_pathways(episode_events(t, episodes).checkpoint(), least)
