"""Predictive models over past episodes: risk of non-remission and follow-up attendance.

Both train a logistic regression (Spark ML, fitted with distributed
aggregations) on episodes whose follow-up band closed before the run date,
and score patients whose band is still open or ahead.  Features describe the patient at the
episode's index date only, so nothing from after the start leaks in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carequal.functions.expressions import completed_years, is_remission, parse_text_date
from carequal.operators.episodes import episode_patients, index_episodes
from carequal.operators.followup import attach_latest_followup, band_end
from carequal.operators.observations import daily_phq_scores, phq_score_answers, qualifying_phq_events
from carequal.plans.measure import MeasureRun
from carequal.session import work_dir
from carequal.sources.tables import ClinicalTables
from carequal.spec import REMISSION_6M, Period, add_months, as_date

FEATURES = ("index_score", "age_years", "episode_no", "visit_days_prior_year",
            "claim_days_prior_year", "problems_before")


def _days_in_prior_year(keys: DataFrame, days: DataFrame) -> DataFrame:
    """Per (patient, index date): distinct days in ``days`` during the year before the index date.

    ``days`` is already distinct per patient and day, so an episode meets at most 365 rows.
    """
    d = days.select(F.col("patient_id").alias("_p"), F.col("day"))
    cond = (keys["patient_id"] == d["_p"]) & (d["day"] < keys["index_date"]) & (
        d["day"] >= F.date_sub(keys["index_date"], 365))
    return keys.join(d, cond, "left").groupBy("patient_id", "index_date").agg(F.count("day").alias("n"))


def episode_features(t: ClinicalTables, episodes: DataFrame) -> DataFrame:
    """Features of each (patient_id, index_date, episode_no) as of its index date."""
    keys = episodes.select("patient_id", "index_date").distinct()
    answers = phq_score_answers(t)
    day_max = answers.filter(F.col("patient_id").isNotNull()).groupBy("patient_id", "visit_date").agg(
        F.max("parsed_score").alias("index_score"))
    index_score = keys.join(
        day_max.withColumnRenamed("visit_date", "index_date"), ["patient_id", "index_date"], "left")
    visit_days = t.enc.filter(F.col("patientID").isNotNull() & F.col("date").isNotNull()).select(
        F.col("patientID").alias("patient_id"), F.col("date").alias("day")).distinct()
    claim_days = t.edi_invoice.filter(F.col("PatientId").isNotNull() & F.col("ServiceDt").isNotNull()).select(
        F.col("PatientId").alias("patient_id"), F.col("ServiceDt").alias("day")).distinct()
    problem_days = t.problemlist.select(
        F.col("patientId").alias("patient_id"), parse_text_date("AddedDate").alias("day"),
    ).filter(F.col("day").isNotNull()).groupBy("patient_id", "day").agg(F.count("*").alias("problems"))
    pk = problem_days.withColumnRenamed("patient_id", "_p")
    problems = keys.join(pk, (keys["patient_id"] == pk["_p"]) & (pk["day"] <= keys["index_date"]), "left") \
        .groupBy("patient_id", "index_date").agg(F.coalesce(F.sum("problems"), F.lit(0)).alias("problems_before"))
    people = t.users.select(F.col("uid").alias("patient_id"), "ptDob")
    return (
        episodes.join(index_score, ["patient_id", "index_date"], "left")
        .join(_days_in_prior_year(keys, visit_days).withColumnRenamed("n", "visit_days_prior_year"),
              ["patient_id", "index_date"], "left")
        .join(_days_in_prior_year(keys, claim_days).withColumnRenamed("n", "claim_days_prior_year"),
              ["patient_id", "index_date"], "left")
        .join(problems, ["patient_id", "index_date"], "left")
        .join(people, "patient_id", "left")
        .withColumn("age_years", completed_years("ptDob", "index_date"))
        .fillna(0, subset=list(FEATURES))
        .select(*[c for c in episodes.columns if c not in FEATURES],
                *[F.col(f).cast("double").alias(f) for f in FEATURES])
    )


def _history(t: ClinicalTables, before: dt.date, episodes: DataFrame | None = None) -> DataFrame:
    """Past episodes whose follow-up band closed before ``before``, with their 6-month outcome."""
    if episodes is None:
        episodes = episode_patients(index_episodes(qualifying_phq_events(t)), t.patients)
    closed = episodes.filter(F.date_add(F.add_months("index_date", 6), 60) < F.lit(before))
    fu = attach_latest_followup(closed, daily_phq_scores(t), 6, ["patient_id", "index_date"])
    return fu.select(
        "patient_id", "account_no", "index_date", "episode_no",
        F.col("follow_up_date").isNotNull().cast("double").alias("attended"),
        (~is_remission(F.coalesce(F.col("latest_score"), F.lit("")))).cast("double").alias("not_remitted"),
    )


def fit_logistic(train: DataFrame, label: str, features=FEATURES):
    """A standardised logistic regression on ``features`` predicting ``label``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(train)


def positive_probability(model, df: DataFrame, name: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(name, vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                          "probability", "prediction")


def open_cohort(t: ClinicalTables, as_of: dt.date, episodes: DataFrame | None = None) -> DataFrame:
    """Eligible patients on ``as_of`` whose follow-up band is still open or ahead."""
    tolerance = REMISSION_6M.followup_tolerance_days
    first = add_months(as_of - dt.timedelta(days=tolerance), -6) - dt.timedelta(days=3)
    run = MeasureRun(t, REMISSION_6M, [Period(as_of, 6, first, as_of, first, as_of)], staged=episodes)
    still_open = band_end(F.col("index_date"), 6, tolerance) >= F.lit(as_of)
    return run.eligibility.filter("in_denominator").filter(still_open).select(
        "patient_id", "index_date", "clinic", "episode_no")


def _learnable(features: DataFrame) -> DataFrame:
    """Episodes at the measure's ages."""
    return features.filter(F.col("age_years").between(5, 18))


def training_set(t: ClinicalTables, as_of: dt.date) -> DataFrame:
    """Past episodes at the measure's ages with every outcome known by ``as_of``."""
    return _learnable(episode_features(t, _history(t, as_of)))


def _predicted(t: ClinicalTables, as_of: dt.date | str, label: str, name: str) -> DataFrame:
    """The open cohort with the probability of ``label``, learned from past episodes, as ``name``.

    Episodes are found once, and the features of past and open ones in one pass over the tables.  Both
    are checkpointed, since fitting reads its rows several times.
    """
    as_of = as_date(as_of)
    work_dir(t.spark)
    episodes = episode_patients(index_episodes(qualifying_phq_events(t)), t.patients).checkpoint()
    past = _history(t, as_of, episodes).withColumn("past", F.lit(True))
    still_open = open_cohort(t, as_of, episodes).withColumn("past", F.lit(False))
    features = episode_features(t, past.unionByName(still_open, allowMissingColumns=True).checkpoint()).checkpoint()
    model = fit_logistic(_learnable(features.filter("past")), label)
    return positive_probability(model, features.filter("not past"), name).select("patient_id", "index_date", "clinic", name)


def nonremission_risk_model(t: ClinicalTables, as_of: dt.date | str) -> DataFrame:
    """Probability of not reaching remission for each eligible patient whose follow-up is still to come."""
    return _predicted(t, as_of, "not_remitted", "nonremission_risk")


def followup_attendance_model(t: ClinicalTables, as_of: dt.date | str) -> DataFrame:
    """Probability that each eligible patient whose follow-up is still to come will have a score in the band."""
    return _predicted(t, as_of, "attended", "attend_probability")
