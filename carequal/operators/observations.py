"""Questionnaire answers, diagnosis codes and the qualifying events built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carequal.functions.codesets import CODE_SETS
from carequal.functions.expressions import is_blank, norm_key, parse_score, score_prefix
from carequal.sources.tables import ClinicalTables
from carequal.spec import ICD_PROPERTY, PHQ_TOTAL, Question


def question_answers(structhpi: DataFrame, question: Question = PHQ_TOTAL) -> DataFrame:
    """Answer rows of one question; the three equalities reach the Parquet scan."""
    return structhpi.filter(
        (F.col("catId") == question.cat_id)
        & (F.col("itemId") == question.item_id)
        & (F.col("detailId") == question.detail_id)
    ).select("encounterId", "value")


def phq_score_answers(t: ClinicalTables, question: Question = PHQ_TOTAL,
                      visit_dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Every total-score answer with its visit, patient, date and the score as the measures read it.

    Repeated answers stay repeated; answers whose visit is unknown are dropped.
    ``visit_dates`` optionally limits visits to a date range (pushed to the visit scan).
    """
    answers = question_answers(t.structhpi, question)
    visits = t.enc.select(F.col("encounterID").alias("visit_id"), "patientID", "date")
    if visit_dates is not None:
        visits = visits.filter(F.col("date").between(F.lit(visit_dates[0]), F.lit(visit_dates[1])))
    return answers.join(visits, answers["encounterId"] == visits["visit_id"], "inner").select(
        F.col("encounterId").alias("encounter_id"),
        F.col("patientID").alias("patient_id"),
        F.col("date").alias("visit_date"),
        F.col("value"),
        score_prefix("value").alias("prefix"),
        parse_score("value").alias("parsed_score"),
        is_blank("value").alias("is_blank"),
    )


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_codes(column: str, codes) -> str:
    return f"`{column}` IN ({', '.join(_sql_text(c) for c in codes)})"


def code_set_column(column: str, sets=None) -> F.Column:
    """Name of the measure code set holding the (normalised) code in ``column``, else NULL.

    Built as one SQL expression, so the code lists cost one call to the JVM
    rather than one per code.
    """
    names = sets or tuple(CODE_SETS)
    cases = " ".join(f"WHEN {_in_codes(column, CODE_SETS[n])} THEN {_sql_text(n)}" for n in names)
    return F.expr(f"CASE {cases} END")


def diagnosis_code_lookup(itemdetail: DataFrame) -> DataFrame:
    """ICD code of each item (property 13 only), normalised, with its measure code set."""
    return itemdetail.filter(F.col("propID") == ICD_PROPERTY).select(
        F.col("itemID"),
        norm_key("value").alias("code"),
    ).withColumn("code_set", code_set_column("code"))


def code_set_items(itemdetail: DataFrame, *sets: str) -> DataFrame:
    """Item ids whose ICD code is in one of ``sets``, with the set name.

    The code dictionary has a fixed size, so this side of every code join is small
    and Spark's size-checked automatic broadcast picks it up.
    """
    codes = [c for s in sets for c in CODE_SETS[s]]
    return (
        itemdetail.filter(F.col("propID") == ICD_PROPERTY)
        .select("itemID", norm_key("value").alias("_code"))
        .filter(F.expr(_in_codes("_code", codes)))
        .select("itemID", code_set_column("_code", sets).alias("code_set"))
    )


def account_patients(patients: DataFrame) -> DataFrame:
    """Patients with an account number, keyed by the normalised number."""
    return patients.filter(F.col("ControlNo").isNotNull()).withColumn("account_no", norm_key("ControlNo"))


def elevated_answers(structhpi: DataFrame, elevated_above: int = 9) -> DataFrame:
    """Total-score answers above ``elevated_above``: ``encounterId, score``."""
    answers = question_answers(structhpi)
    return answers.filter(~is_blank("value") & (parse_score("value") > elevated_above)).select(
        "encounterId", parse_score("value").alias("score"))


def depression_visit_ids(t: ClinicalTables) -> DataFrame:
    """Distinct visit ids with a diagnosis in the depression code set.

    Made distinct with a map-side partial aggregate, so a visit carrying a
    huge number of diagnosis rows reaches the visit join as one row per task.
    """
    depression = code_set_items(t.itemdetail, "depression").select("itemID")
    return (
        t.diagnosis.join(depression, t.diagnosis["ItemId"] == depression["itemID"], "left_semi")
        .select("EncounterId").distinct()
    )


def qualifying_visits(t: ClinicalTables, elevated_above: int = 9) -> DataFrame:
    """Dated visits with an elevated total score and a depression diagnosis on the same visit.

    Both filtering sides are distinct visit ids, so repeated answers or
    diagnoses of one visit never pile up in one task of the semi joins.
    """
    elevated = elevated_answers(t.structhpi, elevated_above).select("encounterId").distinct()
    dx = depression_visit_ids(t)
    visits = t.enc.filter(F.col("date").isNotNull()).select("encounterID", "patientID", "date")
    return (
        visits.join(elevated, visits["encounterID"] == elevated["encounterId"], "left_semi")
        .join(dx, visits["encounterID"] == dx["EncounterId"], "left_semi")
    )


def index_day_scores(t: ClinicalTables, elevated_above: int = 9,
                     visit_dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per account and qualifying day, the highest elevated score on that day's qualifying visits.

    ``account_no, event_date, index_score``: the severity an episode started
    with, when the day is an episode start.  ``visit_dates`` limits the days
    (pushed to the visit scan).  Both groupings are max aggregates, combined
    map-side, so a busy patient or account reaches each shuffle as one row per day.
    """
    visits = t.enc.filter(F.col("date").isNotNull())
    if visit_dates is not None:
        visits = visits.filter(F.col("date").between(F.lit(visit_dates[0]), F.lit(visit_dates[1])))
    visits = visits.select("encounterID", "patientID", "date")
    elevated = elevated_answers(t.structhpi, elevated_above).groupBy("encounterId").agg(
        F.max("score").alias("score"))
    dx = depression_visit_ids(t)
    per_patient = (
        visits.join(elevated, visits["encounterID"] == elevated["encounterId"], "inner")
        .join(dx, visits["encounterID"] == dx["EncounterId"], "left_semi")
        .groupBy("patientID", "date").agg(F.max("score").alias("score"))
    )
    accounts = account_patients(t.patients).select("pid", "account_no")
    return (
        per_patient.join(accounts, per_patient["patientID"] == accounts["pid"], "inner")
        .groupBy("account_no", F.col("date").alias("event_date"))
        .agg(F.max("score").alias("index_score"))
    )


def account_day_scores(t: ClinicalTables, visit_dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per account and day, the highest readable score over all its patients and visits.

    ``account_no, visit_date, top_score``.  Unlike ``index_day_scores``, the
    score needs no diagnosis beside it.  Both groupings combine map-side.
    """
    answers = phq_score_answers(t, visit_dates=visit_dates).filter(
        F.col("visit_date").isNotNull() & F.col("parsed_score").isNotNull())
    per_patient = answers.groupBy("patient_id", "visit_date").agg(F.max("parsed_score").alias("score"))
    accounts = account_patients(t.patients).select("pid", "account_no")
    return (
        per_patient.join(accounts, per_patient["patient_id"] == accounts["pid"], "inner")
        .groupBy("account_no", "visit_date").agg(F.max("score").alias("top_score"))
    )


def qualifying_phq_events(t: ClinicalTables, elevated_above: int = 9) -> DataFrame:
    """Distinct (account_no, event_date) pairs of qualifying visits.

    Patients sharing an account number share its events.
    """
    # Distinct (patient, day) first, with a map-side partial aggregate: a patient with a
    # huge share of all visits still reaches the account join as one row per day.
    days = qualifying_visits(t, elevated_above).select("patientID", "date").distinct()
    accounts = account_patients(t.patients).select("pid", "account_no")
    return (
        days.join(accounts, days["patientID"] == accounts["pid"], "inner")
        .select("account_no", F.col("date").alias("event_date"))
        .distinct()
    )


def daily_phq_scores(t: ClinicalTables, answers: DataFrame | None = None,
                     visit_dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per patient and day: the smallest score prefix (string order) and whether a real answer exists.

    All of a patient's visits on a day are pooled.  Only patients with a person
    record count.  Days are combined before any join by patient, so a patient
    with many visits reaches it as at most one row per calendar day.
    """
    answers = answers if answers is not None else phq_score_answers(t, visit_dates=visit_dates)
    people = t.users.select("uid")
    scored = answers.filter(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull())
    daily = scored.groupBy("patient_id", "visit_date").agg(
        F.min("prefix").alias("min_prefix"),
        F.coalesce(F.bool_or(~F.col("is_blank")), F.lit(False)).alias("has_nonblank"),
    )
    return daily.join(people, daily["patient_id"] == people["uid"], "left_semi")


def daily_numeric_scores(t: ClinicalTables, answers: DataFrame | None = None,
                         visit_dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per patient and day with a parseable score: the smallest score, compared as numbers."""
    answers = answers if answers is not None else phq_score_answers(t, visit_dates=visit_dates)
    return (
        answers.filter(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull()
                       & F.col("parsed_score").isNotNull())
        .groupBy("patient_id", "visit_date")
        .agg(F.min("parsed_score").alias("min_score"))
    )
