"""Data-quality audits and operational reports over the source tables.

These read the same tables as the measures and explain their inputs: broken
links, how scores and death dates are written, how many visits carry a score,
and how often diagnoses of each code set occur.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carequal.functions.expressions import is_blank, is_remission, norm_key, parse_text_date, text_date_form
from carequal.operators.episodes import episode_patients, index_episodes
from carequal.operators.followup import attach_latest_followup
from carequal.operators.observations import (
    daily_phq_scores,
    diagnosis_code_lookup,
    phq_score_answers,
    qualifying_phq_events,
    question_answers,
)
from carequal.operators.population import provider_clinic_attribution
from carequal.sources.tables import ClinicalTables


def _long_counts(row: DataFrame, names: list[str]) -> DataFrame:
    """A single row of counts as one row per check."""
    stacked = ", ".join(f"'{name}', coalesce(`{name}`, 0L)" for name in names)
    return row.selectExpr(f"stack({len(names)}, {stacked}) as (check_name, bad_rows)")


def _unknown(known: DataFrame, checks: dict[str, DataFrame]) -> DataFrame:
    """Per check, its rows whose key is not among the ``known`` ones (a NULL key never is).

    All frames have one column, the key.  Known keys and the keys of all checks
    are counted together, map-side first, so each table is read once, a key
    holding a large share of the rows reaches the shuffle as one row per task,
    and a task holds its keys once, without sorting or joining them.
    """
    parts = [known.toDF("_key").filter("_key is not null").withColumn("_check", F.lit("known"))]
    parts += [rows.toDF("_key").withColumn("_check", F.lit(name)) for name, rows in checks.items()]
    per_key = functools.reduce(DataFrame.unionByName, parts).groupBy("_key").agg(
        *[F.count_if(F.col("_check") == name).alias(name) for name in ("known", *checks)])
    return _long_counts(per_key.filter("known = 0").agg(*[F.sum(name).alias(name) for name in checks]), list(checks))


def referential_integrity_report(t: ClinicalTables, horizon: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Counts of rows that break the links the measures rely on, one row per check."""
    enc, pats, users = t.enc, t.patients, t.users
    day = F.col("date")
    visits = {
        "enc_patient_null": F.col("patientID").isNull(),
        "enc_date_null": day.isNull(),
        "enc_date_implausible": (day < F.lit(dt.date(1990, 1, 1))) | (day > F.lit(horizon)),
    }
    parts = [
        _long_counts(enc.agg(*[F.count_if(bad).alias(name) for name, bad in visits.items()]), list(visits)),
        _unknown(enc.select("encounterID"), {
            "answer_visit_unknown": t.structhpi.select("encounterId"),
            "diagnosis_visit_unknown": t.diagnosis.select("EncounterId"),
            "problem_visit_unknown": t.problemlist.filter(F.col("encounterId") != 0).select("encounterId"),
        }),
        _unknown(t.itemdetail.select("itemID"), {
            "diagnosis_item_unknown": t.diagnosis.select("ItemId"),
            "problem_item_unknown": t.problemlist.select("asmtId"),
            "claim_dx_item_unknown": t.edi_inv_diagnosis.select("itemID"),
        }),
        _unknown(pats.select("pid"), {
            "enc_patient_unknown": enc.filter(F.col("patientID").isNotNull()).select("patientID"),
            "claim_patient_unknown": t.edi_invoice.select("PatientId"),
            "directive_patient_unknown": t.pt_adv_directives.select("ptid"),
        }),
        _unknown(users.select("uid"), {
            "patient_user_missing": pats.select("pid"),
            "doctor_unknown": pats.filter(F.col("doctorId") != 0).select("doctorId"),
        }),
        _unknown(t.edi_facilities.select("Id"), {
            "user_facility_unknown": users.filter(F.col("primaryservicelocation") != 0).select("primaryservicelocation"),
        }),
        _unknown(t.edi_invoice.select("Id"), {"claim_dx_invoice_unknown": t.edi_inv_diagnosis.select("InvoiceId")}),
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def phq_value_profile(t: ClinicalTables) -> DataFrame:
    """How often each raw total-score text occurs and how the measures read it (NULL is one value)."""
    answers = phq_score_answers(t)
    return answers.groupBy("value").agg(
        F.count("*").alias("answers"),
        F.first("parsed_score").alias("parsed_score"),
        F.first("is_blank").alias("is_blank"),
    ).select(
        "value", "answers", "parsed_score", "is_blank",
        F.coalesce(F.col("parsed_score").between(0, 27), F.lit(False)).alias("in_range"),
        F.coalesce(~F.col("is_blank") & (F.col("parsed_score") > 9), F.lit(False)).alias("elevated"),
    )


def death_date_profile(patients: DataFrame) -> DataFrame:
    """Patients by death flag and by how the text death date is written."""
    text = F.col("deceasedDate")
    form = (
        F.when(text.isNull(), F.lit("null"))
        .when(F.trim(text) == "", F.lit("blank"))
        .when(parse_text_date(text).isNotNull(), text_date_form(text))
        .otherwise(F.lit("unparseable"))
    )
    return patients.groupBy("deceased", form.alias("form")).agg(F.count("*").alias("patients"))


def _code_set_visits(t: ClinicalTables) -> DataFrame:
    lookup = diagnosis_code_lookup(t.itemdetail).filter(F.col("code_set").isNotNull()).select("itemID", "code_set")
    dx = t.diagnosis.join(lookup, t.diagnosis["ItemId"] == lookup["itemID"], "inner")
    visits = t.enc.select(F.col("encounterID").alias("visit_id"), "patientID", "date")
    return dx.join(visits, dx["EncounterId"] == visits["visit_id"], "inner").select(
        "code_set", F.year("date").alias("visit_year"), "EncounterId", "patientID",
    )


def code_set_diagnoses(t: ClinicalTables) -> DataFrame:
    """Visit diagnoses in each measure code set per visit year: rows, visits and patients."""
    return _code_set_visits(t).groupBy("code_set", "visit_year").agg(
        F.count("*").alias("diagnosis_rows"),
        F.count_distinct("EncounterId").alias("visits"),
        F.count_distinct("patientID").alias("patients"),
    )


def approx_distinct_diagnosed_patients(t: ClinicalTables, rsd: float = 0.005) -> DataFrame:
    """As ``code_set_diagnoses`` but with a HyperLogLog++ patient estimate (mergeable, no distinct shuffle).

    There are few groups (code set by year), so a fine sketch (about 50 KB per
    group at the default error) keeps every group well inside 5%.
    """
    return _code_set_visits(t).groupBy("code_set", "visit_year").agg(
        F.approx_count_distinct("patientID", rsd).cast("double").alias("patients_estimate"),
        F.count("*").alias("diagnosis_rows"),
    )


def patient_clinic_keys(t: ClinicalTables) -> DataFrame:
    """Each patient's credited clinic key (provider's facility name, normalised; NULL when none)."""
    credited = provider_clinic_attribution(t.patients.select("pid", "doctorId"), t.users, t.edi_facilities)
    return credited.select("pid", norm_key("clinic").alias("clinic"))


def screened_visits(t: ClinicalTables) -> DataFrame:
    """Visit ids with at least one total-score answer that is not blank."""
    return question_answers(t.structhpi).filter(~is_blank("value")).select(
        F.col("encounterId").alias("screened_id")).distinct()


def _patient_months(t: ClinicalTables) -> DataFrame:
    """Visits and screened visits per (patient, visit month), for dated visits.

    Visit ids are unique, so visits are counted without a distinct shuffle.  The
    screening flag comes from a join on the (unique) visit id; counts are then
    reduced per patient and month before the patient's clinic is looked up, so
    a patient with a huge share of all visits reaches that join as one row per month.
    """
    visits = t.enc.filter(F.col("date").isNotNull()).select("encounterID", "patientID", "date")
    screened = screened_visits(t)
    return (
        visits.join(screened, visits["encounterID"] == screened["screened_id"], "left")
        .groupBy("patientID", F.trunc("date", "month").alias("visit_month"))
        .agg(F.count("*").alias("visits"), F.count("screened_id").alias("screened_visits"))
    )


def _months_with_clinic(t: ClinicalTables) -> DataFrame:
    months = _patient_months(t)
    clinics = patient_clinic_keys(t)
    return months.join(clinics, months["patientID"] == clinics["pid"], "inner")


def phq_screening_coverage(t: ClinicalTables) -> DataFrame:
    """Share of visits with a recorded total score, per credited clinic and month, over all patients."""
    return _months_with_clinic(t).groupBy("clinic", "visit_month").agg(
        F.sum("visits").alias("visits"),
        F.sum("screened_visits").alias("screened_visits"),
    ).withColumn("screening_rate", F.col("screened_visits") / F.col("visits"))


def approx_screened_patients_monthly(t: ClinicalTables) -> DataFrame:
    """Distinct screened patients per clinic and month (groups with none are left out).

    The visit counts are already reduced to one row per patient and month
    (``_patient_months``), and a patient has one clinic, so counting rows with a
    screened visit gives the distinct patients exactly, with no distinct shuffle
    and no sketch: cheaper than an estimate and well inside its error bound.
    """
    return _months_with_clinic(t).groupBy("clinic", "visit_month").agg(
        F.count_if(F.col("screened_visits") > 0).cast("double").alias("screened_patients"),
        F.sum("visits").alias("visits"),
        F.sum("screened_visits").alias("_screened_visits"),
    ).filter(F.col("_screened_visits") > 0).drop("_screened_visits")


def approx_phq_score_quantiles(t: ClinicalTables) -> DataFrame:
    """Median and 90th percentile of in-range total scores per credited clinic.

    Scores take only 28 values, so each clinic's distribution is a 28-bin
    histogram: answers are counted per (patient, score) map-side, summed per
    (clinic, score), and each quantile is the first score whose running count
    reaches its rank.  This is exact (well inside the allowed 1% rank error),
    mergeable like a sketch, and never gathers a clinic's answers in one place.
    """
    answers = phq_score_answers(t).filter(~F.col("is_blank") & F.col("parsed_score").between(0, 27))
    per_patient = answers.groupBy("patient_id", "parsed_score").agg(F.count("*").alias("n"))
    clinics = patient_clinic_keys(t)
    hist = per_patient.join(clinics, per_patient["patient_id"] == clinics["pid"], "inner") \
        .groupBy("clinic", "parsed_score").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("clinic").orderBy("parsed_score").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("clinic")
    ranked = hist.withColumn("running", F.sum("n").over(upto)).withColumn("answers", F.sum("n").over(everything))
    return ranked.groupBy("clinic").agg(
        F.max("answers").alias("answers"),
        F.min(F.when(F.col("running") >= F.ceil(F.col("answers") * 0.5), F.col("parsed_score"))).alias("p50"),
        F.min(F.when(F.col("running") >= F.ceil(F.col("answers") * 0.9), F.col("parsed_score"))).alias("p90"),
    )


def episode_outcomes_all_history(t: ClinicalTables, gap_months: int = 14, tolerance_days: int = 60) -> DataFrame:
    """6- and 12-month follow-up outcome of every episode in all history, before any filter."""
    episodes = episode_patients(index_episodes(qualifying_phq_events(t), gap_months), t.patients)
    out = episodes.select("patient_id", "account_no", "index_date")
    daily = daily_phq_scores(t)
    for n in (6, 12):
        out = attach_latest_followup(out, daily, n, ["patient_id", "index_date"], tolerance_days) \
            .withColumn(f"rem{n}", is_remission(F.col("latest_score"))) \
            .withColumnRenamed("follow_up_date", f"fu{n}_date").withColumnRenamed("latest_score", f"fu{n}_score")
    return out.select("patient_id", "account_no", "index_date", "fu6_date", "fu6_score", "rem6",
                      "fu12_date", "fu12_score", "rem12")


def patient_demographics(t: ClinicalTables, gap_months: int = 14) -> DataFrame:
    """Each episode account linked to its patients and their person records."""
    counts = index_episodes(qualifying_phq_events(t), gap_months).groupBy("account_no").agg(
        F.count("*").alias("episodes"))
    linked = episode_patients(counts, t.patients)
    people = t.users.select("uid", "ulname", "ufname", "ptDob", "UserType")
    pats = t.patients.select(F.col("pid").alias("_pid"), "ControlNo")
    return (
        linked.join(people, linked["patient_id"] == people["uid"], "inner")
        .join(pats, linked["patient_id"] == pats["_pid"], "inner")
        .select(
            "account_no", F.col("patient_id").alias("pid"), F.col("ControlNo").alias("control_no"),
            F.col("ulname").alias("last_name"), F.col("ufname").alias("first_name"),
            F.col("ptDob").alias("dob"), F.col("UserType").alias("user_type"), "episodes",
        )
    )
