"""Reports on patients' recorded events: what was recorded, what is missing, and an extract without identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carequal.functions.expressions import age_reached, keyed_code, parse_int
from carequal.operators.episodes import episode_patients, index_episodes
from carequal.operators.exclusions import problem_onset_dates
from carequal.operators.observations import (
    code_set_column,
    daily_phq_scores,
    depression_visit_ids,
    diagnosis_code_lookup,
    elevated_answers,
    phq_score_answers,
    qualifying_phq_events,
)
from carequal.plans.audits import patient_clinic_keys, screened_visits
from carequal.sources.tables import ClinicalTables


def diagnosed_patient_monitoring(t: ClinicalTables) -> DataFrame:
    """Per clinic and third of a year, patients seen for depression and how many of them were scored in it.

    Periods start on 1 January, 1 May and 1 September.  Any visit of the
    period may hold the score.  Visits are reduced to one row per patient and
    period before a patient's clinic is looked up.
    """
    diagnosed, scored = depression_visit_ids(t), screened_visits(t)
    visits = t.enc.filter(F.col("date").isNotNull()).select("encounterID", "patientID", "date")
    first_month = F.floor((F.month("date") - 1) / 4).cast("int") * 4 + 1
    periods = (
        visits.join(diagnosed, visits["encounterID"] == diagnosed["EncounterId"], "left")
        .join(scored, visits["encounterID"] == scored["screened_id"], "left")
        .groupBy("patientID", F.make_date(F.year("date"), first_month, F.lit(1)).alias("period_start"))
        .agg(F.count(diagnosed["EncounterId"]).alias("diagnosed"), F.count("screened_id").alias("scored"))
        .filter("diagnosed > 0")
    )
    clinics = patient_clinic_keys(t).distinct()
    return periods.join(clinics, periods["patientID"] == clinics["pid"], "inner").groupBy("clinic", "period_start").agg(
        F.count("*").alias("patients"), F.count_if(F.col("scored") > 0).alias("monitored"),
    ).withColumn("monitoring_rate", F.col("monitored") / F.col("patients"))


def undiagnosed_elevated_scores(t: ClinicalTables, elevated_above: int = 9) -> DataFrame:
    """Visits with an elevated score and no listed depression diagnosis, with what was recorded instead.

    ``same_day_diagnosis`` and ``last_diagnosis_date`` look at the patient's
    other visits; ``unlisted_codes`` are the visit's depression codes that the
    measures do not list.  The last diagnosis comes from a running maximum
    over a patient's visits with an elevated score or a listed diagnosis, so
    visits are read once.
    """
    scores = elevated_answers(t.structhpi, elevated_above).toDF("_visit", "top_score")
    diagnosed = depression_visit_ids(t).toDF("_visit").withColumn("listed", F.lit(True))
    # Few visits have a score or diagnosis that counts, so the rest are dropped before the patients are looked up.
    marks = scores.unionByName(diagnosed, allowMissingColumns=True).groupBy("_visit").agg(
        F.max("top_score").alias("top_score"), (F.count("listed") > 0).alias("listed"))
    visits = (
        t.enc.filter(F.col("date").isNotNull()).join(marks, F.col("encounterID") == F.col("_visit"))
        .select(F.col("encounterID").alias("encounter_id"), F.col("patientID").alias("patient_id"),
                F.col("date").alias("visit_date"), "top_score", "listed")
        .join(t.patients.select("pid"), F.col("patient_id") == F.col("pid"), "left_semi")
    )
    so_far = Window.partitionBy("patient_id").orderBy("visit_date")
    last = F.max(F.when(F.col("listed"), F.col("visit_date"))).over(so_far)
    missed = visits.withColumn("last_diagnosis_date", last).filter(~F.col("listed")).drop("listed").distinct()
    codes = diagnosis_code_lookup(t.itemdetail).filter(F.col("code").rlike("^F3[23]")).select("itemID", "code")
    unlisted = t.diagnosis.join(codes, t.diagnosis["ItemId"] == codes["itemID"], "inner").groupBy(
        F.col("EncounterId").alias("encounter_id")).agg(F.array_sort(F.collect_set("code")).alias("unlisted_codes"))
    same_day = F.coalesce(F.col("last_diagnosis_date") == F.col("visit_date"), F.lit(False))
    return missed.join(unlisted, "encounter_id", "left").select(
        "encounter_id", "patient_id", "visit_date", "top_score", same_day.alias("same_day_diagnosis"), "last_diagnosis_date",
        F.coalesce("unlisted_codes", F.array().cast("array<string>")).alias("unlisted_codes"))


def patient_events(t: ClinicalTables) -> DataFrame:
    """Every dated event of every patient, each once."""
    codes = diagnosis_code_lookup(t.itemdetail).select(F.col("itemID").alias("_item"), "code")
    visits = t.enc.select(F.col("encounterID").alias("visit_id"), "patientID", "date")
    none = F.lit(None)

    def events(kind: str, rows: DataFrame, patient: str, date: str, source, detail) -> DataFrame:
        return rows.select(F.col(patient).alias("patient_id"), F.col(date).alias("event_date"),
                           F.lit(kind).alias("event_type"), source.cast("long").alias("source_id"),
                           detail.cast("string").alias("detail"))

    def with_code(rows: DataFrame, item: str) -> DataFrame:
        return rows.join(codes, rows[item] == codes["_item"], "left")

    scores = phq_score_answers(t).filter(~F.col("is_blank"))
    diagnoses = with_code(t.diagnosis, "ItemId").join(visits, F.col("EncounterId") == F.col("visit_id"), "inner")
    problems = with_code(problem_onset_dates(t.problemlist.filter("deleteFlag = 0"), t.enc), "asmtId")
    claim_codes = with_code(t.edi_inv_diagnosis, "itemID").join(
        t.edi_invoice, F.col("InvoiceId") == F.col("Id"), "inner")
    parts = [
        events("visit", visits, "patientID", "date", F.col("visit_id"), none),
        events("score", scores, "patient_id", "visit_date", F.col("encounter_id"), F.col("value")),
        events("diagnosis", diagnoses, "patientID", "date", F.col("EncounterId"), F.col("code")),
        events("problem", problems, "patientId", "onset_date", F.col("asmtId"), F.col("code")),
        events("directive", t.pt_adv_directives.filter("delflag = 0"), "ptid", "MDate", none, F.col("CODE")),
        events("claim", t.edi_invoice, "PatientId", "ServiceDt", F.col("Id"), none),
        events("claim_diagnosis", claim_codes, "PatientId", "ServiceDt", F.col("InvoiceId"), F.col("code")),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.filter(F.col("event_date").isNotNull()).distinct().join(
        t.patients.select("pid"), F.col("patient_id") == F.col("pid"), "left_semi")


def patient_event_timeline(t: ClinicalTables) -> DataFrame:
    """Every dated event of every patient in one list, each once, with the patient's running day number.

    Days are numbered over a patient's distinct dates and joined back by
    patient and date, so a patient with very many events spreads over tasks.
    """
    every = patient_events(t)
    in_order = Window.partitionBy("patient_id").orderBy("event_date")
    days = every.select("patient_id", "event_date").distinct().withColumn("day_no", F.row_number().over(in_order))
    return every.join(days, ["patient_id", "event_date"]).select(
        "patient_id", "event_date", "day_no", "event_type", "source_id", "detail")


def condition_periods(t: ClinicalTables, gap_months: int = 14) -> DataFrame:
    """Continuous periods in which a condition was recorded for a patient, from diagnoses, problems and claims.

    A date belongs to the period before it if it is at most ``gap_months`` after that period's latest
    date.  Codes of one measure code set are one condition.  Periods are read off the sorted dates: of
    these, only each period's first and a condition's last are kept, and the next one kept tells where a
    period ends.  So a task sorts its dates once and groups nothing; repeated dates have the same number.
    """
    coded = patient_events(t).filter(
        F.col("event_type").isin("diagnosis", "problem", "claim_diagnosis") & F.col("detail").isNotNull())
    days = coded.select("patient_id", F.coalesce(code_set_column("detail"), "detail").alias("condition"), "event_date")
    in_order = Window.partitionBy("patient_id", "condition").orderBy("event_date")
    before = F.lag("event_date").over(in_order)
    edges = days.select(
        "*", before.alias("before"), F.dense_rank().over(in_order).alias("day_no"),
        (before.isNull() | (F.col("event_date") > F.add_months(before, gap_months))).alias("starts"),
        F.lead("event_date").over(in_order).isNull().alias("last"),
    ).filter(F.col("starts") | F.col("last"))
    following = F.lead(F.struct("starts", "event_date", "before", "day_no")).over(in_order)
    periods = edges.select("*", following.alias("next"), F.count_if("starts").over(in_order).cast("int").alias("period_no"))
    next_starts = F.col("next.starts")
    return periods.filter("starts").select(
        "patient_id", "condition", "period_no", F.col("event_date").alias("start_date"),
        F.when(next_starts, F.col("next.before")).otherwise(F.coalesce("next.event_date", "event_date")).alias("end_date"),
        (F.coalesce(F.col("next.day_no") - next_starts.cast("int"), F.col("day_no")) - F.col("day_no") + 1)
        .cast("long").alias("event_days"))


def deidentified_score_extract(t: ClinicalTables, secret: str, followed_months: int = 14) -> DataFrame:
    """Scores over every depression episode without names, ids or dates, for sharing.

    ``person`` is the patient id under a keyed hash: the same ``secret`` gives
    the same codes again, and without it no code leads back to a patient.  The
    query plan holds a key made from the secret, so keep plans and event logs
    as private as the source tables.  Ages from 90 up are given as 90.
    """
    episodes = episode_patients(index_episodes(qualifying_phq_events(t)), t.patients).select(
        "patient_id", "episode_no", "index_date").distinct()
    people = t.users.select("uid", "ptDob").distinct()
    days = daily_phq_scores(t).select(
        F.col("patient_id").alias("_scored"), "visit_date", parse_int("min_prefix").alias("score"),
    ).filter(F.col("score").isNotNull())
    followed = (episodes["patient_id"] == days["_scored"]) & days["visit_date"].between(
        episodes["index_date"], F.add_months(episodes["index_date"], followed_months))
    return (
        episodes.join(people, episodes["patient_id"] == people["uid"], "left")
        .join(days, followed, "inner")
        .select(keyed_code("patient_id", secret).alias("person"), "episode_no",
                F.year("index_date").alias("index_year"),
                F.when(F.col("ptDob") <= F.col("index_date"),
                       F.least(age_reached("ptDob", "index_date"), F.lit(90))).alias("age"),
                F.datediff("visit_date", "index_date").alias("day"), "score")
    )
