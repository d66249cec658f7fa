"""Keeps stored remission rates up to date by scoring only the patients whom changed source rows can affect.

A run stores each month's scored patients and the rates.  The next one compares the source tables
with those of the run before, follows every changed row to the patients it can touch, scores those
alone, and adds the differences to the stored counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carequal.functions.expressions import norm_key, rounded_rate
from carequal.plans.measure import multi_month_run
from carequal.session import work_dir
from carequal.sources.runs import new_run, newest_run
from carequal.sources.schemas import TABLE_NAMES
from carequal.sources.tables import ClinicalTables

KEYS = ("as_of_month", "months", "clinic")
SCORED = "as_of_month date, months int, clinic string, patient_id long, remission boolean"
RATES = "as_of_month date, months int, clinic string, numerator long, denominator long"

#: Tables whose rows name their patient, and the column that does.
PATIENT_COLUMNS = {
    "enc": "patientID", "patients": "pid", "users": "uid", "problemlist": "patientId",
    "pt_adv_directives": "ptid", "edi_invoice": "PatientId",
}


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one version has more often than the other; an altered row appears in both its forms."""
    columns = before.columns
    both = before.withColumn("_more", F.lit(1)).unionByName(after.withColumn("_more", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("_more").alias("_more")).where("_more != 0").select(*columns)


def _matching(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among the single column of ``ids``."""
    found = ids.toDF("_id")
    return rows.join(found, rows[column] == found["_id"], "left_semi")


def affected_patients(before: ClinicalTables, after: ClinicalTables) -> DataFrame:
    """Distinct ``patient_id`` of everyone whose results the differences between two versions can change.

    Answers and diagnoses lead to their visit's patient, a code to all who have it, a provider or
    facility to the patients credited to it, and each patient to all others with the same account
    number, since they share its episodes.
    """
    old = {name: getattr(before, name) for name in TABLE_NAMES}
    new = {name: getattr(after, name) for name in TABLE_NAMES}
    same = {name: old[name].sameSemantics(new[name]) for name in TABLE_NAMES}
    either = {name: new[name] if same[name] else new[name].unionByName(old[name]) for name in TABLE_NAMES}
    changed = {name: changed_rows(old[name], new[name]) for name in TABLE_NAMES if not same[name]}

    if "itemdetail" in changed:
        items = changed["itemdetail"].select("itemID")
        for name, column in (("diagnosis", "ItemId"), ("problemlist", "asmtId"), ("edi_inv_diagnosis", "itemID")):
            coded = _matching(either[name], column, items)
            changed[name] = changed[name].unionByName(coded) if name in changed else coded
    if "edi_facilities" in changed:
        staff = _matching(either["users"], "primaryservicelocation", changed["edi_facilities"].select("Id"))
        changed["users"] = changed["users"].unionByName(staff) if "users" in changed else staff

    found = [changed[name].select(F.col(column).alias("patient_id")) for name, column in PATIENT_COLUMNS.items() if name in changed]
    if "users" in changed:
        found.append(_matching(either["patients"], "doctorId", changed["users"].select("uid")).select("pid"))
    for name, column in (("structhpi", "encounterId"), ("diagnosis", "EncounterId")):
        if name in changed:
            found.append(_matching(either["enc"], "encounterID", changed[name].select(column)).select("patientID"))
    if "edi_inv_diagnosis" in changed:
        claims = _matching(either["edi_invoice"], "Id", changed["edi_inv_diagnosis"].select("InvoiceId"))
        found.append(claims.select("PatientId"))
    if not found:
        return after.patients.select(F.col("pid").alias("patient_id")).limit(0)
    touched = reduce(DataFrame.union, found).distinct()
    holders = either["patients"].select("pid", norm_key("ControlNo").alias("account_no"))
    accounts = _matching(holders, "pid", touched).select("account_no").distinct()
    return _matching(holders, "account_no", accounts).select(F.col("pid").alias("patient_id")).distinct()


def _limited(t: ClinicalTables, patients: DataFrame) -> ClinicalTables:
    """The tables with the records of some patients only; answers and diagnoses follow from their visits."""
    own = {name: column for name, column in PATIENT_COLUMNS.items() if name != "users"}
    return t.replace(**{name: _matching(getattr(t, name), column, patients) for name, column in own.items()})


def scored_patients(t: ClinicalTables, as_of_dates: list[dt.date]) -> DataFrame:
    """Every patient in the denominator of either measure on each run date, with clinic and remission."""
    parts = []
    for months in (6, 12):
        run = multi_month_run(t, months, as_of_dates)
        parts.append(run.with_periods(run.detail, "run_month", "months").select(
            F.col("run_month").alias("as_of_month"), "months", F.col("clinic_key").alias("clinic"), "patient_id", "remission"))
    return parts[0].unionByName(parts[1])


def _with_overall(scored: DataFrame) -> DataFrame:
    return scored.withColumn("clinic", F.explode(F.array("clinic", F.lit("ALL"))))


def store_rates(t: ClinicalTables, as_of_dates: list[dt.date], path: str) -> DataFrame:
    """Score all patients, store them and the rates under ``path``, and return the counts as stored."""
    run = new_run(path)
    scored_patients(t, as_of_dates).write.parquet(f"{run}/scored")
    scored = t.spark.read.schema(SCORED).parquet(f"{run}/scored")
    _with_overall(scored).groupBy(*KEYS).agg(
        F.count_if("remission").alias("numerator"), F.count("*").alias("denominator")).write.parquet(f"{run}/rates")
    return t.spark.read.schema(RATES).parquet(f"{run}/rates")


def refresh_rates(before: ClinicalTables, after: ClinicalTables, as_of_dates: list[dt.date], path: str) -> DataFrame:
    """Bring the rates stored under ``path`` from the tables ``before`` up to the tables ``after``.

    Returns the rates by month, measure and clinic, with ``changed_patients``: those counted in only
    one of the versions, or whose remission differs.  The stored results are replaced by a new run's.
    """
    spark = after.spark
    work_dir(spark)
    last, run = newest_run(spark, path, "rates"), new_run(path)
    stored = spark.read.schema(SCORED).parquet(f"{last}/scored")
    patients = affected_patients(before, after).checkpoint()
    scored_patients(_limited(after, patients), as_of_dates).write.parquet(f"{run}/rescored")
    rescored = spark.read.schema(SCORED).parquet(f"{run}/rescored")
    stored.join(patients, "patient_id", "left_anti").select(*rescored.columns).unionByName(rescored).write.parquet(f"{run}/scored")

    old = _with_overall(_matching(stored, "patient_id", patients)).withColumn("_new", F.lit(False))
    new = _with_overall(rescored).withColumn("_new", F.lit(True))

    def remission(is_new: bool):
        return F.max(F.when(F.col("_new") == is_new, F.col("remission").cast("int")))

    moves = old.unionByName(new).groupBy(*KEYS, "patient_id").agg(remission(False).alias("old"), remission(True).alias("new"))
    added = moves.groupBy(*KEYS).agg(
        (F.sum(F.coalesce("new", F.lit(0))) - F.sum(F.coalesce("old", F.lit(0)))).alias("_numerator"),
        (F.count("new") - F.count("old")).alias("_denominator"),
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("changed_patients"))
    counts = spark.read.schema(RATES).parquet(f"{last}/rates").join(added, list(KEYS), "full")

    def total(name: str):
        return (F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))).alias(name)

    current = counts.select(*KEYS, total("numerator"), total("denominator"),
                            F.coalesce("changed_patients", F.lit(0)).alias("changed_patients")).where("denominator > 0")
    current.write.parquet(f"{run}/rates")
    return spark.read.schema(f"{RATES}, changed_patients long").parquet(f"{run}/rates").select(
        *KEYS, "numerator", "denominator", rounded_rate("numerator", "denominator").alias("rate"), "changed_patients")
