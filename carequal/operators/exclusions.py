"""Standing problems, directives and claims that exclude a patient from a measure.

Each exclusion is reduced to one small per-patient summary that does not
depend on the run date (earliest qualifying date, or a flag for rows that
always exclude), so many run months can be tested against it with a plain
comparison instead of re-reading the sources per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequal.functions.expressions import is_blank, norm_key, parse_text_date
from carequal.operators.observations import code_set_items


def _with_visits(problemlist: DataFrame, visits: DataFrame) -> DataFrame:
    """Problems beside the visit they were added on; those with visit id 0 are never shuffled for the join."""
    added = problemlist.filter(F.col("encounterId") != 0)
    linked = added.join(visits, added["encounterId"] == visits["visit_id"], "left")
    return linked.unionByName(
        problemlist.filter((F.col("encounterId") == 0) | F.col("encounterId").isNull()), allowMissingColumns=True)


def problem_onset_dates(problemlist: DataFrame, enc: DataFrame) -> DataFrame:
    """Onset of each standing problem: the added date, else the visit date, else the log date.

    A missing or blank added date falls back to the date of the visit it was
    added on, or to the log date when it was not added on a visit (id 0).
    Unparseable text gives no onset.  Repeated rows are kept.
    """
    visits = enc.select(F.col("encounterID").alias("visit_id"), F.col("date").alias("visit_date"))
    linked = _with_visits(problemlist, visits)
    missing = is_blank("AddedDate")
    fallback = F.when(F.col("encounterId") != 0, F.col("visit_date")).otherwise(F.col("logdate"))
    return linked.select(
        "patientId", "asmtId", "encounterId", "AddedDate",
        parse_text_date("AddedDate").alias("added_date"),
        F.when(missing, fallback).otherwise(parse_text_date("AddedDate")).alias("onset_date"),
        "deleteFlag",
    )


def problem_visit_link(problemlist: DataFrame, enc: DataFrame) -> DataFrame:
    """Each standing problem with the visit it was added on, when there is one; id 0 never links."""
    visits = enc.select(
        F.col("encounterID").alias("visit_id"), F.col("date").alias("visit_date"),
        F.col("patientID").alias("visit_patient"),
    )
    linked = _with_visits(problemlist, visits)
    is_linked = F.col("visit_id").isNotNull()
    return linked.select(
        "patientId", "asmtId", "encounterId",
        F.col("visit_date"),
        is_linked.alias("linked"),
        F.when(is_linked, F.col("visit_patient") == F.col("patientId")).alias("same_patient"),
    )


def is_live_problem(delete_flag: Column, added_text: Column, cutoff: Column) -> Column:
    """Undeleted and added on or before ``cutoff``: a blank added date counts, NULL or junk never does."""
    return F.coalesce(
        (delete_flag == 0) & (
            (F.rtrim(added_text) == "") | (parse_text_date(added_text) <= cutoff)
        ),
        F.lit(False),
    )


def live_problems_as_of(problemlist: DataFrame, cutoff: dt.date) -> DataFrame:
    """Standing problems undeleted and added on or before ``cutoff``, with no lower bound."""
    return problemlist.filter(
        is_live_problem(F.col("deleteFlag"), F.col("AddedDate"), F.lit(cutoff))
    ).select("patientId", "asmtId", "encounterId", "AddedDate", "logdate")


def problem_exclusion_summary(problemlist: DataFrame, itemdetail: DataFrame,
                              sets: tuple[str, ...] = ("bipolar", "personality")) -> DataFrame:
    """Per patient, for each code set: ``{set}_blank``, whether an undeleted problem
    has a blank added date (always excluding), and ``{set}_first``, the earliest
    parseable added date (excluding when on or before the window end).

    One read of the problem list serves every set, and the result has one row
    per patient, so it joins to any number of run months.
    """
    items = code_set_items(itemdetail, *sets)
    problems = problemlist.filter(F.col("deleteFlag") == 0).select("patientId", "asmtId", "AddedDate")
    tagged = problems.join(items, problems["asmtId"] == items["itemID"], "inner")
    blank = F.coalesce(F.rtrim("AddedDate") == "", F.lit(False))
    added = parse_text_date("AddedDate")
    aggs = []
    for s in sets:
        in_set = F.col("code_set") == s
        aggs.append(F.coalesce(F.bool_or(in_set & blank), F.lit(False)).alias(f"{s}_blank"))
        aggs.append(F.min(F.when(in_set, added)).alias(f"{s}_first"))
    return tagged.groupBy(F.col("patientId").alias("patient_id")).agg(*aggs)


def problem_excludes(any_blank: Column, first_added: Column, index_end: Column) -> Column:
    return F.coalesce(any_blank, F.lit(False)) | F.coalesce(first_added <= index_end, F.lit(False))


def problem_exclusions(problemlist: DataFrame, itemdetail: DataFrame, enc: DataFrame,
                       code_set: str, index_end: dt.date) -> DataFrame:
    """Patients with a live problem of ``code_set`` added by ``index_end``, with its earliest onset."""
    items = code_set_items(itemdetail, code_set).select("itemID")
    live = problemlist.filter(is_live_problem(F.col("deleteFlag"), F.col("AddedDate"), F.lit(index_end)))
    live = live.join(items, live["asmtId"] == items["itemID"], "left_semi")
    onsets = problem_onset_dates(live, enc)
    return onsets.groupBy(F.col("patientId").alias("patient_id")).agg(F.min("onset_date").alias("earliest_onset"))


def hospice_summary(directives: DataFrame) -> DataFrame:
    """Per patient, the earliest date of an undeleted hospice directive (code compared normalised)."""
    return (
        directives.filter((norm_key("CODE") == "HOSPICE") & (F.col("delflag") == 0) & F.col("MDate").isNotNull())
        .groupBy(F.col("ptid").alias("patient_id"))
        .agg(F.min("MDate").alias("first_hospice"))
    )


def hospice_exclusions(directives: DataFrame, index_end: dt.date) -> DataFrame:
    """Patients with a live hospice directive dated on or before ``index_end``."""
    return hospice_summary(directives).filter(F.col("first_hospice") <= F.lit(index_end)).select("patient_id")


def palliative_claim_days(invoices: DataFrame, claim_dx: DataFrame, itemdetail: DataFrame,
                          service_dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Distinct (patient, service day) of claims carrying a palliative-care diagnosis.

    ``service_dates`` bounds the claims read (pushed to the claim scan).  Days
    are distinct per patient, so a patient contributes at most one row per day.
    """
    items = code_set_items(itemdetail, "palliative").select("itemID")
    palliative_dx = claim_dx.join(items, claim_dx["itemID"] == items["itemID"], "left_semi").select("InvoiceId")
    claims = invoices.filter(F.col("PatientId").isNotNull() & F.col("ServiceDt").isNotNull())
    if service_dates is not None:
        claims = claims.filter(F.col("ServiceDt").between(F.lit(service_dates[0]), F.lit(service_dates[1])))
    return (
        claims.join(palliative_dx, claims["Id"] == palliative_dx["InvoiceId"], "left_semi")
        .select(F.col("PatientId").alias("patient_id"), F.col("ServiceDt").alias("service_date"))
        .distinct()
    )


def palliative_exclusions(invoices: DataFrame, claim_dx: DataFrame, itemdetail: DataFrame,
                          index_start: dt.date, index_end: dt.date) -> DataFrame:
    """Patients with a palliative-care claim served inside the index window."""
    days = palliative_claim_days(invoices, claim_dx, itemdetail, (index_start, index_end))
    return days.select("patient_id").distinct()
