"""Who may be counted: active patients, alive, in the age band, credited to an eligible clinic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequal.functions.expressions import completed_years, display_name, norm_key, parse_text_date
from carequal.spec import EXCLUDED_FACILITY_WORDS


def is_active_user(delflag: Column, user_type: Column, status: Column) -> Column:
    """Not deleted, of patient type and with active status; a NULL in any of them fails."""
    return F.coalesce((delflag == 0) & (user_type == 3) & (status == 0), F.lit(False))


def active_patient_users(users: DataFrame) -> DataFrame:
    """Patient user records that are active, with names and birth date as stored."""
    return users.filter(is_active_user(F.col("delFlag"), F.col("UserType"), F.col("status"))).select(
        "uid",
        F.col("ulname").alias("last_name"),
        F.col("ufname").alias("first_name"),
        F.col("ptDob").alias("dob"),
    )


def is_alive(deceased: Column, deceased_date: Column, index_end: Column) -> Column:
    """Alive at the end of the index window: flag 0, or flag 1 with a parsed death date after it."""
    return F.coalesce(
        (deceased == 0) | ((deceased == 1) & (deceased_date > index_end)),
        F.lit(False),
    )


def alive_at_period_end(patients: DataFrame, index_end) -> DataFrame:
    """Per patient, whether they count as alive at ``index_end``."""
    return patients.select(
        "pid", "deceased", parse_text_date("deceasedDate").alias("deceased_date"),
    ).withColumn("alive", is_alive(F.col("deceased"), F.col("deceased_date"), F.lit(index_end)))


def in_age_band(dob: Column, index_start: Column, min_years: int = 5, max_years: int = 18) -> Column:
    """Born ``max_years`` to ``min_years`` before the window start, both inclusive; NULL fails."""
    return F.coalesce(
        dob.between(F.add_months(index_start, -12 * max_years), F.add_months(index_start, -12 * min_years)),
        F.lit(False),
    )


def age_band_patients(users: DataFrame, index_start, min_years: int = 5, max_years: int = 18) -> DataFrame:
    """People born 5 to 18 years before ``index_start``, whatever their user type."""
    start = F.lit(index_start)
    return users.filter(in_age_band(F.col("ptDob"), start, min_years, max_years)).select(
        "uid", "ptDob", completed_years("ptDob", start).alias("age_years"),
    )


def facility_eligible(name: Column, words=EXCLUDED_FACILITY_WORDS) -> Column:
    """A named facility whose name holds none of the excluded words, in any letter case."""
    lowered = F.lower(name)
    hit = None
    for w in words:
        cond = lowered.contains(w)
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(name.isNotNull() & ~hit, F.lit(False))


def facility_name_filter(facilities: DataFrame) -> DataFrame:
    """Which facilities may be credited, with the clinic key used for grouping."""
    return facilities.select(
        "Id", "Name",
        norm_key("Name").alias("clinic_key"),
        facility_eligible(F.col("Name")).alias("eligible"),
    )


def provider_clinic_attribution(patients: DataFrame, users: DataFrame, facilities: DataFrame) -> DataFrame:
    """Credits each patient to the primary facility of their provider (any user row with uid = doctorId).

    ``patients`` needs ``pid`` and ``doctorId``; other columns pass through.
    The facility list has a fixed size and is broadcast automatically.
    """
    providers = users.select(
        F.col("uid").alias("provider_uid"),
        display_name("ulname", "ufname").alias("provider"),
        F.col("primaryservicelocation").alias("clinic_id"),
    )
    sites = facilities.select(F.col("Id").alias("facility_id"), F.col("Name").alias("clinic"))
    return (
        patients.join(providers, patients["doctorId"] == providers["provider_uid"], "left")
        .join(sites, F.col("clinic_id") == sites["facility_id"], "left")
        .drop("provider_uid", "facility_id")
        .withColumnRenamed("doctorId", "provider_id")
    )


def patient_home_facility(patients: DataFrame, users: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each patient's own facility next to the provider's facility the measures credit."""
    people = users.select(F.col("uid"), F.col("primaryservicelocation").alias("home_facility_id"))
    homes = facilities.select(F.col("Id").alias("home_id"), F.col("Name").alias("home_facility"))
    credited = provider_clinic_attribution(patients.select("pid", "doctorId"), users, facilities)
    return (
        credited.join(people, credited["pid"] == people["uid"], "inner")
        .join(homes, F.col("home_facility_id") == homes["home_id"], "left")
        .select(
            "pid", "home_facility_id", "home_facility",
            F.col("clinic").alias("provider_clinic"),
            (norm_key("home_facility") == norm_key("clinic")).alias("same_site"),
        )
    )


def shared_account_numbers(patients: DataFrame) -> DataFrame:
    """Account numbers held by two or more patients, which merge their episode histories."""
    return (
        patients.filter(F.col("ControlNo").isNotNull())
        .groupBy(norm_key("ControlNo").alias("account_no"))
        .agg(F.count("*").alias("patients"), F.array_sort(F.collect_list("pid")).alias("pids"))
        .filter(F.col("patients") > 1)
    )
