"""Duplicate people, stored rates brought up to date, and tables whose files differ."""

from __future__ import annotations

import random

import pytest

from carequal.operators.linkage import duplicate_people
from carequal.plans.measure import remission_rate_trend
from carequal.plans.refresh import affected_patients, refresh_rates, store_rates
from carequal.sources.schemas import SCHEMAS
from carequal.sources.tables import SchemaMismatch, clinical_tables, read_table
from helpers import D

PEOPLE = "id long, last string, first string, born date"


def test_second_records_are_found_and_common_names_are_not(spark):
    # Made-up people; each slip is one that happens at a reception desk.
    rng = random.Random(4)

    def name() -> str:
        return "".join(rng.choices(["BA", "LO", "TI", "NE", "RU", "KO", "MI"], k=4))

    people = [(k, name(), name(), D(rng.randint(1940, 2015), rng.randint(1, 12), rng.randint(1, 28))) for k in range(1, 2000)]
    slips = [(-1, people[0][1].lower() + " ", people[0][2], people[0][3]), (-2, people[1][2], people[1][1], people[1][3]),
             (-3, people[2][1][0] + people[2][1][2:], people[2][2], people[2][3]), (-4, people[3][1], people[3][2][:1], people[3][3]),
             (-5, people[4][1], people[4][2], people[4][3].replace(year=people[4][3].year - 1))]
    unknown = [(9000 + k, "DOE", None, None) for k in range(5)]
    found = duplicate_people(spark.createDataFrame([*people, *slips, *unknown, slips[0]], PEOPLE)).collect()
    pairs = {(r.low_id, r.high_id) for r in found}
    assert {(-k, k) for k in range(1, 6)} <= pairs and len(pairs) == len(found)
    assert all(0.5 < r.probability <= 1 for r in found)
    assert duplicate_people(spark.createDataFrame([], PEOPLE)).count() == 0


def test_refreshed_rates_equal_a_full_run(spark, data_root, tmp_path):
    t, months = clinical_tables(spark, str(data_root / "sf0.01")), [D(2026, 6, 1), D(2026, 12, 1)]
    before = t.replace(enc=t.enc.filter("encounterID % 20 != 0"), diagnosis=t.diagnosis.filter("EncounterId % 7 != 0"),
                       users=t.users.filter("uid % 50 != 0"), itemdetail=t.itemdetail.filter("itemID % 90 != 0"))
    store_rates(before, months, str(tmp_path / "rates"))
    columns = ["as_of_month", "months", "clinic", "numerator", "denominator", "rate"]
    got = refresh_rates(before, t, months, str(tmp_path / "rates"))
    assert sorted(got.select(columns).collect()) == sorted(remission_rate_trend(t, months).select(columns).collect())
    assert got.agg({"changed_patients": "sum"}).first()[0] > 0
    again = refresh_rates(t, t, months, str(tmp_path / "rates"))
    assert sorted(again.select(columns).collect()) == sorted(got.select(columns).collect())
    assert again.agg({"changed_patients": "sum"}).first()[0] == 0


def test_only_patients_near_a_change_are_scored_again(spark, data_root):
    t = clinical_tables(spark, str(data_root / "sf0.01"))
    visit = t.enc.filter("patientID is not null and patientID != 50").first()
    touched = {r.patient_id for r in affected_patients(t.replace(enc=t.enc.filter(f"encounterID != {visit.encounterID}")), t).collect()}
    assert visit.patientID in touched and len(touched) < 5


def test_a_file_without_a_declared_column_is_refused(spark, tmp_path):
    # Made-up problems; the second file lacks the flag that tells deleted ones.
    path = str(tmp_path / "problemlist.parquet")
    rows = spark.createDataFrame([(1, 2, 0, "", D(2020, 1, 1), 1)], SCHEMAS["problemlist"])
    rows.coalesce(1).write.parquet(path)
    assert read_table(spark, str(tmp_path), "problemlist", verify=True).count() == 1
    rows.drop("deleteFlag").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="deleteFlag"):
        read_table(spark, str(tmp_path), "problemlist", verify=True)
