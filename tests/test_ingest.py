"""Loading the source tables: rows with missing or repeated keys are set aside whole."""

from __future__ import annotations

import json

from carequal.sources.ingest import ingest_clinical_tables
from carequal.sources.schemas import SCHEMAS, TABLE_NAMES
from carequal.sources.runs import newest_run
from helpers import D, base_clinic


def test_rows_with_missing_or_repeated_keys_are_quarantined(spark, tmp_path):
    # Made-up rows, some with keys broken on purpose.
    c = base_clinic(spark)
    c.patient(1)
    c.visit(1, D(2020, 1, 1), scores=["5"])
    c.rows["enc"] += [(None, 1, D(2020, 1, 2)), (7, 1, None), (7, 1, D(2020, 1, 4))]
    for name in TABLE_NAMES:
        spark.createDataFrame(c.rows[name], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = tmp_path / "typed"
    ingest_clinical_tables(spark, str(tmp_path), str(out))
    counts = {r.table_name: r for r in ingest_clinical_tables(spark, str(tmp_path), str(out)).collect()}  # a rerun
    newest = newest_run(spark, str(out), "quarantine")
    assert spark.read.parquet(f"{newest}/tables/enc").count() == 1
    assert (counts["enc"].rows_read, counts["enc"].rows_written, counts["enc"].rows_quarantined) == (4, 1, 3)
    assert all(r.rows_quarantined == 0 and r.rows_read == r.rows_written for n, r in counts.items() if n != "enc")
    kept = [json.loads(r.row) for r in spark.read.parquet(f"{newest}/quarantine").collect()]
    key = lambda row: (row["encounterID"] or 0, row["date"] or "")
    assert sorted(kept, key=key) == [
        {"encounterID": None, "patientID": 1, "date": "2020-01-02"},
        {"encounterID": 7, "patientID": 1, "date": None},
        {"encounterID": 7, "patientID": 1, "date": "2020-01-04"},
    ]
