"""All episodes with their patients, found once and stored for every measure to read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carequal.operators.episodes import episode_patients, index_episodes
from carequal.operators.observations import qualifying_phq_events
from carequal.sources.runs import new_run, newest_run
from carequal.sources.tables import ClinicalTables
from carequal.spec import measure_periods, spec_for

STAGED_SCHEMA = ("patient_id long, account_no string, episode_no int, index_date date, "
                 "in_window_6m boolean, in_window_12m boolean")


def stage_episodes(t: ClinicalTables, as_of: dt.date | str, path: str) -> DataFrame:
    """Store every episode start of all history per patient and return the stored rows.

    Patients who share an account number each get its episodes.  The two flags
    tell whether the start lies in the measure's index window for ``as_of``.
    """
    def in_window(months: int):
        period = measure_periods(as_of, spec_for(months))
        return F.col("index_date").between(F.lit(period.index_start), F.lit(period.index_end))

    episodes = episode_patients(index_episodes(qualifying_phq_events(t)), t.patients)
    rows = episodes.select("patient_id", "account_no", "episode_no", "index_date",
                           in_window(6).alias("in_window_6m"), in_window(12).alias("in_window_12m")).distinct()
    rows.write.parquet(new_run(path))
    return staged_episodes(t.spark, path)


def staged_episodes(spark: SparkSession, path: str) -> DataFrame:
    """The episodes stored under ``path`` by the newest run that finished."""
    return spark.read.schema(STAGED_SCHEMA).parquet(newest_run(spark, path))
