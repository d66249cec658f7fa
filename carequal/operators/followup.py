"""Follow-up: the score recorded about N months after an episode starts.

The follow-up band of an index date is index date + N months (clamped to the
month end), then minus/plus the tolerance in days, inclusive.  The follow-up
is the score of the *last* day in the band with a real answer: not the
nearest day and not the best score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def band_start(index_date: Column, months: int, tolerance_days: int = 60) -> Column:
    return F.date_sub(F.add_months(index_date, months), tolerance_days)


def band_end(index_date: Column, months: int, tolerance_days: int = 60) -> Column:
    return F.date_add(F.add_months(index_date, months), tolerance_days)


def with_band(episodes: DataFrame, months: int, tolerance_days: int = 60) -> DataFrame:
    return episodes.withColumn("band_start", band_start(F.col("index_date"), months, tolerance_days)) \
        .withColumn("band_end", band_end(F.col("index_date"), months, tolerance_days))


def followup_band_matches(episodes: DataFrame, daily: DataFrame, months: int,
                          tolerance_days: int = 60) -> DataFrame:
    """Every candidate follow-up day of each episode patient; an episode without one keeps a NULL row.

    The join keeps the patient equality, so it is a co-partitioned equi-join
    with a residual range test, not a nested loop.  Days are unique per patient,
    so the candidates of an episode are bounded by the band's length.
    """
    banded = with_band(episodes.select("patient_id", "index_date"), months, tolerance_days)
    days = daily.filter(F.col("has_nonblank")).select(
        F.col("patient_id").alias("day_patient"), "visit_date", "min_prefix",
    )
    cond = (banded["patient_id"] == days["day_patient"]) & days["visit_date"].between(
        banded["band_start"], banded["band_end"])
    return banded.join(days, cond, "left").select(
        "patient_id", "index_date", "band_start", "band_end", "visit_date", "min_prefix",
    )


def attach_latest_followup(frame: DataFrame, daily: DataFrame, months: int, keys: list[str],
                           tolerance_days: int = 60) -> DataFrame:
    """Add ``follow_up_date`` and ``latest_score`` to each row of ``frame`` in one pass.

    ``frame`` needs ``patient_id`` and ``index_date``; ``keys`` identify its rows
    and include ``patient_id``.  The band join is partitioned by patient, and
    the window that keeps each row's last follow-up day is partitioned by the
    row key, which that partitioning already satisfies, so no second shuffle
    and no second evaluation of ``frame`` is needed.
    """
    days = daily.filter(F.col("has_nonblank")).select(
        F.col("patient_id").alias("_day_patient"), F.col("visit_date").alias("follow_up_date"),
        F.col("min_prefix").alias("latest_score"),
    )
    return _attach_last_day(frame, days, months, keys, tolerance_days).withColumn(
        "latest_score", F.coalesce(F.col("latest_score"), F.lit("")))


def attach_latest_numeric_followup(frame: DataFrame, daily_numeric: DataFrame, months: int, keys: list[str],
                                   tolerance_days: int = 60) -> DataFrame:
    """Add ``follow_up_date`` and ``latest_value`` (the day's smallest parseable score) to each row."""
    days = daily_numeric.select(
        F.col("patient_id").alias("_day_patient"), F.col("visit_date").alias("follow_up_date"),
        F.col("min_score").alias("latest_value"),
    )
    return _attach_last_day(frame, days, months, keys, tolerance_days)


def _attach_last_day(frame: DataFrame, days: DataFrame, months: int, keys: list[str],
                     tolerance_days: int) -> DataFrame:
    lo = band_start(frame["index_date"], months, tolerance_days)
    hi = band_end(frame["index_date"], months, tolerance_days)
    cond = (frame["patient_id"] == days["_day_patient"]) & days["follow_up_date"].between(lo, hi)
    joined = frame.join(days, cond, "left").drop("_day_patient")
    latest_first = Window.partitionBy(*keys).orderBy(F.col("follow_up_date").desc_nulls_last())
    return joined.withColumn("_rank", F.row_number().over(latest_first)).filter(F.col("_rank") == 1).drop("_rank")
