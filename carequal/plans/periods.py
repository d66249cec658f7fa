"""Measure runs as a small DataFrame, so one plan can score many run months at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from carequal.spec import MeasureSpec, Period, add_months, as_date, measure_periods

PERIOD_SCHEMA = StructType([
    StructField("period_id", IntegerType(), False),
    StructField("as_of", DateType(), False),
    StructField("run_month", DateType(), False),
    StructField("months", IntegerType(), False),
    StructField("index_start", DateType(), False),
    StructField("index_end", DateType(), False),
    StructField("report_start", DateType(), False),
    StructField("report_end", DateType(), False),
    StructField("date_span", StringType(), False),
])

PERIOD_COLUMNS = ("index_start", "index_end", "report_start", "report_end", "date_span")


def periods_for(as_of_dates: Iterable[dt.date | str], spec: MeasureSpec) -> list[Period]:
    return [measure_periods(as_date(d), spec) for d in as_of_dates]


def periods_frame(spark: SparkSession, periods: list[Period]) -> DataFrame:
    """One row per measure run; its size is the number of runs asked for."""
    rows = [
        (i, p.as_of, p.run_month, p.months, p.index_start, p.index_end, p.report_start, p.report_end, p.date_span)
        for i, p in enumerate(periods)
    ]
    return spark.createDataFrame(rows, PERIOD_SCHEMA)


def index_envelope(periods: list[Period]) -> tuple[dt.date, dt.date]:
    """Smallest date range holding every index window."""
    return min(p.index_start for p in periods), max(p.index_end for p in periods)


def followup_envelope(periods: list[Period], spec: MeasureSpec) -> tuple[dt.date, dt.date]:
    """Smallest date range holding every follow-up band of every index date in the windows.

    Month addition never reverses two dates, so the band of any index date in
    [start, end] lies inside [start + N months - tolerance, end + N months + tolerance].
    """
    lo, hi = index_envelope(periods)
    tol = dt.timedelta(days=spec.followup_tolerance_days)
    return add_months(lo, spec.months) - tol, add_months(hi, spec.months) + tol
