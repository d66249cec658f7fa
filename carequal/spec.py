"""Measure parameters: the two remission measures, their periods and the scorecard layout.

Every number that defines a measure lives here, in one frozen object, so a
measure can be rerun for any past month by passing a different ``as_of``.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Question:
    """One structured question: category, item and detail id."""

    cat_id: int
    item_id: int
    detail_id: int


# The questionnaire total score (PHQ) as recorded in the structured answers.
PHQ_TOTAL = Question(cat_id=257803, item_id=12325, detail_id=15)

# Item property that holds the ICD code of a diagnosis item.
ICD_PROPERTY = 13


@dataclass(frozen=True)
class MeasureSpec:
    """Parameters of one remission measure.

    ``months`` is the follow-up horizon N.  The reporting period ends
    ``report_lag_months`` before the run month, the index window starts
    ``index_offset_months`` before the reporting period and is
    ``window_months`` long.
    """

    months: int
    report_lag_months: int
    index_offset_months: int
    window_months: int = 12
    followup_tolerance_days: int = 60
    episode_gap_months: int = 14
    elevated_above: int = 9
    remission_below: int = 5
    age_min_years: int = 5
    age_max_years: int = 18


REMISSION_6M = MeasureSpec(months=6, report_lag_months=4, index_offset_months=7)
REMISSION_12M = MeasureSpec(months=12, report_lag_months=5, index_offset_months=13)


def spec_for(months: int) -> MeasureSpec:
    """The measure with a follow-up horizon of ``months`` (6 or 12)."""
    if months == 6:
        return REMISSION_6M
    if months == 12:
        return REMISSION_12M
    raise ValueError(f"no remission measure with a {months}-month follow-up")


# Scorecard columns and the clinic key (upper case, no trailing spaces) each one reports.
SCORECARD_CLINICS: tuple[tuple[str, str], ...] = (
    ("northfield", "NORTHFIELD FAMILY MEDICINE"),
    ("riverbend", "RIVERBEND CLINIC"),
    ("cedar_hills", "CEDAR HILLS PEDIATRICS"),
    ("maple_grove", "MAPLE GROVE HEALTH CENTER"),
    ("eastgate", "EASTGATE CLINIC"),
    ("willow_creek", "WILLOW CREEK CLINIC"),
    ("pine_ridge", "PINE RIDGE MEDICAL"),
    ("stonebridge", "STONEBRIDGE CLINIC"),
    ("harbor_view", "HARBOR VIEW CLINIC"),
    ("summit_park", "SUMMIT PARK CLINIC"),
)

# Facilities whose name contains any of these words, in any case, are never credited.
EXCLUDED_FACILITY_WORDS: tuple[str, ...] = ("urgent", "express", "dexascan", "echo")

DEFAULT_AS_OF = dt.date(2026, 12, 15)


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic that clamps to the last day of the target month."""
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """The index window and reporting period of one measure run."""

    as_of: dt.date
    months: int
    index_start: dt.date
    index_end: dt.date
    report_start: dt.date
    report_end: dt.date

    @property
    def run_month(self) -> dt.date:
        return self.as_of.replace(day=1)

    @property
    def date_span(self) -> str:
        return f"{self.report_start:%m/%d/%Y} - {self.report_end:%m/%d/%Y}"


def measure_periods(as_of: dt.date | str, spec: MeasureSpec) -> Period:
    """Reporting period and index window for a run on ``as_of``.

    The reporting period starts 12 + lag months before the run month and ends
    ``lag`` months before the last day of the previous month (so it can stop
    short of a month end).  The index window starts ``offset`` months before
    the reporting period and spans ``window_months`` months.
    """
    as_of = as_date(as_of)
    first = as_of.replace(day=1)
    report_start = add_months(first, -(12 + spec.report_lag_months))
    report_end = add_months(first - dt.timedelta(days=1), -spec.report_lag_months)
    index_start = add_months(report_start, -spec.index_offset_months)
    index_end = add_months(index_start, spec.window_months) - dt.timedelta(days=1)
    return Period(as_of, spec.months, index_start, index_end, report_start, report_end)


def month_range(first_month: dt.date | str, last_month: dt.date | str) -> list[dt.date]:
    """First days of every month from ``first_month`` to ``last_month``, inclusive."""
    cur = as_date(first_month).replace(day=1)
    last = as_date(last_month).replace(day=1)
    out = []
    while cur <= last:
        out.append(cur)
        cur = add_months(cur, 1)
    return out
