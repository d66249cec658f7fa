"""Rates for publication, with small groups hidden so that totals don't reveal them."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carequal.plans.measure import MeasureRun
from carequal.plans.outcomes import SEVERITY_BANDS, severity_band
from carequal.plans.severity import detail_with_baseline

ALL = "ALL"
Row = tuple[str, str]


def _ends(row: Row) -> tuple[tuple, tuple]:
    """The two sums a row takes part in, as the ends of an arrow along which its count flows.

    At each clinic and each severity, what flows in equals what flows out: its rows add up to its total.
    """
    clinic, severity = ("clinic", row[0]), ("severity", row[1])
    return (clinic, severity) if (row[0] == ALL) == (row[1] == ALL) else (severity, clinic)


def _other_reading(row: Row, hidden: set[Row], counts: dict[Row, int], clinics: list[str], severities: list[str]) -> set[Row] | None:
    """Hidden rows whose counts could change by one, together with ``row``'s, without any total showing it.

    Such rows form a circle of arrows through ``row``; an arrow may be followed backwards, lowering
    its count, only where the count isn't 0.  None if ``row``'s count can be worked out.
    """
    tail, head = _ends(row)
    for start, goal in ((head, tail), (tail, head)) if counts[row] else ((head, tail),):
        came_by = {start: None}
        waiting = deque([start])
        while waiting and goal not in came_by:
            place = waiting.popleft()
            kind, name = place
            for other in ([(name, s) for s in severities] if kind == "clinic" else [(c, name) for c in clinics]):
                if other == row or other not in hidden:
                    continue
                source, target = _ends(other)
                following = target if place == source else source
                if following not in came_by and (place == source or counts[other]):
                    came_by[following] = (place, other)
                    waiting.append(following)
        if goal in came_by:
            circle, place = {row}, goal
            while came_by[place]:
                place, other = came_by[place]
                circle.add(other)
            return circle
    return None


def rows_to_hide(patients: dict[Row, int], remissions: dict[Row, int], most_hidden: int = 10) -> set[Row]:
    """Rows with 1 to ``most_hidden`` patients, and as few others as keep their counts from being worked out.

    Both dictionaries hold every clinic with every severity, ``ALL`` included.  Starting with all
    rows hidden, rows are shown one by one, totals and large groups first, unless that would give a
    small row's remissions away.  Patients then stay open too: any other number of remissions
    makes another number of patients possible.  Each small row remembers one circle of rows that
    protects it, and is looked at again only when a row of that circle is to be shown.
    """
    clinics, severities = sorted({c for c, _ in patients}), sorted({s for _, s in patients})
    hidden = set(patients)
    small = {row for row, n in patients.items() if 1 <= n <= most_hidden}
    circles = {row: _other_reading(row, hidden, remissions, clinics, severities) for row in small}
    for row in sorted(hidden - small, key=lambda r: ((r[0] != ALL) + (r[1] != ALL), -patients[r], r)):
        hidden.discard(row)
        renewed = {}
        for member, circle in circles.items():
            if row in circle:
                renewed[member] = _other_reading(member, hidden, remissions, clinics, severities)
                if renewed[member] is None:
                    hidden.add(row)
                    break
        else:
            circles.update(renewed)
    return hidden


def safe_rate_tables(run: MeasureRun, most_hidden: int = 10) -> DataFrame:
    """Remission rates per clinic and starting severity, totals included, safe to publish.

    Groups of 1 to ``most_hidden`` patients are hidden, and with them just enough other rows that
    no hidden group can be worked out from the totals (see ``rows_to_hide``).  Only the counts of clinics,
    whose number is fixed, reach the driver.
    """
    counted = detail_with_baseline(run).groupBy("clinic", severity_band(F.col("baseline")).alias("severity")).agg(
        F.count("*").alias("patients"), F.count_if("remission").alias("remissions")).collect()
    places = sorted({r["clinic"] for r in counted}) + [ALL] if counted else []
    grid = [(clinic, severity) for clinic in places for severity in [label for _, label in SEVERITY_BANDS] + [ALL]]
    patients, remissions = dict.fromkeys(grid, 0), dict.fromkeys(grid, 0)
    for r in counted:
        for clinic in (r["clinic"], ALL):
            for severity in (r["severity"], ALL):
                patients[clinic, severity] += r["patients"]
                remissions[clinic, severity] += r["remissions"]
    hidden = rows_to_hide(patients, remissions, most_hidden)
    rows = [(*row, True, None, None, None) if row in hidden else
            (*row, False, patients[row], remissions[row], remissions[row] / patients[row] if patients[row] else None)
            for row in grid]
    return run.spark.createDataFrame(
        rows, "clinic string, severity string, hidden boolean, patients long, remissions long, rate double")
