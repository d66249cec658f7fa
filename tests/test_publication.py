"""Tables for publication: every small group stays open to several readings, and no row is hidden in vain."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from carequal import jobs
from carequal.plans.publication import ALL, rows_to_hide


def _totals(cells: np.ndarray) -> np.ndarray:
    """Tables of clinics by severities with their totals added, on the last two axes."""
    wide = np.concatenate([cells, cells.sum(-1, keepdims=True)], -1)
    return np.concatenate([wide, wide.sum(-2, keepdims=True)], -2)


def _open(readings: np.ndarray, truth: np.ndarray, hidden: np.ndarray, small: np.ndarray) -> bool:
    """Whether the shown counts leave each small one at least two values, trying every table."""
    fitting = readings[((readings == truth) | hidden).all((-1, -2))]
    return bool((fitting.min(0) < fitting.max(0))[small].all())


@pytest.mark.parametrize("shape", [(1, 2), (2, 2), (3, 2), (2, 3)])
def test_only_needed_rows_are_hidden(shape):
    rng = np.random.default_rng(sum(shape))
    readings = _totals(np.array(list(product(range(5), repeat=shape[0] * shape[1]))).reshape(-1, *shape))
    names = [[f"c{i}" for i in range(shape[0])] + [ALL], [f"s{i}" for i in range(shape[1])] + [ALL]]
    for _ in range(12):
        # Up to 3 patients in a group, and groups of 1 or 2 count as small.
        patients = rng.integers(0, 4, shape)
        remitted = rng.binomial(patients, 0.5)
        tables = [_totals(patients), _totals(remitted)]
        as_rows = [{(c, s): int(table[i, j]) for i, c in enumerate(names[0]) for j, s in enumerate(names[1])} for table in tables]
        rows = rows_to_hide(*as_rows, most_hidden=2)
        hidden = np.array([[(c, s) in rows for s in names[1]] for c in names[0]])
        small = (tables[0] >= 1) & (tables[0] <= 2)
        assert hidden[small].all()
        assert all(_open(readings, table, hidden, small) for table in tables)
        for i, j in np.argwhere(hidden & ~small):
            fewer = hidden.copy()
            fewer[i, j] = False
            assert not all(_open(readings, table, fewer, small) for table in tables)


def test_shown_rates_are_those_of_the_measure(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = {(r.clinic, r.severity): r for r in jobs.safe_rate_tables(spark, folder).collect()}
    want = {(r.clinic, ALL): (r.patients, r.observed) for r in jobs.severity_adjusted_clinic_rates(spark, folder).collect()}
    want |= {(ALL, r.severity_band): (r.denominator, r.numerator) for r in jobs.remission_by_initial_severity(spark, folder).collect()}
    assert len(rows) == 4 * len({clinic for clinic, _ in rows})
    for key, (patients, remissions) in want.items():
        row = rows[key]
        assert row.hidden or (row.patients, row.remissions, row.rate) == (patients, remissions, remissions / patients)
        assert row.hidden or patients > 10
    assert all((r.patients, r.remissions, r.rate) == (None, None, None) for r in rows.values() if r.hidden)


def test_no_patients_give_no_rows(spark, data_root):
    assert jobs.safe_rate_tables(spark, str(data_root / "sf0.01"), as_of="1990-01-15").count() == 0
