"""Column expressions: score reading, text dates, rounding, ages and name display."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carequal.functions.codesets import BIPOLAR, DEPRESSION, PALLIATIVE, PERSONALITY
from carequal.functions.expressions import (
    completed_years,
    display_name,
    is_blank,
    is_remission,
    parse_score,
    parse_text_date,
    rounded_rate,
)
from carequal.spec import REMISSION_6M, REMISSION_12M, add_months, measure_periods

D = dt.date


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_score_reads_two_character_prefix(spark):
    values = ["10", "100", "12/27", "9", "9.5", "N/A", "", "  ", None, " 12", "12 ", "0 ", "4.", "pt refused"]
    assert one_column(spark, values, parse_score) == [10, 10, 12, 9, None, None, None, None, None, 1, 12, 0, None, None]


def test_blank_means_null_or_spaces(spark):
    assert one_column(spark, ["", "  ", None, " 1", "x"], is_blank) == [True, True, True, False, False]


def test_remission_needs_a_number_below_five(spark):
    values = ["4", "4 ", "0", "5", "12", "", "N/", " 3", "-"]
    assert one_column(spark, values, is_remission) == [True, True, True, False, False, False, False, True, False]


def test_text_dates_in_three_forms_and_only_real_days(spark):
    values = ["2020-01-01", "01/01/2020", "1/2/2020", "1-2-2020", " 2019-12-31 ", "2019-02-30", "13/45/2020",
              "00/00/0000", "unknown", "", None, "2019-2-3", "02/29/2020", "02/29/2019"]
    assert one_column(spark, values, parse_text_date) == [
        D(2020, 1, 1), D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 2), D(2019, 12, 31), None, None,
        None, None, None, None, None, D(2020, 2, 29), None]


def test_rates_round_half_up(spark):
    df = spark.createDataFrame([(29, 200), (23, 40), (1, 8), (0, 2), (2, 2), (1, 3), (2, 3), (0, 0), (1, 200)],
                               "n long, d long")
    got = [r[0] for r in df.select(rounded_rate("n", "d")).collect()]
    assert got == [Decimal("0.15"), Decimal("0.58"), Decimal("0.13"), Decimal("0.00"), Decimal("1.00"),
                   Decimal("0.33"), Decimal("0.67"), None, Decimal("0.01")]
    assert df.select(rounded_rate("n", "d")).schema[0].dataType.simpleString() == "decimal(5,2)"


def test_completed_years(spark):
    df = spark.createDataFrame(
        [(D(2007, 1, 1), D(2025, 1, 1)), (D(2007, 1, 2), D(2025, 1, 1)), (D(2008, 2, 29), D(2025, 2, 28)),
         (D(2008, 2, 29), D(2025, 3, 1)), (D(2020, 1, 1), D(2025, 1, 1))], "b date, o date")
    assert [r[0] for r in df.select(completed_years("b", "o")).collect()] == [18, 17, 16, 17, 5]


def test_provider_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Smith", "Ann"), ("Smith", None), (None, "Ann")], "l string, f string")
    assert [r[0] for r in df.select(display_name("l", "f")).collect()] == ["Smith, Ann", None, None]


def test_code_sets_are_whole_codes_and_disjoint():
    sets = [set(DEPRESSION), set(BIPOLAR), set(PERSONALITY), set(PALLIATIVE)]
    assert [len(s) for s in sets] == [31, 37, 104, 1]
    assert sum(len(s) for s in sets) == len(set().union(*sets))
    assert "F32.8" not in sets[0] and "Z51.51" not in sets[3]


def test_month_arithmetic_clamps():
    assert add_months(D(2018, 12, 31), 14) == D(2020, 2, 29)
    assert add_months(D(2026, 11, 30), -4) == D(2026, 7, 30)


@pytest.mark.parametrize("spec,expected", [
    (REMISSION_6M, (D(2019, 1, 1), D(2019, 12, 31), D(2019, 8, 1), D(2020, 7, 30), "08/01/2019 - 07/30/2020")),
    (REMISSION_12M, (D(2018, 6, 1), D(2019, 5, 31), D(2019, 7, 1), D(2020, 6, 30), "07/01/2019 - 06/30/2020")),
])
def test_measure_periods(spec, expected):
    p = measure_periods(D(2020, 12, 15), spec)
    assert (p.index_start, p.index_end, p.report_start, p.report_end, p.date_span) == expected


def test_default_run_periods():
    p6 = measure_periods(D(2026, 12, 15), REMISSION_6M)
    p12 = measure_periods(D(2026, 12, 15), REMISSION_12M)
    assert (p6.index_start, p6.index_end, p6.report_end) == (D(2025, 1, 1), D(2025, 12, 31), D(2026, 7, 30))
    assert (p12.index_start, p12.index_end, p12.report_end) == (D(2024, 6, 1), D(2025, 5, 31), D(2026, 6, 30))
