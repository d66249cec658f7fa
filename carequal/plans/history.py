"""The score history: one scorecard row per reporting period, kept as a Parquet table.

The table is partitioned by ``report_start``.  Appending adds a row (no
duplicate check, so a rerun of a month adds a second row); replacing
overwrites only the partitions of the periods being run, which makes a rerun
or a restarted backfill idempotent.  A period whose cohort is empty gets a row
with only its ``report_start``, which replaces any older row and is never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from carequal.operators.observations import phq_score_answers
from carequal.plans.measure import MeasureRun, multi_month_run, scorecard
from carequal.plans.periods import followup_envelope
from carequal.plans.staging import stage_episodes
from carequal.session import fresh_path, work_dir
from carequal.sources.tables import ClinicalTables
from carequal.spec import SCORECARD_CLINICS, as_date, measure_periods, month_range, spec_for


def history_schema(clinics=SCORECARD_CLINICS) -> StructType:
    rate = DecimalType(5, 2)
    return StructType(
        [StructField(n, DateType()) for n in ("index_start", "index_end", "report_start", "report_end")]
        + [StructField("date_span", StringType()), StructField("org_score", rate)]
        + [StructField(c, rate) for c, _ in clinics]
    )


def create_history(spark: SparkSession, path: str, clinics=SCORECARD_CLINICS) -> None:
    """Create an empty history table at ``path`` if none exists."""
    empty = spark.createDataFrame([], history_schema(clinics))
    empty.write.mode("ignore").partitionBy("report_start").parquet(path)


def write_scorecards(cards: DataFrame, path: str, mode: str = "append") -> None:
    """Write scorecard rows to the history at ``path``.

    ``append`` adds rows; ``replace_period`` replaces the rows of the same
    ``report_start`` and leaves other periods untouched.  Nothing is written
    for an empty cohort, since it gives no scorecard row.
    """
    writer = cards.write.partitionBy("report_start")
    if mode == "append":
        writer.mode("append").parquet(path)
    elif mode == "replace_period":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        raise ValueError(f"unknown history mode {mode!r}")


def read_history(spark: SparkSession, path: str, clinics=SCORECARD_CLINICS) -> DataFrame:
    """The history table with its columns in scorecard order."""
    schema = history_schema(clinics)
    return spark.read.schema(schema).parquet(path).filter("index_start is not null").select(*schema.fieldNames())


def replace_periods(run: MeasureRun, cards: DataFrame, path: str) -> None:
    """Replace the history rows of every period of ``run``, also of those without a scorecard."""
    starts = run.spark.createDataFrame(
        [(p.report_start,) for p in run.periods], StructType([StructField("report_start", DateType())])).distinct()
    write_scorecards(starts.join(cards, "report_start", "left").select(*cards.columns), path, "replace_period")


def score_history(spark: SparkSession, path: str, clinics=SCORECARD_CLINICS) -> DataFrame:
    """The history newest first, with the report end shown as month/year without padding (7/2026)."""
    h = read_history(spark, path, clinics)
    label = F.concat(F.month("report_end").cast("string"), F.lit("/"), F.year("report_end").cast("string"))
    return h.withColumn("end_label", label).orderBy(F.desc("report_start"))


def publish_scorecard(run: MeasureRun, path: str, mode: str = "append") -> DataFrame:
    """Score ``run``, write its row(s) to the history and return them.

    The rows are checkpointed to the session's shared checkpoint folder, so
    writing and returning them costs one computation, they survive a lost
    executor, and the returned frame no longer holds the measure plan (nor the
    broadcast tables inside it) for as long as the caller keeps it.
    """
    work_dir(run.spark)
    cards = scorecard(run).checkpoint(eager=True)
    write_scorecards(cards, path, mode)
    return cards


def backfill_history(tables: ClinicalTables, months: int, first_month: dt.date | str,
                     last_month: dt.date | str, path: str) -> DataFrame:
    """Fill the history with one row per run month in the range, scored in a single plan.

    Each period's partition is replaced, so a job stopped at any point and
    started again with the same parameters leaves every period exactly once.
    """
    run_dates = month_range(as_date(first_month), as_date(last_month))
    run = multi_month_run(tables, months, run_dates)
    replace_periods(run, scorecard(run), path)
    return read_history(tables.spark, path)


def replace_period_runs(tables: ClinicalTables, months: int, as_of_dates: list[dt.date], path: str) -> DataFrame:
    """Publish the scorecard of each run date in turn, in replace mode, and return the history.

    A repeated run date is scored again and its row written over the earlier one.
    """
    for as_of in as_of_dates:
        run = multi_month_run(tables, months, [as_of])
        replace_periods(run, scorecard(run), path)
    return read_history(tables.spark, path)


def append_runs(tables: ClinicalTables, months: int, as_of_dates: list[dt.date], path: str) -> DataFrame:
    """Append the scorecard of every run date (scored together) to the history; return the history read newest first."""
    run = multi_month_run(tables, months, as_of_dates)
    write_scorecards(scorecard(run), path, "append")
    return score_history(tables.spark, path)


def monthly_measure_run(tables: ClinicalTables, as_of: dt.date | str, history_6m: str,
                        history_12m: str) -> DataFrame:
    """Both scorecards for one run date, each appended to its own history; one row per non-empty measure.

    Episodes, and the scores of both measures' follow-up bands, are found once and
    stored in the shared work folder, from which both measures read them.  A history
    table that does not exist is created.
    """
    staged = stage_episodes(tables, as_of, fresh_path(tables.spark, "episodes"))
    bands = [followup_envelope([measure_periods(as_of, spec_for(months))], spec_for(months)) for months in (6, 12)]
    answers = phq_score_answers(tables, visit_dates=(min(b[0] for b in bands), max(b[1] for b in bands))).checkpoint()
    out = None
    for months, path in ((6, history_6m), (12, history_12m)):
        create_history(tables.spark, path)
        run = multi_month_run(tables, months, [as_date(as_of)], staged=staged, answers=answers)
        cards = publish_scorecard(run, path, "append").select(F.lit(months).alias("months"), "*")
        out = cards if out is None else out.unionByName(cards)
    return out


def lasting_score_history(tables: ClinicalTables, run_dates: list[dt.date], target: str) -> DataFrame:
    """Run both measures for each date in turn into the two history tables under ``target``; return all their rows.

    The runs share nothing but the tables, as runs started months apart do.
    """
    paths = {months: f"{target.rstrip('/')}/{months}m" for months in (6, 12)}
    for as_of in run_dates:
        monthly_measure_run(tables, as_of, paths[6], paths[12])
    rows = [read_history(tables.spark, path).select(F.lit(months).alias("months"), "*") for months, path in paths.items()]
    return rows[0].unionByName(rows[1])


def publish_rates(rates: DataFrame, path: str) -> DataFrame:
    """Store the rates of a trend as published at ``path``, which must be new, and return them as stored."""
    rates.write.parquet(path)
    return rates.sparkSession.read.schema(rates.schema).parquet(path)


def restated_rates(published: DataFrame, current: DataFrame) -> DataFrame:
    """Published rates whose counts differ from the current ones, or that only one side has.

    Both sides are rates by ``as_of_month``, ``months`` and ``clinic`` (see ``remission_rate_trend``).
    """
    keys, values = ["as_of_month", "months", "clinic"], ["numerator", "denominator", "rate"]
    old, new = (side.select(*keys, *[F.col(v).alias(f"{name}_{v}") for v in values])
                for name, side in (("published", published), ("current", current)))
    same = [F.col(f"published_{v}").eqNullSafe(F.col(f"current_{v}")) for v in values[:2]]
    return old.join(new, keys, "full").filter(~(same[0] & same[1]))
