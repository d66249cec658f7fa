"""Score history semantics, and streams that end equal to their batch counterparts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from carequal import jobs
from carequal.plans import history, measure
from carequal.sources.schemas import SCHEMAS
from carequal.sources.tables import SchemaMismatch, clinical_tables, read_table
from carequal.streaming import jobs as streams
from helpers import as_bag

D = dt.date


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.01")


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_append_keeps_repeats_and_replace_keeps_one(spark, small):
    t = clinical_tables(spark, small)
    run = measure.measure_run(t, 6, D(2026, 12, 15))
    card = measure.scorecard(run).collect()
    assert len(card) == 1
    appended = fresh("hist-") + "/h"
    history.publish_scorecard(run, appended).collect()
    history.publish_scorecard(run, appended).collect()
    assert history.read_history(spark, appended).count() == 2

    replaced = jobs.scorecard_replace_period(spark, small, history_path=fresh("hist-") + "/h")
    rows = replaced.orderBy("report_start").collect()
    assert [r.report_start for r in rows] == [D(2025, 7, 1), D(2025, 8, 1)]
    assert as_bag([rows[-1]]) == as_bag(card)


def test_backfill_restart_gives_each_period_once(spark, small):
    path = fresh("hist-") + "/h"
    first = jobs.scorecard_backfill(spark, small, D(2026, 1, 1), D(2026, 6, 1), history_path=path).collect()
    again = jobs.scorecard_backfill(spark, small, D(2026, 1, 1), D(2026, 6, 1), history_path=path)
    assert len(first) == again.count() == 6
    assert as_bag(first) == as_bag(again.collect())
    assert again.select("report_start").distinct().count() == 6
    # each backfilled period equals the single-month scorecard of that run date
    single = measure.scorecard(measure.measure_run(clinical_tables(spark, small), 6, D(2026, 3, 1))).collect()
    row = again.filter(F.col("report_start") == single[0].report_start).collect()
    assert as_bag(row) == as_bag(single)


def test_history_read_is_newest_first_with_month_label(spark, small):
    out = jobs.scorecard_history_read(spark, small, [D(2026, 11, 15), D(2026, 12, 15)],
                                      history_path=fresh("hist-") + "/h").collect()
    assert [r.report_start for r in out] == [D(2025, 8, 1), D(2025, 7, 1)]
    assert out[0].end_label == "7/2026"


def test_monthly_run_writes_both_histories(spark, small):
    h6, h12 = fresh("h6-") + "/h", fresh("h12-") + "/h"
    out = jobs.monthly_measure_run(spark, small, D(2026, 12, 15), h6, h12).collect()
    assert sorted(r.months for r in out) == [6, 12]
    assert history.read_history(spark, h6).count() == 1 and history.read_history(spark, h12).count() == 1


@pytest.mark.parametrize("stream,batch", [
    ("phq_answers_stream_ingest", "phq_score_answers"),
    ("qualifying_events_stream", "qualifying_phq_events"),
    ("episode_starts_stream", "index_episodes"),
    ("daily_phq_scores_stream", "daily_phq_scores"),
    ("clinic_screening_counts_stream", "phq_screening_coverage"),
])
def test_stream_ends_equal_to_batch_and_restart_repeats_nothing(spark, small, stream, batch):
    out = fresh("stream-")
    first = getattr(jobs, stream)(spark, small, output=out)
    expected = getattr(jobs, batch)(spark, small)
    cols = expected.columns
    assert as_bag(first.select(*cols).collect()) == as_bag(expected.collect())
    again = getattr(jobs, stream)(spark, small, output=out)
    assert as_bag(again.select(*cols).collect()) == as_bag(expected.collect())


@pytest.fixture(scope="module")
def part_files(spark, data_root):
    """The smallest tables as folders of five part files each."""
    folder = fresh("parts-")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        if path.stem in SCHEMAS:
            spark.read.parquet(str(path)).repartition(5).write.parquet(f"{folder}/{path.name}")
    return folder


@pytest.mark.parametrize("run,source,tables,batch", [
    (streams.run_qualifying_events, "enc", lambda t: (t,), "qualifying_phq_events"),
    (streams.run_episode_starts, "enc", lambda t: (t,), "index_episodes"),
    (streams.run_daily_scores, "structhpi", lambda t: (t.enc, t.users), "daily_phq_scores"),
])
def test_streams_over_many_batches_equal_the_batch_job(spark, part_files, run, source, tables, batch):
    t, out = clinical_tables(spark, part_files), fresh("stream-")
    got = run(spark, (f"{part_files}/{source}.parquet", "*.parquet"), *tables(t), f"{out}/t", f"{out}/c", files_per_batch=2)
    expected = getattr(jobs, batch)(spark, part_files)
    assert as_bag(got.select(*expected.columns).collect()) == as_bag(expected.collect())


def test_rerun_with_an_empty_cohort_removes_the_old_row(spark, small):
    path, t = fresh("hist-") + "/h", clinical_tables(spark, small)
    assert history.replace_period_runs(t, 6, [D(2026, 12, 15)], path).count() == 1
    nobody = t.replace(patients=t.patients.limit(0))
    assert history.replace_period_runs(nobody, 6, [D(2026, 12, 15)], path).count() == 0


def test_missing_column_fails(spark, part_files):
    folder = fresh("missing-")
    spark.read.parquet(f"{part_files}/problemlist.parquet").drop("deleteFlag").write.parquet(f"{folder}/problemlist.parquet")
    with pytest.raises(SchemaMismatch, match="deleteFlag"):
        read_table(spark, folder, "problemlist")
