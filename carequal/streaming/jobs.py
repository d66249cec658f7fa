"""Structured Streaming versions of the measure inputs.

Every job reads one source table as a file stream (in file order, as new
files land), joins the other tables as static tables, and keeps its progress
and state in a checkpoint folder, so a stop at any point resumes without
losing or repeating output.  Appending jobs write through the exactly-once
file sink; jobs whose rows change write a keyed changelog (``changelog.py``).

A source is (folder, file-name glob): ``(tables_dir, "enc.parquet")`` for one
file per table, or ``(enc_dir, "*.parquet")`` for a folder of files per table.

Each ``run_*`` function processes what is available and returns when done
(``availableNow``); a long-running deployment would start the same query with
a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType

from carequal.functions.expressions import is_blank, parse_score, score_prefix
from carequal.operators.episodes import episode_patients, index_episodes
from carequal.operators.followup import band_end, band_start
from carequal.operators.observations import account_patients, daily_phq_scores, qualifying_phq_events, question_answers
from carequal.plans.audits import patient_clinic_keys, screened_visits
from carequal.sources.schemas import SCHEMAS
from carequal.sources.tables import ClinicalTables
from carequal.spec import PHQ_TOTAL
from carequal.streaming.changelog import KeyedChangelog


#: Files read at once: each batch reads the static tables again, so batches are large.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, source: tuple[str, str], table: str, files_per_batch: int | None) -> DataFrame:
    """A file stream of ``table`` from ``source`` = (folder, file-name glob), oldest files first."""
    folder, glob = source
    reader = (spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
              .option("pathGlobFilter", glob))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def score_answer_rows(answers: DataFrame, enc: DataFrame) -> DataFrame:
    """Total-score answers joined to their visit, with the score as the measures read it."""
    visits = enc.select(F.col("encounterID").alias("visit_id"), "patientID", "date")
    return answers.join(visits, answers["encounterId"] == visits["visit_id"], "inner").select(
        F.col("encounterId").alias("encounter_id"), F.col("patientID").alias("patient_id"),
        F.col("date").alias("visit_date"), "value",
        score_prefix("value").alias("prefix"), parse_score("value").alias("parsed_score"),
        is_blank("value").alias("is_blank"),
    )


def run_phq_answers_ingest(spark: SparkSession, answers_source: tuple[str, str], enc: DataFrame, output: str,
                           checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream total-score answers, join them to their visits and append them exactly once."""
    answers = question_answers(_stream(spark, answers_source, "structhpi", files_per_batch), PHQ_TOTAL)
    rows = score_answer_rows(answers, enc)
    _run(rows.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(rows.schema).parquet(output)


def run_daily_scores(spark: SparkSession, answers_source: tuple[str, str], enc: DataFrame, users: DataFrame, output: str,
                     checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Keep each patient's per-day smallest score prefix and real-answer flag current as answers stream in."""
    answers = question_answers(_stream(spark, answers_source, "structhpi", files_per_batch), PHQ_TOTAL)
    rows = score_answer_rows(answers, enc).filter(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull())
    daily = rows.groupBy("patient_id", "visit_date").agg(
        F.min("prefix").alias("min_prefix"),
        F.max((~F.col("is_blank")).cast("int")).alias("_nonblank"),
    ).select("patient_id", "visit_date", "min_prefix", (F.col("_nonblank") == 1).alias("has_nonblank"))
    people = users.select("uid")
    daily = daily.join(people, daily["patient_id"] == people["uid"], "left_semi")
    log = KeyedChangelog(output, ("patient_id", "visit_date"))
    _run(daily.writeStream.outputMode("update").foreachBatch(log.write_batch), checkpoint)
    schema = StructType([StructField("patient_id", LongType()), StructField("visit_date", DateType()),
                         StructField("min_prefix", StringType()), StructField("has_nonblank", BooleanType())])
    return log.current(spark, schema)


EVENTS_SCHEMA = StructType([StructField("account_no", StringType()), StructField("event_date", DateType())])
STARTS_SCHEMA = StructType([
    StructField("account_no", StringType()), StructField("episode_no", IntegerType()),
    StructField("index_date", DateType()),
])


def _store(rows: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store a batch's rows and return those of all batches so far, with ``_batch``.

    A replayed batch overwrites its own folder, so it is stored once.
    """
    rows.write.mode("overwrite").parquet(f"{path}/_batch={int(batch_id)}")
    stored = StructType([*rows.schema, StructField("_batch", LongType())])
    return rows.sparkSession.read.schema(stored).parquet(path).filter(F.col("_batch") <= batch_id)


def _store_events(visits: DataFrame, batch_id: int, t: ClinicalTables, path: str) -> DataFrame:
    """Store a batch's qualifying (account, day) pairs and return those of all batches so far."""
    return _store(qualifying_phq_events(t.replace(enc=visits)), batch_id, path)


def run_qualifying_events(spark: SparkSession, visits_source: tuple[str, str], t: ClinicalTables, output: str,
                          checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Emit each qualifying (account, day) once as visits stream in, late-entered visits included."""
    log = KeyedChangelog(output, ("account_no", "event_date"))

    def update(visits: DataFrame, batch_id: int) -> None:
        events = _store_events(visits, batch_id, t, f"{output}-seen")
        earlier = events.filter(F.col("_batch") < batch_id).drop("_batch")
        new = events.filter(F.col("_batch") == batch_id).drop("_batch")
        log.write_batch(new.join(earlier, ["account_no", "event_date"], "left_anti"), batch_id)

    _run(_stream(spark, visits_source, "enc", files_per_batch).writeStream.foreachBatch(update), checkpoint)
    return log.current(spark, EVENTS_SCHEMA)


def run_episode_starts(spark: SparkSession, visits_source: tuple[str, str], t: ClinicalTables, output: str,
                       checkpoint: str, gap_months: int = 14,
                       files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Keep each account's episode starts current as visits stream in.

    Each batch adds its distinct qualifying days to a stored table and chains
    the episodes of the accounts it touched again, over all their days.  A late
    event earlier than known days can add, move or remove later starts, so an
    account's full set of starts is rewritten.
    """
    log = KeyedChangelog(output, ("account_no",))

    def update(visits: DataFrame, batch_id: int) -> None:
        events = _store_events(visits, batch_id, t, f"{output}-days")
        touched = events.filter(F.col("_batch") == batch_id).select("account_no").distinct()
        log.write_batch(index_episodes(events.join(touched, "account_no", "left_semi"), gap_months), batch_id)

    _run(_stream(spark, visits_source, "enc", files_per_batch).writeStream.foreachBatch(update), checkpoint)
    return log.current(spark, STARTS_SCHEMA)


ALERTS_SCHEMA = StructType([
    StructField("patient_id", LongType()), StructField("index_date", DateType()), StructField("provider_id", LongType()),
    StructField("alert_date", DateType()), StructField("band_end", DateType()), StructField("answered_date", DateType()),
])


def followup_alerts(events: DataFrame, scored: DataFrame, patients: DataFrame, months: int, days: int) -> DataFrame:
    """Episodes without a score from the start of their follow-up band until ``days`` before its end.

    ``answered_date`` is the first score in the rest of the band.  Dates yet to come are included.
    """
    start = F.col("index_date")
    doctors = patients.select(F.col("pid").alias("_pid"), F.col("doctorId").cast("long").alias("provider_id")).distinct()
    episodes = episode_patients(index_episodes(events), patients).select("patient_id", "index_date").distinct().join(
        doctors, F.col("patient_id") == F.col("_pid")).select(
        "patient_id", "index_date", "provider_id", band_start(start, months).alias("band_start"),
        F.date_sub(band_end(start, months), days).alias("alert_date"), band_end(start, months).alias("band_end"))
    in_band = (F.col("patient_id") == F.col("_scored")) & (F.col("day") >= F.col("band_start")) & (F.col("day") <= F.col("band_end"))
    late = F.col("day") > F.col("alert_date")
    found = episodes.join(scored.select(F.col("patient_id").alias("_scored"), "day").distinct(), in_band, "left")
    return found.groupBy("patient_id", "index_date", "provider_id", "alert_date", "band_end").agg(
        F.min(F.when(late, F.col("day"))).alias("answered_date"), F.count_if(~late).alias("in_time"),
    ).filter("in_time = 0").select(*ALERTS_SCHEMA.names)


def run_followup_alerts(spark: SparkSession, visits_source: tuple[str, str], t: ClinicalTables, output: str, checkpoint: str,
                        as_of: dt.date, months: int = 6, days: int = 30,
                        files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Keep alerts about follow-up bands that close without a score current as visits stream in.

    Each batch stores its qualifying and scored days, and works out anew all alerts of the patients
    they can affect: a late visit may answer or withdraw an alert, or move its episode.  Alerts are
    stored before they are due.  The result holds those due by ``as_of``, so one appears when its date
    comes even if no visit does: call again with a later date and the same folders.  Visits
    after ``as_of`` change nothing in it, since an episode's start depends on earlier days only.
    """
    log = KeyedChangelog(output, ("patient_id",))
    holders = account_patients(t.patients).select(F.col("pid").alias("patient_id"), "account_no").distinct()

    def update(visits: DataFrame, batch_id: int) -> None:
        events = _store_events(visits, batch_id, t, f"{output}-days")
        scored = _store(daily_phq_scores(t.replace(enc=visits)).filter("has_nonblank").select(
            "patient_id", F.col("visit_date").alias("day")), batch_id, f"{output}-scores")
        new = F.col("_batch") == batch_id
        touched = _store(
            holders.join(events.filter(new), "account_no", "left_semi").select("patient_id")
            .union(scored.filter(new).select("patient_id")).distinct(), batch_id, f"{output}-touched").filter(new).drop("_batch")
        accounts = holders.join(touched, "patient_id", "left_semi").select("account_no").distinct()
        alerts = followup_alerts(
            events.join(accounts, "account_no", "left_semi").select("account_no", "event_date").distinct(),
            scored.join(touched, "patient_id", "left_semi"),
            t.patients.join(touched, F.col("pid") == F.col("patient_id"), "left_semi"), months, days)
        # A patient left without alerts keeps an empty row, which replaces earlier ones.
        log.write_batch(touched.join(alerts, "patient_id", "left"), batch_id)

    _run(_stream(spark, visits_source, "enc", files_per_batch).writeStream.foreachBatch(update), checkpoint)
    today = F.lit(as_of)
    return log.current(spark, ALERTS_SCHEMA).filter((F.col("alert_date") <= today) & (F.col("index_date") <= today)).withColumn(
        "answered_date", F.when(F.col("answered_date") <= today, F.col("answered_date")))


def run_clinic_screening_counts(spark: SparkSession, visits_source: tuple[str, str], t: ClinicalTables, output: str,
                                checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Running visit and screening counts per clinic and month; late visits update old months."""
    visits = _stream(spark, visits_source, "enc", files_per_batch).filter(F.col("date").isNotNull())
    clinics = patient_clinic_keys(t)
    screened = screened_visits(t)
    counts = (
        visits.join(clinics, visits["patientID"] == clinics["pid"], "inner")
        .join(screened, visits["encounterID"] == screened["screened_id"], "left")
        .groupBy("clinic", F.trunc("date", "month").alias("visit_month"))
        .agg(F.count("*").alias("visits"), F.sum(F.col("screened_id").isNotNull().cast("long")).alias("screened_visits"))
    )
    log = KeyedChangelog(output, ("clinic", "visit_month"))
    _run(counts.writeStream.outputMode("update").foreachBatch(log.write_batch), checkpoint)
    schema = StructType([StructField("clinic", StringType()), StructField("visit_month", DateType()),
                         StructField("visits", LongType()), StructField("screened_visits", LongType())])
    return log.current(spark, schema).withColumn("screening_rate", F.col("screened_visits") / F.col("visits"))
