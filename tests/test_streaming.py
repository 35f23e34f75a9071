"""Streaming jobs: stopping and restarting between arrivals neither loses nor repeats input."""

import os
import tempfile

from pyspark.sql import functions as F

from modelwright.materialize import quote
from modelwright.plans.log_reports import row_count_totals
from modelwright.streaming.log_counts import start_log_row_counts
from modelwright.streaming.runs_hourly import start_runs_hourly
from modelwright.streaming.source_copy import start_source_copy

# Made-up log lines: a re-delivered copy, a late line with an early ts, and a garbled count.
LINES = [
    ("2026-03-01 10:00:00", "inv1", "t1", "INFO", "fetch done: 5 rows <- db.raw.a", "2026-03-01 10:00:01"),
    ("2026-03-01 10:00:00", "inv1", "t1", "INFO", "fetch done: 5 rows <- db.raw.a", "2026-03-01 10:00:01"),
    ("2026-03-01 10:00:02", "inv1", "t1", "INFO", "load done: 7 rows -> db.dest.m", "2026-03-01 10:00:03"),
    ("2026-03-01 10:00:04", "inv1", "t1", "WARN", "load done: ?? rows -> db.dest.m", "2026-03-01 10:00:05"),
    ("2026-02-01 09:00:00", "inv0", "t2", "INFO", "load done: 11 rows -> db.dest.m", "2026-03-01 11:00:00"),
    ("2026-03-01 12:00:00", "inv2", "t1", "INFO", "fetch done: 1 rows <- db.raw.a", "2026-03-01 12:00:01"),
]
SCHEMA = "ts string, invocation_id string, thread string, level string, msg string, received_at string"


def as_log(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("ts", F.to_timestamp_ntz("ts")).withColumn("received_at", F.to_timestamp_ntz("received_at"))


def test_log_totals_survive_restarts(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "progress")
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_test")
    target = "stream_test.log_totals"
    for chunk in (LINES[:2], LINES[2:4], LINES[4:]):
        as_log(spark, chunk).write.mode("append").parquet(landing)
        start_log_row_counts(spark, landing, as_log(spark, LINES).schema, checkpoint, target).awaitTermination()
    # a restart with nothing new changes nothing
    start_log_row_counts(spark, landing, as_log(spark, LINES).schema, checkpoint, target).awaitTermination()
    got = {(r.relation, r.direction): (r.events, int(r.total_rows)) for r in spark.table(quote(target)).collect()}
    expected = {(r.relation, r.direction): (r.events, int(r.total_rows))
                for r in row_count_totals(as_log(spark, LINES).dropDuplicates()).collect()}
    assert got == expected == {("db.raw.a", "read"): (2, 6), ("db.dest.m", "write"): (2, 18)}


def test_runs_hourly_counts_late_records_in_their_hour(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "progress")
    # Made-up run records: one copy delivered twice, one logged days after it ran.
    rows = [
        (1, "2026-03-01 10:05:00", "success", "2026-03-01 10:06:00"),
        (1, "2026-03-01 10:05:00", "success", "2026-03-01 10:06:00"),
        (2, "2026-03-01 10:45:00", "Error ", "2026-03-01 10:50:00"),
        (3, "2026-03-01 10:15:00", "success", "2026-03-04 08:00:00"),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, started_at string, status string, logged_at string").select(
        "run_id", F.to_timestamp_ntz("started_at").alias("started_at"), "status",
        F.to_timestamp_ntz("logged_at").alias("logged_at"))
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_test")
    for ids in ([1], [2], [3]):
        df.filter(F.col("run_id").isin(ids)).write.mode("append").parquet(landing)
        start_runs_hourly(spark, landing, df.schema, checkpoint, "stream_test.hourly").awaitTermination()
    got = {(str(r.window_start), r.status): r.runs for r in spark.table("stream_test.hourly").collect()}
    assert got == {("2026-03-01 10:00:00", "success"): 2, ("2026-03-01 10:00:00", "error"): 1}


def test_source_copy_writes_each_row_once(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing, checkpoint, target = (os.path.join(work, x) for x in ("landing", "progress", "target"))
    # Made-up source rows, one repeated exactly and one with a null value.
    rows = [(1, "a", 10), (1, "a", 10), (2, None, None), (3, "c", 9007199254740993)]
    df = spark.createDataFrame(rows, "id bigint, name string, value bigint")
    for part in ([rows[0]], rows[1:3], [rows[3]]):
        spark.createDataFrame(part, df.schema).write.mode("append").parquet(landing)
        start_source_copy(spark, landing, df.schema, checkpoint, target).awaitTermination()
    start_source_copy(spark, landing, df.schema, checkpoint, target).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(target).collect()), key=str)
    assert got == sorted([(1, "a", 40), (1, "a", 40), (2, None, None), (3, "c", 9007199254741023)], key=str)


def test_late_lines_count_and_late_copies_do_not(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "progress")
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_test")
    target = "stream_test.late_totals"
    line = lambda rows, at: ("2026-03-01 08:00:00", "inv1", "t1", "INFO", f"load done: {rows} rows -> db.dest.m", at)
    # Made-up arrivals: a line, one that arrives three hours behind it, and a copy a day later.
    for chunk in ([line(7, "2026-03-01 12:00:00")], [line(5, "2026-03-01 09:00:00")],
                  [line(1, "2026-03-02 13:00:00"), line(7, "2026-03-01 12:00:00")]):
        as_log(spark, chunk).write.mode("append").parquet(landing)
        start_log_row_counts(spark, landing, as_log(spark, LINES).schema, checkpoint, target).awaitTermination()
    assert [(r.events, int(r.total_rows)) for r in spark.table(quote(target)).collect()] == [(3, 13)]
