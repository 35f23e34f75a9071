"""Reports over raw run-log lines (``run_log``).

Log lines may be re-delivered; an identical line counts once. Messages of the forms
'fetch done: N rows <- R' and 'load done: N rows -> R' report rows read from and written to R.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.functions.logs import row_count_digits, row_count_direction, row_count_relation
from modelwright.functions.text import clean_upper
from modelwright.operators.intervals import within_intervals
from modelwright.sources.tables import read_table


def row_count_totals(lines: DataFrame) -> DataFrame:
    """Per (relation, direction): number of row-count lines and the exact sum of their counts."""
    parsed = lines.select(
        row_count_relation(F.col("msg")).alias("relation"),
        row_count_direction(F.col("msg")).alias("direction"),
        row_count_digits(F.col("msg")).cast("decimal(38,0)").alias("n"),
    ).filter(F.col("direction").isNotNull())
    return parsed.groupBy("relation", "direction").agg(
        F.count(F.lit(1)).alias("events"), F.sum("n").cast("decimal(38,0)").alias("total_rows")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One copy of each set of identical log lines.

    Messages can be thousands of characters long; the shuffle carries a SHA-256 digest of the
    message in its place (equal digests of different texts are not a practical concern), and
    the message itself is dropped, as the line reports below do not need it.
    """
    keys = [c for c in lines.columns if c != "msg"]
    return lines.select(*keys, F.sha2(F.col("msg"), 256).alias("msg_digest")).dropDuplicates()


def log_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows read and written per relation, from distinct run-log lines.

    Only row-count lines can contribute, so other lines (long errors and tracebacks among them)
    are dropped before the de-duplication shuffle; identical lines stay identical either way.
    """
    lines = read_table(spark, data_dir, "run_log")
    return row_count_totals(lines.filter(row_count_direction(F.col("msg")).isNotNull()).dropDuplicates())


LOG_ROW_COUNTS_SQL = """
SELECT relation, direction, count(*) AS events, CAST(sum(CAST(n AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_rows FROM (
  SELECT CASE WHEN regexp_full_match(msg, 'fetch done: [0-9]+ rows <- .*') THEN 'read'
              WHEN regexp_full_match(msg, 'load done: [0-9]+ rows -> .*') THEN 'write' END AS direction,
         CASE WHEN regexp_full_match(msg, 'fetch done: [0-9]+ rows <- .*')
                   THEN regexp_extract(msg, '^fetch done: ([0-9]+) rows <- (.*)$', 1)
              ELSE regexp_extract(msg, '^load done: ([0-9]+) rows -> (.*)$', 1) END AS n,
         CASE WHEN regexp_full_match(msg, 'fetch done: [0-9]+ rows <- .*')
                   THEN regexp_extract(msg, '^fetch done: ([0-9]+) rows <- (.*)$', 2)
              ELSE regexp_extract(msg, '^load done: ([0-9]+) rows -> (.*)$', 2) END AS relation
  FROM (SELECT DISTINCT * FROM run_log))
WHERE direction IS NOT NULL
GROUP BY relation, direction"""


def relation_row_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written to a relation against rows read from it within the same build invocation.

    For every (invocation, relation) with at least one distinct write line and one distinct read
    line: the number of writes, the rows of the latest write (greatest log time, then greater
    count), the number of reads, how many reads saw a different count than that write (a partial
    or stale load), and the smallest and largest count read.

    One scan and two partial aggregations, no join: lines are first counted per (invocation,
    relation, count) with the latest time that count was written; the latest write is then the
    greatest (time, count) among them, and the same row carries how many reads saw that count.
    A relation read by very many models is thus combined map-side before any shuffle.
    """
    lines = read_table(spark, data_dir, "run_log")
    counted = lines.filter(row_count_direction(F.col("msg")).isNotNull()).dropDuplicates()
    parsed = counted.select(
        "invocation_id", "ts",
        row_count_relation(F.col("msg")).alias("relation"),
        (row_count_direction(F.col("msg")) == "write").alias("is_write"),
        row_count_digits(F.col("msg")).cast("decimal(38,0)").alias("n"),
    )
    per_count = parsed.groupBy("invocation_id", "relation", "n").agg(
        F.count(F.when(F.col("is_write"), 1)).alias("writes"),
        F.count(F.when(~F.col("is_write"), 1)).alias("reads"),
        F.max(F.when(F.col("is_write"), F.col("ts"))).alias("last_written_at"),
    )
    latest = F.when(F.col("last_written_at").isNotNull(), F.struct("last_written_at", "n", "reads"))
    per_relation = per_count.groupBy("invocation_id", "relation").agg(
        F.sum("writes").alias("writes"),
        F.sum("reads").alias("reads"),
        F.max(latest).alias("latest"),
        F.min(F.when(F.col("reads") > 0, F.col("n"))).alias("min_rows_read"),
        F.max(F.when(F.col("reads") > 0, F.col("n"))).alias("max_rows_read"),
    )
    return per_relation.filter((F.col("writes") > 0) & (F.col("reads") > 0)).select(
        "invocation_id", "relation", "writes",
        F.col("latest.n").alias("rows_written"),
        "reads",
        (F.col("reads") - F.col("latest.reads")).alias("mismatched_reads"),
        "min_rows_read", "max_rows_read",
    )


RELATION_ROW_DRIFT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM run_log),
parsed AS (
  SELECT invocation_id, ts,
         CASE WHEN regexp_full_match(msg, 'fetch done: [0-9]+ rows <- .*') THEN 'read'
              WHEN regexp_full_match(msg, 'load done: [0-9]+ rows -> .*') THEN 'write' END AS direction,
         CAST(regexp_extract(msg, '^(fetch|load) done: ([0-9]+) rows (<-|->) (.*)$', 2) AS DECIMAL(38,0)) AS n,
         regexp_extract(msg, '^(fetch|load) done: ([0-9]+) rows (<-|->) (.*)$', 4) AS relation
  FROM lines),
w AS (
  SELECT invocation_id, relation, count(*) AS writes, arg_max(n, (ts, n)) AS rows_written
  FROM parsed WHERE direction = 'write' GROUP BY invocation_id, relation),
r AS (SELECT invocation_id, relation, n FROM parsed WHERE direction = 'read')
SELECT r.invocation_id, r.relation, w.writes, w.rows_written, count(*) AS reads,
       count(*) FILTER (WHERE r.n <> w.rows_written) AS mismatched_reads, min(r.n) AS min_rows_read,
       max(r.n) AS max_rows_read
FROM r JOIN w ON r.invocation_id = w.invocation_id AND r.relation = w.relation
GROUP BY r.invocation_id, r.relation, w.writes, w.rows_written"""


def log_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invocation: lines, error lines, first error time and last line time."""
    lines = distinct_lines(read_table(spark, data_dir, "run_log"))
    is_error = clean_upper(F.col("level")) == "ERROR"
    return lines.groupBy("invocation_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_error, 1)).alias("errors"),
        F.min(F.when(is_error, F.col("ts"))).alias("first_error"),
        F.max("ts").alias("last_ts"),
    )


LOG_ERROR_SUMMARY_SQL = """
SELECT invocation_id, count(*) AS lines, count(*) FILTER (WHERE upper(trim(level)) = 'ERROR') AS errors,
       min(ts) FILTER (WHERE upper(trim(level)) = 'ERROR') AS first_error, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM run_log) GROUP BY invocation_id"""


def log_lines_during_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished run: lines, and error lines, that its build logged while it ran, to see which runs to look
    into. Models that run side by side share lines; runs without any are left out."""
    lines = distinct_lines(read_table(spark, data_dir, "run_log")).select(
        "ts", "invocation_id", (clean_upper(F.col("level")) == "ERROR").cast("long").alias("error"))
    runs = read_table(spark, data_dir, "model_runs").dropDuplicates(["run_id"]).select(
        "run_id", "node_id", "invocation_id", "started_at", "completed_at")
    return within_intervals(lines, "ts", runs, "started_at", "completed_at", ["invocation_id"]).groupBy(
        "run_id", "node_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("error").alias("errors"))


LOG_LINES_DURING_RUNS_SQL = """
SELECT run_id, node_id, count(*) AS lines, count(*) FILTER (WHERE upper(trim(level)) = 'ERROR') AS errors
FROM (SELECT DISTINCT * FROM run_log) l
JOIN (SELECT DISTINCT run_id, node_id, invocation_id, started_at, completed_at FROM model_runs) r
  ON l.invocation_id = r.invocation_id AND l.ts BETWEEN r.started_at AND r.completed_at
GROUP BY run_id, node_id"""


def sql_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log line: level, date, and the row count, direction and relation it reports."""
    return spark.sql(SQL_SCALAR_FUNCTIONS_SPARK, run_log=read_table(spark, data_dir, "run_log"))


SQL_SCALAR_FUNCTIONS_SPARK = r"""
SELECT ts,
       upper(regexp_replace(level, '(?U)^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '')) AS level,
       CAST(ts AS DATE) AS event_date,
       CASE WHEN msg RLIKE '^fetch done: ([0-9]+) rows <- (.*)\\z' THEN 'read'
            WHEN msg RLIKE '^load done: ([0-9]+) rows -> (.*)\\z' THEN 'write' END AS direction,
       try_cast(CASE WHEN msg RLIKE '^fetch done: ([0-9]+) rows <- (.*)\\z'
                     THEN regexp_extract(msg, '^fetch done: ([0-9]+) rows <- (.*)\\z', 1)
                     WHEN msg RLIKE '^load done: ([0-9]+) rows -> (.*)\\z'
                     THEN regexp_extract(msg, '^load done: ([0-9]+) rows -> (.*)\\z', 1) END AS BIGINT) AS n_rows,
       CASE WHEN msg RLIKE '^fetch done: ([0-9]+) rows <- (.*)\\z'
            THEN regexp_extract(msg, '^fetch done: ([0-9]+) rows <- (.*)\\z', 2)
            WHEN msg RLIKE '^load done: ([0-9]+) rows -> (.*)\\z'
            THEN regexp_extract(msg, '^load done: ([0-9]+) rows -> (.*)\\z', 2) END AS relation
FROM {run_log}"""

SQL_SCALAR_FUNCTIONS_SQL = """
SELECT ts, upper(trim(level)) AS level, CAST(ts AS DATE) AS event_date,
       CASE WHEN regexp_full_match(msg, 'fetch done: [0-9]+ rows <- .*') THEN 'read'
            WHEN regexp_full_match(msg, 'load done: [0-9]+ rows -> .*') THEN 'write' END AS direction,
       CASE WHEN regexp_full_match(msg, 'fetch done: [0-9]+ rows <- .*')
                 THEN CAST(regexp_extract(msg, '^fetch done: ([0-9]+) rows', 1) AS BIGINT)
            WHEN regexp_full_match(msg, 'load done: [0-9]+ rows -> .*')
                 THEN CAST(regexp_extract(msg, '^load done: ([0-9]+) rows', 1) AS BIGINT) END AS n_rows,
       CASE WHEN regexp_full_match(msg, 'fetch done: [0-9]+ rows <- .*')
                 THEN regexp_extract(msg, '^fetch done: [0-9]+ rows <- (.*)$', 1)
            WHEN regexp_full_match(msg, 'load done: [0-9]+ rows -> .*')
                 THEN regexp_extract(msg, '^load done: [0-9]+ rows -> (.*)$', 1) END AS relation
FROM run_log"""
