"""Reports over the model run history (``model_runs``: one record per model run).

Run records may be delivered more than once; copies share a ``run_id`` and are identical, so every
report first keeps one record per run. Status labels are compared trimmed and lower-cased.
Per-model reports aggregate with partial (map-side) aggregation, so a model with many runs does
not concentrate work in one task; statistics needed per run are aggregated first and joined back.

Each report has a DuckDB statement of the same result (``*_SQL``), used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.functions.text import clean_lower
from modelwright.operators import graph
from modelwright.operators.daily_sketches import distinct_in_ranges, update_daily_sketches
from modelwright.operators.intervals import within_intervals
from modelwright.operators.windows import with_lags, with_positions, with_running_total
from modelwright.plans.manifest_reports import resolve_model_settings
from modelwright.session import reliable_checkpoint, state_folder
from modelwright.sources.tables import read_table

# Reference point of the duration trend: run times are measured in days since this instant.
TREND_ORIGIN = "2026-01-01 00:00:00"


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per run, with normalized status and duration in seconds (microsecond precision)."""
    df = read_table(spark, data_dir, "model_runs").dropDuplicates(["run_id"])
    return df.withColumn("status", clean_lower(F.col("status"))).withColumn(
        "duration_seconds", F.expr("timestampdiff(MICROSECOND, started_at, completed_at)") / F.lit(1e6)
    )


def successful_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs(spark, data_dir).filter((F.col("status") == "success") & F.col("completed_at").isNotNull())


def duration_micros() -> Column:
    """A run's duration as a whole number of microseconds."""
    return F.round(F.col("duration_seconds") * 1e6).cast("long")


_DEDUP = """WITH runs AS (
    SELECT DISTINCT run_id, invocation_id, node_id, started_at, completed_at, lower(trim(status)) AS status,
           rows_read, rows_written, message, logged_at,
           epoch_us(completed_at) / 1e6 - epoch_us(started_at) / 1e6 AS duration_seconds
    FROM model_runs)
"""


def latest_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's most recent run (greatest start, then greatest run id) and its status."""
    latest = runs(spark, data_dir).groupBy("node_id").agg(
        F.max(F.struct("started_at", "run_id", "status")).alias("r")
    )
    return latest.select("node_id", "r.run_id", "r.status", "r.started_at")


LATEST_RUN_PER_MODEL_SQL = _DEDUP + """
SELECT node_id, arg_max(run_id, (started_at, run_id)) AS run_id, arg_max(status, (started_at, run_id)) AS status,
       max(started_at) AS started_at
FROM runs GROUP BY node_id"""


def model_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: runs, successes, errors, skips, first and last start, last successful finish."""
    r = runs(spark, data_dir)
    return r.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "success", 1)).alias("successes"),
        F.count(F.when(F.col("status") == "error", 1)).alias("errors"),
        F.count(F.when(F.col("status") == "skipped", 1)).alias("skipped"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.max(F.when(F.col("status") == "success", F.col("completed_at"))).alias("last_success"),
    )


MODEL_RUN_SUMMARY_SQL = _DEDUP + """
SELECT node_id, count(*) AS runs, count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'error') AS errors, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       min(started_at) AS first_start, max(started_at) AS last_start,
       max(completed_at) FILTER (WHERE status = 'success') AS last_success
FROM runs GROUP BY node_id"""


def run_failure_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start date: runs, failed runs, and their ratio."""
    r = runs(spark, data_dir).withColumn("run_date", F.to_date("started_at"))
    daily = r.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("status") == "error", 1)).alias("failed")
    )
    return daily.withColumn("rate", F.col("failed") / F.col("runs"))


RUN_FAILURE_RATE_DAILY_SQL = _DEDUP + """
SELECT CAST(started_at AS DATE) AS run_date, count(*) AS runs, count(*) FILTER (WHERE status = 'error') AS failed,
       count(*) FILTER (WHERE status = 'error') / count(*) AS rate
FROM runs GROUP BY 1"""


def refresh_run_days(records: DataFrame, delivered: DataFrame, path: str) -> None:
    """Bring the daily run totals stored under ``path`` up to date after a delivery of late and new records.

    ``records`` holds all run records so far, ``delivered`` those that just came; both have the columns of
    ``model_runs`` and ``delivery``, which tells a record's delivery. Only the days of delivered records are
    computed and written again, each in a folder of its own, so a delivery that is processed twice
    changes nothing. Records without a start belong to no day.
    """
    day = F.col("started_at").cast("date")
    days = delivered.select(day.alias("run_date")).distinct()
    totals = records.dropDuplicates(["run_id"]).withColumn("run_date", day).join(days, "run_date", "left_semi").groupBy(
        "run_date").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(clean_lower(F.col("status")) == "error").alias("failed"),
        F.sum(F.col("rows_written").cast("decimal(38,0)")).alias("rows_written"),
        F.size(F.collect_set("delivery")).alias("deliveries"))
    totals.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_date").parquet(path)


def stored_run_days(spark: SparkSession, path: str) -> DataFrame:
    """The daily run totals stored under ``path``."""
    columns = "runs long, failed long, rows_written decimal(38,0), deliveries int, run_date date"
    return spark.read.schema(columns).parquet(path).select("run_date", "runs", "failed", "rows_written", "deliveries")


def slowest_models_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k models with the longest mean successful run time (ties by node id)."""
    # Whole microseconds add up exactly, so equal means compare as equal.
    per_model = successful_durations(spark, data_dir).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum(duration_micros()).alias("micros")
    ).select("node_id", "runs", (F.col("micros") / F.col("runs") / 1e6).alias("avg_seconds"))
    top = per_model.orderBy(F.col("avg_seconds").desc(), F.col("node_id").asc()).limit(k)
    w = Window.orderBy(F.col("avg_seconds").desc(), F.col("node_id").asc())
    return top.select(F.row_number().over(w).alias("pos"), "node_id", "runs", "avg_seconds")


SLOWEST_MODELS_TOP_K_SQL = _DEDUP + """
SELECT CAST(row_number() OVER (ORDER BY avg_seconds DESC, node_id) AS INTEGER) AS pos, node_id, runs, avg_seconds
FROM (SELECT node_id, count(*) AS runs,
             CAST(sum(CAST(round(duration_seconds * 1e6) AS BIGINT)) AS DOUBLE) / count(*) / 1e6 AS avg_seconds FROM runs
      WHERE status = 'success' AND completed_at IS NOT NULL GROUP BY node_id)
ORDER BY avg_seconds DESC, node_id LIMIT 20"""


def rows_written_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful runs writing under half the rows of the model's previous successful run.

    The previous run is found by its position among the model's runs, so that a model with very many
    runs is spread over tasks."""
    r = runs(spark, data_dir).filter((F.col("status") == "success") & F.col("rows_written").isNotNull())
    r = r.select("node_id", "run_id", "started_at", "rows_written")
    prev = with_lags(r, [F.col("started_at"), F.col("run_id")], ["node_id"], "rows_written", 1)
    prev = prev.withColumnRenamed("rows_written_lag1", "prev_rows")
    flagged = prev.filter(F.col("prev_rows").isNotNull() & (F.col("rows_written") * 2 < F.col("prev_rows")))
    return flagged.select("node_id", "run_id", "prev_rows", "rows_written")


ROWS_WRITTEN_DRIFT_SQL = _DEDUP + """
SELECT node_id, run_id, prev_rows, rows_written FROM (
  SELECT node_id, run_id, rows_written,
         lag(rows_written) OVER (PARTITION BY node_id ORDER BY started_at, run_id) AS prev_rows
  FROM runs WHERE status = 'success' AND rows_written IS NOT NULL)
WHERE prev_rows IS NOT NULL AND rows_written * 2 < prev_rows"""


def empty_output_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models whose latest successful run wrote zero rows."""
    r = runs(spark, data_dir).filter(F.col("status") == "success")
    latest = r.groupBy("node_id").agg(F.max(F.struct("started_at", "run_id", "rows_written")).alias("r"))
    return latest.filter(F.col("r.rows_written") == 0).select("node_id", "r.run_id", "r.started_at")


EMPTY_OUTPUT_MODELS_SQL = _DEDUP + """
SELECT node_id, run_id, started_at FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY started_at DESC, run_id DESC) AS rn
  FROM runs WHERE status = 'success')
WHERE rn = 1 AND rows_written = 0"""


def invocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per build invocation: models run, runs, failures, start, finish and wall-clock seconds."""
    r = runs(spark, data_dir)
    agg = r.groupBy("invocation_id").agg(
        F.count_distinct("node_id").alias("models"),
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "error", 1)).alias("failures"),
        F.min("started_at").alias("started"),
        F.max("completed_at").alias("finished"),
    )
    return agg.withColumn(
        "wall_seconds", F.expr("timestampdiff(MICROSECOND, started, finished)") / F.lit(1e6)
    )


INVOCATION_SUMMARY_SQL = _DEDUP + """
SELECT invocation_id, count(DISTINCT node_id) AS models, count(*) AS runs,
       count(*) FILTER (WHERE status = 'error') AS failures, min(started_at) AS started, max(completed_at) AS finished,
       (epoch_us(max(completed_at)) - epoch_us(min(started_at))) / 1e6 AS wall_seconds
FROM runs GROUP BY invocation_id"""


def late_arriving_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose record arrived more than one hour after the run completed."""
    r = runs(spark, data_dir).withColumn(
        "lateness_us", F.expr("timestampdiff(MICROSECOND, completed_at, logged_at)")
    )
    late = r.filter(F.col("lateness_us") > F.lit(3600 * 1_000_000))
    return late.select("run_id", "node_id", (F.col("lateness_us") / F.lit(1e6)).alias("lateness_seconds"))


LATE_ARRIVING_RUNS_SQL = _DEDUP + """
SELECT run_id, node_id, (epoch_us(logged_at) - epoch_us(completed_at)) / 1e6 AS lateness_seconds FROM runs
WHERE completed_at IS NOT NULL AND epoch_us(logged_at) - epoch_us(completed_at) > 3600000000"""


def run_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of successful run durations per model.

    ``percentile_approx`` keeps a mergeable quantile summary per model (partial aggregation),
    returns values that occur in the data, and has rank error at most n / ``accuracy``.
    """
    d = successful_durations(spark, data_dir)
    agg = d.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("node_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_invocations_daily(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct invocations per start date from mergeable HLL sketches.

    With ``lg_config_k`` = 16 the relative standard error is about 0.4%; small days are counted
    exactly by the sketch's sparse mode.
    """
    r = read_table(spark, data_dir, "model_runs").select(F.to_date("started_at").alias("run_date"), "invocation_id")
    daily = r.groupBy("run_date").agg(F.hll_sketch_agg("invocation_id", lg_config_k).alias("sketch"))
    return daily.select("run_date", F.hll_sketch_estimate("sketch").cast("double").alias("invocations"))


def distinct_builds_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated builds in the 7, 28 and 90 days up to each day with runs, from stored daily summaries."""
    path = state_folder(spark, "daily-builds")
    update_daily_sketches(read_table(spark, data_dir, "model_runs"), path, "started_at", "invocation_id")
    return distinct_in_ranges(spark, path, [7, 28, 90]).withColumnRenamed("n", "builds")


def run_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of successful run duration (seconds) against start time (days)."""
    d = successful_durations(spark, data_dir).withColumn(
        "x", F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{TREND_ORIGIN}', started_at)") / F.lit(86400e6)
    )
    fit = d.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("var_x"),
        F.regr_intercept("duration_seconds", "x").alias("intercept"),
        F.regr_slope("duration_seconds", "x").alias("slope"),
    )
    return fit.filter((F.col("n") >= 3) & (F.col("var_x") > 0)).select("node_id", "n", "intercept", "slope")


RUN_DURATION_TREND_SQL = _DEDUP + """
SELECT node_id, n, intercept, slope FROM (
  SELECT node_id, count(*) AS n, var_pop(x) AS var_x, regr_intercept(duration_seconds, x) AS intercept,
         regr_slope(duration_seconds, x) AS slope
  FROM (SELECT *, (epoch_us(started_at) - epoch_us(TIMESTAMP '2026-01-01 00:00:00')) / 86400e6 AS x FROM runs
        WHERE status = 'success' AND completed_at IS NOT NULL)
  GROUP BY node_id)
WHERE n >= 3 AND var_x > 0"""


def run_duration_anomalies(spark: SparkSession, data_dir: str, min_runs: int = 10, threshold: int = 3) -> DataFrame:
    """Successful runs more than ``threshold`` standard deviations slower than their model's mean.

    Statistics are aggregated per model first and joined back to the runs, so a model with very
    many runs is aggregated in parallel rather than in one window partition. Whether a run exceeds
    the threshold is decided in whole numbers: with n runs, sum s and sum of squares q, run x does
    if n x - s is positive and its square exceeds threshold^2 (n q - s^2).
    """
    d = successful_durations(spark, data_dir).withColumn("micros", duration_micros().cast("decimal(18,0)"))
    whole = lambda c: c.cast("decimal(38,0)")
    stats = d.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("micros").alias("s"), F.sum(whole(F.col("micros") * F.col("micros"))).alias("q"),
    ).withColumn("spread", whole(F.col("n") * F.col("q")) - whole(F.col("s") * F.col("s")))
    stats = stats.filter((F.col("n") >= min_runs) & (F.col("spread") > 0))
    scored = d.join(stats, "node_id").withColumn("above", whole(F.col("n") * F.col("micros")) - whole(F.col("s")))
    slow = scored.filter((F.col("above") > 0) & (whole(F.col("above") * F.col("above")) > F.col("spread") * threshold**2))
    z = F.col("above").cast("double") / F.sqrt(F.col("spread").cast("double"))
    return slow.select("run_id", "node_id", "duration_seconds", z.alias("z"))


RUN_DURATION_ANOMALIES_SQL = _DEDUP + """
, timed AS (
  SELECT run_id, node_id, duration_seconds, CAST(round(duration_seconds * 1e6) AS HUGEINT) AS x
  FROM runs WHERE status = 'success' AND completed_at IS NOT NULL),
stats AS (SELECT node_id, count(*) AS n, sum(x) AS s, count(*) * sum(x * x) - sum(x) * sum(x) AS spread FROM timed GROUP BY node_id)
SELECT run_id, t.node_id, duration_seconds, (n * x - s) / sqrt(spread) AS z
FROM timed t JOIN stats USING (node_id)
WHERE n >= 10 AND spread > 0 AND n * x > s AND (n * x - s) * (n * x - s) > 9 * spread"""


def sql_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and distinct models by status and run date, with per-status subtotals and a total.

    Every record counts here, repeated deliveries included. Written as a SQL model over the
    raw table; the rollup is planned as one expand and aggregate.
    """
    return spark.sql(SQL_AGGREGATE_SPARK, model_runs=read_table(spark, data_dir, "model_runs"))


SQL_AGGREGATE_SPARK = """
SELECT CAST(grouping(status) + grouping(run_date) AS INT) AS level, status, run_date,
       count(*) AS n, count(DISTINCT node_id) AS models
FROM (SELECT lower(regexp_replace(status, '(?U)^\\\\s+|\\\\s+$', '')) AS status,
             CAST(started_at AS DATE) AS run_date, node_id
      FROM {model_runs})
GROUP BY ROLLUP (status, run_date)"""

SQL_AGGREGATE_SQL = """
SELECT CAST(grouping(status) + grouping(run_date) AS INTEGER) AS level, status, run_date, count(*) AS n,
       count(DISTINCT node_id) AS models
FROM (SELECT lower(trim(status)) AS status, CAST(started_at AS DATE) AS run_date, node_id FROM model_runs)
GROUP BY ROLLUP (status, run_date)"""


def model_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: runs, the longest streak of consecutive failed runs, and the streak the latest
    run ends (0 when the latest run did not fail). Runs are ordered by start, then run id.

    A failed run's streak is identified by (its position among all runs of the model) minus
    (its position among the model's failed runs), which is constant along consecutive failures;
    positions are skew-safe when one model has very many runs.
    """
    r = runs(spark, data_dir).select("node_id", "run_id", "started_at", "status")
    order = [F.col("started_at"), F.col("run_id")]
    placed = with_positions(r, order, ["node_id"], "pos")
    failed = with_positions(placed.filter(F.col("status") == "error"), order, ["node_id"], "fail_pos")
    streaks = failed.groupBy("node_id", (F.col("pos") - F.col("fail_pos")).alias("streak")).agg(
        F.count(F.lit(1)).alias("length"), F.max("pos").alias("ends_at")
    )
    per_model = placed.groupBy("node_id").agg(F.count(F.lit(1)).alias("runs"))
    longest = streaks.groupBy("node_id").agg(F.max("length").alias("longest_failure_streak"))
    current = streaks.join(per_model, "node_id").filter(F.col("ends_at") == F.col("runs")).select(
        "node_id", F.col("length").alias("current_failure_streak")
    )
    out = per_model.join(longest, "node_id", "left").join(current, "node_id", "left")
    return out.select(
        "node_id", "runs",
        F.coalesce("longest_failure_streak", F.lit(0)).cast("long").alias("longest_failure_streak"),
        F.coalesce("current_failure_streak", F.lit(0)).cast("long").alias("current_failure_streak"),
    )


MODEL_FAILURE_STREAKS_SQL = _DEDUP + """
, ordered AS (
  SELECT node_id, status, row_number() OVER (PARTITION BY node_id ORDER BY started_at, run_id) AS pos FROM runs),
fails AS (
  SELECT node_id, pos, pos - row_number() OVER (PARTITION BY node_id ORDER BY pos) AS streak
  FROM ordered WHERE status = 'error'),
streaks AS (SELECT node_id, streak, count(*) AS length, max(pos) AS ends_at FROM fails GROUP BY node_id, streak),
models AS (SELECT node_id, count(*) AS runs FROM ordered GROUP BY node_id)
SELECT m.node_id, m.runs, coalesce(max(s.length), 0) AS longest_failure_streak,
       coalesce(max(s.length) FILTER (WHERE s.ends_at = m.runs), 0) AS current_failure_streak
FROM models m LEFT JOIN streaks s ON m.node_id = s.node_id GROUP BY m.node_id, m.runs"""


def stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models built from out-of-date inputs: some model they depend on directly finished a
    successful run after their own latest successful run started, so a rebuild is due.

    A model's latest successful run is its successful, completed run with the greatest completion
    time (then run id). Models that never succeeded, and upstream models that never succeeded, do
    not count; a model listing itself is not its own upstream. Per stale model: how many direct
    upstream models are newer, and the newest of them (latest completion, then greater node id).
    Each join side has one row per model; only the edge list is skewed when many models depend on
    one, and adaptive execution splits those join partitions. The per-model latest success is
    joined twice (as the model and as its upstream), so it is checkpointed once rather than
    recomputed from the run history for each side.
    """
    latest = reliable_checkpoint(successful_durations(spark, data_dir).groupBy("node_id").agg(
        F.max(F.struct("completed_at", "run_id", "started_at")).alias("r")
    ).select("node_id", F.col("r.started_at").alias("started_at"), F.col("r.completed_at").alias("completed_at")))
    nodes = read_table(spark, data_dir, "model_nodes").select("node_id", "unique_id", "depends_on")
    edges = graph.model_edges(nodes).filter(F.col("src") != F.col("dst"))
    own = latest.select(F.col("node_id").alias("src"), F.col("started_at").alias("last_success_started_at"))
    upstream = latest.select(F.col("node_id").alias("dst"), F.col("completed_at").alias("upstream_completed_at"))
    stale = edges.join(own, "src").join(upstream, "dst").filter(
        F.col("upstream_completed_at") > F.col("last_success_started_at")
    )
    per_model = stale.groupBy("src", "last_success_started_at").agg(
        F.count(F.lit(1)).alias("stale_upstreams"),
        F.max(F.struct("upstream_completed_at", "dst")).alias("newest"),
    )
    return per_model.join(nodes.select(F.col("node_id").alias("src"), "unique_id"), "src").select(
        F.col("src").alias("node_id"), "unique_id", "last_success_started_at", "stale_upstreams",
        F.col("newest.dst").alias("newest_upstream_id"),
        F.col("newest.upstream_completed_at").alias("newest_upstream_completed_at"),
    )


STALE_MODELS_SQL = _DEDUP + """
, ok AS (
  SELECT node_id, arg_max(started_at, (completed_at, run_id)) AS started_at, max(completed_at) AS completed_at
  FROM runs WHERE status = 'success' AND completed_at IS NOT NULL GROUP BY node_id),
deps AS (SELECT DISTINCT node_id AS src, unnest(depends_on) AS dep FROM model_nodes),
edges AS (SELECT DISTINCT d.src, n.node_id AS dst FROM deps d JOIN model_nodes n ON n.unique_id = d.dep),
stale AS (
  SELECT e.src, e.dst, u.completed_at FROM edges e JOIN ok m ON m.node_id = e.src JOIN ok u ON u.node_id = e.dst
  WHERE e.src <> e.dst AND u.completed_at > m.started_at)
SELECT s.src AS node_id, n.unique_id, m.started_at AS last_success_started_at, count(*) AS stale_upstreams,
       arg_max(s.dst, (s.completed_at, s.dst)) AS newest_upstream_id, max(s.completed_at) AS newest_upstream_completed_at
FROM stale s JOIN ok m ON m.node_id = s.src JOIN model_nodes n ON n.node_id = s.src
GROUP BY s.src, n.unique_id, m.started_at"""


def tables_replaced_while_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs during which another run replaced a model that they read from, so that they may have mixed old
    and new data: one row for each such pair, and when the model was replaced."""
    finished = runs(spark, data_dir).filter("completed_at IS NOT NULL")
    edges = graph.model_edges(read_table(spark, data_dir, "model_nodes").select("node_id", "unique_id", "depends_on"))
    readers = finished.filter(~F.col("status").eqNullSafe("skipped")).join(
        edges.withColumnsRenamed({"src": "node_id", "dst": "writer_node_id"}), "node_id"
    ).select("run_id", "node_id", "started_at", "completed_at", "writer_node_id")
    writers = finished.filter("status = 'success'").select(
        F.col("run_id").alias("writer_run_id"), F.col("node_id").alias("writer_node_id"), F.col("completed_at").alias("replaced_at"))
    return within_intervals(writers, "replaced_at", readers, "started_at", "completed_at", ["writer_node_id"]).filter(
        "replaced_at > started_at AND replaced_at < completed_at").select(
        "run_id", "node_id", "writer_run_id", "writer_node_id", "replaced_at")


TABLES_REPLACED_WHILE_READ_SQL = """
WITH finished AS (
  SELECT DISTINCT run_id, node_id, started_at, completed_at, lower(trim(status)) AS status
  FROM model_runs WHERE completed_at IS NOT NULL),
edges AS (
  SELECT DISTINCT n.node_id AS reader, m.node_id AS writer
  FROM (SELECT node_id, unnest(depends_on) AS entry FROM model_nodes) n JOIN model_nodes m ON m.unique_id = n.entry)
SELECT r.run_id, r.node_id, w.run_id AS writer_run_id, w.node_id AS writer_node_id, w.completed_at AS replaced_at
FROM finished r JOIN edges e ON e.reader = r.node_id JOIN finished w ON w.node_id = e.writer
WHERE r.status IS DISTINCT FROM 'skipped' AND w.status = 'success'
  AND w.completed_at > r.started_at AND w.completed_at < r.completed_at"""


def invocation_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per build invocation: runs that executed, the largest number of them running at the same
    time, and the first instant that peak is reached; a measure of how many worker threads the
    build actually kept busy.

    A run executed if it succeeded or failed with a known completion no earlier than its start;
    it occupies [started_at, completed_at), so a run ending as another starts does not overlap it.
    Starts (+1) and ends (-1) are summed per (invocation, instant) first; the concurrency after
    each instant is the running total in time order, which stays exact without sending one huge
    invocation to a single task (see ``with_running_total``).
    """
    executed = runs(spark, data_dir).filter(
        F.col("status").isin("success", "error") & F.col("completed_at").isNotNull()
        & (F.col("completed_at") >= F.col("started_at"))
    )
    events = executed.select(
        "invocation_id",
        F.explode(F.array(
            F.struct(F.col("started_at").alias("instant"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
            F.struct(F.col("completed_at").alias("instant"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
        )).alias("e"),
    ).select("invocation_id", "e.*")
    per_instant = events.groupBy("invocation_id", "instant").agg(
        F.sum("change").alias("change"), F.sum("starts").alias("starts")
    )
    levels = with_running_total(per_instant, "change", [F.col("instant")], ["invocation_id"], "running")
    return levels.groupBy("invocation_id").agg(
        F.sum("starts").alias("runs"),
        F.max("running").alias("peak_concurrency"),
        F.min_by("instant", F.struct((-F.col("running")).alias("lower"), F.col("instant"))).alias("peak_at"),
    )


INVOCATION_PEAK_CONCURRENCY_SQL = _DEDUP + """
, executed AS (
  SELECT invocation_id, started_at, completed_at FROM runs
  WHERE status IN ('success', 'error') AND completed_at IS NOT NULL AND completed_at >= started_at),
events AS (
  SELECT invocation_id, started_at AS instant, 1 AS change, 1 AS starts FROM executed
  UNION ALL SELECT invocation_id, completed_at, -1, 0 FROM executed),
per_instant AS (SELECT invocation_id, instant, sum(change) AS change, sum(starts) AS starts FROM events GROUP BY ALL),
levels AS (
  SELECT invocation_id, instant, starts,
         sum(change) OVER (PARTITION BY invocation_id ORDER BY instant ROWS UNBOUNDED PRECEDING) AS running
  FROM per_instant)
SELECT invocation_id, sum(starts) AS runs, max(running) AS peak_concurrency,
       arg_min(instant, (-running, instant)) AS peak_at
FROM levels GROUP BY invocation_id"""


def tag_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model tag (trimmed, lower-cased, empty tags ignored): models with the tag that have
    runs, their runs, failed runs and the share failed, to see which groups of models break most.

    Runs are counted per model before the join, so the join and the per-tag aggregation handle
    one row per (model, tag) however many runs a model has.
    """
    per_model = runs(spark, data_dir).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("status") == "error", 1)).alias("failed")
    )
    nodes = read_table(spark, data_dir, "model_nodes").select("node_id", F.explode("tags").alias("tag"))
    tags = nodes.select("node_id", clean_lower(F.col("tag")).alias("tag")).filter(F.col("tag") != "").distinct()
    per_tag = tags.join(per_model, "node_id").groupBy("tag").agg(
        F.count(F.lit(1)).alias("models"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("failed").cast("long").alias("failed"),
    )
    return per_tag.withColumn("rate", F.col("failed") / F.col("runs"))


TAG_FAILURE_RATES_SQL = _DEDUP + """
, per_model AS (
  SELECT node_id, count(*) AS runs, count(*) FILTER (WHERE status = 'error') AS failed FROM runs GROUP BY node_id),
tags AS (
  SELECT DISTINCT node_id, tag FROM (SELECT node_id, lower(trim(unnest(tags))) AS tag FROM model_nodes)
  WHERE tag <> '')
SELECT t.tag, count(*) AS models, sum(p.runs) AS runs, sum(p.failed) AS failed, sum(p.failed) / sum(p.runs) AS rate
FROM tags t JOIN per_model p ON p.node_id = t.node_id GROUP BY t.tag"""


def owner_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model owner (the ``owner`` setting, trimmed and lower-cased; blank owners ignored):
    models owned that have runs, their runs, failed runs and the share failed, so failures can be
    routed to the people who maintain the models.

    As with tags, runs are counted per model first; the join then has one row per model on each
    side, and a model with many runs costs no more than one with few.
    """
    per_model = runs(spark, data_dir).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(F.col("status") == "error", 1)).alias("failed")
    )
    owners = resolve_model_settings(spark, data_dir).filter(F.col("setting") == "owner").select(
        "node_id", clean_lower(F.col("setting_value")).alias("owner")
    ).filter(F.col("owner") != "")
    per_owner = owners.join(per_model, "node_id").groupBy("owner").agg(
        F.count(F.lit(1)).alias("models"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("failed").cast("long").alias("failed"),
    )
    return per_owner.withColumn("rate", F.col("failed") / F.col("runs"))


OWNER_FAILURE_RATES_SQL = _DEDUP + """
, per_model AS (
  SELECT node_id, count(*) AS runs, count(*) FILTER (WHERE status = 'error') AS failed FROM runs GROUP BY node_id),
owners AS (
  SELECT DISTINCT node_id, lower(trim(setting_value)) AS owner FROM model_settings
  WHERE setting = 'owner' AND lower(trim(setting_value)) <> '')
SELECT o.owner, count(*) AS models, sum(p.runs) AS runs, sum(p.failed) AS failed, sum(p.failed) / sum(p.runs) AS rate
FROM owners o JOIN per_model p ON p.node_id = o.node_id GROUP BY o.owner"""


def timeout_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that took longer than their model's ``timeout_s`` setting, by how much.

    Only runs that executed (succeeded or failed, with a known completion) count; a model without
    an integer ``timeout_s`` has no limit. The setting is resolved to one value per model first,
    so the join with the run history has one row per model on its small side, which adaptive
    execution broadcasts when it is small enough and otherwise splits where many runs share a model.
    """
    limits = resolve_model_settings(spark, data_dir).filter(
        (F.col("setting") == "timeout_s") & F.col("as_integer").isNotNull()
    ).select("node_id", F.col("as_integer").alias("timeout_s"))
    executed = runs(spark, data_dir).filter(
        F.col("status").isin("success", "error") & F.col("completed_at").isNotNull()
    )
    over = executed.join(limits, "node_id").filter(F.col("duration_seconds") > F.col("timeout_s"))
    return over.select(
        "run_id", "node_id", "invocation_id", "status", "duration_seconds", "timeout_s",
        (F.col("duration_seconds") - F.col("timeout_s")).alias("over_seconds"),
    )


TIMEOUT_OVERRUNS_SQL = _DEDUP + """
, limits AS (
  SELECT DISTINCT node_id, TRY_CAST(trim(setting_value) AS BIGINT) AS timeout_s FROM model_settings
  WHERE setting = 'timeout_s' AND regexp_full_match(trim(setting_value), '[+-]?[0-9]+'))
SELECT r.run_id, r.node_id, r.invocation_id, r.status, r.duration_seconds, l.timeout_s,
       r.duration_seconds - l.timeout_s AS over_seconds
FROM runs r JOIN limits l ON l.node_id = r.node_id
WHERE r.status IN ('success', 'error') AND r.completed_at IS NOT NULL AND l.timeout_s IS NOT NULL
  AND r.duration_seconds > l.timeout_s"""


def disabled_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models whose ``enabled`` setting is false (any case, surrounding space ignored) yet that
    ran after their last manifest change: the runs since the change and the latest start.

    The disabled models (one row each, with their change time) form the small side of the join
    with the run history; runs are filtered on the join and aggregated per model.
    """
    disabled = resolve_model_settings(spark, data_dir).filter(
        (F.col("setting") == "enabled") & (clean_lower(F.col("setting_value")) == "false")
    ).select("node_id")
    nodes = read_table(spark, data_dir, "model_nodes").select("node_id", "unique_id", "updated_at")
    models = disabled.join(nodes, "node_id")
    executed = runs(spark, data_dir).filter(F.col("status").isin("success", "error"))
    recent = executed.select("node_id", "started_at").join(models, "node_id").filter(
        F.col("started_at") > F.col("updated_at")
    )
    return recent.groupBy("node_id", "unique_id", "updated_at").agg(
        F.count(F.lit(1)).alias("runs_since_change"), F.max("started_at").alias("last_started_at")
    )


DISABLED_MODEL_RUNS_SQL = _DEDUP + """
, disabled AS (
  SELECT DISTINCT node_id FROM model_settings WHERE setting = 'enabled' AND lower(trim(setting_value)) = 'false')
SELECT n.node_id, n.unique_id, n.updated_at, count(*) AS runs_since_change, max(r.started_at) AS last_started_at
FROM disabled d JOIN model_nodes n ON n.node_id = d.node_id JOIN runs r ON r.node_id = n.node_id
WHERE r.started_at > n.updated_at AND r.status IN ('success', 'error')
GROUP BY n.node_id, n.unique_id, n.updated_at"""
