"""Hourly counts of model runs by status, kept current while run records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from modelwright.functions.text import clean_lower
from modelwright.materialize import replace_table


def hour_of(ts: F.Column) -> F.Column:
    """The wall-clock hour of a timestamp without time zone (independent of the session zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_runs_stream(records: DataFrame) -> DataFrame:
    """Distinct runs per (start hour, status). Each run counts once, however late its record or a
    copy of it arrives; the ids of counted runs stay in the stream's state."""
    keyed = records.dropDuplicates(["run_id"]).select(
        hour_of(F.col("started_at")).alias("window_start"), clean_lower(F.col("status")).alias("status")
    )
    return keyed.groupBy("window_start", "status").agg(F.count(F.lit(1)).alias("runs"))


def start_runs_hourly(
    spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str, target: str,
    *, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Stream run-record files arriving in ``landing`` into the hourly table ``target``."""
    counts = hourly_runs_stream(spark.readStream.schema(schema).parquet(landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time
                                                                                     or "1 minute")
    return writer.start()


RUNS_HOURLY_SQL = """
SELECT date_trunc('hour', started_at) AS window_start, lower(trim(status)) AS status, count(DISTINCT run_id) AS runs
FROM model_runs GROUP BY 1, 2"""
