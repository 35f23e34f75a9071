"""Continuous load of arriving source rows into the plus-30 table model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def plus_thirty(rows: DataFrame) -> DataFrame:
    return rows.select("id", "name", (F.col("value") + 30).alias("value"))


def start_source_copy(
    spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str, target: str,
    *, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Stream source files arriving in ``landing`` into Parquet files at ``target``.

    The file sink commits each micro-batch in its metadata log under ``target``; readers of
    ``target`` see only committed batches, and a batch retried after a failure replaces its own
    files, so every source row lands exactly once.
    """
    rows = plus_thirty(spark.readStream.schema(schema).parquet(landing))
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time
                                                                                     or "1 minute")
    return writer.start()
