"""Per-relation read and write totals kept current while run-log lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from modelwright.functions.logs import row_count_direction
from modelwright.materialize import replace_table
from modelwright.plans.log_reports import row_count_totals


def row_count_totals_stream(lines: DataFrame) -> DataFrame:
    """Streaming totals: identical lines count once, then lines are parsed and summed per
    (relation, direction).

    Every counted line stays in the de-duplication state, since a watermark would also discard new
    lines that arrive late. Lines that are not row counts are dropped first and never enter it. For
    long histories set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider,
    which keeps the state on disk."""
    counted = lines.filter(row_count_direction(F.col("msg")).isNotNull())
    return row_count_totals(counted.dropDuplicates())


def start_log_row_counts(
    spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str, target: str,
    *, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Stream Parquet log files arriving in ``landing`` into the totals table ``target``.

    Each micro-batch replaces ``target`` with the complete totals (a retried batch writes the
    same table again), and progress lives in ``checkpoint``, so a restart resumes exactly.
    """
    lines = spark.readStream.schema(schema).parquet(landing)
    totals = row_count_totals_stream(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, target)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time
                                                                                     or "1 minute")
    return writer.start()
