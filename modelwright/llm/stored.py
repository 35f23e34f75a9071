"""Intermediate results of corpus operators, kept as Parquet files in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from modelwright.session import state_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once and return a frame that reads them back.

    A lost executor never sets the work back behind this point. Unlike a checkpoint, the files are
    compressed, the last stage runs only once, and the optimizer starts afresh: a checkpointed frame
    keeps the constraints of the plan before it, which pile up from round to round of an iteration.
    Nothing reads the shuffle files of the write again, so Spark deletes them as soon as it ends.
    """
    spark = rows.sparkSession
    path = state_folder(spark, "rows")
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)
