"""Distinct counts over any range of days, from one small stored summary a day.

A summary is a HyperLogLog sketch. Sketches of several days, or of several deliveries of one day, merge
into that of all their values together, where a value that occurs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.session import reliable_checkpoint

# Sketches of 2^16 registers are off by 0.4 % (standard error), and exact for small days. All must agree in it.
LG_REGISTERS = 16


def _sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("sketch binary, day date").option("basePath", path).parquet(path)


def update_daily_sketches(records: DataFrame, path: str, day: str, value: str) -> None:
    """Add ``records`` to the summaries stored under ``path``, one folder a day.

    Only the days that have records are written again, each merged with what is stored. Records
    that come twice, in one call or in several, count once. Rows without a day or value are left out.
    """
    spark = records.sparkSession
    fresh = records.filter(F.col(value).isNotNull() & F.col(day).isNotNull()).groupBy(
        F.col(day).cast("date").alias("day")).agg(F.hll_sketch_agg(value, LG_REGISTERS).alias("sketch"))
    fresh = reliable_checkpoint(fresh)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        held = _sketches(spark, path).join(fresh.select("day"), "day", "left_semi")
        # kept apart from the files that are about to be replaced
        fresh = reliable_checkpoint(fresh.unionByName(held).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")))
    fresh.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def distinct_in_ranges(spark: SparkSession, path: str, lengths: list[int]) -> DataFrame:
    """(last_day, days, n): estimated distinct values in the ``days`` days up to each stored day."""
    sketches = _sketches(spark, path)
    ranges = sketches.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    covered = ranges.withColumn("day", F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), "last_day")))
    return covered.join(sketches, "day").groupBy("last_day", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n"))
