"""Reports over source rows keyed by normalized name (``test_table`` and ``peer_table``).

Names arrive spelled in several ways (case, surrounding white space, composed or decomposed
accents). The normalized key needs Unicode normalization, which runs in Python; every report
therefore aggregates by the raw name first (partial aggregation before the shuffle, so a hot name
costs no more than any other), computes the key once per distinct raw name, and aggregates again
by key. Python work grows with the vocabulary, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.functions.text import name_key
from modelwright.operators.one_edit import more_common_neighbours
from modelwright.sources.tables import read_table


def per_raw_name(df: DataFrame) -> DataFrame:
    """Rows, non-null values and exact value sum per raw name, with the normalized key."""
    agg = df.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("values"),
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value_sum"),
    )
    return agg.withColumn("name_key", name_key(F.col("name")))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized name: distinct raw spellings and rows."""
    raw = per_raw_name(read_table(spark, data_dir, "test_table").select("name", "value"))
    return raw.filter(F.col("name_key").isNotNull()).groupBy("name_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("long").alias("n")
    )


def name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely misspellings: per normalized name, the most used name one character away that is more common."""
    keys = normalize_names(spark, data_dir).select(F.col("name_key").alias("name"), "n")
    return more_common_neighbours(keys).withColumnRenamed("name", "name_key")


def name_totals_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact value totals per normalized name in the source and the peer table."""
    def per_key(table: str, prefix: str) -> DataFrame:
        raw = per_raw_name(read_table(spark, data_dir, table).select("name", "value"))
        return raw.filter(F.col("name_key").isNotNull()).groupBy("name_key").agg(
            F.sum("rows").cast("long").alias(f"{prefix}_rows"),
            F.sum("value_sum").cast("decimal(38,0)").alias(f"{prefix}_sum"),
        )

    joined = per_key("test_table", "test").join(per_key("peer_table", "peer"), "name_key", "full")
    return joined.select(
        "name_key",
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "test_sum",
        F.coalesce("peer_rows", F.lit(0)).alias("peer_rows"), "peer_sum",
    )


def top_names(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k normalized names with most rows (ties by key), with their share of all rows."""
    rows = read_table(spark, data_dir, "test_table")
    raw = per_raw_name(rows.select("name", "value"))
    per_key = raw.groupBy("name_key").agg(F.sum("rows").cast("long").alias("n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    ranked = per_key.filter(F.col("name_key").isNotNull()).orderBy(F.col("n").desc(), F.col("name_key")).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("name_key"))
    return ranked.select(
        F.row_number().over(w).alias("pos"), "name_key", "n", (F.col("n") / total).alias("share")
    )


def approx_distinct_names(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct normalized names over both tables, from an HLL sketch (RSE ≈ 0.4%)."""
    names = read_table(spark, data_dir, "test_table").select("name").unionByName(
        read_table(spark, data_dir, "peer_table").select("name")
    )
    keys = names.distinct().select(name_key(F.col("name")).alias("name_key"))
    return keys.agg(F.hll_sketch_estimate(F.hll_sketch_agg("name_key", lg_config_k)).cast("double").alias("names"))


def approx_value_quantiles(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Median and 90th percentile of values per normalized name from mergeable KLL sketches.

    One sketch is built per raw name (partially aggregated before the shuffle), sketches of the
    spellings of a key are merged, and quantiles are read from the merged sketch. With ``k`` =
    1000 the rank error is well under 1%; groups smaller than the sketch are kept exactly.
    """
    df = read_table(spark, data_dir, "test_table").select("name", "value")
    raw = df.groupBy("name").agg(F.kll_sketch_agg_bigint("value", k).alias("sketch"))
    keyed = raw.withColumn("name_key", name_key(F.col("name"))).filter(F.col("name_key").isNotNull())
    merged = keyed.groupBy("name_key").agg(F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    out = merged.select(
        "name_key",
        F.kll_sketch_get_n_bigint("sketch").cast("long").alias("n"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).cast("long").alias("p50"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.9)).cast("long").alias("p90"),
    )
    return out.filter(F.col("n") >= 1)


def approx_top_names(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Normalized names holding at least ``support`` of all source rows, with their counts.

    Counts are pre-aggregated per raw name, so the per-key counts are exact at the cost of one
    small aggregation; exact counts meet any stated error bound.
    """
    rows = read_table(spark, data_dir, "test_table")
    raw = per_raw_name(rows.select("name", "value"))
    per_key = raw.groupBy("name_key").agg(F.sum("rows").alias("n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    hot = per_key.filter(F.col("name_key").isNotNull())
    return hot.filter(F.col("n") >= total * F.lit(support)).select(
        "name_key", F.col("n").cast("double").alias("approx_n")
    )


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bucket: sign times the number of decimal digits of the value (0 for zero)."""
    v = F.col("value")
    digits = F.length(F.regexp_replace(v.cast("string"), "-", ""))
    bucket = F.when(v == 0, F.lit(0)).when(v > 0, digits).when(v < 0, -digits).cast("int")
    return read_table(spark, data_dir, "test_table").groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )


VALUE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN value = 0 THEN 0 WHEN value > 0 THEN length(CAST(value AS VARCHAR))
                 WHEN value < 0 THEN -length(CAST(-value AS VARCHAR)) END AS INTEGER) AS bucket,
       count(*) AS n
FROM test_table GROUP BY 1"""
