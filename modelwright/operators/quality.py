"""Data checks: key uniqueness, not-null counts, and row quarantine with reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwright.functions.text import strip_space


def key_checks(df: DataFrame, unique: list[str], not_null: list[str]) -> DataFrame:
    """One row per check: (check_name, column_name, failures); a check passes with 0 failures.

    Null counts come from one pass over the table; each uniqueness check is one aggregation by
    the column (partially aggregated before its shuffle) counting values seen more than once.
    """
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in not_null])
    parts = [
        nulls.select(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("failures"))
        for c in not_null
    ]
    for c in unique:
        dup = df.groupBy(c).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.insert(0, dup.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("unique").alias("check_name"), F.lit(c).alias("column_name"), F.col("failures").cast("long")
        ))
    return reduce(DataFrame.unionByName, parts)


def quarantine_reasons(df: DataFrame, key: str = "id") -> DataFrame:
    """Add ``reason``: 'null value', 'missing name', 'conflicting id', or null for a clean row.

    A row conflicts when another row with the same key differs in name or value (nulls equal to
    nulls). The smallest and largest (name, value) per key, aggregated map-side, differ exactly
    when the key has more than one variant; that small per-key result is joined back.
    """
    variants = df.groupBy(key).agg(
        F.min(F.struct("name", "value")).alias("lo"), F.max(F.struct("name", "value")).alias("hi")
    ).select(F.col(key).alias("__q_key"), (F.col("lo") != F.col("hi")).alias("__q_conflict"))
    joined = df.join(variants, df[key] == variants["__q_key"], "inner")
    name = F.col("name")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(name.isNull() | (strip_space(name) == ""), F.lit("missing name"))
        .when(F.col("__q_conflict"), F.lit("conflicting id"))
    )
    return joined.select(*df.columns, reason.alias("reason"))
