"""Comparing two versions of a table row by row, where rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(released: DataFrame, changed: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs, with ``released_n`` and ``changed_n`` copies.

    Both sides have the same columns, in any order; nulls are equal to nulls. Rows are counted where
    they lie before they are exchanged, so a row with very many copies costs no more than another.
    """
    if sorted(released.columns) != sorted(changed.columns):
        raise ValueError(f"the versions have different columns: {released.columns} and {changed.columns}")
    both = released.withColumn("__released", F.lit(1)).unionByName(changed.withColumn("__released", F.lit(0)))
    side = F.col("__released")
    return both.groupBy(*released.columns).agg(
        F.sum(side).alias("released_n"), F.sum(1 - side).alias("changed_n")).filter("released_n <> changed_n")
