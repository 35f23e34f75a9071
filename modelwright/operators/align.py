"""Combining the columns of two relations row for row.

Rows are paired either by a declared unique key (``align_by_key``) or by their place in a
declared total order on each side (``align_by_position``). Neither depends on how the inputs are
stored or partitioned, which pairing by arrival order would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwright.operators.sequence import number_rows


def unique_on(df: DataFrame, keys: list[str], what: str = "joined side") -> DataFrame:
    """Collapse ``df`` to one row per key, failing the job if any key occurs twice.

    The check rides along the aggregation that the join needs anyway: rows are partially
    aggregated before the shuffle, and the result is hash-partitioned on the keys, so the join
    reuses that partitioning for this side.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__align_n"), *[F.first(c, ignorenulls=False).alias(c) for c in others]
    )
    guard = F.when(
        F.col("__align_n") > 1,
        F.raise_error(F.concat(F.lit(f"key is not unique on the {what}: "), F.to_json(F.struct(*keys)))),
    )
    return agg.select(*keys, *[F.coalesce(guard, F.col(c)).alias(c) if i == 0 else F.col(c)
                               for i, c in enumerate(others)])


def align_by_key(
    receiving: DataFrame,
    other: DataFrame,
    keys: list[str],
    combine: dict[str, Column],
    *,
    other_prefix: str = "other_",
) -> DataFrame:
    """Keep every receiving row and attach the other side's row with equal keys.

    ``combine`` maps output column names to expressions over the receiving columns and the
    other side's columns, which are renamed with ``other_prefix``. A receiving row without a
    partner sees nulls. A key repeated on the other side fails the job instead of multiplying
    rows.
    """
    if not [c for c in other.columns if c not in keys]:
        other = other.withColumn("__align_present", F.lit(True))
    o = unique_on(other, keys)
    o = o.select(*[F.col(c).alias(f"{other_prefix}{c}") for c in o.columns])
    cond = None
    for k in keys:
        part = receiving[k] == o[f"{other_prefix}{k}"]
        cond = part if cond is None else cond & part
    joined = receiving.join(o, cond, "left")
    out = [combine.get(c, F.col(c)).alias(c) if c in combine else receiving[c] for c in receiving.columns]
    extra = [expr.alias(name) for name, expr in combine.items() if name not in receiving.columns]
    return joined.select(*out, *extra)


def align_by_position(
    receiving: DataFrame,
    receiving_order: list[Column],
    other: DataFrame,
    other_order: list[Column],
    combine: dict[str, Column],
    *,
    keep: list[str] | None = None,
    other_prefix: str = "other_",
) -> DataFrame:
    """Pair the nth receiving row with the nth other row, each side in its declared order.

    Both orders should be total. The receiving side keeps all its rows; an nth row with no nth
    partner sees nulls. ``keep`` lists the receiving columns to pass through (default: all).
    """
    left = number_rows(receiving, receiving_order, name="__align_pos")
    right = number_rows(other, other_order, name="__align_pos")
    right = right.select(*[F.col(c).alias(f"{other_prefix}{c}") for c in right.columns])
    joined = left.join(right, left["__align_pos"] == right[f"{other_prefix}__align_pos"], "left")
    keep = keep if keep is not None else list(receiving.columns)
    out = [combine[c].alias(c) if c in combine else F.col(c) for c in keep]
    extra = [expr.alias(name) for name, expr in combine.items() if name not in keep]
    return joined.select(*out, *extra)
