"""Exact row numbering in a declared total order, without moving all rows into one task.

A global ``row_number()`` window (or one over a hot group) sends every row of the window
partition to a single task. Here the rows are range-partitioned by the grouping and ordering keys,
so a large group spans many partitions; the sorted partitions are checkpointed to pin their
layout, each row's place inside its partition comes from ``monotonically_increasing_id`` (whose
low 33 bits count rows within a partition), and per-(group, partition) counts give each
partition's starting offset within its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.session import reliable_checkpoint

_PID = "__seq_pid"
_IDX = "__seq_idx"


def sorted_partitions(df: DataFrame, order: list[Column], partition_by: list[str] | None = None) -> DataFrame:
    """Range-partitioned, sorted and checkpointed rows tagged with partition id and local index."""
    keys = [F.col(c).asc_nulls_first() for c in (partition_by or [])]
    # The input position breaks ties: range partitioning cannot split rows with equal sort keys,
    # so without it a large group of identical rows would land in one partition. Tied rows are
    # interchangeable, so any tie order gives a correct numbering.
    ordered = df.withColumn("__seq_tie", F.monotonically_increasing_id()).orderBy(*keys, *order, "__seq_tie")
    ordered = ordered.drop("__seq_tie")
    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(
        _IDX, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    return reliable_checkpoint(tagged)


def partition_offsets(pinned: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """For each (group, partition): rows before it in the group, and its first local index."""
    groups = list(partition_by or [])
    counts = pinned.groupBy(*groups, _PID).agg(
        F.count(F.lit(1)).alias("__seq_n"), F.min(_IDX).alias("__seq_first")
    )
    w = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("__seq_before", F.coalesce(F.sum("__seq_n").over(w), F.lit(0)))


def join_offsets(pinned: DataFrame, offsets: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    groups = list(partition_by or [])
    o = offsets.select(
        *[F.col(g).alias(f"__seq_g{i}") for i, g in enumerate(groups)],
        F.col(_PID).alias("__seq_opid"), "__seq_first", "__seq_before",
    )
    cond = pinned[_PID] == o["__seq_opid"]
    for i, g in enumerate(groups):
        cond = cond & pinned[g].eqNullSafe(o[f"__seq_g{i}"])
    return pinned.join(o, cond, "inner")


def number_rows(
    df: DataFrame, order: list[Column], partition_by: list[str] | None = None, name: str = "pos"
) -> DataFrame:
    """Add ``name`` = 1, 2, … in ``order`` (within each group of ``partition_by``), exactly.

    ``order`` must be a total order for the numbering to be deterministic; rows tied on every
    ordering key receive consecutive numbers in an unspecified order.
    """
    pinned = sorted_partitions(df, order, partition_by)
    joined = join_offsets(pinned, partition_offsets(pinned, partition_by), partition_by)
    numbered = joined.withColumn(name, F.col("__seq_before") + (F.col(_IDX) - F.col("__seq_first")) + F.lit(1))
    return numbered.select(*df.columns, name)


def running_sum_before(
    df: DataFrame, weight: str, order: list[Column], partition_by: list[str] | None = None, name: str = "before"
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over the rows before each row in ``order`` (within each
    group), exactly and without sending a hot group to one task: the running sum restarts in
    every (group, partition) piece of the range-partitioned rows, and the totals of earlier
    pieces of the same group are added."""
    groups = list(partition_by or [])
    pinned = sorted_partitions(df, order, partition_by)
    local = Window.partitionBy(*groups, _PID).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, -1)
    within = pinned.withColumn("__seq_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    totals = pinned.groupBy(*groups, _PID).agg(F.sum(weight).alias("__seq_n"), F.min(_IDX).alias("__seq_first"))
    earlier = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__seq_before", F.coalesce(F.sum("__seq_n").over(earlier), F.lit(0)))
    joined = join_offsets(within, offsets, partition_by)
    return joined.withColumn(name, F.col("__seq_before") + F.col("__seq_local")).select(*df.columns, name)


def previous_values(
    df: DataFrame, order: list[Column], partition_by: list[str], value: str, lags: int
) -> DataFrame:
    """Attach ``<value>_lag1`` … ``<value>_lag<lags>``: the value of the row 1 … ``lags`` rows
    earlier in the same group (null before the first row).

    Every (group, partition) piece of the range-partitioned rows looks back within itself. Only the
    first rows of a partition can miss rows of their group; these look back over the few rows at
    the edges of all partitions instead.
    """
    pinned = sorted_partitions(df, order, partition_by)

    def look_back(rows: DataFrame, within: Window) -> DataFrame:
        return rows.select(*df.columns, _IDX, *[F.lag(value, k).over(within).alias(f"{value}_lag{k}") for k in range(1, lags + 1)])

    last = pinned.groupBy(_PID).agg(F.max(_IDX).alias("__seq_last"))
    edges = pinned.join(F.broadcast(last), _PID).filter((F.col(_IDX) < lags) | (F.col(_IDX) > F.col("__seq_last") - lags))
    inner = look_back(pinned, Window.partitionBy(*partition_by, _PID).orderBy(_IDX)).filter(F.col(_IDX) >= lags)
    outer = look_back(edges, Window.partitionBy(*partition_by).orderBy(_PID, _IDX)).filter(F.col(_IDX) < lags)
    return inner.unionByName(outer).drop(_IDX)


def rank_by_value(df: DataFrame, value: str, partition_by: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1 + rows of the group with a strictly smaller ``value`` (nulls smallest).

    Rows are ranked within their (group, partition) piece of the range-partitioned rows. At most one
    group of a partition goes on from an earlier one: its ranks move up by the rows before, and
    its smallest value keeps the rank it had there if the earlier piece ended with it.
    """
    pinned = sorted_partitions(df, [F.col(value).asc_nulls_first()], partition_by)
    piece = [*partition_by, _PID]
    ranked = pinned.withColumn("__seq_rank", F.rank().over(Window.partitionBy(*piece).orderBy(F.col(value).asc_nulls_first())))
    pieces = ranked.groupBy(*piece).agg(
        F.count(F.lit(1)).alias("__seq_n"), F.min(F.struct(F.col(value).alias("v"))).alias("__seq_low"),
        F.max(F.struct(F.col(value).alias("v"), F.col("__seq_rank").alias("r"))).alias("__seq_high"),
    )
    in_order = Window.partitionBy(*partition_by).orderBy(_PID)
    earlier = pieces.withColumn(
        "__seq_before", F.sum("__seq_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn(
        "__seq_high_rank", F.min(F.coalesce("__seq_before", F.lit(0)) + F.col("__seq_high.r")).over(
            Window.partitionBy(*partition_by, "__seq_high.v"))
    ).withColumn("__seq_tied", F.lag(F.struct(F.col("__seq_high.v").alias("v"), F.col("__seq_high_rank").alias("r"))).over(in_order))
    # One row for each partition at most, so the broadcast is small whatever the number of groups.
    continued = F.broadcast(earlier.filter("__seq_before > 0").select(
        F.col(_PID).alias("__seq_opid"), *[F.col(g).alias(f"__seq_g{i}") for i, g in enumerate(partition_by)],
        "__seq_before", "__seq_tied"))
    same = F.col(_PID) == F.col("__seq_opid")
    for i, g in enumerate(partition_by):
        same = same & F.col(g).eqNullSafe(F.col(f"__seq_g{i}"))
    tied = F.col("__seq_tied").isNotNull() & F.col(value).eqNullSafe(F.col("__seq_tied.v"))
    rank = F.when(tied, F.col("__seq_tied.r")).otherwise(F.coalesce("__seq_before", F.lit(0)) + F.col("__seq_rank"))
    return ranked.join(continued, same, "left").select(*df.columns, rank.cast("long").alias(name))
