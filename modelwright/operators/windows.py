"""Ordered computations within groups that stay fast when one group is huge.

Window functions send every row of a window partition to one task. Here the same results come from
range-partitioned pieces of the groups: row numbers, ranks, earlier values and running sums are found
per piece, and what earlier pieces of a group hold is added.

Pieces cost two exchanges of the rows for each order. ``by_group_size`` sets the rows of large groups
apart, so that only these are cut into pieces; all others share one exchange by group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.operators.sequence import number_rows, previous_values, rank_by_value, running_sum_before
from modelwright.session import reliable_checkpoint


def by_group_size(df: DataFrame, partition_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of groups that one task can take whole, dealt out by group, and rows of larger groups.

    A group is larger if it has more rows than an even share of a partition. So there are fewer such
    groups than partitions, whatever the size of the data, and their list is broadcast. There are
    twice as many partitions as usual: a task that sorts its rows in two orders holds them twice.
    """
    partitions = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(*[F.col(g).alias(f"__large_{g}") for g in partition_by]).agg(F.count(F.lit(1)).alias("__rows"))
    large = F.broadcast(reliable_checkpoint(sizes.where(F.col("__rows") * partitions > df.count()).drop("__rows")))
    same = F.lit(True)
    for g in partition_by:
        same = same & F.col(g).eqNullSafe(F.col(f"__large_{g}"))
    whole = df.join(large, same, "left_anti").repartition(partitions, *partition_by)
    return whole, df.join(large, same, "left_semi")


def with_positions(
    df: DataFrame, order: list[Column], partition_by: list[str], name: str = "pos"
) -> DataFrame:
    """Add 1-based positions in ``order`` within each group."""
    return number_rows(df, order, partition_by, name)


def with_lags(
    df: DataFrame, order: list[Column], partition_by: list[str], value: str, lags: int, *, split: bool = True
) -> DataFrame:
    """Add ``<value>_lag1`` … ``<value>_lag<lags>``: values of the rows 1 … ``lags`` before.

    Without ``split`` each group goes to one task whole.
    """
    if not split:
        within = Window.partitionBy(*partition_by).orderBy(*order)
        return df.select("*", *[F.lag(value, k).over(within).alias(f"{value}_lag{k}") for k in range(1, lags + 1)])
    return previous_values(df, order, partition_by, value, lags)


def with_rank(
    df: DataFrame, value: str, partition_by: list[str], name: str = "rnk", *, split: bool = True
) -> DataFrame:
    """Add ``name`` = 1 + rows of the group with a strictly smaller ``value`` (nulls smallest).

    Without ``split`` each group goes to one task whole.
    """
    if not split:
        within = Window.partitionBy(*partition_by).orderBy(F.col(value).asc_nulls_first())
        return df.withColumn(name, F.rank().over(within).cast("long"))
    return rank_by_value(df, value, partition_by, name)


def with_running_total(
    df: DataFrame, weight: str, order: list[Column], partition_by: list[str], name: str = "total",
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over the rows of the group up to and including each row."""
    before = running_sum_before(df, weight, order, partition_by, "__total_before")
    return before.withColumn(name, F.col("__total_before") + F.col(weight)).drop("__total_before")
