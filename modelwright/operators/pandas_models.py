"""Models written with pandas: pandas syntax over Spark, and pandas code run per batch or group.

* ``keyed_pandas`` gives a pandas-syntax frame (pandas API on Spark) indexed by a declared key,
  so arithmetic across two frames pairs rows by key rather than by arrival order.
* ``map_batches`` runs row-independent code on Arrow batches of each partition. Arrow keeps
  64-bit integers with nulls exact, which a pandas conversion through float64 would not.
* ``apply_per_group`` runs pandas code on all rows of each key together; each group must fit in
  one worker's memory.
* ``running_count`` numbers each group's rows with pandas code over ordered chunks, so a hot
  group is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

import contextlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwright.operators.sequence import join_offsets, partition_offsets, sorted_partitions

KEY_PREFIX = "__key_"


def keyed_pandas(df: DataFrame, index: str | list[str] | None):
    """``df`` in pandas syntax, indexed by copies of the key columns (the keys stay columns)."""
    os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")
    if index is None:
        return df.pandas_api()
    keys = [index] if isinstance(index, str) else list(index)
    hidden = [f"{KEY_PREFIX}{k}" for k in keys]
    with_keys = df.select(*[F.col(k).alias(h) for k, h in zip(keys, hidden)], *df.columns)
    return with_keys.pandas_api(index_col=hidden)


@contextlib.contextmanager
def cross_frame_ops(enabled: bool = True):
    """Allow (or forbid) arithmetic between two pandas-syntax frames, which pairs by index."""
    os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")
    import pyspark.pandas as ps

    with ps.option_context("compute.ops_on_diff_frames", enabled):
        yield


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType | str | None = None
) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of every partition; rows must be independent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema or df.schema)


def cap_values(column: str, cap: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Batch function: replace ``column`` by the smaller of it and ``cap``; nulls stay null."""
    import pyarrow.compute as pc

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        idx = batch.schema.get_field_index(column)
        values = batch.column(idx)
        capped = pc.min_element_wise(values, pa.scalar(cap, values.type), skip_nulls=False)
        columns = list(batch.columns)
        columns[idx] = capped
        return pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return fn


def apply_per_group(
    df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str
) -> DataFrame:
    """Run ``fn`` on all rows of each key together (one pandas frame per group)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def running_count(df: DataFrame, group: str, order: list[Column], name: str = "nth") -> DataFrame:
    """Number each group's rows 1, 2, … in ``order`` with pandas code, skew-safely.

    Rows are range-partitioned by (group, order) and checkpointed, so a large group spans many
    partitions. pandas code counts the rows of each group within each partition, carrying the
    count across the Arrow batches of a partition; per-(group, partition) totals then shift each
    partition's numbers by the rows of the same group in earlier partitions. Only the group
    column is converted to pandas; other columns pass through as Arrow data, exactly.
    """
    pinned = sorted_partitions(df, order, [group])
    out_schema = T.StructType([*pinned.schema.fields, T.StructField("__local", T.LongType(), False)])

    def count_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows arrive sorted by group, so each group is one run of equal keys (nulls equal)
        last_key, last_null, carried = None, False, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column(group).to_pandas()
            null = keys.isna().to_numpy()
            prev_null = np.concatenate([[False], null[:-1]])
            same = (keys == keys.shift(1)).to_numpy() & ~null | (null & prev_null)
            same[0] = False
            runs = np.cumsum(~same)
            local = pd.Series(runs).groupby(runs).cumcount().to_numpy(dtype="int64")
            first_null = bool(null[0])
            continues = carried > 0 and (
                (first_null and last_null) or (not first_null and not last_null and keys.iloc[0] == last_key)
            )
            if continues:
                local = local + carried * (runs == 1)
            last_null, last_key = bool(null[-1]), keys.iloc[-1]
            carried = int(local[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(local, pa.int64())], names=[*batch.schema.names, "__local"]
            )

    counted = pinned.mapInArrow(count_in_partition, out_schema)
    offsets = partition_offsets(pinned, [group])
    joined = join_offsets(counted, offsets, [group])
    numbered = joined.withColumn(name, F.col("__seq_before") + F.col("__local") + F.lit(1))
    return numbered.select(*df.columns, name)


__all__ = [
    "KEY_PREFIX",
    "apply_per_group",
    "cap_values",
    "cross_frame_ops",
    "keyed_pandas",
    "map_batches",
    "running_count",
]
