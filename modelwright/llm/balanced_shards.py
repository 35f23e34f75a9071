"""Shards of nearly equal size from groups of rows that should stay together.

The groups are dealt out by Karmarkar-Karp differencing: a partial partition is a tuple of one sum
per shard, and the two partial partitions with the largest spread are combined again and again,
the largest sums of one with the smallest of the other. Groups are first combined within cells of
a few thousand, then the cells' own partial partitions are combined the same way, level by level,
so no task ever sees more than one cell.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.session import reliable_checkpoint
from modelwright.sources.tables import read_table

# Partial partitions combined by one task, on average.
CELL = 4096
# Rows numbered together by one task, on average.
NUMBERED_TOGETHER = 100_000
# A group larger than a fair share of all bytes is cut into this many pieces per fair share.
PIECES_PER_SHARE = 8


def difference(partials: list[np.ndarray], shards: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Combine partial partitions into one; return where each one's sums went, and the final sums.

    Ties are broken by position, so equal input gives equal output.
    """
    sums = [np.concatenate((p, np.zeros(shards - len(p), np.int64))) for p in partials]
    heap = [(int(s.min() - s.max()), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        partner = np.empty(shards, dtype=np.int32)
        partner[np.argsort(-sums[a], kind="stable")] = np.argsort(sums[b], kind="stable")
        total = sums[a] + sums[b][partner]
        sums[a] = sums[b] = None
        merges.append((a, b, partner))
        sums.append(total)
        heapq.heappush(heap, (int(total.min() - total.max()), len(sums) - 1))
    final = sums[-1]
    places = [None] * len(sums)
    places[-1] = np.arange(shards, dtype=np.int32)
    for k in range(len(merges) - 1, -1, -1):
        a, b, partner = merges[k]
        here = places[len(partials) + k]
        places[len(partials) + k] = None
        places[a] = here
        places[b] = np.empty(shards, dtype=np.int32)
        places[b][partner] = here
    return [places[i][: len(p)] for i, p in enumerate(partials)], final


def _deal(partials: DataFrame, shards: int) -> DataFrame:
    """``id``, ``sums`` (one number per used shard) to ``id``, ``places`` (the shard of each number)."""
    cells = max(1, -(-partials.count() // CELL))

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        places, final = difference([np.asarray(s, np.int64) for s in rows["sums"]], shards)
        cell = int(rows["cell"].iloc[0])
        return pd.DataFrame({
            "cell": cell, "id": [*rows["id"], None], "places": [*places, None], "sums": [None] * len(rows) + [final],
        })

    dealt = reliable_checkpoint(
        partials.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(cells)))
        .groupBy("cell").applyInPandas(combine, "cell long, id binary, places array<int>, sums array<long>")
    )
    inner = dealt.where("id IS NOT NULL").select("cell", "id", "places")
    if cells == 1:
        return inner.drop("cell")
    as_id = lambda c: F.encode(F.col(c).cast("string"), "UTF-8")
    outer = _deal(dealt.where("id IS NULL").select(as_id("cell").alias("id"), "sums"), shards)
    outer = outer.select(F.col("id").alias("cell_id"), F.col("places").alias("outer"))
    return inner.join(outer, as_id("cell") == F.col("cell_id")).select(
        "id", F.transform("places", lambda p: F.element_at("outer", p + 1)).alias("places")
    )


def balanced_shards(rows: DataFrame, shards: int, size: Column, group: Column, identity: Column) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, … within the shard) to every row.

    The sums of ``size`` per shard come out nearly equal. Rows with equal ``group`` (binary) share
    a shard, unless the group alone is larger than a fair share of the total: such a group is cut
    into pieces by ``identity``, a column that tells its rows apart. Slots follow a pseudo-random
    but repeatable order.

    A null ``group`` is a group like any other, a null ``size`` counts as 0. Rows equal in group
    and identity stay together. An empty frame gives an empty result. Columns named ``shard`` or
    ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot").withColumns({
        "__size": F.coalesce(size.cast("long"), F.lit(0)), "__group": F.coalesce(group, F.lit(b"")),
        "__order": F.xxhash64(identity, group),
    })
    groups = reliable_checkpoint(rows.groupBy("__group").agg(F.sum("__size").alias("bytes"), F.count("*").alias("n")))
    total, count = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    share = max(1, total // shards)
    # Fewer than ``shards`` groups can exceed a fair share, so this list is short.
    large = groups.where(F.col("bytes") > share).select("__group", "bytes").collect()
    piece = F.lit(0)
    for g in large:
        pieces = -(-g["bytes"] * PIECES_PER_SHARE // share)
        piece = F.when(F.col("__group") == F.lit(bytes(g["__group"])), F.pmod("__order", F.lit(pieces))).otherwise(piece)
    rows = rows.withColumn("__unit", F.concat("__group", F.encode(piece.cast("string"), "UTF-8")))
    if large:
        units = rows.groupBy("__unit").agg(F.sum("__size").alias("bytes"))
    else:
        units = groups.select(F.concat("__group", F.lit(b"0")).alias("__unit"), "bytes")
    places = _deal(units.select(F.col("__unit").alias("id"), F.array("bytes").alias("sums")), shards)
    placed = rows.join(places.select(F.col("id").alias("__unit"), F.col("places")[0].alias("shard")), "__unit")

    parts = max(1, -(-count // (shards * NUMBERED_TOGETHER)))
    placed = placed.withColumn("__part", F.pmod("__order", F.lit(parts)))
    counts = placed.groupBy("shard", "__part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__order"))
    return (
        placed.withColumn("__nth", within).join(starts, ["shard", "__part"])
        .withColumn("slot", (F.col("__start") + F.col("__nth") - 1).cast("long"))
        .drop("__size", "__group", "__order", "__unit", "__part", "__start", "__nth")
    )


def text_group(text: str = "text") -> Column:
    """A key that equal texts share; a null text counts as an empty one."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def text_bytes(text: str = "text") -> Column:
    """Bytes of the text in UTF-8 plus eight for its length; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's place in ``shards`` shards of nearly equal bytes; equal texts stay together."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", text_bytes().alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), text_group().alias("same_text"),
    )
    placed = balanced_shards(docs, shards, F.col("size"), F.col("same_text"), F.col("doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
