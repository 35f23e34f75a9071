"""Groups of documents whose sets of word runs are nearly equal (n-gram Jaccard join).

Every distinct text gets a parity sketch: a row of 64-bit cells into which the hashes of its word
runs are XOR-ed, each run into one cell. A run that only one of two texts has changes one cell, so
the number of differing cells never exceeds the size of the symmetric difference of the two sets.
Texts similar enough to be linked differ in at most ``d`` runs, ``d`` following from their sizes;
with more than ``d`` cells, at least one cell is equal in both. Sketches are therefore joined on
single cells, within bands of set sizes that share a number of cells, and the pairs found are
verified on the full sets. No linked pair can be missed.

Since there are some more cells than needed, linked texts have several equal ones. A text can do
without all but one of these, and leaves out the cells that most other texts have too, so that a
passage shared by many texts does not join them all with each other.

Cells with fewer than two runs say little and would join many unrelated texts. A text leaves them
out, unless it has so many that the guarantee would not hold without them. Small sets, which would
have few cells, are joined on pairs of cells instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelwright.llm.components import connected_components
from modelwright.llm.stored import stored
from modelwright.llm.word_arrays import mix, shingle_sets, text_slices, word_hashes
from modelwright.sources.tables import read_table

_BAND_RATIO = 1.5
_LARGEST_SET = 1 << 31
# Up to this many differing runs, keys are made of two cells.
_PAIRED_UP_TO = 5
# The last bits of a join key hold how many keys of its text any linked text has too, at least.
_COMMON_BITS = 10
_MOST_COMMON = (1 << _COMMON_BITS) - 1
# Bits of the parity sketch that pairs of texts are compared by before their full sets.
_BITS = 1024
_BIT_COLUMNS = [f"bits{k}" for k in range(_BITS // 64)]


class SketchBands:
    """Bands of set sizes, and for each the number of sketch cells that guarantees an equal one."""

    def __init__(self, percent: int):
        if not 70 <= percent <= 100:
            raise ValueError("the similarity must be between 70 and 100 percent")
        self.percent = percent
        starts = [1]
        while starts[-1] < _LARGEST_SET:
            starts.append(int(np.ceil(starts[-1] * _BAND_RATIO)))
        self.starts = np.array(starts, dtype=np.int64)
        largest = self.starts[1:] - 1
        differing = self.most_differing(largest, largest)
        spare = np.where(differing > _PAIRED_UP_TO, 3 + differing // 10, np.where(differing > 0, 1, 0))
        self.cells = differing + 1 + spare
        self.paired = (differing > 0) & (differing <= _PAIRED_UP_TO)

    def most_differing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Largest symmetric difference of linked sets of sizes ``a`` and ``b``."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return 100 * sizes // self.percent

    def band_of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1


def _band_keys(grams, bounds, docs, band, bands: SketchBands) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of the texts ``docs`` in the bands ``band``, and the text of each key.

    The last bits of a key hold the number of keys that its text has in common with any linked text
    of the band, at least.
    """
    sizes = np.diff(bounds)[docs]
    cells = bands.cells[band]
    first = np.concatenate(([0], np.cumsum(cells)))
    rows = np.repeat(bounds[docs] - np.concatenate(([0], np.cumsum(sizes)))[:-1], sizes) + np.arange(sizes.sum())
    own = np.repeat(np.arange(len(docs)), sizes)
    h = grams[rows]
    # The high half picks the cell, so the sorted runs of a text fill its cells one after another.
    at = first[own] + ((h >> np.uint64(32)) * cells[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    code = np.zeros(first[-1], dtype=np.uint64)
    filled = np.zeros(first[-1], dtype=np.int64)
    code[at[begins]] = np.bitwise_xor.reduceat(h, begins)
    filled[at[begins]] = np.diff(np.append(begins, len(at)))
    doc_of = np.repeat(np.arange(len(docs)), cells)
    place = np.arange(first[-1]) - first[doc_of] + (band[doc_of] << 32)
    code = mix(mix(code + filled.astype(np.uint64)) ^ mix(place.astype(np.uint64)))

    paired = bands.paired[band]
    low = filled < 2
    largest = np.minimum(bands.largest_partner(sizes), bands.starts[band + 1] - 1)
    equal = cells - bands.most_differing(sizes, largest)
    common = equal - np.add.reduceat(low.astype(np.int64), first[:-1])
    needs_low = common < 1
    common = np.minimum(np.where(needs_low, equal, common), _MOST_COMMON)
    single = ~paired[doc_of] & (~low | needs_low[doc_of])
    code &= ~np.uint64(_MOST_COMMON)
    keys, texts = [code[single] | common[doc_of[single]].astype(np.uint64)], [docs[doc_of[single]]]
    for b in np.unique(band[paired]):
        these = np.flatnonzero(paired & (band == b))
        table = code[first[these][:, None] + np.arange(bands.cells[b])]
        left, right = np.triu_indices(bands.cells[b], 1)
        keys.append(mix(table[:, left] * np.uint64(3) + table[:, right]).ravel() & ~np.uint64(_MOST_COMMON) | np.uint64(1))
        texts.append(np.repeat(docs[these], len(left)))
    return np.concatenate(keys), np.concatenate(texts)


def sketch_keys(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(text_id, text) rows to (key, text_id) rows: the join keys of each text's sketch."""
    bands = SketchBands(percent)
    for batch in batches:
        ids, one_each = np.unique(batch.column(0).to_numpy(), return_index=True)
        for start, raw, offsets in text_slices(batch.column(1).take(pa.array(one_each))):
            grams, bounds = shingle_sets(*word_hashes(raw, offsets), width)
            sizes = np.diff(bounds)
            docs = np.flatnonzero(sizes)
            band = bands.band_of(sizes[docs])
            # A text with larger partners beyond its band also takes part in the next band.
            guests = bands.largest_partner(sizes[docs]) >= bands.starts[band + 1]
            docs, band = np.concatenate((docs, docs[guests])), np.concatenate((band, band[guests] + 1))
            if len(docs):
                keys, texts = _band_keys(grams, bounds, docs, band, bands)
                yield pa.record_batch({"key": keys.view(np.int64), "text_id": ids[start + texts]})


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose key belongs to two texts or more; rows come sorted by key, then text.

    Only the last row of a batch is held over, so a key may have any number of texts.
    """
    held, held_out = None, False
    for batch in batches:
        keys, texts = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(keys):
            continue
        if held is not None:
            keys, texts = np.insert(keys, 0, held[0]), np.insert(texts, 0, held[1])
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])))
        keys, texts = keys[new], texts[new]
        cells = keys >> _COMMON_BITS
        as_before = np.concatenate(([False], cells[1:] == cells[:-1]))
        shared = as_before | np.concatenate((as_before[1:], [False]))
        out = shared.copy()
        if held is not None and held_out:
            shared[0], out[0] = True, False
        held, held_out = (keys[-1], texts[-1]), bool(shared[-1])
        if out.any():
            yield pa.record_batch({"key": keys[out], "text_id": texts[out]})


def gram_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(text_id, text) rows to rows with the distinct word runs as hashes, and a parity sketch in bits.

    Each run flips one of the sketch's bits, so two sketches differ in no more bits than the sets
    differ in runs.
    """
    for batch in batches:
        for start, raw, offsets in text_slices(batch.column(1)):
            grams, bounds = shingle_sets(*word_hashes(raw, offsets), width)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))
            place = (grams & np.uint64(_BITS - 1)).astype(np.int64) + np.repeat(np.arange(len(lists)), np.diff(bounds)) * _BITS
            odd = (np.bincount(place, minlength=len(lists) * _BITS) & 1).astype(np.uint8)
            bits = np.packbits(odd).view(np.int64).reshape(len(lists), -1)
            yield pa.record_batch({
                "text_id": batch.column(0).slice(start, len(lists)), "grams": lists,
                "n": np.diff(bounds), **{c: np.ascontiguousarray(bits[:, k]) for k, c in enumerate(_BIT_COLUMNS)},
            })


def gram_counts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_id, text) rows to (doc_id, text_id, n_shingles) rows."""
    for batch in batches:
        counts = [np.zeros(0, np.int64)]
        for _, raw, offsets in text_slices(batch.column(2)):
            counts.append(np.diff(shingle_sets(*word_hashes(raw, offsets), width)[1]))
        yield pa.record_batch({
            "doc_id": batch.column(0), "text_id": batch.column(1), "n_shingles": np.concatenate(counts)
        })


def _sizes_fit(percent: int) -> Column:
    """Whether the sets of the texts ``a_`` and ``b_`` are close enough in size to be linked."""
    return F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent


def _bits_fit(percent: int) -> Column:
    """Whether the bit sketches of the texts ``a_`` and ``b_`` differ little enough for a link."""
    differing = sum((F.bit_count(F.col("a_" + c).bitwiseXOR(F.col("b_" + c))) for c in _BIT_COLUMNS), F.lit(0))
    return differing * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)


def _rare_members(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``key``, ``text_id``, ``common``) that are needed to find all links.

    A text has at least ``common`` keys in common with any linked text. So has the other text, and
    with the keys of all texts in one order, the first of the common ones comes before the last
    ``common - 1`` keys of both. Those are left out, and as the order is by the number of texts,
    they are the keys of passages that many texts share. A text with too few keys is out.
    """
    sharers = members.groupBy("key").agg(F.count(F.lit(1)).alias("sharers"))
    own = Window.partitionBy("text_id", "common")
    placed = members.join(sharers, "key").withColumns({
        "place": F.row_number().over(own.orderBy("sharers", "key")), "n_keys": F.count(F.lit(1)).over(own),
    })
    return placed.where("place <= n_keys - common + 1").select("key", "text_id")


def _candidates(near: DataFrame) -> DataFrame:
    """Distinct pairs of texts (``a`` < ``b``) of ``near``, with their groups."""
    swap = F.col("a_text_id") > F.col("b_text_id")
    one = lambda first, second: F.when(swap, F.col(second)).otherwise(F.col(first))
    return near.select(
        one("a_text_id", "b_text_id").alias("a"), one("b_text_id", "a_text_id").alias("b"),
        one("a_root", "b_root").alias("a_root"), one("b_root", "a_root").alias("b_root"),
    ).distinct()


def _closest(near: DataFrame) -> DataFrame:
    """For each text ``b`` of ``near`` the one text ``a`` that it shares most cells with."""
    pairs = near.groupBy("b_text_id", "b_root", "a_text_id", "a_root").agg(F.count(F.lit(1)).alias("equal"))
    best = F.max(F.struct("equal", F.col("a_text_id").alias("a"), "a_root")).alias("best")
    return pairs.groupBy(F.col("b_text_id").alias("b"), "b_root").agg(best).select("best.a", "b", "best.a_root", "b_root")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``, more columns) whose texts have sets that are similar enough."""
    left = sets.select(F.col("text_id").alias("a"), F.col("grams").alias("of_a"))
    right = sets.select(F.col("text_id").alias("b"), F.col("grams").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return stored(
        pairs.join(left, "a").join(right, "b")
        .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both))
        .select(*pairs.columns)
    )


def _prefixed(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select("key", *[F.col(c).alias(prefix + c) for c in rows.columns if c != "key"])


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the cells whose texts are not all connected yet, with ``root`` and ``main``.

    ``root`` stands for the group a text is in so far, ``main`` for the group of the cell's text
    that shares most cells with others.
    """
    placed = members.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn(
        "root", F.coalesce("root", "text_id")
    )
    cells = placed.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("root", "standing").alias("main")
    )
    return stored(placed.join(cells.where("low <> high").select("key", "main"), "key"))


def _merge_groups(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Update ``roots`` (``node``, ``root``) by links between groups (``a_root``, ``b_root``)."""
    merged = connected_components(links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    merged = merged.select(F.col("node").alias("old"), F.col("root").alias("new"))
    moved = roots.join(merged, roots["root"] == merged["old"], "left").select("node", F.coalesce("new", "root").alias("root"))
    single = merged.join(roots, merged["old"] == roots["node"], "left_anti").toDF("node", "root")
    return stored(moved.unionByName(single))


def similar_text_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links between similar texts.

    Two documents link when their sets of distinct ``width``-word runs share at least ``percent``
    hundredths of their union. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of
    the set), ``component_id``, the smallest ``doc_id`` reachable by links, itself included, and
    ``text_id``, the hash of the text.

    Null texts and texts without words have an empty set and link with nothing, not even each
    other. Rows that repeat a ``doc_id`` are grouped by their texts like any others; a row without
    ``doc_id`` counts as a document and joins the group of its text, whose smallest known
    ``doc_id`` it gets, or null. Other columns are ignored.

    Copies of one text are a single node throughout, known by the 64-bit hash of the text. Of the
    texts that share its sketch cells, each text is first compared with one only, the closest among
    those that stand for a cell: the text of the cell with most shared cells, then one picked at
    random. Of the cells whose texts are still in different groups, every text outside the main
    group is compared with all others.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").where("text IS NOT NULL")
    keyed = texts.select("text_id", "text").mapInArrow(
        lambda rows: sketch_keys(rows, width, percent), "key long, text_id long"
    )
    cell = F.shiftright("key", _COMMON_BITS)
    shared = stored(
        keyed.repartition(cell).sortWithinPartitions("key", "text_id").mapInArrow(shared_keys, "key long, text_id long")
    )
    members = stored(_rare_members(
        shared.select(cell.alias("key"), "text_id", F.col("key").bitwiseAND(F.lit(_MOST_COMMON)).alias("common"))
    ))
    # The number of cells, made distinct by bits of the hash, ranks the texts of a cell.
    standing = members.groupBy("text_id").agg(F.count(F.lit(1)).alias("n")).select(
        "text_id", (F.shiftleft("n", 24) + F.pmod("text_id", F.lit(1 << 24))).alias("standing")
    )
    # One document stands for each text that has a sketch cell in common with another.
    chosen = (
        texts.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
        .join(standing.select("text_id"), "text_id", "left_semi")
    )
    known = texts.join(chosen, ["text_id", "doc_id"], "left_semi")
    nameless = texts.join(chosen.where("doc_id IS NULL"), "text_id", "left_semi").dropDuplicates(["text_id"])
    sets = stored(
        known.unionByName(nameless).select("text_id", "text")
        .mapInArrow(lambda rows: gram_sets(rows, width),
                    "text_id long, grams array<long>, n long, " + ", ".join(f"{c} long" for c in _BIT_COLUMNS))
    )
    members = stored(members.join(standing, "text_id").join(sets.select("text_id", "n").distinct(), "text_id"))

    top = members.groupBy("key").agg(F.max("standing").alias("standing"))
    centres = _prefixed(members.join(top, ["key", "standing"], "left_semi"), "a_")
    near = members.transform(_prefixed, "b_").join(centres, "key").where("a_text_id <> b_text_id").where(_sizes_fit(percent))
    near = near.withColumns({"a_root": F.col("a_text_id"), "b_root": F.col("b_text_id")})
    roots = connected_components(_linked(_closest(near), sets, percent))

    members = _open_members(members, roots)
    pick = F.xxhash64("key", "text_id")
    picked = members.groupBy("key").agg(F.min(pick).alias("pick"))
    centres = _prefixed(members.withColumn("pick", pick).join(picked, ["key", "pick"], "left_semi"), "a_")
    near = members.transform(_prefixed, "b_").join(centres, "key").where("a_root <> b_root").where(_sizes_fit(percent))
    links = _linked(_closest(near), sets, percent)
    if not links.isEmpty():
        roots = _merge_groups(roots, links)
        members = _open_members(members.drop("root", "main"), roots)

    members = stored(members.join(sets.drop("grams", "n").distinct(), "text_id"))
    near = members.where("root <> main").transform(_prefixed, "a_").join(members.transform(_prefixed, "b_"), "key").where(
        "a_root <> b_root AND (b_root = b_main OR a_text_id < b_text_id)").where(_sizes_fit(percent) & _bits_fit(percent))
    links = _linked(_candidates(near), sets, percent)
    if not links.isEmpty():
        roots = _merge_groups(roots, links)

    sized = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        lambda rows: gram_counts(rows, width), "doc_id long, text_id long, n_shingles long"
    )
    sized = stored(sized)
    by_text = sized.where("n_shingles > 0").groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
    grouped = by_text.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "text_id", "first_id", F.coalesce("root", "text_id").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_text = grouped.join(smallest, "root").select(F.col("text_id").alias("id"), "component_id")
    return sized.join(of_text, (F.col("text_id") == F.col("id")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_id"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among all documents: four-word runs, at least 85 percent in common."""
    return similar_text_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)
