"""Phrases whose words occur together more often than apart, per language, with exact counts.

Counting every pair and triple of words would move almost the whole corpus through a shuffle, although
most occur once. Instead a sample proposes the frequent phrases. One pass over all documents then
counts every phrase whose parts (the phrase without its first, and without its last word) were
proposed: the proposed phrases and those just beyond them. Phrases that turn out frequent without having
been proposed open further ones, which another pass counts, until a pass finds no more. So the
result is exact whatever the sample holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.llm.stored import stored
from modelwright.llm.word_arrays import mix, running_hash, text_slices, word_places, word_runs
from modelwright.sources.tables import read_table

LONGEST = 3
MIN_COUNT = 10
# A phrase goes if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 50

SAMPLE_SHARE = 0.2
# Counts in the sample from which a phrase is proposed, as a share of what MIN_COUNT would leave there.
LOWERED = 0.75

# Proposed phrases are known to the tasks by three bits each in one of the words of a table of fixed size,
# whatever their number. Other phrases whose bits are all taken are counted too, which costs time but
# changes no result.
_TABLE_WORDS = 1 << 20
_BIT_FIELDS = (20, 26, 32)

_SLICE_BYTES = 1 << 20
_PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_BREAKS = _PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Texts fall into this many shares by their content; a phrase is described only in texts of one share.
_SHARE_BITS = 7
_SHARE_STEP = 0x9E3779B97F4A7

# Phrases a task remembers having described, so that it seldom passes one on again from a later slice.
_REMEMBERED = 1 << 20

# Partitions of each language that rank their phrases before the best of all are ranked together.
_RANKING_PARTS = 256


class _Slice:
    """The words of some texts, and a 64-bit key for each phrase of each size in its language."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, languages: np.ndarray, longest: int):
        self.starts, self.ends, bounds = word_places(raw, offsets, _BREAKS)
        sums, down = running_hash(raw)
        words = mix((sums[self.ends] - sums[self.starts]) * down[self.starts])
        self.text = np.repeat(np.arange(len(languages)), np.diff(bounds))
        contents = mix((sums[offsets[1:]] - sums[offsets[:-1]]) * down[offsets[:-1]])
        self.share = (contents >> np.uint64(64 - _SHARE_BITS)).astype(np.int8)[self.text]
        code = languages[self.text]
        piece = np.cumsum(_PIECE_ENDS[raw])[self.starts] if len(words) else np.zeros(0, np.int64)
        linked = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        # By size: the words a phrase of that size starts at, and its keys.
        self.places, self.keys = [np.arange(len(words))] * 2, [mix(code), mix(words ^ code)]
        whole = np.ones(len(words), bool)
        for size in range(2, longest + 1):
            whole = linked[: max(len(words) - size + 1, 0)] & whole[1:]
            at = np.flatnonzero(whole)
            self.places.append(at)
            self.keys.append(mix(word_runs(words, size)[at] ^ code[at]) if len(at) else np.zeros(0, np.uint64))

    def key_at(self, size: int, words: np.ndarray) -> np.ndarray:
        """Keys of the phrases of ``size`` that start at ``words``."""
        return self.keys[size][np.searchsorted(self.places[size], words)]


def _slices(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[_Slice, np.ndarray, list[str]]]:
    for batch in batches:
        texts, langs = batch.columns
        names = langs.to_pylist()
        codes = {name: xxhash.xxh64_intdigest(name.encode()) for name in set(names)}
        own = np.array([codes[name] for name in names], dtype=np.uint64)
        for first, raw, offsets in text_slices(texts, _SLICE_BYTES):
            last = first + len(offsets) - 1
            yield _Slice(raw, offsets, own[first:last], longest), raw, names[first:last]


def _known(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    word = table[(keys & np.uint64(_TABLE_WORDS - 1)).astype(np.int64)]
    for field in _BIT_FIELDS:
        bit = word >> ((keys >> np.uint64(field)) & np.uint64(63))
        taken = bit if field == _BIT_FIELDS[0] else taken & bit
    return taken & np.uint64(1) == 1


def _parts_known(words: _Slice, size: int, table: np.ndarray) -> np.ndarray:
    """For each phrase of ``size``: whether ``table`` has it without its last and without its first word."""
    known = np.zeros(len(words.places[0]) + 1, bool)
    known[words.places[size - 1]] = _known(words.keys[size - 1], table)
    at = words.places[size]
    return known[at] & known[at + 1]


def _counts(docs: DataFrame, longest: int, table: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """(phrase, size, n, share) of all phrases, or of those with parts in ``table``, and not both in ``before``.

    A phrase occurs in at least one text of its ``share``.
    The phrase without words occurs once with every word of a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, _ in _slices(batches, longest):
            for size in range(0 if before is None else 2, longest + 1):
                keys, at = words.keys[size], words.places[size]
                if size > 1 and table is not None:
                    wanted = _parts_known(words, size, table)
                    if before is not None:
                        wanted &= ~_parts_known(words, size, before)
                    keys, at = keys[wanted], at[wanted]
                found, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), size, np.int8)), pa.array(n),
                     pa.array(words.share[at[first]])], ["phrase", "size", "n", "share"])

    return docs.mapInArrow(count, "phrase long, size byte, n long, share byte").groupBy("phrase", "size").agg(
        F.sum("n").alias("n"), F.min("share").alias("share"))


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The bits of all phrases, gathered as at most _TABLE_WORDS rows."""
    bits = " | ".join(f"shiftleft(1L, CAST(shiftright(phrase, {field}) & 63 AS INT))" for field in _BIT_FIELDS)
    words = phrases.groupBy(F.col("phrase").bitwiseAND(_TABLE_WORDS - 1).alias("word")).agg(
        F.bit_or(F.expr(bits)).alias("bits")).toArrow()
    table = np.zeros(_TABLE_WORDS, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """(phrase, size, n, share): all phrases of up to ``longest`` words that occur ``min_count`` times in their
    language, by key, and for each language the phrase of size 0, which counts its words."""
    proposed = max(2, int(SAMPLE_SHARE * min_count * LOWERED))
    table = _bit_table(_counts(docs.sample(SAMPLE_SHARE, 7), longest - 1).filter(F.col("n") >= proposed))
    before, passes = None, []
    while True:
        passes.append(stored(_counts(docs, longest, table, before).filter((F.col("n") >= min_count) | (F.col("size") == 0))))
        wider = table | _bit_table(passes[-1].filter(F.col("size").between(1, longest - 1)))
        if (wider == table).all():
            break
        before, table = table, wider
    found = passes[0]
    for further in passes[1:]:
        found = found.unionByName(further)
    return found


def _described(docs: DataFrame, longest: int, table: np.ndarray) -> DataFrame:
    """Phrases other than single words that ``table`` has with their share: language, key, text, the keys of the two sides
    of each cut, and the keys of the shorter phrases (two words or more) inside."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        described = np.zeros(_REMEMBERED, np.uint64)
        for words, raw, langs in _slices(batches, longest):
            data = _LOWER[raw].tobytes()
            starts, ends = words.starts.tolist(), words.ends.tolist()
            for size in (0, *range(2, longest + 1)):
                own = words.share[words.places[size]].astype(np.uint64) * np.uint64(_SHARE_STEP)
                listed = np.flatnonzero(_known(words.keys[size] ^ own, table))
                found, first = np.unique(words.keys[size][listed], return_index=True)
                slot = (found >> np.uint64(40)).astype(np.int64) & (_REMEMBERED - 1)
                new = described[slot] != found
                described[slot[new]] = found[new]
                at = words.places[size][listed[first[new]]]

                def keys(parts: list[tuple[int, int]]) -> pa.Array:
                    """Per phrase, the keys of its parts (first word, number of words)."""
                    columns = [words.key_at(n, at + k).view(np.int64) for k, n in parts]
                    flat = np.stack(columns, axis=1).ravel() if columns else np.zeros(0, np.int64)
                    return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(parts), pa.int32()), pa.array(flat))

                yield pa.RecordBatch.from_arrays([
                    pa.array([langs[k] for k in words.text[at].tolist()], pa.string()),
                    pa.array(found[new].view(np.int64)),
                    pa.array([b" ".join([data[starts[k]: ends[k]] for k in range(i, i + size)]) for i in at.tolist()],
                             pa.binary()).cast(pa.string()),
                    keys([(0, k) for k in range(1, size)]), keys([(k, size - k) for k in range(1, size)]),
                    keys([(k, n) for n in range(2, size) for k in range(size - n + 1)]),
                ], ["lang", "phrase", "text", "lefts", "rights", "inside"])

    return docs.mapInArrow(describe, "lang string, phrase long, text string, lefts array<long>, rights array<long>, "
                                     "inside array<long>").distinct()


def collocations(docs: DataFrame, most: int = 2000, longest: int = LONGEST, min_count: int = MIN_COUNT,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    Texts are split at ``.,;:!?`` and line ends into pieces, and these at spaces and tabs into words, with
    A-Z as a-z. All counts are exact, per ``lang`` (null counts as ``und``): ``n`` words, ``a`` occurrences of the
    phrase (two to ``longest`` words, at least ``min_count`` times), ``l`` and ``r`` of its two sides where it is cut.
    The score is 1,000,000 a^2 / (l r), rounded down, at the cut where that is lowest (the first of equals).
    Phrases inside a longer one with ``covered_percent`` of their occurrences are left out. Ties go to the more
    frequent phrase, then to the first in byte order. Null and blank texts have no words; repeated rows
    count each time; other columns play no part.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = frequent_phrases(docs, longest, min_count)
    named = counts.filter("size <> 1")
    marked = named.select(F.col("phrase").bitwiseXOR(F.col("share") * F.lit(_SHARE_STEP)).alias("phrase"))
    known = stored(_described(docs, longest, _bit_table(marked)).join(named.drop("share"), "phrase"))
    totals = known.filter("size = 0").select("lang", F.col("n").alias("words"))
    known = known.filter("size > 1")

    covered = known.select(F.explode("inside").alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    sides = known.select("phrase", F.col("n").alias("a"), F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "side"))
    of = lambda side: counts.select(F.col("phrase").alias(side), F.col("n").alias(side[0]))
    wide = lambda column: F.col(column).cast("decimal(15,0)")
    cut = sides.select("phrase", "a", "cut", "side.lefts", "side.rights").join(of("lefts"), "lefts").join(
        of("rights"), "rights").withColumn("top", wide("a") * wide("a") * F.lit(1_000_000)).withColumn(
        "bottom", wide("l") * wide("r")).groupBy("phrase").agg(
        F.min(F.struct(F.expr("top div bottom").alias("score"), "cut", "l", "r")).alias("best"))
    kept = known.join(covered, "phrase", "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * covered_percent)).join(cut, "phrase")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("text")]
    part = F.pmod("phrase", F.lit(_RANKING_PARTS))
    ranked = kept.select("lang", "text", F.col("n").alias("a"), "best.*", part.alias("part")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= most).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", F.col("words").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(read_table(spark, data_dir, "documents").select("text", "lang"))
