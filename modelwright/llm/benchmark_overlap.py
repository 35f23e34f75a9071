"""Benchmark passages in documents, found by winnowing.

Both sides are reduced to fingerprints: of every ``SPAN - GRAM + 1`` consecutive runs of ``GRAM``
words, the one with the smallest hash. Texts that share ``SPAN`` words in a row therefore share a
fingerprint within them. Fingerprints are joined, and each hit is extended to both sides word by
word; hits that reach ``SPAN`` shared words mark the words they cover. Everything is built from
DataFrame expressions; only fingerprints, never whole texts, take part in the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.session import reliable_checkpoint
from modelwright.sources.tables import read_table

SPAN = 13
GRAM = 5
# Benchmarks with at most this many fingerprints (about 50 MB) are sent to every executor.
BROADCAST_FINGERPRINTS = 250_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it per element."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def _word_hashes(text: str) -> Column:
    """Hashes of the words (runs of letters, digits and non-ASCII characters), A-Z read as a-z."""
    return F.transform(_words(F.translate(text, _CAPITALS, _SMALL)), lambda w: F.xxhash64(w))


def _run_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(length)])


def _sliding_minimum(values: Column, width: int) -> Column:
    """The minimum of every ``width`` neighbouring values, from minima over 1, 2, 4, ... of them."""
    def widen(minima: Column, have: int) -> Column:
        step = min(have, width - have)
        if step == 0:
            return F.slice(minima, F.lit(1), F.size(minima) - width + 1)
        rest = lambda m: F.slice(m, F.lit(step + 1), F.size(m))
        return _let(F.zip_with(minima, rest(minima), lambda x, y: F.least(x, y)), lambda m: widen(m, have + step))

    return widen(values, 1)


def _fingerprints(words: Column) -> Column:
    """Selected runs of GRAM words as an array of structs: place, hash, and the words beside them."""
    low = F.lit((1 << 32) - 1)
    # High half: hash, low half: place. The minimum is the smallest hash, the first one if tied.
    placed = F.transform(
        F.sequence(F.lit(0), F.size(words) - GRAM),
        lambda i: _run_hash(words, i, GRAM).bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long")),
    )
    minima = _let(placed, lambda runs: _sliding_minimum(runs, SPAN - GRAM + 1))
    chosen = _let(minima, lambda m: F.filter(m, lambda x, i: (i == 0) | (x != F.get(m, i - 1))))
    beside = SPAN - GRAM

    def describe(run: Column) -> Column:
        at = run.bitwiseAND(low).cast("int")
        return F.struct(
            at.alias("at"), _run_hash(words, at, GRAM).alias("print"),
            F.reverse(F.slice(words, F.greatest(at - beside, F.lit(0)) + 1, F.least(at, F.lit(beside)))).alias("left"),
            F.slice(words, at + GRAM + 1, F.lit(beside)).alias("right"),
        )

    return F.when(F.size(words) >= SPAN, F.transform(chosen, describe)).otherwise(F.array())


def _equal_words(a: str, b: str) -> Column:
    """How many words two arrays have in common from their start on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return _let(same, lambda s: F.when(F.array_contains(s, False), F.array_position(s, False) - 1).otherwise(F.size(s)))


def _long_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Shared runs of SPAN words or more: ``doc_id``, ``text_id``, ``item_id``, ``first``, ``last``.

    One more row for every document, with ``first`` null, has its ``n_words``, so that the texts
    are read once.
    """
    of_items = items.select("item_id", F.explode(_let(_word_hashes("text"), _fingerprints)).alias("i"))
    of_items = reliable_checkpoint(of_items.select("item_id", "i.*").toDF("item_id", "item_at", "print", "item_left", "item_right"))
    if of_items.count() <= BROADCAST_FINGERPRINTS:
        of_items = F.broadcast(of_items)

    hashed = docs.select("doc_id", "text_id", F.coalesce(_word_hashes("text"), F.array().cast("array<long>")).alias("w"))
    nothing = F.array().cast("array<long>")
    document = F.array(F.struct(
        F.lit(-1).alias("at"), F.xxhash64("doc_id").alias("print"), nothing.alias("left"), nothing.alias("right")
    ))
    of_docs = hashed.select(
        "doc_id", "text_id", F.size("w").cast("long").alias("n_words"),
        F.explode(F.concat(document, _let(F.col("w"), _fingerprints))).alias("d"),
    ).select("doc_id", "text_id", "n_words", "d.at", F.col("d.print").alias("doc_print"), "d.left", "d.right")
    hits = of_docs.join(of_items, (F.col("doc_print") == F.col("print")) & (F.col("at") >= 0), "left").withColumns({
        "before": _equal_words("left", "item_left"), "after": _equal_words("right", "item_right"),
    })
    return hits.where((F.col("at") < 0) | (F.col("before") + F.col("after") + GRAM >= SPAN)).select(
        "doc_id", "text_id", "n_words", "item_id", F.when(F.col("at") >= 0, F.col("at") - F.col("before")).alias("first"),
        (F.col("at") + GRAM - 1 + F.col("after")).alias("last"),
    )


def _short_matches(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """The same for items of just ``length`` words, fewer than SPAN: places of the whole item."""
    whole = items.select("item_id", _let(_word_hashes("text"), lambda w: _run_hash(w, F.lit(0), length)).alias("run"))
    runs = _let(_word_hashes("text"), lambda w: F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(0), F.size(w) - length), lambda i: _run_hash(w, i, length)
    )))
    places = docs.select("doc_id", "text_id", F.posexplode(runs).alias("first", "run"))
    return places.join(whole, "run").select(
        "doc_id", "text_id", F.lit(None).cast("long").alias("n_words"), "item_id", "first",
        (F.col("first") + length - 1).alias("last"),
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    A window is SPAN consecutive words of an item of ``benchmark`` (``item_id``, ``text``), or the
    whole item if it has fewer. Returns for every row of ``docs`` (``doc_id``, ``text``):
    ``doc_id``, ``text_id`` (hash of the text), ``n_words``, ``n_hit`` (words inside an occurrence
    of a window), ``items`` (sorted ids, as strings, of the items with such windows) and ``contaminated``: at least one
    word in twenty is hit.

    Null texts and texts without words have no hits; items without words match nothing. Items
    without an id mark words but are not listed. Rows that repeat a ``doc_id`` are judged by their
    own texts. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    items = benchmark.select("item_id", "text").withColumn("n", F.coalesce(F.size(_words(F.col("text"))), F.lit(0)))
    matches = _long_matches(docs, items.where(F.col("n") >= SPAN))
    short = items.where((F.col("n") > 0) & (F.col("n") < SPAN)).select("n").distinct()
    for length in sorted(r["n"] for r in short.collect()):
        matches = matches.unionByName(_short_matches(docs, items.where(F.col("n") == length), length))
    rows = reliable_checkpoint(matches)
    sized, matches = rows.where("first IS NULL"), rows.where("first IS NOT NULL")

    key = ["doc_id", "text_id"]
    hit = (
        matches.select(*key, "first", "last").distinct()
        .select(*key, F.explode(F.sequence("first", "last")).alias("at")).distinct()
        .groupBy(*key).agg(F.count("*").alias("n_hit"))
    )
    listed = matches.groupBy(*key).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = hit.join(listed, hit["doc_id"].eqNullSafe(listed["doc_id"]) & (hit["text_id"] == listed["text_id"])).select(
        hit["doc_id"].alias("hit_doc"), hit["text_id"].alias("hit_text"), "n_hit", "items"
    )
    result = sized.select(*key, "n_words").join(
        found, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_id") == F.col("hit_text")), "left"
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return result.select(
        *key, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with the item list as a digest."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
