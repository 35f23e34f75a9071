"""Document fingerprints from chains of content words after common words (spot signatures).

Common words are spread over running text but rare in menus, tables and boilerplate. Each one is an
anchor; with the ``CHAIN`` content words that follow it, it forms a signature. Words far from any
anchor are signatures of their own, so that menus and tables are described too. The set of a text's
signatures is its fingerprint, and two texts are as alike as the Jaccard similarity of their sets.
Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.llm.stored import stored
from modelwright.sources.tables import read_table

CHAIN = 2
# Words behind an anchor that its chain speaks for; running text seldom has longer gaps.
REACH = 8
# Documents put in order together by one task, on average.
ORDERED_TOGETHER = 4000

# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from had has have he in is it not of on or that the this to was were with "
    "auf das dem den der des die ein eine ist mit nicht sich sie und von zu "
    "au ce dans des du elle en est et il la le les pas pour que qui sur un une "
    "con de del el es las lo los no para por se su y"
).split()


def spot_signatures(text: Column) -> Column:
    """The distinct signatures of a text as a sorted array of integers.

    Words before the first complete chain, and those more than REACH words behind the start of the
    last one, are signatures themselves. A text without any chain is thus described by all its
    words; a null text, or one without words, has an empty array.
    """
    def signatures(words: Column) -> Column:
        is_anchor = lambda w: w.isin(*ANCHORS)
        anchors = F.filter(
            F.transform(words, lambda w, i: F.when(is_anchor(w), F.struct(i.alias("i"), w.alias("w")))), F.isnotnull
        )
        content = F.filter(words, lambda w: ~is_anchor(w))
        # The k-th anchor at place i has i - k content words before it.
        chains = F.transform(F.array(F.struct(anchors.alias("a"), content.alias("c"))), lambda s: F.filter(F.transform(
            s["a"], lambda a, k: F.when(
                a["i"] - k + CHAIN <= F.size(s["c"]), F.struct(
                    a["i"].alias("i"), F.hash(a["w"], *[F.get(s["c"], a["i"] - k + j) for j in range(CHAIN)]).alias("h")
                ))), F.isnotnull))[0]

        def with_far_words(c: Column) -> Column:
            far = F.zip_with(
                F.concat(F.array(F.lit(-REACH - 1)), c["i"]), F.concat(c["i"], F.array(F.size(words))),
                lambda a, b: F.slice(words, a + REACH + 2, F.greatest(b - a - REACH - 1, F.lit(0))),
            )
            return F.concat(c["h"], F.transform(F.flatten(far), lambda w: F.hash(w)))

        return F.transform(F.array(chains), with_far_words)[0]

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    return F.array_sort(F.array_distinct(F.transform(F.array(words), signatures)[0]))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1; two empty sets are equal."""
    both = F.size(a) + F.size(b)
    common = F.size(F.array_intersect(a, b))
    return F.when(both == 0, F.lit(1.0)).otherwise(common / (both - common))


def with_next_document(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_signatures``: those of the document with the next smaller id.

    ``docs`` has ``doc_id``, ``text`` and ``signatures``. The last document is followed by the
    first. Rows without an id come last; rows that share one follow a hash of their text. Documents
    are ordered within ranges of ids, and the last one of a range is joined with the first one of
    the next range, so no task orders the whole table.
    """
    n, low, high = docs.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    low, high = low or 0, high or 0
    ranges = max(1, n // ORDERED_TOGETHER)
    width = (high - low) // ranges + 1
    known = F.floor((F.lit(high) - F.col("doc_id")) / width)
    nameless = F.pmod(F.xxhash64("text"), F.lit(ranges)) + ranges + 1
    placed = docs.withColumns({"range": F.coalesce(known, nameless), "tie": F.xxhash64("text")})

    first = placed.groupBy("range").agg(F.min(F.struct((-F.col("doc_id")).alias("i"), "tie")).alias("f"))
    # Stored, this small table has a known size, and the texts need no exchange to be joined with it.
    first = stored(first.select(
        F.col("range").alias("first_range"), (-F.col("f.i")).alias("first_id"), F.col("f.tie").alias("first_tie")
    ))
    heads = stored(placed.join(
        first, (F.col("range") == F.col("first_range")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
        & (F.col("tie") == F.col("first_tie")), "left_semi",
    ).select("range", "text", "signatures").dropDuplicates(["range"]))
    order = Window.orderBy("range")
    follows = heads.select("range").withColumn(
        "next_range", F.coalesce(F.lead("range").over(order), F.min("range").over(Window.partitionBy()))
    )
    after = follows.join(heads.withColumnRenamed("range", "next_range"), "next_range").select(
        "range", F.col("text").alias("head_text"), F.col("signatures").alias("head_signatures")
    )

    within = Window.partitionBy("range").orderBy(F.col("doc_id").desc_nulls_last(), "tie")
    following = F.lead(F.struct("text", "signatures")).over(within)
    joined = placed.withColumn("following", following).join(after, "range")
    last = F.col("following").isNull()
    return joined.select(
        *docs.columns, F.when(last, F.col("head_text")).otherwise(F.col("following.text")).alias("next_text"),
        F.when(last, F.col("head_signatures")).otherwise(F.col("following.signatures")).alias("next_signatures"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up when the last third is exchanged.

    The edited text of a document ends with as many characters from the start of the next document
    as were cut off. ``near_edited`` and ``near_next`` compare the document with its edited text
    and with the next document.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(docs.withColumn("signatures", spot_signatures(F.col("text"))))
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    with_edited = pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "signatures", likeness("signatures", "next_signatures").alias("near_next")
    ).select("*", spot_signatures(F.col("edited")).alias("edited_signatures"))
    written = lambda c: F.array_join(F.col(c).cast("array<string>"), " ")
    return with_edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("signatures").alias("fingerprint"),
        written("edited_signatures").alias("edited_fingerprint"),
        likeness("signatures", "edited_signatures").alias("near_edited"), "near_next",
    )
