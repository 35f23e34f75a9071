"""A mixture of sources with target sizes, drawn by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over the source are taken first; the rest of the
budget is filled by Efraimidis-Spirakis sampling: every document draws an exponential key divided by
its quality weight, and documents are taken in the order of their keys until their running total
reaches the budget. Only the place where each source's order is cut has to be found, so running
totals are needed within one narrow range of keys per source and never over a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.session import reliable_checkpoint
from modelwright.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
# Documents of a source within one range of keys, on average.
RANGE_ROWS = 50_000
LEAST_RANGES = 64

_SYMBOLS = "#$%&*|!<>{}=_"


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def plain_text_weight(text: str = "text") -> Column:
    """Quality weight from 0.25 to 1: lower, the more of the text is made of symbols."""
    symbols = F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))
    share = symbols / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(1 - 6 * share, F.lit(0.25)), F.lit(0.25))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_passes: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in ascending order, null last, take the ``weights`` in turn and divide ``share`` times
    the total size by them. A target ends at ``most_passes`` times its source's size; the excess
    goes to the other sources by weight. Sources are filled in the order in which a rising common
    level per weight would fill them, which settles all limits in one pass over this small table.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (turn % len(weights)).cast("int") + 1)
    limit = F.col("source_size") * float(most_passes)
    all_sources = Window.partitionBy()
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("all") * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (
        sizes.withColumn("weight", weight).withColumn("limit", limit)
        .withColumn("all", F.sum("source_size").over(all_sources))
        .withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(all_sources))
        .select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                .otherwise(F.col("common") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, size: Column, quality: Column, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
    most_passes: int = MOST_PASSES, seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times`` (how often the mixture takes a document).

    ``size`` is what the budgets count and ``quality`` a positive weight: of two documents, the
    one with the higher weight is likelier to be taken in a pass that is not complete. The choice
    depends on ``doc_id``, ``text`` and ``seed`` alone, so equal input gives equal output; rows
    equal in both are taken or left together. A null source is a source of its own, a null size
    counts as 0, a null weight as 1. A source without any words has target 0. An empty frame gives
    an empty result. Columns named like the added ones are replaced.
    """
    uniform = (F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    docs = docs.drop("source_size", "target", "times").withColumns({
        "__size": F.coalesce(size.cast("long"), F.lit(0)),
        "__key": -F.log(uniform) / F.coalesce(quality, F.lit(1.0)),
    })
    sized = reliable_checkpoint(docs.select("source", "__size", "__key"))
    rows = sized.groupBy("source").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    ranges = max(LEAST_RANGES, -(-rows // RANGE_ROWS))
    # Keys from 0 to infinity fall into ranges that hold similar numbers of documents.
    range_of = F.floor(F.col("__key") / (1 + F.col("__key")) * ranges)
    sums = sized.groupBy("source", range_of.alias("range")).agg(F.sum("__size").alias("n"))
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = reliable_checkpoint(sums.withColumn("before", before))
    targets = source_targets(
        sums.groupBy("source").agg(F.sum("n").alias("source_size")), weights, share, most_passes
    )
    passes = F.coalesce(F.least(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(most_passes)), F.lit(0))
    targets = reliable_checkpoint(
        targets.withColumn("passes", passes.cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )

    t = targets.select(F.col("source").alias("of"), "rest")
    cut = sums.join(t, F.col("source").eqNullSafe(F.col("of"))).where(
        (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("n"))
    ).select("of", F.col("range").alias("cut_range"), "before", "rest")
    near = sized.join(cut, F.col("source").eqNullSafe(F.col("of")) & (range_of == F.col("cut_range")))
    order = Window.partitionBy("of").orderBy("__key").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("__size").over(order), F.lit(0)) + F.col("__size") / 2
    last = near.withColumn("taken", reached <= F.col("rest")).groupBy("of", "cut_range").agg(
        F.coalesce(F.max(F.when(F.col("taken"), F.col("__key"))), F.lit(-1.0)).alias("cut_key")
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("__source"), "source_size", "target", "passes", "cut_range", "cut_key"
    )
    partly = (range_of < F.col("cut_range")) | ((range_of == F.col("cut_range")) & (F.col("__key") <= F.col("cut_key")))
    return (
        docs.join(plan, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("times", F.col("passes") + F.coalesce(partly, F.lit(False)).cast("int"))
        .drop("__size", "__key", "__source", "passes", "cut_range", "cut_key")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mixture of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.xxhash64("text").alias("text"), word_count().alias("size"), plain_text_weight().alias("quality")
    )
    mixed = mix_sources(docs, F.col("size"), F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
