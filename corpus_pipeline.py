"""Prepare a corpus for training: from raw documents to balanced shards.

``STAGES`` lists the steps in order. Each takes (session, documents, folder of input tables) and
returns a frame; all but the last return the columns of the documents they were given. ``run``
applies them to the table ``documents`` and stores what each step keeps as Parquet files in the
shared checkpoint folder, so that a lost executor never sets the work back by more than a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.llm.balanced_shards import balanced_shards, text_bytes, text_group
from modelwright.llm.benchmark_overlap import benchmark_overlap
from modelwright.llm.language_centroids import fit_languages, identify_language
from modelwright.llm.similar_texts import similar_text_groups
from modelwright.llm.source_mixture import mix_sources, plain_text_weight, word_count
from modelwright.session import state_folder
from modelwright.sources.tables import read_table

SHARDS = 24


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents whose id and text are not in ``gone`` (``doc_id``, ``text_id``)."""
    gone = gone.select(F.col("doc_id").alias("__id"), F.col("text_id").alias("__text"))
    same = docs["doc_id"].eqNullSafe(gone["__id"]) & (F.xxhash64(docs["text"]) == gone["__text"])
    return docs.join(gone, same, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts unlike every language that the documents are labelled with."""
    model = fit_languages(docs)
    return docs.where(~identify_language(spark, model, F.col("text"))["rejected"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-copies keep the document with the smallest id, once.

    Near-copies share at least 80 percent of their five-word runs. Copies that all lack an id stay, and
    so do different texts that share an id.
    """
    groups = similar_text_groups(docs, width=5, percent=80)
    kept = _without(docs, groups.where("component_id IS NOT NULL AND NOT (doc_id <=> component_id)"))
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id", "text_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    once = kept.where("doc_id IS NOT NULL").withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"])
    return kept.where("doc_id IS NULL").unionByName(once.drop("__text"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of the table ``benchmark``."""
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that every source comes near its target."""
    # Columns of the documents' own keep their values whatever the mixture calls its results.
    own = {c: c if c in ("doc_id", "text", "source") else f"__own_{c}" for c in docs.columns}
    mixed = mix_sources(docs.withColumnsRenamed(own), word_count(), plain_text_weight())
    times = mixed.select(*[F.col(f"`{name}`").alias(c) for c, name in own.items()],
                         F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("__copy"))
    return times.drop("__copy")


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` within the shard."""
    return balanced_shards(docs, SHARDS, text_bytes(), text_group(), F.col("doc_id"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark text", drop_benchmark_text),
    ("source mixture", mix_to_targets),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the sharded corpus."""
    docs = read_table(spark, data_dir, "documents")
    folder = state_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
