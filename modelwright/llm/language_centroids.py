"""Language identification by the nearest centroid of byte trigrams.

Texts become normalised TF-IDF vectors of hashed trigrams. Each language has several centroids,
found by clustering its labelled texts, so that different kinds of text of one language keep their
own centre. A text takes the language of the centroid with the highest cosine; one that is far from
every centroid, compared with the labelled texts of that language, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.llm.word_arrays import text_slices
from modelwright.session import reliable_checkpoint
from modelwright.sources.tables import read_table

DIMENSIONS = 4096
CLUSTERS = 4
# Labelled texts per language that the centroids are fitted on, on average.
FITTED_PER_LANGUAGE = 500
# A text is rejected below this share of the cosine that nearly all fitted texts reach.
REJECT_BELOW = 0.5
# With fewer distinct trigrams than this a text cannot come as close, and less is asked of it.
FULL_TEXT_TRIGRAMS = 1000
_TEXTS_TOGETHER = 256

# Small letters and the bytes of non-ASCII characters stay; everything else reads as a space.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first text, counts): a row of hashed trigram counts for each of a run of texts.

    Every byte is the middle of one trigram; beyond the ends of a text there are spaces.
    """
    for first, raw, offsets in text_slices(texts, most_texts=_TEXTS_TOGETHER):
        n = len(offsets) - 1
        letters = np.concatenate(([32], _LETTERS[raw], [32])).astype(np.uint32)
        before, here, after = letters[:-2].copy(), letters[1:-1], letters[2:].copy()
        filled = np.diff(offsets) > 0
        before[offsets[:-1][filled]] = 32
        after[offsets[1:][filled] - 1] = 32
        code = (before << 16) | (here << 8) | after
        place = ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        place += np.repeat(np.arange(n), np.diff(offsets)) * DIMENSIONS
        counts = np.bincount(place[code != 0x202020], minlength=n * DIMENSIONS)
        yield first, counts.reshape(n, DIMENSIONS)


@dataclass
class LanguageModel:
    """Centroids with their languages, and the cosine below which each language rejects a text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts.astype(np.float32)) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of unit vectors by repeated assignment to the highest cosine."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        farthest = np.argmin((vectors @ centres.T).max(axis=1))
        centres = np.vstack((centres, vectors[farthest]))
    for _ in range(20):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) for k in range(len(centres)) if (nearest == k).any()])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def fit_languages(labelled: DataFrame, clusters: int = CLUSTERS, per_language: int = FITTED_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without either are left out.

    Document frequencies come from all rows. The centroids are fitted on about ``per_language``
    texts of each language, picked by a hash of the text; only these vectors reach the driver.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rows_of = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in rows_of.items():
        share = F.when(F.col("lang") == lang, per_language / n).otherwise(share)
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(DIMENSIONS, dtype=np.int64)
        schema = pa.schema([("place", pa.int32()), ("n", pa.int64()), ("lang", pa.string()), ("counts", pa.binary())])
        for batch in batches:
            wanted = batch.column(2).to_numpy(zero_copy_only=False)
            for first, counts in trigram_counts(batch.column(0)):
                having += (counts > 0).sum(axis=0)
                own = np.flatnonzero(wanted[first: first + len(counts)])
                if len(own):
                    rows = [counts[i].astype(np.uint32).tobytes() for i in own]
                    langs = batch.column(1).take(pa.array(first + own))
                    empty = pa.nulls(len(own), pa.int32())
                    yield pa.record_batch([empty, empty.cast(pa.int64()), langs, pa.array(rows, pa.binary())], schema=schema)
        places = pa.array(np.arange(DIMENSIONS, dtype=np.int32))
        yield pa.record_batch(
            [places, pa.array(having), pa.nulls(DIMENSIONS, pa.string()), pa.nulls(DIMENSIONS, pa.binary())], schema=schema
        )

    found = reliable_checkpoint(
        labelled.withColumn("picked", picked).mapInArrow(count, "place int, n long, lang string, counts binary")
    )
    having = np.zeros(DIMENSIONS)
    for r in found.where("place IS NOT NULL").groupBy("place").agg(F.sum("n").alias("n")).collect():
        having[r["place"]] = r["n"]
    idf = (np.log((1 + sum(rows_of.values())) / (1 + having)) + 1).astype(np.float32)
    model = LanguageModel(idf, np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(0))
    rows = sorted((r["lang"], r["counts"]) for r in found.where("counts IS NOT NULL").select("lang", "counts").collect())
    for lang in sorted({lang for lang, _ in rows}):
        own = model.vectors(np.array([np.frombuffer(c, np.uint32) for name, c in rows if name == lang]))
        own = own[np.linalg.norm(own, axis=1) > 0.5]
        if len(own):
            centres = _cluster(own, clusters)
            usual = np.quantile((own @ centres.T).max(axis=1), 0.01)
            model.centroids = np.vstack((model.centroids, centres)).astype(np.float32)
            model.languages += [lang] * len(centres)
            model.least = np.append(model.least, [REJECT_BELOW * usual] * len(centres))
    return model


def identify_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected`` for each text.

    A null text, or one without any letter, gets ``und`` with score 0 and is rejected, as is every
    text if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        known = shared.value
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        best, score, distinct = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts))
        if not known.languages:
            lettered = np.zeros(len(texts), dtype=bool)
        else:
            for first, counts in trigram_counts(texts):
                cosines = known.vectors(counts) @ known.centroids.T
                best[first: first + len(counts)] = np.argmax(cosines, axis=1)
                score[first: first + len(counts)] = np.clip(cosines.max(axis=1), 0, 1)
                distinct[first: first + len(counts)] = (counts > 0).sum(axis=1)
        names = np.array([*known.languages, "und"], dtype=object)[np.where(lettered, best, -1)]
        asked = np.sqrt(np.minimum(distinct / FULL_TEXT_TRIGRAMS, 1))
        least = np.where(lettered, np.append(known.least, 0)[best] * asked, 2.0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(score < least)],
            fields=list(kind),
        )

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents that nothing was learned from.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return (
        docs.select("doc_id", held_out.alias("held_out"), identify_language(spark, model, F.col("text")).alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
    )
