"""Text quality from how well two compression dictionaries fit a text.

One Zstandard dictionary is trained on texts labelled good, one on texts labelled bad. A text that
compresses better with the good dictionary resembles good texts. The difference of the two
compressed sizes, relative to their sum, is turned into a probability by a logistic curve fitted on
labelled texts that the dictionaries have not seen. How far a text compresses at all goes into the
same curve, since endless repetition looks alike to both dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.llm.stored import stored
from modelwright.sources.tables import read_table

# Long texts are compressed piece by piece, so that the dictionary matters throughout.
PIECE_BYTES = 2048
DICTIONARY_BYTES = 65_536
LEVEL = 3
# Labelled pieces per class the dictionaries are trained on, and labelled texts per class the
# curve is fitted on, on average. Only these reach the driver.
TRAINED_PIECES = 3000
FITTED_TEXTS = 3000
# Labelled documents that both are drawn from, on average.
SAMPLED_TEXTS = 40_000


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    curve: np.ndarray


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for raw in (good, bad):
        words = zstandard.ZstdCompressionDict(raw)
        words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(
            dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False
        ))
    return made


def compression_features(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """For each text: 1, the relative difference of compressed sizes, and log of sizes over length.

    Null and empty texts have no difference and compress to nothing: 1, 0, 0.
    """
    with_good, with_bad = _compressors(good, bad)
    out = np.zeros((len(texts), 3))
    out[:, 0] = 1
    for i, text in enumerate(pc.fill_null(texts.cast(pa.large_binary()), b"")):
        raw = memoryview(text.as_buffer())
        if len(raw):
            pieces = [raw[k: k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES)]
            a = sum(len(with_good.compress(p)) for p in pieces)
            b = sum(len(with_bad.compress(p)) for p in pieces)
            out[i, 1:] = 10 * (b - a) / (a + b), np.log((a + b) / (2 * len(raw) + 64))
    return out


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a slight pull towards zero."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w += np.linalg.solve(bend, slope)
    return w


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from ``text`` and ``quality`` (1 good, 0 bad); rows with other values are left out.

    By a hash of the text, half of the texts train the dictionaries and half fit the curve, each up
    to its limit per class. With a class missing, the model cannot tell texts apart and gives all
    of them the share of good ones (one half without any label).
    """
    rows = labelled.select("text", "quality").where("text IS NOT NULL AND quality IN (0, 1)")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    pieces_of = F.ceil((F.octet_length("text") + 1) / PIECE_BYTES)
    rows = rows.withColumn("draw", draw)
    counts = {r["quality"]: r for r in rows.groupBy("quality").agg(
        F.sum(F.when(F.col("draw") < 0.5, pieces_of)).alias("pieces"), F.count(F.when(F.col("draw") >= 0.5, 1)).alias("texts"),
        F.count("*").alias("n"),
    ).collect()}
    if len(counts) < 2 or any(not r["pieces"] or not r["texts"] for r in counts.values()):
        good = counts[1]["n"] if 1 in counts else 0
        share = (good + 0.5) / (sum(r["n"] for r in counts.values()) + 1)
        return QualityModel(b"", b"", np.array([np.log(share / (1 - share)), 0, 0]))

    def cut(batches):
        for batch in batches:
            labels, pieces = [], []
            for text, quality in zip(batch.column(0).cast(pa.large_binary()), batch.column(1).to_pylist()):
                raw = text.as_py()
                own = [raw[k: k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES)]
                pieces += own
                labels += [quality] * len(own)
            yield pa.record_batch({"quality": pa.array(labels, pa.int32()), "piece": pa.array(pieces, pa.binary())})

    seen = rows.where("draw < 0.5").select("text", F.col("quality").cast("int").alias("quality"))
    pieces = seen.mapInArrow(cut, "quality int, piece binary")
    dictionaries = {}
    for quality, r in counts.items():
        share = F.pmod(F.xxhash64("piece"), F.lit(1 << 30)) < TRAINED_PIECES / r["pieces"] * (1 << 30)
        own = sorted(bytes(p["piece"]) for p in pieces.where((F.col("quality") == quality) & share).collect())
        dictionaries[quality] = _dictionary(own)
    good, bad = dictionaries[1], dictionaries[0]

    def measure(batches):
        for batch in batches:
            x = compression_features(batch.column(0), good, bad)
            yield pa.record_batch({"y": batch.column(1), "a": x[:, 1], "b": x[:, 2]})

    share = F.lit(0.0)
    for quality, r in counts.items():
        share = F.when(F.col("quality") == quality, 0.5 + 0.5 * min(1.0, FITTED_TEXTS / r["texts"])).otherwise(share)
    unseen = rows.where((F.col("draw") >= 0.5) & (F.col("draw") < share))
    points = sorted(tuple(r) for r in unseen.select("text", F.col("quality").cast("int"))
                    .mapInArrow(measure, "y int, a double, b double").collect())
    if not points:
        return QualityModel(good, bad, np.array([0.0, 1.0, 0.0]))
    table = np.array(points)
    # Classes may be thinned out differently; the constant is moved back to their true shares.
    curve = _fit_curve(np.column_stack((np.ones(len(table)), table[:, 1:])), table[:, 0])
    kept = {q: min(1.0, FITTED_TEXTS / r["texts"]) for q, r in counts.items()}
    curve[0] += np.log(kept[0] / kept[1])
    return QualityModel(good, bad, curve)


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where there are too few to train one."""
    try:
        size = min(DICTIONARY_BYTES, max(1024, sum(map(len, pieces)) // 8))
        return zstandard.train_dictionary(size, pieces, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(pieces)[-DICTIONARY_BYTES:].ljust(8)


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is good. Null counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        if known.good:
            x = compression_features(texts, known.good, known.bad)
        else:
            x = np.tile([1.0, 0.0, 0.0], (len(texts), 1))
        return pa.array(1 / (1 + np.exp(-np.clip(x @ known.curve, -30, 30))))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """A quality score for every document, learned from up to SAMPLED_TEXTS of the labelled ones
    outside a fifth that is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(F.col("quality").isNotNull() & ~held_out)
    # So few rows are broadcast: the texts that are not chosen stay where they are.
    share = SAMPLED_TEXTS / max(SAMPLED_TEXTS, labels.count())
    chosen = stored(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)))
    model = fit_quality(stored(docs.join(chosen, "doc_id").select("text", "quality")))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
