"""Removal of passages that repeat across documents, sentence by sentence.

From every sentence on, the shortest run of at least two sentences and ten words is hashed, and from
words chosen by their content, wherever they stand, the next ``LONG_WORDS`` words. Runs are grouped by
hash over all documents; what is in a run that an earlier document (one with a smaller id), or an
earlier place of the same document, already has is removed. Short passages are found if they hold two
whole sentences, passages of more than 50 words always: long sentences are cut into parts at the
chosen words, so that a passage within one sentence can go too. Short single sentences and stock
phrases may repeat freely.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.llm.stored import stored
from modelwright.llm.word_arrays import mix, word_hashes, word_spans
from modelwright.sources.tables import read_table

RUN_SENTENCES = 2
RUN_WORDS = 10
# Any SEAM_WORDS words in a row hold a seam, and a long run starts at each seam: a passage of
# SEAM_WORDS + LONG_WORDS - 1 = 51 words holds a whole long run.
SEAM_WORDS = 12
LONG_WORDS = 40
# Of each text: its parts, whether it has a run twice, and its different runs.
_RUNS = "n_sentences long, repeats_itself boolean, runs array<long>"
# Rows without an id come after all others.
_NO_ID = (1 << 63) - 1

# A sentence ends with its closing mark and the white space after it, or with its line.
_SENTENCE = re.compile(r"[^.!?。！？\n]*(?:[.!?]+(?!\s)[^.!?。！？\n]*)*(?:[.!?]+\s|[。！？]+|\n|$)\s*")
_WORD = re.compile(r"\s*\S+\s*")
# White space that word hashes don't take for it.
_OTHER_SPACE = re.compile(r"[^\S \t\n\v\f\r]")


def _seams(words: np.ndarray) -> np.ndarray:
    """Places of the words with the smallest hash among SEAM_WORDS neighbours, in order."""
    if len(words) < SEAM_WORDS:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << len(words).bit_length()) - 1)
    least = (mix(words) & ~low) | np.arange(len(words), dtype=np.uint64)
    have = 1
    while have < SEAM_WORDS:
        step = min(have, SEAM_WORDS - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    places = np.sort((least & low).astype(np.int64))
    return places[np.concatenate(([True], places[1:] != places[:-1]))]


def _layout(text: str):
    """Hashes of all words of a text, words before each sentence (plus the end), seams, and cuts.

    Cuts are the seams at which long sentences are cut into parts, given like seams as places of words.
    """
    text = _OTHER_SPACE.sub(" ", text.lower())
    ends = np.cumsum([0, *(len(s.encode()) for s in _SENTENCE.findall(text) if s)])
    hashes, bounds = word_hashes(np.frombuffer(text.encode(), np.uint8), ends)
    seams = _seams(hashes)
    sentence = np.searchsorted(bounds, seams, side="right") - 1
    cuts = seams[(np.diff(bounds)[sentence] > SEAM_WORDS) & (seams > bounds[sentence])]
    return hashes, bounds, seams, cuts


def sentences(text: str, layout: tuple | None = None) -> list[str]:
    """Split a text into sentences, and long ones into parts, that together are the text again.

    ``layout`` is what ``_layout`` returns for the text, if it is at hand.
    """
    parts = []
    _, bounds, _, cuts = layout or _layout(text)
    own_cuts = np.searchsorted(cuts, bounds).tolist()
    bounds, cuts = bounds.tolist(), cuts.tolist()
    for k, sentence in enumerate(s for s in _SENTENCE.findall(text) if s):
        if own_cuts[k] == own_cuts[k + 1]:
            parts.append(sentence)
        else:
            pieces, at = _WORD.findall(sentence), bounds[k]
            places = [at, *cuts[own_cuts[k]: own_cuts[k + 1]], bounds[k + 1]]
            parts += ["".join(pieces[a - at: b - at]) for a, b in pairwise(places)]
    return parts


def sentence_runs(text: str, layout: tuple | None = None) -> Iterator[tuple[int, int, int]]:
    """Yield (first part, last part, hash) of each run; case and white space don't count."""
    hashes, bounds, seams, cuts = layout or _layout(text)
    # The run from each sentence on ends before the first sentence at which it is long enough.
    first = np.flatnonzero(np.diff(bounds))
    end = np.maximum(np.searchsorted(bounds, bounds[first] + RUN_WORDS), first + RUN_SENTENCES)
    first, end = first[end < len(bounds)], end[end < len(bounds)]
    if len(first):
        # Where sentences end is part of a run: their last words get hashes of their own.
        closed, closing = hashes.copy(), bounds[1:][np.diff(bounds) > 0] - 1
        closed[closing] = mix(~closed[closing])
        opens = np.arange(len(bounds)) + np.searchsorted(cuts, bounds)
        runs = word_spans(closed, bounds[first], bounds[end]).view(np.int64)
        yield from zip(opens[first].tolist(), (opens[end] - 1).tolist(), runs.tolist())
    seams = seams[seams + LONG_WORDS <= len(hashes)]
    if len(seams):
        # A long run stands for the parts that lie wholly inside it.
        starts = np.sort(np.concatenate((bounds, cuts)))
        inside = np.searchsorted(starts, seams), np.searchsorted(starts, seams + LONG_WORDS, side="right") - 2
        yield from zip(*(x.tolist() for x in (*inside, word_spans(hashes, seams, seams + LONG_WORDS).view(np.int64))))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to (doc_id, text_id, text) rows, in place of the text, what ``_RUNS`` lists."""
    for batch in batches:
        since, counts, repeats, runs, ends = 0, [], [], [], [0]
        for i, text in enumerate(batch.column(2)):
            text = text.as_py() or ""
            layout = _layout(text)
            found = [run for _, _, run in sentence_runs(text, layout)]
            own = set(found)
            counts.append(len(layout[1]) - 1 + len(layout[3]))
            repeats.append(len(own) < len(found))
            runs += own
            ends.append(len(runs))
            if len(runs) > 50_000 or i == len(batch) - 1:
                of = batch.slice(since, i + 1 - since)
                yield pa.record_batch({
                    "doc_id": of.column(0), "text_id": of.column(1), "n_sentences": pa.array(counts, pa.int64()),
                    "repeats_itself": pa.array(repeats, pa.bool_()),
                    "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs, pa.int64())),
                })
                since, counts, repeats, runs, ends = i + 1, [], [], [], [0]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove from each text the runs that are listed with it, and those it already had itself.

    Texts with neither stay as they are and aren't split again.
    """
    for batch in batches:
        texts, counts, gone = batch.column(1).to_pylist(), batch.column(2), []
        for i, (text, repeats_itself, owned_earlier) in enumerate(zip(texts, *(c.to_pylist() for c in batch.columns[3:]))):
            drop = set()
            if repeats_itself or owned_earlier:
                layout, seen = _layout(text), set(owned_earlier)
                for first, last, run in sentence_runs(text, layout):
                    if run in seen:
                        drop.update(range(first, last + 1))
                    seen.add(run)
                texts[i] = "".join(s for k, s in enumerate(sentences(text, layout)) if k not in drop)
            gone.append(len(drop))
        yield pa.record_batch({
            "doc_id": batch.column(0), "text": pa.array(texts, pa.string()), "n_sentences": counts,
            "n_removed": pa.array(gone, pa.int64()),
        })


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` without repeated passages, ``n_sentences`` and ``n_removed``.

    One row per input row. The document with the smallest ``doc_id`` keeps a passage; rows without
    an id come last, and keep what only they have. Rows equal in id and text count as one document
    and stay equal. A null text stays null, an empty one empty; a document whose sentences are all
    repeated ends up with an empty text. Each part of a long sentence counts as a sentence. Other
    columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    texts = stored(docs.mapInArrow(_runs, f"doc_id long, text_id long, {_RUNS}"))
    runs = texts.select("doc_id", "text_id", F.explode("runs").alias("run"))
    # Most runs occur once. The few others are stored, so that their size is known when they are joined.
    earliest = stored(
        runs.groupBy("run").agg(F.min("doc_id").alias("keeper"), F.max(F.coalesce("doc_id", F.lit(_NO_ID))).alias("latest"))
        .where("keeper < latest").select("run", "keeper")
    )
    repeated = runs.join(earliest, "run").where("doc_id > keeper OR doc_id IS NULL").select("doc_id", "text_id", "run")
    of_doc = repeated.unionByName(texts.drop("runs"), allowMissingColumns=True).groupBy("doc_id", "text_id").agg(
        F.max("n_sentences").alias("n_sentences"), F.max("repeats_itself").alias("repeats_itself"), F.collect_set("run").alias("runs"))
    of_doc = of_doc.withColumnsRenamed({"doc_id": "id", "text_id": "of_text"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_id") == F.col("of_text"))
    return docs.join(of_doc, same, "left").select("doc_id", "text", "n_sentences", "repeats_itself", "runs").mapInArrow(
        _cut, "doc_id long, text string, n_sentences long, n_removed long"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each passage kept only where it first appears."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"))
