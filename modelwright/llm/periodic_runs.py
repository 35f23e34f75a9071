"""Periodic runs of words in documents: stretches that repeat one phrase over and over.

A run is a stretch whose words equal those one period further on, that no neighbouring word extends
and that holds its shortest period several times. Generated lists, stuck crawlers and looping model
output leave such runs. Each document is handled whole and alone; Spark spreads the documents.

For each period, places a fixed distance apart are tried: every run holds one of them together with
the place a period further on. How far the text agrees with itself from there, to both sides,
gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwright.llm.common_extension import CommonExtension, equal_ahead
from modelwright.llm.word_arrays import EXACT_BYTE_CODES, mix, running_hash, text_slices, word_places

MIN_WORDS = 24
MIN_PERIODS = 3

# Places tried at once, and words compared one by one before suffixes are sorted.
_PLACES = 1 << 20
_NEAR = 16

RUN = "struct<start: long, length: long, period: long>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _tries(firsts: np.ndarray, sizes: np.ndarray, min_words: int, min_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) to try for texts that start at ``firsts``, in parts of bounded size."""
    periods = np.where(sizes >= min_words, sizes // min_periods, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # The shortest run of a period, less that period: any such run has a place to try in its first words.
    step = np.maximum(min_words, min_periods * period) - period
    counts = (sizes[text] - period + step - 1) // step
    ends = np.cumsum(counts)
    first = 0
    while first < len(text):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _PLACES, side="right")))
        own = np.repeat(np.arange(first, last), counts[first:last])
        number = np.arange(len(own)) - (ends[own] - counts[own] - before)
        yield firsts[text[own]] + number * step[own], period[own]
        first = last


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, in order of text, start and period.

    ``words`` holds one 64-bit number for each word of all texts, equal for equal words; ``bounds``
    has the number of words before each text, and of all words. Starts count from the text's first word.
    """
    texts = np.arange(len(bounds) - 1)
    firsts, sizes = bounds[:-1] + texts + 1, np.diff(bounds)
    # Texts forwards, then all backwards. Numbers that occur once stand before, between and after them.
    forwards = np.zeros(len(words) + len(bounds), np.uint64)
    inside = np.ones(len(forwards), bool)
    inside[bounds + np.arange(len(bounds))] = False
    forwards[inside] = words
    sequence, inside = np.concatenate((forwards, forwards[::-1])), np.concatenate((inside, inside[::-1]))
    sequence[~inside] = mix(np.arange(1, 2 * len(bounds) + 1, dtype=np.uint64) << np.uint64(40))
    end, extension, found = len(sequence), None, []

    for place, period in _tries(firsts, sizes, min_words, min_periods):
        agree = np.flatnonzero(sequence[place] == sequence[place + period])
        place, period = place[agree], period[agree]
        ahead = equal_ahead(sequence, place, place + period, _NEAR)
        behind = equal_ahead(sequence, end - place, end - place - period, _NEAR)
        far = np.flatnonzero((ahead == _NEAR) | (behind == _NEAR))
        if len(far):
            extension = extension or CommonExtension(sequence)
            ahead[far] = extension.length(place[far], place[far] + period[far])
            behind[far] = extension.length(end - place[far], end - place[far] - period[far])
        start, length = place - behind, behind + period + ahead
        long = length >= np.maximum(min_words, min_periods * period)
        found.append(np.unique(np.stack((start[long], length[long], period[long])), axis=1))

    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A run is found with its shortest period and with multiples of it.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = np.searchsorted(firsts, start, side="right") - 1
    return text, start - firsts[text], length, period


def _described(batches: Iterator[pa.RecordBatch], min_words: int, min_periods: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for first, raw, offsets in text_slices(texts):
            starts, ends, bounds = word_places(raw, offsets)
            sums, down = running_hash(raw, EXACT_BYTE_CODES)
            words = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
            found: dict[int, list[dict[str, int]]] = {}
            for text, *run in zip(*(values.tolist() for values in find_runs(words, bounds, min_words, min_periods))):
                found.setdefault(text, []).append(dict(zip(("start", "length", "period"), run)))
            data, cuts, collapsed = raw.tobytes(), offsets.tolist(), []
            for text in range(len(offsets) - 1):
                own = data[cuts[text]: cuts[text + 1]].split()
                if text in found:
                    keep = np.ones(len(own), bool)
                    for run in found[text]:
                        keep[run["start"] + run["period"]: run["start"] + run["length"]] = False
                    own = compress(own, keep)
                collapsed.append(b" ".join(own))
            runs = [found.get(text, []) for text in range(len(collapsed))]
            longest = [max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
                       for own in runs]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, len(runs)), pa.array(np.diff(bounds), pa.int64()), pa.array(runs, pa.list_(_RUN)),
                 pa.array(longest, _RUN), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "strongest", "collapsed"])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, its runs, the strongest one, and the text without repeats.

    A word is a run of characters other than ASCII white space, and words are numbered from 0. ``runs``
    (start, length, period; by start, then period) holds every run of at least ``min_words`` words and
    ``min_periods`` of its shortest period. ``strongest`` has the most periods; ties go to the first
    start, then to the shortest period; null without runs. ``collapsed`` holds the words joined by single spaces, each
    run cut to its first period. A null or blank text has no words and no runs; repeated rows are kept;
    other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _described(batches, min_words, min_periods),
        f"doc_id {id_type}, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest run with its exponent in thousandths, and SHA-256 digests
    of all runs (one line ``start,length,period`` each) and of the collapsed text."""
    best = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
