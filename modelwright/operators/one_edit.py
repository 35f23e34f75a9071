"""Names that one edited character turns into each other, without comparing all pairs.

Two names of the same length differ in one character if they are equal without the character at that
place; two names differ by one inserted character if the longer one without it is the shorter one. So every
name is listed under the hashes of its forms with one character removed, and under its own. Only
the best name of each form matters to the others there, so no pairs are listed, however many
names share a form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelwright.operators.sequence import number_rows

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Forms passed on at once, so that very long names do not fill the memory.
_FORMS = 1 << 18


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def form_hashes(name: str) -> np.ndarray:
    """Hashes of ``name`` itself and of its forms without the first, the second, ... character."""
    characters = np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64)
    powers = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(len(characters), _BASE))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed((characters + np.uint64(1)) * _BASE) * powers[:-1])))
    without = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    return _mixed(np.concatenate((sums[-1:], without)))


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pos, form, place): place 0 is the name itself, place k the form without its kth character."""
    def rows(places: list[int], forms: list[np.ndarray]) -> pa.RecordBatch:
        sizes = [len(own) for own in forms]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(places, np.int64), sizes)), pa.array(np.concatenate(forms).view(np.int64)),
             pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]))], ["pos", "form", "place"])

    for batch in batches:
        places, forms, held = [], [], 0
        for pos, name in zip(*(column.to_pylist() for column in batch.columns)):
            places.append(pos)
            forms.append(form_hashes(name))
            held += len(forms[-1])
            if held > _FORMS:
                yield rows(places, forms)
                places, forms, held = [], [], 0
        if places:
            yield rows(places, forms)


def more_common_neighbours(names: DataFrame) -> DataFrame:
    """For each name the most used name one character edit away, if it is used more than the name itself.

    ``names`` holds distinct, non-null names with their number of uses ``n``. An edit inserts, deletes
    or replaces one character; names of any length take part in full. Ties go to the first name in
    code point order. Returns (name, n, suggestion, suggestion_n). Forms are compared by 64-bit hashes.
    """
    # The smaller its position, the better a name is as a suggestion.
    ranked = number_rows(names.select("name", "n"), [F.col("n").desc(), F.col("name")])
    forms = ranked.select("pos", "name").mapInArrow(_forms, "pos long, form long, place int")
    itself = F.col("place") == 0
    same_form, same_place = Window.partitionBy("form"), Window.partitionBy("form", "place")
    best = forms.select(
        "pos",
        F.when(itself, F.min(F.when(~itself, F.col("pos"))).over(same_form)).otherwise(F.least(
            F.min("pos").over(same_place), F.min(F.when(itself, F.col("pos"))).over(same_form))).alias("best"),
    ).groupBy("pos").agg(F.min("best").alias("best")).filter("best < pos")
    suggestions = ranked.select(F.col("pos").alias("best"), F.col("name").alias("suggestion"), F.col("n").alias("suggestion_n"))
    return ranked.join(best, "pos").join(suggestions, "best").filter(F.col("suggestion_n") > F.col("n")).select(
        "name", "n", "suggestion", "suggestion_n")
