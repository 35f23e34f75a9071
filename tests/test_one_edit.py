"""Suggestions for misspelled names against a comparison of all pairs."""

import random
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import ODD, SMALL

from modelwright.operators.one_edit import more_common_neighbours
from modelwright.plans.name_reports import name_corrections


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_corrections(counts):
    by_length = {}
    for name in counts:
        by_length.setdefault(len(name), []).append(name)
    found = []
    for name, n in counts.items():
        near = [m for k in (-1, 0, 1) for m in by_length.get(len(name) + k, ()) if counts[m] > n and one_edit_apart(name, m)]
        if near:
            best = min(near, key=lambda m: (-counts[m], m))
            found.append((name, n, best, counts[best]))
    return sorted(found)


def test_matches_all_pairs(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choice("abé😀") for _ in range(rng.randint(1, 6))): rng.randint(1, 9) for _ in range(900)}
    long = "".join(rng.choice("xyz") for _ in range(30_000))
    counts |= {long: 5, long[:17_000] + long[17_001:]: 2, long[:-1] + "!": 1}
    names = spark.createDataFrame(list(counts.items()), "name string, n long").repartition(3)
    found = sorted(map(tuple, more_common_neighbours(names).collect()))
    assert found == plain_corrections(counts)
    assert sum(len(row[0]) > 1000 for row in found) == 2
    assert more_common_neighbours(names.limit(0)).count() == 0


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_source_names(spark, data_dir):
    names = pq.read_table(f"{data_dir}/test_table.parquet", columns=["name"])["name"].to_pylist()
    keys = Counter(unicodedata.normalize("NFC", name).strip().lower() for name in names if name is not None)
    del keys[""]
    found = name_corrections(spark, data_dir)
    assert found.columns == ["name_key", "n", "suggestion", "suggestion_n"]
    assert sorted(map(tuple, found.collect())) == plain_corrections(keys)
