"""Reports keyed by normalized name, checked against plain-Python computations."""

import math
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest
from conftest import ODD, SMALL

from modelwright.functions.text import python_name_key
from modelwright.plans import name_reports


def key(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower() or None


def load(data_dir, table):
    return pd.read_parquet(f"{data_dir}/{table}.parquet", dtype_backend="pyarrow")


def test_name_key_ignores_case_space_and_accent_form():
    # Made-up spellings of one name.
    spellings = ["Élan", " élan\t", "Élan", "ÉLAN"]
    assert {python_name_key(s) for s in spellings} == {"élan"}
    assert python_name_key("  ") is None and python_name_key(None) is None


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_normalize_names(spark, data_dir):
    t = load(data_dir, "test_table")
    rows, spellings = Counter(), defaultdict(set)
    for name in [n if isinstance(n, str) else None for n in t["name"].tolist()]:
        k = key(name)
        if k is not None:
            rows[k] += 1
            spellings[k].add(name)
    got = {r.name_key: (r.spellings, r.n) for r in name_reports.normalize_names(spark, data_dir).collect()}
    assert got == {k: (len(spellings[k]), rows[k]) for k in rows}


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_name_totals_and_top_names(spark, data_dir):
    def per_key(table):
        df = load(data_dir, table)
        out = defaultdict(lambda: [0, None])
        for name, value in zip(df["name"].tolist(), df["value"].tolist()):
            k = key(name if isinstance(name, str) else None)
            if k is None:
                continue
            out[k][0] += 1
            if value is not None and not pd.isna(value):
                out[k][1] = (out[k][1] or 0) + int(value)
        return out

    test, peer = per_key("test_table"), per_key("peer_table")
    got = {r.name_key: (r.test_rows, r.test_sum, r.peer_rows, r.peer_sum)
           for r in name_reports.name_totals_compare(spark, data_dir).collect()}
    expected = {k: (test[k][0] if k in test else 0, test[k][1] if k in test else None,
                    peer[k][0] if k in peer else 0, peer[k][1] if k in peer else None)
                for k in set(test) | set(peer)}
    assert {k: tuple(None if v is None else int(v) for v in vals) for k, vals in got.items()} == expected

    total = len(load(data_dir, "test_table"))
    ranked = sorted(((-n, k) for k, (n, _) in test.items()))[:20]
    top = [(r.pos, r.name_key, r.n, r.share) for r in name_reports.top_names(spark, data_dir).orderBy("pos").collect()]
    assert [(p, k, n) for p, k, n, _ in top] == [(i + 1, k, -n) for i, (n, k) in enumerate(ranked)]
    assert all(math.isclose(s, n / total) for _, _, n, s in top)


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_approximate_reports_within_bounds(spark, data_dir):
    t, p = load(data_dir, "test_table"), load(data_dir, "peer_table")
    names = [n if isinstance(n, str) else None for n in t["name"].tolist() + p["name"].tolist()]
    exact = len({key(n) for n in names} - {None})
    est = name_reports.approx_distinct_names(spark, data_dir).first().names
    assert abs(est - exact) <= 0.02 * exact

    counts = Counter(key(n if isinstance(n, str) else None) for n in t["name"].tolist())
    total = len(t)
    got = {r.name_key: r.approx_n for r in name_reports.approx_top_names(spark, data_dir).collect()}
    for k, n in counts.items():
        if k is not None and n >= 0.01 * total:
            assert k in got and abs(got[k] - n) <= 0.05 * n
    assert all(counts[k] >= 0.005 * total for k in got)

    values = defaultdict(list)
    for name, value in zip(t["name"].tolist(), t["value"].tolist()):
        k = key(name if isinstance(name, str) else None)
        if k is not None and not pd.isna(value):
            values[k].append(int(value))
    got = {r.name_key: (r.n, r.p50, r.p90) for r in name_reports.approx_value_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for k, (n, p50, p90) in got.items():
        vs = sorted(values[k])
        assert n == len(vs)
        for q, v in ((0.5, p50), (0.9, p90)):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
