"""Periodic runs against a plain search of every period, on small made-up texts."""

import hashlib
import random

import pytest

from modelwright.llm.periodic_runs import periodic_runs, run_digests

COLUMNS = "doc_id long, text string, runs string, n_words string"


def plain_runs(words, min_words=24, min_periods=3):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(min_words, min_periods * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: loops within loops, runs at both ends, copies, nulls, blanks, one long text."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "a " * 24, "a " * 23, "A a " * 20, "x y z " * 9, "é\x0bé\n" * 30]
    for k in range(40):
        words = []
        while len(words) < (40, 150, 400)[k % 3]:
            phrase = [rng.choice("abcdefgh"[: 2 + k % 7]) for _ in range(rng.randint(1, 30))]
            words += phrase * rng.choice((1, 1, 2, 4, 9))
        texts.append((" ", "  ", "\r\n")[k % 3].join(words))
    return texts + texts[4:8] + [" ".join(str(i % 7000 % 501) for i in range(20_000))]


def test_runs_and_collapsed_texts_match_a_search_of_every_period(spark, texts):
    docs = spark.createDataFrame([(k, t, "own", None) for k, t in enumerate(texts)] + [(None, "b " * 30, None, None)] * 2,
                                 COLUMNS).repartition(3)
    rows = periodic_runs(docs).collect()
    assert sum(r.doc_id is None and [tuple(x) for x in r.runs] == [(0, 30, 1)] for r in rows) == 2
    found = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert len(found) == len(texts) == len(rows) - 2
    for k, text in enumerate(texts[:-1]):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert found[k].n_words == len(words)
        assert [tuple(r) for r in found[k].runs] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        if runs:
            # all terms are small, so that floats decide exactly
            assert tuple(found[k].strongest) == min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
        else:
            assert found[k].strongest is None
    assert (0, 7000, 501) in [tuple(r) for r in found[len(texts) - 1].runs]


def test_shorter_runs_on_request(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a y")], "doc_id long, text string")
    assert [tuple(r) for r in periodic_runs(docs, min_words=4, min_periods=2).first().runs] == [(1, 7, 2)]


def test_digests_name_all_runs(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 20), (2, None)], "doc_id long, text string")
    looped, empty = sorted(run_digests(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(looped) == (1, 1, 1, 40, 2, 20000, digest("1,40,2\n"), digest("x a b"))
    assert tuple(empty) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert run_digests(docs.limit(0)).count() == 0
