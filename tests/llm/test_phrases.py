"""Collocations against plain counting of every phrase, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from modelwright.llm import phrases
from modelwright.llm.phrases import collocations

COLUMNS = "doc_id long, text string, lang string, phrase string, n string"


def plain_collocations(rows, most, longest, min_count, covered_percent=50):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k: k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in candidates.items():
            inside = [q for q, b in candidates.items() if len(q) > len(p) and 100 * b >= covered_percent * a
                      and any(q[k: k + len(p)] == p for k in range(len(q)))]
            if not inside:
                score, _, left, right = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, text.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with common and rare phrases, odd white space, nulls, blanks and repeated rows."""
    rng = random.Random(3)
    stock = ["new york city", "as well as", "é clair", "in spite of the", "to to to"]
    texts = []
    for k in range(150):
        words = []
        for _ in range(rng.choice((0, 3, 60))):
            words.append(rng.choice(stock) if rng.random() < 0.2 else rng.choice("abcdefghijklm"))
            words.append(rng.choice((" ", " ", "  ", "\t", ". ", ",", "\n", " - ")))
        text = "".join(words)
        texts.append((k, text.upper() if k % 7 == 0 else text, ("en", "fr", None, "und")[k % 4], "own", None))
    return texts + [texts[4]] * 3 + [(None, None, None, None, None), (900, "", "xx", None, None), (901, "once", "yy", None, None)]


@pytest.mark.parametrize("longest, min_count, most", [(3, 10, 2000), (3, 4, 7), (2, 3, 50), (5, 3, 2000)])
def test_counts_and_ranks_match_plain_counting(spark, rows, longest, min_count, most):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = collocations(docs, most, longest, min_count)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, most, longest, min_count)


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_the_sample_does_not_change_the_result(spark, rows, share, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
    found = collocations(spark.createDataFrame(rows, COLUMNS), 2000, 4, 5)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 2000, 4, 5)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], COLUMNS)).count() == 0
