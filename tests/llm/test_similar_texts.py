"""Similar texts close to the limit, against a comparison of all pairs."""

import numpy as np
import pytest

from modelwright.llm.similar_texts import similar_text_groups


def _variants():
    """Made-up texts: edits of a few texts that end just above or below the limit, and shared passages."""
    rng = np.random.default_rng(3)
    word = lambda: f"w{rng.integers(0, 5000)}"
    texts = []
    passage = " ".join(word() for _ in range(90))
    for length in (12, 30, 80, 200, 420):
        base = [word() for _ in range(length)]
        for k in range(28):
            words = list(base)
            for _ in range(int(rng.integers(0, 2 + length // 45))):
                words[rng.integers(0, length)] = word()
            cut = int(rng.integers(0, 1 + length // 12))
            texts.append(" ".join(words[cut:]))
        texts += [passage + " " + " ".join(word() for _ in range(length)) for _ in range(12)]
    return texts


@pytest.mark.parametrize("width, percent", [(5, 80), (4, 85)])
def test_no_link_near_the_limit_is_missed_or_added(spark, width, percent):
    texts = _variants()
    sets = [{tuple(t.split()[k: k + width]) for k in range(max(1, len(t.split()) - width + 1))} for t in texts]
    group = list(range(len(texts)))
    close = 0
    for a in range(len(texts)):
        for b in range(a):
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            close += abs(100 * both - percent * either) < 5 * either
            if 100 * both >= percent * either and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert close > 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in similar_text_groups(docs, width, percent).collect()}
    assert found == dict(enumerate(group))
