"""How far two places of one sequence agree, from sorted suffixes at the places of a difference cover."""

from __future__ import annotations

import numpy as np

from modelwright.llm.word_arrays import word_runs

# Each difference modulo PERIOD is a difference of two members of COVER.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
# Fewest steps from places with these remainders until both are in the cover.
_STEPS = np.array([[next(k for k in range(PERIOD) if _IN_COVER[i + k] and _IN_COVER[j + k])
                    for j in range(PERIOD)] for i in range(PERIOD)])


def equal_ahead(items: np.ndarray, i: np.ndarray, j: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Equal items from places ``i`` and ``j`` on, counted one by one up to ``limit``."""
    found = np.zeros(len(i), np.int64)
    limit = np.broadcast_to(limit, len(i))
    open_ = np.flatnonzero(limit > 0)
    k = 0
    while len(open_):
        open_ = open_[items[i[open_] + k] == items[j[open_] + k]]
        k += 1
        found[open_] = k
        open_ = open_[limit[open_] > k]
    return found


class CommonExtension:
    """Answers how many items agree from two places of ``items`` (64-bit numbers) on.

    Only suffixes that start in the cover are sorted, as sequences of blocks of PERIOD items.
    Places whose items agree up to the next pair in the cover are looked up there: the smallest
    common prefix between the two in suffix order, by a table of minima over ranges of powers of
    two, is the number of blocks they share. The last number of ``items`` must occur nowhere else.
    """

    def __init__(self, items: np.ndarray):
        self.items = items
        count = len(items)
        blocks = word_runs(np.concatenate((items, np.zeros(PERIOD, np.uint64))), PERIOD)
        places = [np.arange(c, count, PERIOD) for c in COVER]
        # Suffixes of one remainder lie side by side, so that the next block is the next entry.
        self.first = np.zeros(PERIOD, np.int64)
        self.first[COVER] = np.cumsum([0, *map(len, places[:-1])])
        ranks = [np.unique(blocks[np.concatenate(places)], return_inverse=True)[1]]
        n = len(ranks[0])
        while n and ranks[-1].max() < n - 1:
            here, width = ranks[-1], 1 << (len(ranks) - 1)
            after = np.zeros(n, np.int64)
            after[: max(n - width, 0)] = here[width:] + 1
            ranks.append(np.unique(here * (n + 1) + after, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int32)
        for k in range(len(ranks) - 1, -1, -1):
            same = (np.maximum(a, b) < n) & (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)])
            shared[same] += 1 << k
            a[same] += 1 << k
            b[same] += 1 << k
        self.least = [shared]
        while 2 << (len(self.least) - 1) <= len(shared):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal items from ``i`` and ``j`` on, for arrays of different places."""
        steps = _STEPS[i % PERIOD, j % PERIOD]
        found = equal_ahead(self.items, i, j, steps)
        more = np.flatnonzero(found == steps)
        if len(more):
            a, b = i[more] + steps[more], j[more] + steps[more]
            a_rank = self.rank[self.first[a % PERIOD] + a // PERIOD]
            b_rank = self.rank[self.first[b % PERIOD] + b // PERIOD]
            low, high = np.minimum(a_rank, b_rank), np.maximum(a_rank, b_rank)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            shared = np.empty(len(more), np.int64)
            for k in np.unique(level):
                own = level == k
                shared[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
            shared *= PERIOD
            found[more] += shared + equal_ahead(self.items, a + shared, b + shared, PERIOD)
        return found
