"""Probability of words under a unigram model of subword pieces, over all segmentations.

A word is spelled with a space before it and cut into pieces of a given vocabulary in every possible
way. Its probability is the sum over all cuts of the product of the pieces' probabilities, found by a
forward recursion. All words of a batch advance together, one character per step. Probabilities are
added as they are; only words so long that their probability could vanish take logarithms.
"""

from __future__ import annotations

import base64
import re

import numpy as np

from modelwright.llm.word_arrays import byte_powers, running_hash

# Longer pieces of a vocabulary are left out; they are rare, and every step costs one look per length.
LONGEST_PIECE = 12
WORDS_TOGETHER = 50_000
# Short words advance in smaller batches, which stay in the processor's cache.
SHORT_WORDS_TOGETHER = 8_000
# Natural log of the smallest probability that is still exact as a plain number.
_LEAST_LOG = -700.0
_TABLE_BITS = 17
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_SHIFT = np.uint64(64 - _TABLE_BITS)


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 piece, space, rank), best first, that can occur in a word.

    A piece has no capitals, and white space only as a single space in front. All single bytes
    other than these are added where the file lacks them, so that every word can be spelled.
    """
    with open(path, "rb") as lines:
        ranked = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    usable = re.compile(rb"(?: |[^\s\x0b])[^\s\x0bA-Z]*", re.S)
    pieces = [p for p in ranked if len(p) <= LONGEST_PIECE and usable.fullmatch(p) and not re.match(rb"[A-Z]", p)]
    known = set(pieces)
    singles = [bytes([b]) for b in range(256) if not (65 <= b <= 90 or 9 <= b <= 13)]
    return pieces + [s for s in singles if s not in known]


class PieceLattice:
    """Word probabilities and expected piece counts for pieces with given log probabilities."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.log_p = np.append(log_p, -np.inf)
        self.keys = np.full((2, 1 << _TABLE_BITS), ~np.uint64(0))
        self.ids = np.full((2, 1 << _TABLE_BITS), -1, dtype=np.int32)
        for i, piece in enumerate(pieces):
            raw = np.frombuffer(piece, np.uint8)
            key, side = running_hash(raw)[0][-1], 0
            # Each key has one place in either table; a key that loses its place moves to the other.
            for _ in range(500):
                at = int((np.array([key]) * _FACTORS[side] >> _SHIFT)[0])
                (key, self.keys[side, at]), (i, self.ids[side, at]) = (self.keys[side, at], key), (self.ids[side, at], i)
                if i < 0:
                    break
                side = 1 - side
            else:
                raise ValueError("the vocabulary is too large for the piece table")

    def reweigh(self, log_p: np.ndarray) -> PieceLattice:
        """Give the same pieces other log probabilities."""
        self.log_p = np.append(log_p, -np.inf)
        return self

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        first, second = (keys * f >> _SHIFT for f in _FACTORS)
        found = np.where(self.keys[0, first] == keys, self.ids[0, first], -1)
        return np.where(self.keys[1, second] == keys, self.ids[1, second], found)

    def words(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | None = None):
        """Natural log probability of each word; with ``weights``, also the expected piece counts."""
        out, pieces = np.zeros(len(starts)), np.zeros(len(self.log_p))
        order = np.argsort(starts - ends, kind="stable")
        # No way to cut a word has more pieces than the word has characters.
        long = int(np.count_nonzero((ends - starts + 1) * self.log_p[:-1].min() < _LEAST_LOG))
        for words, together, spell in (
            (order[:long], WORDS_TOGETHER, self._spell), (order[long:], SHORT_WORDS_TOGETHER, self._spell_short)
        ):
            for k in range(0, len(words), together):
                these = words[k: k + together]
                own = None if weights is None else weights[these]
                out[these] = spell(raw, starts[these], ends[these], own, pieces)
        return out, pieces[:-1]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the keys that are pieces, and these pieces."""
        places, ids = [], []
        for side, factor in enumerate(_FACTORS):
            slots = keys * factor >> _SHIFT
            at = np.flatnonzero(self.keys[side][slots] == keys)
            places.append(at)
            ids.append(self.ids[side][slots[at]])
        return np.concatenate(places), np.concatenate(ids)

    def _spell_short(self, raw, starts, ends, weights, pieces):
        """The same as ``_spell``, with plain probabilities; row j of each array is before character j of all words."""
        sizes = ends - starts + 1
        most, p = int(sizes[0]), np.exp(self.log_p)
        codes, up, down = byte_powers(most)
        sums = np.zeros((most + 1, len(sizes)), np.uint64)
        sums[1] = codes[32]
        ahead = np.zeros((most + 1, len(sizes)))
        ahead[0] = 1
        active = np.searchsorted(-sizes, -np.arange(most + 1), side="right")
        arcs = []
        for j in range(1, most + 1):
            n = active[j]
            if j > 1:
                sums[j, :n] = sums[j - 1, :n] + codes[raw[starts[:n] + j - 2]] * up[j - 1]
            for size in range(1, min(j, LONGEST_PIECE) + 1):
                at, ids = self._find((sums[j, :n] - sums[j - size, :n]) * down[j - size])
                if len(at):
                    ahead[j, at] += ahead[j - size, at] * p[ids]
                    arcs.append((j, size, at, ids))
        word = np.arange(len(sizes))
        total = ahead[sizes, word]
        if weights is not None:
            back = np.zeros_like(ahead)
            back[sizes, word] = 1
            shares = []
            for j, size, at, ids in reversed(arcs):
                rest = p[ids] * back[j, at]
                back[j - size, at] += rest
                shares.append(ahead[j - size, at] * rest / total[at] * weights[at])
            found = np.concatenate([ids for *_, ids in reversed(arcs)])
            pieces += np.bincount(found, np.concatenate(shares), minlength=len(pieces))
        return np.log(total)

    def _spell(self, raw, starts, ends, weights, pieces):
        """The same for words in descending order of length; adds to ``pieces``."""
        sizes = ends - starts + 1
        begin = np.concatenate(([0], np.cumsum(sizes)))[:-1]
        where = np.repeat(starts - begin - 1, sizes) + np.arange(sizes.sum())
        where[begin] = 0
        text = raw[where]
        text[begin] = 32
        sums, down = running_hash(text)
        # ids[l - 1, e]: the piece of length l that ends before character e, or none (the last id).
        longest = min(LONGEST_PIECE, int(sizes[0]))
        ids = np.full((longest, len(text) + 1), -1, dtype=np.int32)
        for size in range(1, longest + 1):
            ids[size - 1, size:] = self._look_up((sums[size:] - sums[:-size]) * down[: len(sums) - size])
        log_p = self.log_p[ids]
        # Every word has a node before each of its characters and one at its end.
        node = begin + np.arange(len(sizes))
        ahead = np.full(len(text) + len(sizes), -np.inf)
        ahead[node] = 0
        active = np.searchsorted(-sizes, -np.arange(int(sizes[0]) + 2), side="right")
        for j in range(1, int(sizes[0]) + 1):
            n, most = active[j], min(j, longest)
            terms = np.stack([ahead[node[:n] + j - size] + log_p[size - 1, begin[:n] + j] for size in range(1, most + 1)])
            ahead[node[:n] + j] = _log_sum(terms)
        total = ahead[node + sizes]
        if weights is None:
            return total
        back = np.full(len(ahead), -np.inf)
        back[node + sizes] = 0
        for j in range(int(sizes[0]) - 1, -1, -1):
            terms = np.full((longest, active[j + 1]), -np.inf)
            for size in range(1, min(longest, int(sizes[0]) - j) + 1):
                n = active[j + size]
                terms[size - 1, :n] = back[node[:n] + j + size] + log_p[size - 1, begin[:n] + j + size]
            back[node[: active[j + 1]] + j] = _log_sum(terms)
        word = np.repeat(np.arange(len(sizes)), sizes)
        end = np.arange(1, len(text) + 1) + word
        for size in range(1, longest + 1):
            at = np.flatnonzero(ids[size - 1, 1:] >= 0)
            share = np.exp(ahead[end[at] - size] + log_p[size - 1, at + 1] + back[end[at]] - total[word[at]])
            pieces += np.bincount(ids[size - 1, at + 1], share * weights[word[at]], minlength=len(pieces))
        return total


def _log_sum(terms: np.ndarray) -> np.ndarray:
    most = terms.max(axis=0)
    safe = np.where(np.isfinite(most), most, 0)
    with np.errstate(divide="ignore"):
        return safe + np.log(np.exp(terms - safe).sum(axis=0))
