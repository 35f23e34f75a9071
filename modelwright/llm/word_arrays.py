"""Words, and runs of words, of many texts at once as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z read as a-z. Hashing whole buffers keeps the cost per byte to a few vector steps;
texts are taken in slices of about a megabyte, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# One random 64-bit number for each byte; capitals share the number of their small letter.
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
EXACT_BYTE_CODES = _BYTE_CODES.copy()
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def byte_powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``running_hash`` is made of: the number of each byte, and ``n`` powers up and down."""
    return _BYTE_CODES, *_powers_up_to(n)


def text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, most_texts: int | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, bytes, offsets) for runs of texts of about ``slice_bytes`` together.

    Null texts count as empty. A text longer than that comes alone and whole. ``most_texts`` limits
    the texts of one run.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_bytes, side="right")) - 1)
        last = min(last, len(texts), first + (most_texts or len(texts)))
        yield first, raw[ends[first]: ends[last]], ends[first: last + 1] - ends[first]
        first = last


def word_places(raw: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words in order, and for each text the number of words before it (plus the end).

    ``breaks`` tells for each of the 256 bytes whether it separates words.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~breaks[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def running_hash(raw: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Arrays ``sums`` and ``down``: ``(sums[e] - sums[s]) * down[s]`` is a hash of bytes ``s`` to ``e``."""
    up, down = _powers_up_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(codes[raw] * up[:-1], out=sums[1:])
    return sums, down


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of words before it (plus the end)."""
    starts, ends, bounds = word_places(raw, offsets)
    sums, down = running_hash(raw)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), bounds


def word_runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; ``words`` holds at least as many hashes."""
    up, down = _powers_up_to(len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:-1])))
    return mix((sums[width:] - sums[:-width]) * down[: len(words) - width + 1])


def word_spans(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to its end, which is not part of it."""
    up, down = _powers_up_to(len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:-1])))
    return mix((sums[ends] - sums[starts]) * down[starts])


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words of each text, sorted by hash, and their bounds.

    A text with fewer words has its whole sequence as its one run; a text without words has none.
    """
    counts = np.diff(bounds)
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(width, len(words))):
        runs[: len(words) - k] += words[k:] * _PLACES[k]
    own = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate(([0], np.cumsum(own)))
    where = np.repeat(bounds[:-1] - starts[:-1], own) + np.arange(starts[-1])
    found = runs[where]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        short = words[bounds[i]: bounds[i + 1]]
        found[starts[i]] = np.append(short * _PLACES[: len(short)], _PLACES[width + len(short)]).sum(dtype=np.uint64)
    found = mix(found)
    for i in range(len(own)):
        found[starts[i]: starts[i + 1]].sort()
    keep = np.ones(len(found), dtype=bool)
    keep[1:] = found[1:] != found[:-1]
    keep[starts[:-1][own > 0]] = True
    return found[keep], np.concatenate(([0], np.cumsum(keep)))[starts]
