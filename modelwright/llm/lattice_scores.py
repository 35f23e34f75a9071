"""Language-model scores of documents from a subword lattice, beside a plain word-frequency score.

The pieces come from an existing vocabulary, whose ranking gives their first weights; every word of
the training documents then adds the pieces it is expected to be cut into, and these sums over the
whole corpus give the next weights, for several rounds. A word that the training texts contain is also a piece of its
own, weighted by its frequency; the other segmentations share the probability of meeting something
new (Witten-Bell). A document's score is the probability of its words over all segmentations.

Both scores need the corpus count of every word in every document: documents are dealt to chunks,
and each chunk exchanges only its distinct words, as packed hashes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.llm.stored import stored
from modelwright.llm.subword_lattice import PieceLattice, read_pieces
from modelwright.llm.word_arrays import running_hash, mix, text_slices, word_places
from modelwright.session import reliable_checkpoint
from modelwright.sources.tables import read_table

# Text handled together by one task, and parts of the word space per such chunk.
CHUNK_BYTES = 16 << 20
# Added to the count of every piece, so that unseen pieces keep a small weight.
PIECE_FLOOR = 0.01
FITTING_ROUNDS = 9
_TALLY_WORDS = 300_000


class WordTally:
    """The distinct words of many texts: hash, spelling and weight."""

    def __init__(self):
        self.parts, self.held = [], 0

    def add(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Count words of ``raw``; return the hash of each."""
        sums, down = running_hash(raw)
        hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        self._keep(hashes, raw, starts, ends, weights)
        return hashes

    def _keep(self, hashes, raw, starts, ends, weights):
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        begin = np.concatenate(([0], np.cumsum(sizes)))
        where = np.repeat(starts[first] - begin[:-1], sizes) + np.arange(begin[-1])
        self.parts.append((distinct, raw[where], begin, np.bincount(inverse, weights, minlength=len(distinct))))
        self.held += len(distinct)

    def merged(self):
        """(hashes in ascending order, bytes, bounds, weights) of all distinct words so far."""
        if len(self.parts) != 1:
            parts, self.parts, self.held = self.parts or [(np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0))], [], 0
            shift = np.concatenate(([0], np.cumsum([len(p[1]) for p in parts])))[:-1]
            self._keep(
                np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
                np.concatenate([p[2][:-1] + s for p, s in zip(parts, shift)]),
                np.concatenate([p[2][1:] + s for p, s in zip(parts, shift)]), np.concatenate([p[3] for p in parts]),
            )
        return self.parts[0]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``text`` to words in small letters with their counts; a word may come several times."""
    tally = WordTally()

    def counted() -> pa.RecordBatch:
        _, raw, begin, counts = tally.merged()
        tally.parts, tally.held = [], 0
        small = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
        words = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(begin.astype(np.int64)), pa.py_buffer(small)])
        return pa.record_batch({"word": words.cast(pa.binary()), "n": counts.astype(np.int64)})

    for batch in batches:
        for _, raw, offsets in text_slices(batch.column(0)):
            starts, ends, _ = word_places(raw, offsets)
            tally.add(raw, starts, ends, np.ones(len(starts)))
            if tally.held > 4 * _TALLY_WORDS or len(tally.parts) == 16:
                tally.merged()
            if tally.held > _TALLY_WORDS:
                yield counted()
    yield counted()


def fit_pieces(texts: DataFrame, pieces: list[bytes]) -> tuple[np.ndarray, float, int]:
    """Natural log probability of each piece and of a text's end, and the number of training tokens.

    ``texts`` has the column ``text``. The weights first fall with the rank of a piece; each round
    then takes one expectation step over all distinct words of all texts. A word counts once,
    however often it occurs, since the pieces serve to spell words that are new, and new words are
    built like rare ones; so does the end of a text.
    """
    words = stored(
        texts.select("text").mapInArrow(_distinct_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
        .sortWithinPartitions(F.octet_length("word"))
    )
    n_texts, n_words = texts.count(), words.agg(F.sum("n")).first()[0] or 0
    counts = 1 / (np.arange(len(pieces)) + 50.0) if n_words else np.full(len(pieces), PIECE_FLOOR)
    shared = texts.sparkSession.sparkContext.broadcast(PieceLattice(pieces, np.log(counts / counts.sum())))
    for _ in range(FITTING_ROUNDS if n_words else 0):
        log_p = np.log(counts / counts.sum())

        def expect(batches: Iterator[pa.RecordBatch], log_p: np.ndarray = log_p) -> Iterator[pa.RecordBatch]:
            lattice, sums = shared.value.reweigh(log_p), np.zeros(len(log_p))
            for batch in batches:
                for _, raw, offsets in text_slices(batch.column(0)):
                    sums += lattice.words(raw, offsets[:-1], offsets[1:], np.ones(len(offsets) - 1))[1]
            used = np.flatnonzero(sums)
            yield pa.record_batch({"piece": used.astype(np.int32), "n": sums[used]})

        found = words.select("word").mapInArrow(expect, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(len(pieces), PIECE_FLOOR)
        counts[found["piece"].to_numpy()] += found["n"].to_numpy()
    counts = np.append(counts, PIECE_FLOOR + (n_texts > 0))
    log_p = np.log(counts / counts.sum())
    return log_p[:-1], float(log_p[-1]), n_texts + n_words


def _tally_chunk(texts: pa.ChunkedArray, training: np.ndarray):
    """The chunk's distinct words with their training counts, and per slice the words' hashes."""
    tally, slices = WordTally(), []
    for first, raw, offsets in text_slices(texts):
        starts, ends, bounds = word_places(raw, offsets)
        weights = np.repeat(training[first: first + len(offsets) - 1], np.diff(bounds)).astype(float)
        slices.append((first, tally.add(raw, starts, ends, weights), bounds))
    return tally.merged(), slices


def lattice_scores(docs: DataFrame, training: Column, pieces: list[bytes]) -> DataFrame:
    """Score every document (``doc_id``, ``text``) after learning from those where ``training`` holds.

    Tokens are words (runs of characters other than ASCII white space, A-Z read as a-z) and one end
    per text. Returns one row per input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known``
    (tokens that occur in training texts), ``train_tokens``, ``base_score`` and ``score``, both as
    log10 of a probability: of the tokens by their smoothed corpus frequencies, and of the text
    under the subword lattice. Null and empty texts consist of their end alone. Without training
    texts all words are unknown and the lattice falls back to equal weights.
    """
    docs = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text")
    log_p, log_end, train_tokens = fit_pieces(docs.where("training"), pieces)
    shared = docs.sparkSession.sparkContext.broadcast(PieceLattice(pieces, log_p))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(size // CHUNK_BYTES) + 1
    parts = chunks
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def split(hashes: np.ndarray) -> np.ndarray:
        """Bounds of the parts of the word space in an ascending array of hashes."""
        return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))

    def distinct_words(table: pa.Table) -> pa.Table:
        (hashes, _, _, counts), _ = _tally_chunk(table["text"], table["training"].to_numpy())
        bounds = split(hashes)
        used = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "part": used.astype(np.int32), "chunk": pa.repeat(table["chunk"][0], len(used)),
            "words": pa.array([hashes[bounds[k]: bounds[k + 1]].tobytes() for k in used], pa.binary()),
            "counts": pa.array([counts[bounds[k]: bounds[k + 1]].astype(np.uint32).tobytes() for k in used], pa.binary()),
        })

    def add_up(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
        distinct, inverse = np.unique(np.concatenate(words), return_inverse=True)
        sums = np.bincount(inverse, counts, minlength=len(distinct))
        ends = np.cumsum([len(w) for w in words])[:-1]
        known = np.zeros(len(words), np.int64)
        known[0] = np.count_nonzero(sums)
        return pa.table({
            "chunk": table["chunk"], "part": table["part"], "known": known,
            "totals": pa.array([t.tobytes() for t in np.split(sums[inverse].astype(np.float64), ends)], pa.binary()),
        })

    totals = reliable_checkpoint(
        dealt.groupBy("chunk").applyInArrow(distinct_words, "part int, chunk long, words binary, counts binary")
        .groupBy("part").applyInArrow(add_up, "chunk long, part int, known long, totals binary")
    )
    vocabulary = (totals.agg(F.sum("known")).first()[0] or 0) + (1 if train_tokens else 0)
    train_texts = docs.where("training").count()
    floor = np.log10(train_tokens + 0.1 * (vocabulary + 1))
    events = train_tokens + vocabulary + 1
    new = np.log((vocabulary + 1) / events)

    def with_whole_word(count, spelled):
        """log10 probability of a token from its count and the log probability of its spelling."""
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(count / events), new + spelled) / np.log(10)

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        (hashes, raw, begin, _), slices = _tally_chunk(texts["text"], np.zeros(len(texts), bool))
        order = np.argsort(counted["part"].to_numpy())
        found = counted["totals"].to_pylist()
        count = np.frombuffer(b"".join(found[k] for k in order), np.float64)
        base = np.log10(count + 0.1) - floor
        lattice = with_whole_word(count, shared.value.words(raw, begin[:-1], begin[1:])[0])
        out = np.zeros((4, len(texts)))
        out[:, :] = [[1], [train_texts > 0], [np.log10(train_texts + 0.1) - floor], [with_whole_word(train_texts, log_end)]]
        for first, words, bounds in slices:
            at = np.searchsorted(hashes, words)
            for k, values in enumerate((np.ones(len(hashes)), count > 0, base, lattice)):
                sums = np.concatenate(([0.0], np.cumsum(values[at], dtype=np.float64)))
                out[k, first: first + len(bounds) - 1] += np.diff(sums[bounds])
        return pa.table({
            "doc_id": texts["doc_id"], "training": texts["training"], "n_tokens": out[0].astype(np.int64),
            "n_known": np.rint(out[1]).astype(np.int64), "train_tokens": np.full(len(texts), train_tokens, np.int64),
            "base_score": out[2], "score": out[3],
        })

    return dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them.

    ``vocabulary`` is the path of a rank file; by default that of the multilingual byte pieces in
    the folder named by the environment variable TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 10 == 0
    scores = lattice_scores(read_table(spark, data_dir, "documents"), ~held_out, read_pieces(path))
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
