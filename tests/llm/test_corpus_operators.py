"""Corpus operators against plain-Python versions, on small made-up documents with odd rows."""

import hashlib
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelwright.llm import repeated_sentences as passages
from modelwright.llm import subword_lattice
from modelwright.llm.balanced_shards import balanced_shards, difference, text_bytes, text_group
from modelwright.llm.benchmark_overlap import benchmark_overlap
from modelwright.llm.compression_quality import fit_quality, quality_score
from modelwright.llm.language_centroids import fit_languages, identify_language
from modelwright.llm.lattice_scores import fit_pieces, lattice_scores
from modelwright.llm.repeated_sentences import sentence_runs, sentences, without_repeated_passages
from modelwright.llm.similar_texts import similar_text_groups
from modelwright.llm.source_mixture import mix_sources, word_count
from modelwright.llm.spot_fingerprints import likeness, spot_signatures, with_next_document

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, TEXT_ID string"


def _words(seed, n, vocabulary="ka lo mi ne tu ra si po the and of is".split()):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(vocabulary, rng.integers(1, 4))) for _ in range(n)]


def _text(seed, n=120):
    words = _words(seed, n)
    return " ".join(w + (". " if k % 9 == 8 else "") for k, w in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near-copies, shared passages, nulls, blanks, repeats, a long text."""
    base = [_text(k) for k in range(30)]
    near = [" ".join(t.split()[:-1] + ["changed"]) for t in base[:6]]
    shared = _text(99, 60)
    texts = base + near + base[:4] + [shared + " " + _text(50 + k, 80) for k in range(4)]
    texts += [None, None, "", " \t\n", "one", "Two words", "é", "...", _text(7, 20_000)]
    found = [(k, t, ("xx", "yy", None)[k % 3], (None, "a", "b", "a")[k % 4], None, "own", None) for k, t in enumerate(texts)]
    return found + [found[0], found[3], (None, base[1], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _sorted(found):
    return sorted(found, key=repr)


def test_similar_texts_match_all_pairs(docs, empty, rows):
    def grams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old = group[a]
                group = [group[b] if g == old else g for g in group]
    smallest = {}
    for r, g in zip(rows, group):
        if r[0] is not None:
            smallest[g] = min(smallest.get(g, r[0]), r[0])
    expected = [(r[0], len(s), smallest.get(g)) for r, s, g in zip(rows, sets, group)]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_text_groups(docs).collect()]
    assert _sorted(got) == _sorted(expected)
    assert similar_text_groups(empty).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(docs, empty, rows):
    placed = balanced_shards(docs, 3, text_bytes(), text_group(), F.col("doc_id")).collect()
    assert len(placed) == len(rows)
    short = [r for r in placed if len(r.text or "") < 5000]
    where = {}
    for r in short:
        assert where.setdefault(r.text or "", r.shard) == r.shard
    for shard, n in Counter(r.shard for r in placed).items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(n))
    assert balanced_shards(empty, 3, text_bytes(), text_group(), F.col("doc_id")).count() == 0


def test_differencing_balances_better_than_one_part_in_a_thousand():
    sizes = [np.array([s]) for s in np.random.default_rng(0).integers(1, 10_000, 2000)]
    places, sums = difference(sizes, 7)
    again = np.bincount([p[0] for p in places], [s[0] for s in sizes], minlength=7)
    assert (again == sums).all() and sums.max() - sums.min() < sums.mean() / 1000


def test_benchmark_windows_match_a_plain_search(spark, docs, empty, rows):
    # Made-up benchmark items: a long one, one shorter than a window, blanks and repeated ids.
    items = [(1, " ".join(rows[2][1].split()[20:60])), (2, "Two words"), (3, None), (4, "..."), (1, rows[5][1][:300])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, ids = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text)
            n = min(13, len(own))
            windows = {tuple(own[k: k + n]) for k in range(len(own) - n + 1)} if own else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k: k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids.add(str(item))
        expected.append((doc_id, len(words), len(hit), sorted(ids), len(hit) > 0 and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(docs, benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert _sorted(tuple(r) for r in got) == _sorted(expected)
    assert benchmark_overlap(empty, benchmark).count() == 0


def _without_earlier_strings(rows):
    """What remains of each text that loses bytes, and how many it loses, by a plain search."""
    last = 1 << 62
    data = sorted({((r[0] if r[0] is not None else last), (r[1] or "").encode()) for r in rows})
    first = {}
    for owner, raw in data:
        for k in range(len(raw) - 49):
            first.setdefault(raw[k: k + 50], owner)
    expected, seen = {}, set()
    for owner, raw in data:
        gone = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - 49):
            if first[raw[k: k + 50]] < owner:
                gone[k: k + 50] = True
        if raw not in seen and gone.any():
            expected[bytes(np.frombuffer(raw, np.uint8)[~gone])] = int(gone.sum())
        seen.add(raw)
    return expected


def test_only_very_long_words_are_spelled_with_logarithms(monkeypatch):
    pieces = [b" a", b"ab", b"aba", *(bytes([b]) for b in b" ab")]
    log_p = np.log(np.arange(1, 7) / 21)

    def spelled(word):
        ways = [1.0]
        for e in range(1, len(word) + 1):
            ways.append(sum(ways[e - len(p)] * np.exp(w) for p, w in zip(pieces, log_p) if word[:e].endswith(p)))
        return np.log(ways[-1])

    words = [b"a", b"abab", b"b", b"ababa" * 8, b"ab" * 150]
    ends = np.cumsum([len(w) for w in words])
    starts, raw = ends - [len(w) for w in words], np.frombuffer(b"".join(words), np.uint8)
    lattice = subword_lattice.PieceLattice(pieces, log_p)
    found, counts = lattice.words(raw, starts, ends, np.ones(5))
    assert found == pytest.approx([spelled(b" " + w) for w in words])
    assert sum(c * len(p) for c, p in zip(counts, pieces)) == pytest.approx(len(raw) + 5)
    monkeypatch.setattr(subword_lattice, "_log_sum", None)
    assert lattice.words(raw, starts[:4], ends[:4], np.ones(4))[0] == pytest.approx(found[:4])


def test_repeated_passages_stay_once(docs, empty, rows):
    earliest = {}
    for r in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for first, _, run in sentence_runs(r[1] or ""):
            earliest.setdefault(run, (r[0], first))
    expected = []
    for doc_id, text, *_ in rows:
        parts, gone = sentences(text or ""), set()
        for first, last, run in sentence_runs(text or ""):
            if run in earliest and earliest[run] != (doc_id, first):
                gone |= set(range(first, last + 1))
        kept = None if text is None else "".join(p for k, p in enumerate(parts) if k not in gone)
        expected.append((doc_id, kept, len(parts), len(gone)))
    assert _sorted(tuple(r) for r in without_repeated_passages(docs).collect()) == _sorted(expected)
    assert without_repeated_passages(empty).count() == 0


def test_only_texts_with_repeats_are_split_again(monkeypatch):
    own = _text(300, 27)
    texts, ids = [_text(301), own + own, None, "", _text(302)], [1, 1, None, 4, None]
    found = pa.Table.from_batches(passages._runs([pa.record_batch({"doc_id": ids, "text_id": [*range(5)], "text": texts})])).to_pydict()
    split, layout = [], passages._layout
    monkeypatch.setattr(passages, "_layout", lambda text: split.append(text) or layout(text))
    repeated = [[], [], [], [], found["runs"][4]]
    rows = pa.record_batch({"doc_id": ids, "text": texts, "n_sentences": found["n_sentences"],
                            "repeats_itself": found["repeats_itself"], "runs": repeated})
    cut = pa.Table.from_batches(passages._cut([rows])).to_pydict()
    assert split == [own + own, texts[4]]
    assert cut["doc_id"] == ids and cut["text"] == [texts[0], own, None, "", ""]
    assert cut["n_sentences"] == [len(sentences(t or "")) for t in texts]
    assert cut["n_removed"] == [0, len(sentences(own)), 0, 0, len(sentences(texts[4]))]


def test_white_space_and_case_do_not_count_in_passages():
    # Made-up text with white space and marks of several scripts.
    plain = "ein satz mit οδος drin. noch ein satz, der folgt. 你好 世界。再见 了。und ein letzter satz\n"
    odd = "Ein\u2003satz \x1cmit  ΟΔΟΣ\xa0drin.\u3000NOCH ein\tsatz, der\x85folgt. 你好\u2009世界。再见 了。 Und ein letzter satz\n"
    assert [*sentence_runs(plain)] == [*sentence_runs(odd)] != []
    assert "".join(sentences(odd)) == odd and len(sentences(odd)) == 5
    assert not {r for _, _, r in sentence_runs(plain)} & {r for _, _, r in sentence_runs(plain.replace(". ", ", "))}


def test_long_passages_go_wherever_their_sentences_end(spark):
    shared = _words(500, 60)
    passages = [shared, [*shared[:30], shared[30] + ".", *shared[31:]]]
    for k, passage in enumerate(passages):
        # The passage is one sentence, or the end of one and the start of the next.
        texts = [" ".join([*_words(600 + 2 * k + i, 25), *passage, *_words(700 + 2 * k + i, 25)]) for i in range(2)]
        kept = {r.doc_id: r.text for r in without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
        assert kept[0] == texts[0]
        left = kept[1].split()
        assert left[:25] == texts[1].split()[:25] and left[-25:] == texts[1].split()[-25:] and len(left) <= 50 + 2 * 22
    for k in range(200):
        # Any 51 words hold a whole run, whatever stands around them.
        passage = _words(1000 + k, 51)
        one, other = ({r for _, _, r in sentence_runs(" ".join([*_words(s + k, 9), *passage, *_words(s - k, 9)]))} for s in (3000, 5000))
        assert one & other


def test_mixture_meets_its_targets(docs, empty, rows):
    mixed = mix_sources(docs, word_count(), F.lit(1.0)).withColumn("words", word_count()).collect()
    assert len(mixed) == len(rows) and all(0 <= r.times <= 2 for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r.words for r in own)
        assert abs(sum(r.words * r.times for r in own) - own[0].target) <= max(r.words for r in own)
    total = sum(r.words for r in mixed)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * total)
    assert mix_sources(empty, word_count(), F.lit(1.0)).count() == 0


def test_languages_of_unseen_texts(spark, docs, empty):
    # Two made-up languages with syllables of their own.
    sounds = {"xx": "ka lo mi ne tu".split(), "yy": "shr ea ight oun th".split()}
    known = [(" ".join(_words(k, 40, sounds[lang])), lang) for k in range(40) for lang in sounds]
    new = [(" ".join(_words(100 + k, 40, sounds[lang])), lang) for k in range(20) for lang in sounds]
    model = fit_languages(spark.createDataFrame(known, "text string, lang string"))
    found = lambda df: df.select("*", identify_language(spark, model, F.col("text")).alias("f")).collect()
    assert all(r.f.lang == r.lang and not r.f.rejected for r in found(spark.createDataFrame(new, "text string, lang string")))
    odd = found(spark.createDataFrame([(None,), ("",), ("12 !",), ("съешь ещё этих мягких булок " * 30,)], "text string"))
    assert [r.f.lang for r in odd[:3]] == ["und"] * 3 and all(r.f.rejected for r in odd)
    nothing = fit_languages(empty)
    assert docs.select(identify_language(spark, nothing, F.col("text")).alias("f")).where("f.lang <> 'und'").count() == 0


def test_quality_of_unseen_texts(spark, docs, empty):
    # Made-up good prose and made-up junk of symbols.
    good = lambda k: (_text(k, 80), 1)
    bad = lambda k: (" ".join(w + "%%%" for w in _words(k, 80)), 0)
    learn = spark.createDataFrame([f(k) for k in range(60) for f in (good, bad)], "text string, quality int")
    model = fit_quality(learn)
    new = spark.createDataFrame([f(k) for k in range(200, 230) for f in (good, bad)], "text string, quality int")
    assert all((r.s > 0.5) == (r.quality == 1) for r in new.select("quality", quality_score(spark, model, F.col("text")).alias("s")).collect())
    for m in (model, fit_quality(empty.select("text", F.lit(1).alias("quality")))):
        assert docs.select(quality_score(spark, m, F.col("text")).alias("s")).where("s BETWEEN 0 AND 1").count() == docs.count()


def test_fingerprints_tell_texts_apart(docs, empty):
    signed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("signatures", spot_signatures(F.col("text")))
    pairs = with_next_document(signed).select(
        "doc_id", "text", "next_text", "signatures", likeness("signatures", "next_signatures").alias("near")).collect()
    ordered = sorted((r for r in pairs if r.doc_id is not None), key=lambda r: -r.doc_id)
    following = [(a.doc_id, b.text) for a, b in zip(ordered, ordered[1:])]
    smallest = ordered[-1].doc_id
    assert [f for f in following if f[0] != smallest] and not Counter(following) - Counter((r.doc_id, r.next_text) for r in pairs)
    assert all(0 <= r.near <= 1 and (r.near == 1 or r.text != r.next_text) for r in pairs)
    assert with_next_document(signed.limit(0)).count() == 0


def test_texts_with_few_common_words_are_described_by_all_of_them(spark):
    for anchors in range(5):
        dishes = [f"dish{k}" for k in range(120)]
        for k in range(anchors):
            dishes[100 + 4 * k] = "with"
        edited = [*dishes[:80], *[f"other{k}" for k in range(40)]]
        pair = spark.createDataFrame([(" ".join(dishes), " ".join(edited))], "a string, b string")
        near = pair.select(spot_signatures(F.col("a")).alias("a"), spot_signatures(F.col("b")).alias("b")).select(likeness("a", "b")).first()[0]
        assert 0.45 < near < 0.8


def test_word_frequency_score_and_lattice(docs, empty, rows):
    pieces = [bytes([b]) for b in range(256) if not (65 <= b <= 90 or 9 <= b <= 13)] + [b" ka", b"lo", b" the"]
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    learned = [r for r in rows if r[0] is not None and r[0] % 3]
    counts = Counter(w for r in learned for w in [*split(r[1]), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for r in rows:
        tokens = [*split(r[1]), "\n"]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        expected.append((r[0], len(tokens), sum(counts[w] > 0 for w in tokens), total, round(float(base), 3)))
    got = lattice_scores(docs, F.col("doc_id") % 3 != 0, pieces).collect()
    assert _sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == _sorted(expected)
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)
    assert lattice_scores(empty, F.lit(True), pieces).count() == 0


def test_piece_weights_do_not_depend_on_how_texts_are_dealt(docs):
    pieces = [bytes([b]) for b in range(256) if not (65 <= b <= 90 or 9 <= b <= 13)] + [b" ka", b"lo", b" the"]
    (one, one_end, n), (many, many_end, again) = (fit_pieces(docs.repartition(k), pieces) for k in (1, 7))
    assert np.allclose(one, many) and one_end == pytest.approx(many_end) and n == again


def test_pipeline_stages_keep_the_columns(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, _text(3))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for start in (docs, empty):
        frame = start
        for name, stage in corpus_pipeline.STAGES:
            before, frame = frame, stage(spark, frame, str(tmp_path))
            path = str(tmp_path / f"{start is empty}-{name}")
            frame.write.parquet(path)
            frame = spark.read.parquet(path)
            if name != "shards":
                assert frame.columns == before.columns
        assert (frame.count() == 0) == (start is empty)


def test_pipeline_keeps_different_texts_of_one_id_and_columns_of_any_name(spark):
    columns = "doc_id long, text string, lang string, source string, target string, times string, source_size string"
    rows = [(1, _text(1), "a"), (1, _text(2), "b"), (2, _text(3), "c"), (2, _text(3), "c"), (3, None, "d"), (3, None, "d")]
    docs = spark.createDataFrame([(i, t, "xx", "s", mark, mark, mark) for i, t, mark in rows], columns)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted((r.doc_id, r.target) for r in kept.collect()) == [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns
    marks = {text: mark for _, text, mark in rows}
    taken = mixed.collect()
    assert taken and all(r.target == r.times == r.source_size == marks[r.text] for r in taken)


def test_a_text_without_ids_links_those_on_both_sides(spark):
    words = [f"w{k}" for k in range(105)]
    a, b, c = (" ".join(words[k: k + 95]) for k in (0, 5, 10))
    docs = spark.createDataFrame([(1, a), (None, b), (None, b), (3, c)], "doc_id long, text string")
    assert {r.component_id for r in similar_text_groups(docs, 5, 85).collect()} == {1}
    apart = similar_text_groups(docs.where("doc_id IS NOT NULL"), 5, 85)
    assert {r.component_id for r in apart.collect()} == {1, 3}
