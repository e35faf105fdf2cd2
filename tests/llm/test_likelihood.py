import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from waterline.llm import lattice, likelihood
from waterline.llm.text import split_words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return lattice.read_vocabulary(VOCABULARY)


def spellings(words):
    data = "".join(words).encode()
    size = np.array([len(w.encode()) for w in words])
    return np.frombuffer(data, np.uint8), np.cumsum(size) - size, size


def every_way(vocabulary, weights, word):
    """Probability of a word by trying all ways to cut it into pieces."""

    def weight(ids, text):
        node = 0
        for byte in text:
            node = vocabulary.children[node, byte]
            if not node:
                return 0.0
        return math.exp(weights[ids[node]])

    def rest(text):
        return math.exp(weights[vocabulary.end]) if not text else sum(weight(vocabulary.inner, text[:i]) * rest(text[i:]) for i in range(1, len(text) + 1))

    text = word.encode()
    return sum(weight(vocabulary.first, text[:i]) * rest(text[i:]) for i in range(len(text) + 1))


def test_sums_over_all_ways_to_spell_a_word(vocabulary):
    words = ["the", "naïve", "x", "河水水", "mississippi", "", "a" * 12]
    got = lattice.Spellings(vocabulary, *spellings(words)).log_probability(vocabulary.weights)
    assert np.exp(got) == pytest.approx([every_way(vocabulary, vocabulary.weights, w) for w in words])


def test_first_pieces_and_others_each_share_one(vocabulary):
    uses = lattice.Spellings(vocabulary, *spellings(["river", "rivers", "delta"])).uses(vocabulary.weights)
    for weights in (vocabulary.weights, lattice.reweighted(vocabulary, uses)):
        first = np.unique(vocabulary.first[vocabulary.first < len(weights) - 1])
        assert np.exp(weights[first]).sum() == pytest.approx(1)
        assert np.exp(weights).sum() == pytest.approx(2)


def test_fitting_makes_the_words_likelier(vocabulary):
    known = lattice.Spellings(vocabulary, *spellings(["riverbed", "riverside", "bedside", "sidebed"]))
    weights = [vocabulary.weights]
    for _ in range(3):
        weights.append(lattice.reweighted(vocabulary, known.uses(weights[-1])))
    sums = [known.log_probability(w).sum() for w in weights]
    assert sums == sorted(sums) and sums[1] > sums[0] + 1


def plain_scores(vocabulary, weights, rows):
    """The same model in plain Python: counts in dictionaries, one word after the other."""
    words = {i: (text or "").lower().split() for i, text, _ in rows}
    cuts = {}
    for i, text, _ in rows:
        found = split_words(pa.array([text or ""]), fold_case=True)
        start = likelihood.split_phrases(found.hash, found.first).start
        cuts[i] = [tuple(words[i][a:b]) for a, b in zip(start, start[1:])]
    train = [i for i, _, trains in rows if trains]
    counts = Counter(w for i in train for w in words[i])
    phrases = Counter(p for i in train for p in cuts[i])

    def level(counter, total):
        once, twice = (sum(n == k for n in counter.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        return total, discount, discount * len(counter) / total

    total, discount, rest = level(counts, sum(counts.values()) + len(train))
    phrase_total, phrase_discount, phrase_rest = level(phrases, sum(phrases.values()))
    out = {}
    for i, _, trains in rows:
        score = math.log10(len(train) / total)
        own = Counter(cuts[i]) if trains else Counter()
        for phrase in cuts[i]:
            p = phrase_rest * math.prod(max(counts[w] - discount, 0) / total + rest * every_way(vocabulary, weights, w) for w in phrase)
            n = phrases[phrase] - own[phrase]
            score += math.log10(p + (max(n - phrase_discount, 0) / phrase_total if n else 0))
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 2)) for w in words[i]) + math.log10((len(train) + 1) / (total + len(counts) + 2))
        out[i] = (len(words[i]) + 1, sum(w in counts for w in words[i]) + 1, total, base, score)
    return out


@pytest.mark.parametrize("frequent", [1 << 18, 1])
def test_equals_the_model_in_plain_python(spark, monkeypatch, vocabulary, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    rng = np.random.default_rng(2)
    names = ["river", "lake", "Lake", "pond", "creek", "sea", "bay", "tarn", "fen", "bog"]
    shared = " ".join(rng.choice(names, 40))
    rows = [(i, f"{' '.join(rng.choice(names[: i + 1], 15))} {shared if i % 3 else ''} w{i % 7}", i % 4 != 1) for i in range(10)]
    rows += [(10, None, True), (11, "", False), (12, shared, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    seen = sorted({w for _, t, k in rows if k for w in (t or "").lower().split()})
    weights = vocabulary.weights
    for _ in range(likelihood.FITTING_ROUNDS):
        weights = lattice.reweighted(vocabulary, lattice.Spellings(vocabulary, *spellings(seen)).uses(weights))
    expected = plain_scores(vocabulary, weights, rows)
    got = {r.doc_id: tuple(r)[2:] for r in likelihood.log_likelihood(docs, F.col("known"), VOCABULARY).collect()}
    assert got.keys() == expected.keys()
    for i, row in expected.items():
        assert got[i] == pytest.approx(row), i


def test_new_texts_are_likelier_than_under_single_words(spark):
    docs = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet")
    scored = likelihood.log_likelihood(docs, F.col("doc_id") % 7 != 2, VOCABULARY)
    score, base, n = scored.filter("not trains").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert n > 1000 and base < score < 0


def test_odd_rows(spark):
    rows = [(None, "a b", True), (1, "a b", True), (1, "a b", True), (2, None, None), (3, "y" * 3000, False), (4, "z " * 300_000, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean").selectExpr("*", "1 AS score", "2 AS row")
    got = likelihood.log_likelihood(docs, F.col("known"), VOCABULARY).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 3, 3), (1, 3, 3), (1, 3, 3), (2, 1, 1), (3, 2, 1), (4, 300_001, 1)]
    assert all(math.isfinite(r.score) and r.score < 0 and r.train_tokens == 9 for r in got)
    nothing = likelihood.log_likelihood(docs.filter("doc_id = 3"), F.lit(False), VOCABULARY).first()
    assert (nothing.n_known, nothing.train_tokens, nothing.base_score) == (0, 0, 0) and nothing.score < -1000
    assert likelihood.log_likelihood(docs.limit(0), F.col("known"), VOCABULARY).collect() == []
