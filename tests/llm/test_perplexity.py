from collections import Counter

import numpy as np
import pytest

from tests.conftest import tables
from waterline.llm import perplexity

ORDER, BITS = perplexity.ORDER, perplexity.BITS


def key(run):
    number = 0
    for c in run:
        number = number << BITS | ord(c) % (1 << BITS)
    return number


def plain_model(runs):
    """Discounts and Kneser-Ney counts per length of a list of character runs, with plain dictionaries."""
    levels = [Counter(runs)]
    for _ in range(ORDER - 1):
        levels.insert(0, Counter(run[1:] for run in levels[0]))
    discounts = []
    for level in levels:
        once = [max(1, sum(n == k for n in level.values())) for k in (1, 2, 3, 4)]
        y = once[0] / (once[0] + 2 * once[1])
        discounts.append([0, *(min(max(k - (k + 1) * y * once[k] / once[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))])
    return levels, discounts


def plain_probability(levels, discounts, run):
    p = 1 / (1 << BITS)
    for length in range(1, ORDER + 1):
        tail = run[-length:]
        after = {r: n for r, n in levels[length - 1].items() if r[:-1] == tail[:-1]}
        if after:
            d = discounts[length - 1]
            n = after.get(tail, 0)
            p = (n - d[min(n, 3)] + sum(d[min(m, 3)] for m in after.values()) * p) / sum(after.values())
    return p


def test_runs_are_rated_by_the_rest_of_the_corpus(spark):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("abcñж "), 60, p=[0.4, 0.2, 0.1, 0.1, 0.1, 0.1])) for _ in range(5)]
    runs = [t[i : i + ORDER] for t in texts for i in range(len(t) - ORDER + 1)]
    docs = spark.createDataFrame([("x", t) for t in texts] + [("y", "other words"), ("x", None)], "lang string, text string")
    got = {r.key: r for r in perplexity.kneser_ney(perplexity.count_sequences(docs)).filter("lang = 'x'").collect()}
    assert {k: r.n for k, r in got.items()} == {key(run): n for run, n in Counter(runs).items()}
    levels, discounts = plain_model(runs)
    # All symbols after a context share the whole probability.
    known = sum(plain_probability(levels, discounts, "abab" + c) for c in "abcñж ")
    assert known + (4096 - 6) * plain_probability(levels, discounts, "abab?") == pytest.approx(1)
    for run in set(runs):
        others = runs.copy()
        others.remove(run)
        expected = plain_probability(plain_model(others)[0], discounts, run)
        assert np.exp(got[key(run)].log_p) == pytest.approx(expected)


def test_counts_cover_every_text_and_no_run_joins_two(spark):
    rows = [(t, lang) for t, lang in [("abcde", "x"), ("abcdef", "x"), ("abcd", "x"), (None, "x"), ("Ж\t7你e", "y"), ("", "y")]]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    got = {(r.lang, r.key): r.n for r in perplexity.count_sequences(docs).collect()}
    assert got == {("x", key("abcde")): 2, ("x", key("bcdef")): 1, ("y", key("Ж 0你e")): 1}


def test_rare_runs_count_like_frequent_ones(spark, monkeypatch):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text", "lang").dropna()
    model = perplexity.kneser_ney(perplexity.count_sequences(docs)).cache()
    every = {r.doc_id: r.log_perplexity for r in perplexity.measure(docs, model).collect()}
    monkeypatch.setattr(perplexity, "FREQUENT", 1 << 10)
    joined = {r.doc_id: r.log_perplexity for r in perplexity.measure(docs, model).collect()}
    assert joined == pytest.approx(every, rel=1e-5)


def test_scrambled_letters_beyond_ascii_are_rejected(spark):
    # Invented texts: real Russian words in any order, and the same letters in random order.
    words = "вода озеро река лес гора город дом окно дорога поле время человек рука день жизнь слово место друг вопрос лицо".split()
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(words, 80)) for _ in range(320)]
    texts[300:] = ["".join(rng.permutation(list(t))) for t in texts[300:]]
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in perplexity.judge(docs).filter("kept").collect()}
    assert max(kept) < 300 and len(kept) > 285


def test_keeps_clean_documents(spark):
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    docs = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet")
    verdicts = perplexity.judge(docs).filter("not base_failed").join(labels, "doc_id").groupBy("quality").agg({"*": "count"}).collect()
    kept = perplexity.judge(docs).filter("kept").join(labels, "doc_id").groupBy("quality").agg({"*": "count"}).collect()
    share = {r[0]: r[1] for r in kept}
    total = {r[0]: r[1] for r in verdicts}
    assert share[1] > 0.98 * total[1] and share[0] < 0.6 * total[0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "", "x"), (2, "a b c d e f g h i j", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: (r.n_words, r.base_failed, r.kept) for r in perplexity.judge(docs).collect()}
    assert got == {1: (0, True, False), None: (0, True, False), 2: (10, False, True)}
    assert perplexity.judge(docs.limit(0)).collect() == []
