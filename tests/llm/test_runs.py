import numpy as np
import pytest

from waterline.llm import runs
from waterline.llm.text import mix


def all_runs(words):
    """Every run, by comparing all words at every distance."""
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                part = words[start : end + period]
                if not any(part[shorter:] == part[:-shorter] for shorter in range(1, period)):
                    found.add((start, end + period, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words = rng.integers(0, int(rng.integers(1, 5)), int(rng.integers(0, 260)))
    for _ in range(int(rng.integers(0, 4))):
        if len(words) > 30:
            start = int(rng.integers(0, len(words) - 1))
            period = int(rng.integers(1, max(2, (len(words) - start) // 2 + 1)))
            for i in range(start, int(rng.integers(start, len(words)))):
                words[i] = words[start + (i - start) % period]
    return words


def test_equals_comparison_at_every_distance():
    rng = np.random.default_rng(5)
    texts = [repetitive_words(rng) for _ in range(150)]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found = runs.find_runs(mix(np.concatenate(texts).astype(np.uint64) + np.uint64(1)), owner)
    first = 0
    for text in texts:
        own = [(a - first, b - first, p) for a, b, p in found.tolist() if first <= a < first + len(text)]
        assert own == all_runs(text.tolist())
        first += len(text)


@pytest.mark.parametrize("size", [8, 64, 1024])
def test_block_distances_equal_comparison(size):
    rng = np.random.default_rng(size)
    values = np.tile(rng.integers(0, 3, size + 5), 6).astype(np.uint64)
    number, distance = runs.block_distances(values, np.array([0, 3]), size, size)
    expected = [(i, d) for i, a in enumerate((0, 3)) for d in range(size, 2 * size + 1) if (values[a : a + size] == values[a + d : a + d + size]).all()]
    assert list(zip(number.tolist(), distance.tolist())) == expected


def test_odd_rows(spark):
    chant = "go on " * 20
    rows = [(1, None), (2, ""), (3, chant), (3, chant), (4, "x\tA  b\n" + chant + "end"), (5, "a b c " * 60_000), (6, "a a a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS runs")
    got = {r.doc_id: ([tuple(x) for x in r["runs_"]], r.collapsed, r.runs) for r in runs.collapse_runs(docs).collect()}
    assert got == {
        1: ([], "", 7), 2: ([], "", 7), 3: ([(0, 40, 2)], "go on", 7), 4: ([(3, 43, 2)], "x A b go on end", 7),
        5: ([(0, 180_000, 3)], "a b c", 7), 6: ([], "a a a", 7),
    }
    assert runs.collapse_runs(docs).count() == len(rows)
    assert runs.collapse_runs(docs.limit(0)).collect() == []
