import random
import re

import pytest

from waterline.llm import blocks, graph, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(FOLD))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids, edges):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def brute_force(rows, percent):
    sets = {d: shingles(t) for d, t in rows if d is not None}
    ids = sorted(sets)
    edges = [
        (a, b) for i, a in enumerate(ids) for b in ids[i + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    label = smallest_reachable(ids, edges)
    return sorted((d, len(sets[d]), label[d], label[d] == d) for d in ids)


def made_up_rows():
    """Invented texts: families whose members differ from their parent in more and more words, and odd rows."""
    rng = random.Random(11)
    rows = []
    for family in range(25):
        base = [f"f{family}x{rng.randint(0, 500)}" for _ in range(rng.choice([4, 30, 90, 200]))]
        previous = base
        for member in range(rng.choice([1, 2, 30])):
            words = list(rng.choice([base, previous]))
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**9)}"
            previous = words
            rows.append((rng.randint(0, 10**9), " ".join(w.upper() if rng.random() < 0.1 else w for w in words)))
    return [*rows, (1, None), (2, ""), (3, "  \n"), (4, "one"), (5, "ONE"), (6, "É"), (7, "é")]


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_comparing_all_pairs(spark, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = brute_force(rows, percent)
    assert sum(not r[3] for r in expected) > 50
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs, percent).collect())) == expected


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (1, text)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (None, 3, None, True)]


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_pair_of_a_large_group_meets_once(spark):
    rows = spark.range(50).selectExpr("id % 2 as k", "id")
    met = {}
    for r in blocks.in_blocks(rows, ["k"], "id", rows_per_block=7).collect():
        met.setdefault((r.k, r.left, r.right), []).append(r)
    assert max(map(len, met.values())) < 25
    pairs = [
        (a.id, b.id) for (_, left, right), block in met.items() for a in block for b in block
        if a.id < b.id and (left == right or a.part != b.part)
    ]
    assert sorted(pairs) == [(a, b) for a in range(50) for b in range(a + 1, 50) if a % 2 == b % 2]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_random_graphs_and_paths(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + [(i, i + 1) for i in range(400, 440)]
    edges = [(a, b) for a, b in edges if a != b]
    got = {r.id: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == smallest_reachable({x for e in edges for x in e}, edges)
