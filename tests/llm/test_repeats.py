import hashlib
import random
import re

from waterline.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    """Kept words per row, comparing every window with every earlier one."""
    seen, out = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if seen.setdefault(key, (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_rows():
    """Invented texts: shared passages at odd places, near copies, repeats within a text, odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}é"[: rng.randint(2, 5)] + str(i) for i in range(400)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(15, 60))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            piece = rng.choice(passages)
            a = rng.randint(0, 10)
            words[at:at] = piece[a : a + rng.randint(5, 60)]
        if i % 7 == 3 and rows:
            words = WORD.findall(rows[rng.randrange(len(rows))][1] or "")
            if words:
                words[rng.randrange(len(words))] = "changed"
        rows.append((i * 3 + 1, rng.choice([" ", "\n", " \t "]).join(words)))
    return [*rows, (2, None), (5, ""), (8, " \n"), (11, "again and " * 60), (14, "same " * 90), (17, "same " * 90)]


def test_matches_comparing_every_window(spark):
    rows = made_up_rows()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for window in (20, 12):
        got = repeats.remove_repeats(docs, window=window, keep_space=False)
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == brute_force(rows, window)


def test_keeps_layout_extra_columns_and_odd_rows(spark):
    line = " ".join(f"a{i}" for i in range(25))
    rows = [(1, f"Head\n\n{line}\nEnd", "x", 1), (2, f"Own  words\n{line} after\tthis", "y", 2), (3, None, None, 3),
            (4, "kept\n as is ", "z", 4), (None, "no id", "n", 5), (2, "another text", "y", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int")
    got = {(r.doc_id, r.spans, r.text, r.n_removed) for r in repeats.remove_repeats(docs).collect()}
    assert got == {
        (1, "x", f"Head\n\n{line}\nEnd", 0), (2, "y", "Own  words after\tthis", 25), (3, None, None, 0),
        (4, "z", "kept\n as is ", 0), (None, "n", "no id", 0), (2, "y", "another text", 0),
    }


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digest_of_stored_documents(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in repeats.without_repeats(spark, str(tmp_path)).collect()}
    assert got == {d: hashlib.sha256(kept.encode()).hexdigest() for d, _, _, kept in brute_force(rows, 20)}
