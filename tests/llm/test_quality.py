import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.conftest import tables
from waterline.llm import quality
from waterline.llm.boosting import fit
from waterline.llm.statistics import counts

# Invented texts with repeated lines, repeated phrases and symbols.
TEXTS = [
    None, "", "one", "a b c d e a b c d e", "x\nx\n\nx \n x", "é é\n" * 3, "#$% <b> é*\n", "\n", "l1\nl2\nl1", "l1\nl2\nl1\n",
    "the same line\nthe same line", " ".join("abcdefgh") * 2, "a b c d e f\n" * 9,
]


def test_counts_match_counting_one_by_one():
    words, got = counts(pa.array(TEXTS))
    for i, text in enumerate(t or "" for t in TEXTS):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = text.split("\n")
        runs = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        expected = {
            "n_words": len(found), "word_chars": sum(map(len, found)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(bool(line.strip(" \t\r\v\f")) and line in lines[:k] for k, line in enumerate(lines)), "n_repeat_words": len(inside),
        }
        assert {k: int(v[i]) for k, v in got.items()} == expected, text


def test_trees_learn_a_rule_and_survive_one_label():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((fit(x[:1500], y[:1500]).score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert fit(x[:5], np.ones(5)).score(x[:2]).min() > 0.5
    assert len(fit(np.zeros((0, 3)), np.zeros(0)).score(x)) == 2000


def test_held_out_documents_are_told_apart(spark):
    scored = quality.document_quality(spark, tables("sf0.1"))
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    share = {
        r.quality: r.right for r in scored.filter("held_out").join(labels, "doc_id").groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    }
    assert share[0] > 0.9 and share[1] > 0.97


def test_odd_rows_get_scores(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (None, "", 1.0), (1, "word", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (5, 1)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scored) == 3 and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).collect() == []
