import duckdb
import pytest

from tests.conftest import tables
from waterline.llm import ranking


def expected(docs, items):
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    con.register("benchmark", items.toArrow())
    return sorted(con.execute(ranking.BENCHMARK_MATCHES_SQL).fetchall())


def found(docs, items):
    return sorted(map(tuple, ranking.best_matches(docs, items).collect()))


@pytest.mark.parametrize("postings, query_bytes", [(1 << 20, 1 << 22), (2000, 1500)])
def test_equals_plain_scoring_of_all_documents(spark, monkeypatch, postings, query_bytes):
    monkeypatch.setattr(ranking, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranking, "POSTINGS", postings)
    docs, items = (spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet") for name in ("documents", "benchmark"))
    got = found(docs, items)
    assert got and got == expected(docs, items)


def test_odd_rows(spark):
    rows = [(i, "Red fish, blue fish") for i in range(60)] + [(60, None), (61, ""), (62, "— ,.;"), (63, "blÜe red42 x_y"), (64, "fish " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS score", "1 AS query")
    items = spark.createDataFrame([(1, "RED fish"), (2, None), (3, "..."), (4, "blÜe"), (5, "BLüe X y y"), (6, "absent")], "item_id long, text string")
    got = found(docs, items)
    assert got == expected(docs, items)
    assert [r[2] for r in got if r[0] == 1][:3] == [0, 1, 2]
    assert found(docs.limit(0), items) == found(docs, items.limit(0)) == []


def test_repeated_items_are_searches_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "a")], "item_id long, text string")
    got = found(docs, items)
    assert [r[:3] for r in got] == [(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1)]
