import corpus_pipeline
from tests.conftest import tables


def test_near_copies_of_four_fifths_go(spark):
    words = [f"w{i}" for i in range(104)]
    # One changed word in the middle changes 5 of 100 shingles; two give a similarity of 90 / 110 = 0.82.
    changed = [f"new{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {1, 3}


def test_stages_keep_good_documents_once(spark, scratch):
    folder = tables("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{i}")
        after = spark.read.parquet(f"{scratch}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
        if i == 0:
            ids = {r.doc_id for r in after.collect()}
            assert sum(d in ids for d, good in labels.items() if good) >= 0.97 * sum(labels.values())
        docs = after
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] >= kept[3] > 0 and kept[5] >= kept[4] > 0
