"""The corpus pipeline from start to end on a small made-up folder."""

import corpus_pipeline

from .conftest import prose


def test_every_stage_takes_effect(spark, make_docs, scratch):
    passage = prose(900, 20)
    # insults, a benchmark passage and a credential, all made up for the test
    special = {0: prose(0, 80) + " you idiot clown", 1: prose(1, 80) + " " + passage, 2: prose(2, 80) + " token=abcdef0123456789", 4: prose(3, 80), 5: None}
    texts = [special.get(i, prose(i, 80)) for i in range(40)]
    make_docs(texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 0, int(i == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(set(range(40)) - set(rows)) == [0, 1, 4]
    assert rows[2]["text"].endswith("[secret]") and "abcdef" not in rows[2]["text"]
    assert all(rows[i]["text"] == texts[i] for i in rows if i != 2)
    assert rows[5]["token_ids"] == [] and len(rows[6]["token_ids"]) > 80
