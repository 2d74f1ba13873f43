"""The corpus pipeline on odd rows: every stage hands on the columns of documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "no such passage here")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in mixed.collect()}
    assert mixed.columns == docs.columns
    assert ids and not ids & {100, 101, 201, 300, 301, 302, 303, 401}
