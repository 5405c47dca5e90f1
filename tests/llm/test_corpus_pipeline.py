"""The chained stages from documents to shards."""

from __future__ import annotations

import corpus_pipeline
from promoscope.sources.tables import read_table


def test_stages_keep_clean_documents_and_their_columns(spark):
    words = [[f"t{i}w{j}" for j in range(60)] for i in range(6)]
    item = " ".join(f"q{j}" for j in range(30))
    texts = [" ".join(w) for w in words] + [" ".join([*words[0][:-1], "other"]), f"{' '.join(words[5][:9])} {item} end", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", "mine") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, extra string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7, 8, 9]


def test_whole_run_over_documents(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir).collect()
    ids = {r["doc_id"] for r in read_table(spark, small_dir, "documents").select("doc_id").collect()}
    assert {r["doc_id"] for r in result} <= ids
    assert len({r["doc_id"] for r in result}) > len(ids) / 2
    assert {r["shard"] for r in result} <= set(range(16))
