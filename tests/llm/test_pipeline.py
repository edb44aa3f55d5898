"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.conftest import sample
from tickstream.llm import mixing, packing, queries
from tickstream.session import new_run_dir


def test_stages_follow_each_other(spark):
    folder = sample("sf0.001")
    docs = queries.documents(spark, folder)
    before = {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        ids = Counter(r.doc_id for r in kept.collect())
        assert kept.columns == docs.columns and set(ids) <= before and max(ids.values()) == 1
        assert len(ids) > 0.7 * len(before)
        docs, before = kept, set(ids)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} <= before
    assert packed.groupBy("sequence_id").sum("length").toPandas()["sum(length)"].max() <= 4096


def test_sequences_follow_the_training_order(spark):
    # Made-up documents: one source fades out, the other fades in; one document takes several pieces.
    rows = [(i, "w " * (50 + i % 700 if i else 9000), "ab"[i % 2]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, schedules=((2.0, 0.0), (0.0, 2.0)), share=1.0)
    path = new_run_dir(spark, "ordered")
    copies = mixing.in_training_order(mixed)
    copies.write.option("maxRecordsPerFile", 400).parquet(path)
    packed = packing.pack_in_order(spark.read.parquet(path), queries.tokenizer_file("word_bpe_49k.json"), stretch=500).toPandas()

    assert packed["doc_id"].nunique() == copies.select("doc_id").distinct().count()
    sequences = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (sequences["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert sequences["length"].sum().max() <= 4096 and len(sequences) == packed["sequence_id"].max() + 1
    assert len(sequences) <= 1.03 * packed["length"].sum() / 4096 + 6

    positions = {r.doc_id: r.mix.positions[0] for r in mixed.collect() if len(r.mix.positions) == 1}
    order = packed.assign(position=packed["doc_id"].map(positions)).sort_values("sequence_id")["position"].dropna()
    assert order.iloc[:300].max() < 0.3 and order.iloc[-300:].min() > 0.7
