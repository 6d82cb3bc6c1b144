"""The corpus pipeline keeps clean documents and packs them all."""

import corpus_pipeline
from fleetlens.llm.quality import learn_quality, score_quality


def test_stages_on_a_small_table(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_mid)
        assert docs.columns == documents.columns
        docs = docs.persist()
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.6 * documents.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_mid)
    assert packed.select("doc_id").distinct().count() == kept[-1]


def test_what_the_classifier_rejects_goes(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    net = learn_quality(documents, spark.read.parquet(f"{sf_mid}/labels.parquet"))
    kept = corpus_pipeline.good_quality(spark, documents, sf_mid)
    assert kept.count() == score_quality(documents, net).where("quality_score >= 0.5").count()


def test_stages_on_odd_and_empty_tables(spark, odd_documents, sf_small):
    odd = odd_documents.select("doc_id", "text", "lang")
    for docs in (odd, odd.where("false")):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf_small).persist()
            docs.count()
