"""The chain of stages from documents to token sequences."""

import corpus_pipeline


def test_stages_keep_whole_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    count, columns = docs.count(), docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.dtypes == columns and 0 < docs.count() <= count, name
        count = docs.count()
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    assert set(packed.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
