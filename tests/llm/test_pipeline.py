import corpus_pipeline
from tests.llm.rows import BASE, documents


def test_stages_keep_the_columns_of_documents(spark, scratch):
    docs = documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(BASE.split()[:30]))], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(4, 0, 0), (5, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, scratch)
        assert current.schema.simpleString() == docs.schema.simpleString(), name
    left = {r.doc_id for r in current.collect()}
    assert left and not left & {6, 7, 9} and 10 in left
    mixed = {r.doc_id: r.copies for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(mixed) <= left and set(mixed.values()) <= {1, 2}
