import os

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_whole_sequences_result(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    columns = docs.columns
    number = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf01), "test")
        assert docs.columns == columns
        assert 0.5 * number < docs.count() <= number
        number = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == number
