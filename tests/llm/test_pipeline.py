import corpus_pipeline


def test_stages_keep_columns_and_pass_on_what_they_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept[0] > kept[1] == kept[2] > kept[3] > kept[4] > 0.8 * kept[0]
    wrong_length = docs.where("n_chars != char_length(text)")
    assert wrong_length.count() == 0
    result = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in result.collect()} == {r.doc_id for r in docs.collect()}
