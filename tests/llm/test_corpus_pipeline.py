import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, table, tmp_path):
    item = " ".join(f"question{i} about{i}" for i in range(12))
    texts = ["Some plain text number %d with its own words %s" % (i, " ".join(str(i * j) + "w" for j in range(40))) for i in range(8)]
    rows = [(i, t, "en", "src1") for i, t in enumerate(texts)]
    rows += [(20, texts[0].upper(), "en", "src2"), (21, None, "en", "src1"), (22, "12 34", None, None), (23, "before " + item, "en", "src1")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table(rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table([]).columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left == [{*range(8), 20, 23}, {*range(8), 23}, set(range(8))]
    stream = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in stream} <= set(range(8)) and sum(r.n_tokens for r in stream) > 0


def test_odd_ids_and_empty_tables(spark, table, tmp_path):
    texts = ["Text number %d with words of its own: %s" % (i, " ".join(f"{i * j}w" for j in range(40))) for i in range(6)]
    ids = [None, None, 3, 3, 4, 5]
    spark.createDataFrame([(1, "a question that no text holds")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for docs, expected in ((table([(i, t, "en", "src1") for i, t in zip(ids, texts)]), ids), (table([]), [])):
        for _, stage in corpus_pipeline.STAGES[:4]:
            docs = stage(spark, docs, str(tmp_path))
            # The budget of the mix ends in the last document at the latest, so all are used.
            assert sorted(map(str, {r.doc_id for r in docs.collect()})) == sorted(map(str, set(expected)))
            assert len({r.text for r in docs.collect()}) == len(expected)
