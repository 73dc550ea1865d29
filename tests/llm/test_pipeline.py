"""The stages of the corpus pipeline on odd documents."""

import corpus_pipeline


def test_each_stage_acts_on_what_it_gets(spark, scratch):
    # Sentences and the insult "grumblok" are made up for this test.
    word = lambda i, j: f"w{i * 7919 % 1000}x{j * 104729 % 997}"
    texts = [" ".join(word(i, j) for j in range(40)) + (" grumblok" if i % 4 == 0 else "") for i in range(80)]
    item = " ".join(f"item{j}" for j in range(20))
    texts += [texts[1], f"{texts[2]} {item} {texts[3]}", None, ""]
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    expected = {i for i in range(80) if i % 4} | {82, 83}
    assert {r["doc_id"] for r in got.collect()} == expected
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_documents_with_null_and_repeated_ids_are_judged_one_by_one(spark, scratch):
    # All sentences are made up for this test.
    text = lambda name: " ".join(f"{name}{j}" for j in range(30))
    rows = [(None, text("a")), (None, text("b")), (5, text("c")), (5, text("c")), (5, text("d")), (None, text("e")), (4, text("e")), (9, text("e")),
            (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    named = docs.selectExpr("*", "'own' as row_key", "1 as component_id")
    again = corpus_pipeline.drop_near_duplicates(spark, named, scratch)
    assert again.columns == named.columns and {r["row_key"] for r in again.collect()} == {"own"}
    order = lambda found: sorted(found, key=str)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()]
    assert order(kept) == order([rows[i] for i in (0, 1, 2, 4, 6, 8)])
    spark.createDataFrame([(1, text("b")), (2, text("d"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [tuple(r) for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()]
    assert order(clean) == order([rows[i] for i in (0, 2, 3, 5, 6, 7, 8)])
