import corpus_pipeline


def test_near_duplicates_of_four_fifths_are_dropped(spark):
    # 100 shingles of five words each; a change at the end leaves 90 of 110 in common.
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:94] + [f"x{i}" for i in range(10)])),
            (3, " ".join(words[:84] + [f"y{i}" for i in range(20)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]
