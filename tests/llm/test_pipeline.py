from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_over_a_small_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = docs.limit(1).select(*(F.lit(-1 if c == "doc_id" else None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
    docs = docs.unionByName(odd)
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = left.count()
        left = stage(spark, left, sf001).checkpoint()
        assert left.columns == docs.columns and 0 < left.count() <= before, name
    texts = [r["text"] or "" for r in left.select("text").collect()]
    assert any("[EMAIL]" in t for t in texts) and not any("@" in t and ".example.com" in t for t in texts)
    packed = corpus_pipeline.pack(spark, left, sf001)
    assert packed.select("doc_id").distinct().count() == left.count()
    assert corpus_pipeline.run(spark, sf001).count() > 0


def test_near_copies_from_four_fifths_on_are_dropped(make_docs, spark, sf001):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    other = lambda *places: " ".join("other" if i in places else w for i, w in enumerate(words))
    # Two changed words leave 90 of 110 shingles in common, three leave 85 of 115.
    docs = make_docs([other(), other(20, 60), other(10, 50, 90)])
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()) == [0, 2]


def test_missing_and_shared_ids(spark, sf001):
    """Made-up documents: rows without an id, and two texts under one id."""
    long = "the same long passage of more than one hundred bytes which stands in two documents at the same time, word for word "
    texts = [
        (None, "write to jane.roe@mail.example.com now"), (None, "nothing to see here"), (7, "a plain text without any data"),
        (7, "ask bob@mail.example.com"), (7, "first " + long), (7, long + "second"), (8, None), (8, ""), (9, "x " * 200_000),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts], schema)

    masked = [r["text"] for r in corpus_pipeline.mask_personal_data(spark, docs, sf001).collect()]
    assert sorted(map(str, masked)) == sorted(str(t).replace("jane.roe@mail.example.com", "[EMAIL]").replace("bob@mail.example.com", "[EMAIL]")
                                               for _, t in texts)
    cut = {r["text"] for r in corpus_pipeline.cut_repeated_strings(spark, docs, sf001).collect()}
    assert ("first " in cut) != ("second" in cut) and {"nothing to see here", None, "", texts[3][1]} <= cut
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(4), sf001).count() == 4
    accepted = corpus_pipeline.drop_poor_documents(spark, docs, sf001)
    assert accepted.columns == docs.columns and accepted.count() <= len(texts)


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0, name
