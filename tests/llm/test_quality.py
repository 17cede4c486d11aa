import numpy as np

from concierge.llm.quality import AttentionModel, fit_attention, held_out, score_documents, train_quality_model


def test_held_out_documents_are_told_apart(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_documents(docs, train_quality_model(docs, labels))
    assert scored.count() == docs.count()
    rows = scored.join(labels, "doc_id").filter(held_out()).select("quality", "predicted").collect()
    assert len(rows) > 50
    assert sum(r["quality"] == r["predicted"] for r in rows) >= 0.95 * len(rows)


def test_odd_rows_are_scored(spark, make_docs):
    docs = make_docs([None, "", " ", "x" * 3_000_000, "good text", "good text", "é" * 700])
    labels = spark.createDataFrame([(4, 1, None), (5, None, 1), (6, 0, 0), (6, 0, 0)], "doc_id long, quality int, text int")
    model = train_quality_model(docs, labels)
    rows = {r["doc_id"]: r for r in score_documents(docs, model).collect()}
    assert len(rows) == 7 and all(0 <= r["score"] <= 1 for r in rows.values())
    assert rows[0]["score"] == rows[1]["score"] and rows[4]["score"] == rows[5]["score"]
    assert score_documents(docs.limit(0), model).count() == 0
    assert isinstance(train_quality_model(docs.limit(0), labels), AttentionModel)


def test_attention_finds_the_one_bad_passage():
    rng = np.random.default_rng(2)
    passages = [rng.normal(0, 1, (9, 4)) for _ in range(600)]
    labels = (np.arange(600) % 2).astype(float)
    for p, good in zip(passages, labels, strict=True):
        if not good:
            p[rng.integers(9), 0] = 8.0
    model = fit_attention(passages[:500], labels[:500])
    first = np.arange(100) * 9
    x = np.concatenate(passages[500:])
    assert ((model.score(x, first) > 0.5) == labels[500:]).mean() > 0.95
    assert model.forward(x, first)["share"][x[:, 0] == 8.0].mean() > 0.2
