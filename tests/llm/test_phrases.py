import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from concierge.llm.phrases import PACKED_COUNTS, _send_counts, collocations, summarise

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(docs, threshold, top):
    """The definition, over Python counters."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < threshold:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        found[lang, tuple(words)] = (a, *min(cuts))
    rows = []
    for (lang, words), (a, score, _, left, right) in found.items():
        holders = [f[0] for (other, w), f in found.items() if other == lang and len(w) == 3 and words in (w[:2], w[1:])]
        if len(words) == 3 or all(100 * f < 50 * a for f in holders):
            rows.append((lang, -score, -a, " ".join(words), left, right))
    ranks, result = Counter(), set()
    for lang, score, a, phrase, left, right in sorted(rows, key=lambda r: (*r[:3], r[3].encode())):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.add((lang, ranks[lang], phrase, -a, left, right, totals[lang], -score))
    return result


def rows(df):
    found = [tuple(r) for r in df.select(COLUMNS).collect()]
    assert len(found) == len(set(found))
    return set(found)


def make(spark, docs):
    schema = "doc_id long, text string, lang string, key long, a string, count long"
    return spark.createDataFrame([(i, t, lang, 1, "x", None) for i, (lang, t) in enumerate(docs)], schema)


def test_equals_plain_counting(spark):
    draw = np.random.default_rng(5)
    words = ["New", "york", "city", "é", "the", "of", "x,", "y.", "z\n", "\t", "", "straße", "a" * 20]
    docs = [
        (["en", "de", None, "und", ""][draw.integers(5)], " ".join(draw.choice(words, draw.integers(0, 60))))
        for _ in range(400)
    ]
    docs += [("en", None), ("en", ""), ("en", "new york " * 3000), ("fr", "only once")] + [("de", "guten tag liebe leute")] * 12
    expected = plain_collocations(docs, 10, 20)
    assert rows(collocations(make(spark, docs), threshold=10, top=20)) == expected
    assert {r[0] for r in expected} == {"en", "de", "und", ""}


def test_missing_and_shared_ids(spark):
    docs = [("en", "red wine")] * 10 + [("en", "hot tea")] * 10
    odd = spark.createDataFrame([(None if i % 3 else 7, t, lang) for i, (lang, t) in enumerate(docs)],
                                "doc_id long, text string, lang string")
    assert rows(collocations(odd)) == plain_collocations(docs, 10, 2000)


def test_no_documents(spark):
    assert collocations(make(spark, [])).count() == 0
    assert collocations(make(spark, [("en", None)])).count() == 0


def test_counts_for_one_task_share_a_row(spark):
    """Rows sent grow with the tasks, not with the phrases, and lose no count."""
    docs = spark.range(0, 300, 1, 1).select(F.struct(F.col("id").alias("doc_id"), F.lit(7).cast("long").alias("seed")),
                                            F.expr("concat('w', id, ' and x', id)").cast("binary").alias("text"))
    sent = docs.mapInArrow(_send_counts(5), PACKED_COUNTS).collect()
    assert sorted(r["part"] for r in sent) == [0, 1, 2, 3, 4]
    keys = np.concatenate([np.frombuffer(r["keys"], np.int64) for r in sent])
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in sent])
    # 600 words of their own and "and", two pairs and one triple in each text, all words
    assert len(keys) == len(set(keys.tolist())) == 601 + 600 + 300 + 1
    assert counts.sum() == 900 + 600 + 300 + 900


def test_summary_keeps_everything_frequent():
    draw = np.random.default_rng(1)
    for _ in range(50):
        parts = [(np.unique(draw.zipf(1.3, 200) % 500), draw.integers(1, 5, 500)) for _ in range(12)]
        parts = [(k, c[: len(k)]) for k, c in parts]
        counts = Counter()
        for keys, found in parts:
            for k, c in zip(keys.tolist(), found.tolist(), strict=True):
                counts[k] += c
        capacity = sum(counts.values()) // 30 + 1
        kept = summarise(parts, capacity)
        assert len(kept) <= capacity
        assert {k for k, c in counts.items() if c >= 30} <= set(kept.tolist())


def test_counting_needs_little_memory_besides_the_texts():
    rng = np.random.default_rng(1)
    texts = [b" ".join(b"w%d" % i for i in rng.zipf(1.3, 20_000) % 100_000) for _ in range(120)]
    ids = pa.StructArray.from_arrays([pa.array(range(120), pa.int64()), pa.array([7] * 120, pa.int64())], ["doc_id", "seed"])
    tracemalloc.start()
    try:
        sent = sum(len(b) for b in _send_counts(4)([pa.record_batch([ids, pa.array(texts, pa.binary())], ["id", "text"])]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent >= 4 and peak < 220_000_000
