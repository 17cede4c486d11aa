import math

import numpy as np

from concierge.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, cell string, shard string"


def brute_force(rows, queries, k):
    good = {i: np.array(v, float) for i, v in rows}
    out = {}
    for q in queries:
        near = sorted((math.sqrt(((good[q] - v) ** 2).sum()), i) for i, v in good.items() if i != q)
        out[q] = [i for _, i in near[:k]]
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.normal(size=16).astype("f4").tolist()) for i in range(3000)]
    vectors += [(3000 + i, vectors[0][1]) for i in range(300)]  # copies of one vector
    bad = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x", None) for i, v in vectors] + [(5000 + i, v, "x", None) for i, v in enumerate(bad)], SCHEMA)
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(found[r["query_id"]]) and r["vec_id"] < 5000
    want = brute_force(vectors, [i for i, _ in vectors if i % 50 == 0], 10)
    assert found.keys() == want.keys() and all(len(v) == 10 for v in found.values())
    hits = sum(len({*found[q]} & {*want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    assert found[3050] == want[3050] == [0, *range(3000, 3009)]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0], None, None) for i in range(4)], SCHEMA)
    assert [r["vec_id"] for r in nearest_neighbours(few, few.filter("vec_id = 0")).orderBy("rank").collect()] == [1, 2, 3]
    assert nearest_neighbours(few.limit(0), few).count() == 0
