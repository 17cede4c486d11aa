import random
import re

import pytest

from concierge.llm import near_duplicates as nd


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, percent=85):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(i, len(s), find(i), find(i) == i) for i, s in enumerate(sets)]


def corpus(seed, n):
    rng = random.Random(seed)
    words = lambda k: [f"w{rng.randrange(5000)}" for _ in range(k)]
    texts = [None, "", " \n", "one", "ONE", "one two", "É", "é", "a b c d e", "a b c d e f", "x " * 400]
    for _ in range(n):
        base = words(rng.choice([6, 12, 20, 40, 90, 104, 110, 130, 300]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(8)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(5000)}"
            copy = copy[: len(copy) - rng.randrange(1 + len(copy) // 10)]
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [nd.BLOCK, 5])
def test_components_equal_brute_force(make_docs, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    texts = corpus(3, 120)
    rows = nd.near_duplicates(make_docs(texts).repartition(4)).collect()
    assert sorted(tuple(r) for r in rows) == brute_force(texts)


@pytest.mark.parametrize("percent", [80, 70])
def test_lower_similarities_equal_brute_force(make_docs, percent):
    texts = corpus(4, 120)
    want = brute_force(texts, percent)
    assert want != brute_force(texts)
    assert sorted(tuple(r) for r in nd.near_duplicates(make_docs(texts).repartition(4), percent).collect()) == want


def test_repeated_rows_missing_ids_and_no_rows(make_docs, spark):
    text = "some words that are long enough"
    docs = make_docs([text, text]).union(make_docs([text])).union(spark.createDataFrame([(None, text, 1, "", 1)], make_docs([]).schema))
    rows = nd.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"], r["component_id"], r["kept"]) for r in rows) == [
        (False, 0, 0, True), (False, 0, 0, True), (False, 1, 0, False), (True, None, None, True)]
    assert nd.near_duplicates(make_docs([])).count() == 0
