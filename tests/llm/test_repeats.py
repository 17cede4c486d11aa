import random
import re
from collections import defaultdict

import numpy as np
import pytest

from concierge.llm import repeats
from concierge.llm.suffix_dedup import remove_repeated_strings
from concierge.llm.suffixes import suffix_array
from concierge.llm.window_dedup import remove_repeated_windows


def cover(sizes, places, length, keep_first):
    """Covered symbols per document, from window content -> its places."""
    gone = [np.zeros(n, bool) for n in sizes]
    for found in places.values():
        for doc, at in sorted(found)[1:] if keep_first else found if len(found) > 1 else []:
            gone[doc][at : at + length] = True
    return gone


def brute_strings(texts, length):
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, d in enumerate(data):
        for at in range(len(d) - length + 1):
            places[d[at : at + length]].append((i, at))
    for i, (d, gone) in enumerate(zip(data, cover(map(len, data), places, length, True), strict=True)):
        spans = len(re.findall(b"\x01+", gone.tobytes()))
        yield i, bytes(b for b, g in zip(d, gone, strict=True) if not g), len(d), int(gone.sum()), spans


def brute_windows(texts, length):
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    places = defaultdict(list)
    for i, w in enumerate(words):
        for at in range(len(w) - length + 1):
            places[tuple(w[at : at + length])].append((i, at))
    for i, (w, gone) in enumerate(zip(words, cover(map(len, words), places, length, False), strict=True)):
        yield i, " ".join(x for x, g in zip(w, gone, strict=True) if not g).encode(), len(w), int(gone.sum())


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé中") for _ in range(rng.randrange(1, 12)))
    text = lambda n: rng.choice([" ", "\n", "  "]).join(word() for _ in range(n))
    shared = [text(rng.randrange(10, 90)) for _ in range(6)]
    texts = [" ".join(rng.choice([*shared, text(rng.randrange(40))]) for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    texts += [shared[0]] * 20 + ["a " * 200, "a" * 500, "ab" * 300, None, "", " ", text(3000)]
    for _ in range(30):  # near copies
        t = list(texts[3])
        t[rng.randrange(len(t))] = "#"
        texts.append("".join(t))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 2])
def test_removed_parts_equal_brute_force(make_docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "TEXT_PER_TASK", 20_000)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 3_000)
    monkeypatch.setattr(repeats, "COMPARED_BYTES", 5_000)
    texts = corpus(4)
    docs = make_docs(texts).repartition(5)
    strings = remove_repeated_strings(docs, 100).collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in strings) == list(brute_strings(texts, 100))
    windows = remove_repeated_windows(docs, 35).collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in windows) == list(brute_windows(texts, 35))


def test_crowded_windows_of_documents_with_large_ids(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 2)
    texts, first = corpus(4), 1 << 60
    rows = remove_repeated_strings(make_docs(texts, first), 100).collect()
    assert sorted((r[0] - first, bytes(r[1]), *r[2:]) for r in rows) == list(brute_strings(texts, 100))


def test_repeated_rows_missing_ids_and_no_rows(make_docs, spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = make_docs([text]).union(make_docs([text])).union(spark.createDataFrame([(None, text, 1, "", 1)], make_docs([]).schema))
    for remove in (remove_repeated_strings, remove_repeated_windows):
        rows = remove(docs).collect()
        assert len(rows) == 3 and all(r["n_removed"] == 0 for r in rows)
        assert remove(make_docs([])).count() == 0


def test_suffix_arrays_are_sorted():
    rng = random.Random(1)
    for _ in range(300):
        letters = rng.choice([1, 2, 3, 26])
        text = bytes(rng.randrange(letters) + 97 for _ in range(rng.randrange(60))) * rng.choice([1, 1, 3])
        array = suffix_array(np.append(np.frombuffer(text, np.uint8).astype(np.int64), 0))
        assert array.tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:])
