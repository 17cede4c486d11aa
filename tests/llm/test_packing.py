import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from concierge.llm.bpe import Encoder
from concierge.llm.packing import pack_documents, places, plan_rests


def check_packed(rows, texts, model, window):
    """Every id lies in one piece, sequences have no gaps; returns the padding."""
    ids = [np.append(np.frombuffer(i, "<u4"), 0).astype("<u4") for i in Encoder(model).encode([t or "" for t in texts])]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(part.tobytes()) and r["doc_tokens"] == len(ids[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for groups, ends in ((pieces, {i: len(x) for i, x in enumerate(ids)}), (sequences, {})):
        for key, spans in groups.items():
            at = 0
            for start, n in sorted(spans):
                assert start == at
                at += n
            assert at == ends.get(key, at)
    assert len(pieces) == len(texts)
    sizes = [sum(n for _, n in s) for s in sequences.values()]
    assert max(sizes, default=0) <= window
    return sum(window - n for n in sizes if n & (n - 1))


@pytest.mark.parametrize("kind", ["mixed", "one length", "empty texts", "none"])
def test_each_id_once_and_no_padding(make_docs, bpe_model, kind):
    rng = random.Random(5)
    texts = {
        "mixed": [" a" * rng.choice([0, 3, 40, 63, 64, 65, 200, rng.randrange(300)]) for _ in range(300)] + [None, ""],
        "one length": [" a" * 49] * 101,
        "empty texts": [None, "", ""],
        "none": [],
    }[kind]
    rows = pack_documents(make_docs(texts), bpe_model, window=64).collect()
    assert check_packed(rows, texts, bpe_model, 64) == 0


def test_plan_fills_most_windows_without_cuts():
    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.integers(1, 1024, 50_000), minlength=1024)
    plan = plan_rests(histogram)
    total = (histogram * np.arange(1024)).sum()
    assert plan.filled * 1024 + plan.line == total
    assert plan.line < 0.1 * total
    assert all(n == length for length in (1, 500, 1023) for _, n, _, _ in places(plan, length, 0))


def test_very_long_white_space(make_docs, bpe_path, bpe_model):
    """Whose length the fast encoder cannot take; ids equal the library's."""
    texts = ["a" + " " * 3_000_000 + "b", "\n" * 1_500_000, "x" + "\t \n" * 500_000, "plain"]
    library = Tokenizer.from_file(bpe_path)
    rows = pack_documents(make_docs(texts), bpe_model).collect()
    for i, text in enumerate(texts):
        ids = np.append(library.encode(text, add_special_tokens=False).ids, 0).astype("<u4")
        own = [r for r in rows if r["doc_id"] == i]
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
