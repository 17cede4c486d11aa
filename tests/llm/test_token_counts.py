import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from concierge.llm.token_counts import Merges, TextCounter, character_kinds, count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def counter(path):
    return TextCounter(Merges.read(path), character_kinds())


ODD = [
    "", None, " ", "\n\t x  　y", "it's I'll '' 's  's\n's we'd'll 'r 're 'rest 'v've 'l'll 'lo !'s ''s", "'", "'r", "'L",
    "<|endoftext|>x <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "1234 ٣٤ ½ x1y2", "STRASSE ΣΑΣ İstanbul é ﬁ 각 각",
    "😀👩‍👩‍👧 é \x00 end", "a" * 3000, "ab" * 900 + "'s", "=" * 500 + "x", "don't!'t ", "x\n" * 300, "中文字符 テスト हिन्दी",
]


def test_counts_equal_the_tokenizers_library(make_docs, path, library):
    found = {r["doc_id"]: r for r in count_tokens(make_docs(ODD + ODD), path, limit=5).collect()}
    assert len(found) == 2 * len(ODD)
    for i, text in enumerate(ODD + ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_tokens"], found[i]["over_limit"]) == (n, n > 5), text
        assert found[i]["n_bytes"] == len((text or "").encode())


def test_any_text(counter, library):
    @settings(max_examples=600, deadline=None)
    @given(st.lists(st.text(alphabet=st.sampled_from("abtehlrvs'T1 \n\t.,!é中ΣÅ̊-_"), max_size=40), min_size=1, max_size=4))
    def check(texts):
        expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
        assert counter.count(texts).tolist() == expected

    check()


def test_random_words_and_lost_states(counter, library, monkeypatch):
    monkeypatch.setattr("concierge.llm.token_counts.KNOWN_STATES", 500)
    draw = np.random.default_rng(3)
    for letters in ("aeinorst", "abcdefghijklmnopqrstuvwxyz", "aab", "-=_"):
        texts = ["".join(draw.choice(list(letters), n)) for n in (3, 8, 20, 50, 5000)]
        assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_every_code_point(counter, library):
    points = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["x".join(points[i : i + 64]) for i in range(0, len(points), 64)]
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    wrong = [i for i, n in enumerate(counter.count(texts)) if n != expected[i]]
    assert len(wrong) <= 3, wrong  # characters newer than Python's tables


def test_empty_table_and_other_formats(make_docs, path, bpe_path):
    assert count_tokens(make_docs([]), path).count() == 0
    with pytest.raises((ValueError, TypeError, KeyError)):
        Merges.read(bpe_path)
