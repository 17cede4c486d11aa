import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from concierge.llm.bpe import Encoder, encode_texts, encoding_digests

ODD = [
    "", None, " ", "  ", "\n\n x", "aaaaaaaaaaaaa", "it's I'll '' 's  's\n's we'd'll", "<|endoftext|>x <|endoftext|>",
    " \n a  b\t c 　 d", "😀 é \x00 end ", "don't!'t ", "a" * 3000 + " " + "ab" * 400, "x\n", "1 2  3 \r\n\r\n4",
]


def test_ids_and_text_equal_the_tokenizers_library(make_docs, bpe_path, bpe_model):
    library = Tokenizer.from_file(bpe_path)
    docs = make_docs(ODD + ODD)
    encoded = {r["doc_id"]: r for r in encode_texts(docs, bpe_model).collect()}
    digests = {r["doc_id"]: r for r in encoding_digests(docs, bpe_model).collect()}
    assert len(encoded) == len(digests) == 2 * len(ODD)
    for i, text in enumerate(ODD + ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoded[i]["ids"], "<u4").tolist() == ids
        assert encoded[i]["decoded"] == library.decode(ids, skip_special_tokens=False) == (text or "")
        assert digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(encoded[i]["ids"]).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_any_text_round_trips(bpe_path, bpe_model):
    library, own = Tokenizer.from_file(bpe_path), Encoder(bpe_model)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from("abtehls'T1 \n\t.,!é中  "), max_size=40))
    def check(text):
        ids = own.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text

    check()


def test_empty_table(make_docs, bpe_model):
    assert encoding_digests(make_docs([]), bpe_model).count() == 0


def test_very_long_words(bpe_path, bpe_model):
    """Without blanks, as in encoded data or some scripts."""
    library, own, draw = Tokenizer.from_file(bpe_path), Encoder(bpe_model), np.random.default_rng(1)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCdef0123+/", "中文字符的长句子没有空格", "ab"):
        text = "".join(draw.choice(list(letters), 40_000))
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
