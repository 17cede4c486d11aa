"""Byte-pair encoding and decoding of whole texts.

``BpeModel`` reads a byte-level BPE tokenizer file once on the driver.
``Encoder`` runs inside tasks: words that it has not met are merged together,
all in one flat symbol array. Each pass looks up every adjacent pair by binary
search in the sorted pair keys and merges each word's lowest-ranked pair, until
no word has a known pair left.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from concierge.llm.tables import documents

# How the vocabulary's tokenizer splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 500_000
_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary:
    itself where printable, else the next free one from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class BpeModel:
    byte_ids: np.ndarray  # id of each single byte
    pair_keys: np.ndarray  # left id << 32 | right id, sorted
    pair_ranks: np.ndarray
    pair_ids: np.ndarray  # id of the merged pair
    token_bytes: tuple[bytes, ...]
    special: dict[str, int]
    joined: np.ndarray  # by first byte << 8 | second: whether any token holds the two in a row

    @classmethod
    def read(cls, path: str) -> BpeModel:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = byte_characters()
        tokens = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            tokens[i] = token.encode() if token in special else bytes(to_byte[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        ids = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        byte_ids = np.array([vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])], dtype=np.int64)
        joined = np.zeros(1 << 16, bool)
        for token in tokens:
            data = np.frombuffer(token, np.uint8).astype(np.int64)
            joined[data[:-1] << 8 | data[1:]] = True
        return cls(byte_ids, keys[order], order, ids[order], tuple(tokens), special, joined)


def merge_words(model: BpeModel, words: list[bytes]) -> list[bytes]:
    """The token ids of each (non-empty) word, as little-endian unsigned
    32-bit integers.

    Bytes that no token holds in a row never merge, so words are merged in parts
    between them. Without that, a pass over a very long word would settle only one
    of its pairs."""
    if not words:
        return []
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    symbols = model.byte_ids[data]
    owner = np.repeat(np.arange(len(words)), lengths)
    first = np.append(True, (owner[1:] != owner[:-1]) | ~model.joined[data[:-1] << 8 | data[1:]])
    owner = owner[first]
    word = np.cumsum(first) - 1  # the part that each symbol is in
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(model.pair_keys, keys), len(model.pair_keys) - 1)
        known = (model.pair_keys[at] == keys) & (word[:-1] == word[1:])
        rank = np.append(np.where(known, model.pair_ranks[at], _NO_RANK), _NO_RANK)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(word)))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        finished = lowest == _NO_RANK
        done.append((word[finished], symbols[finished]))
        left = (rank == lowest) & ~finished
        # Of overlapping pairs (a run of one symbol), take every other one.
        index = np.arange(len(left))
        run_start = np.maximum.accumulate(np.where(left & ~np.append(False, left[:-1]), index, 0))
        left &= (index - run_start) % 2 == 0
        merged = np.flatnonzero(left)
        symbols = symbols.copy()
        symbols[merged] = model.pair_ids[at[merged]]
        keep = ~finished
        keep[merged + 1] = False
        symbols, word = symbols[keep], word[keep]
    word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    ids = symbols[np.argsort(word, kind="stable")].astype("<u4").tobytes()
    ends = (4 * np.cumsum(np.bincount(owner[word], minlength=len(words)))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Encodes texts, remembering the words met so far (a bounded number)."""

    def __init__(self, model: BpeModel):
        self.model = model
        self.split = regex.compile(SPLIT).findall
        self.special = re.compile("(" + "|".join(map(re.escape, model.special)) + ")") if model.special else None
        self.words: dict[str, bytes] = {}  # ids of a split word
        self.chunks: dict[str, bytes] = {}  # ids of a space and the text up to the next one

    def _learn(self, chunks: set[str], heads: dict[str, list[str]]) -> None:
        """Adds new ``chunks``, and the pieces of ``heads``. A chunk of letters
        is one word with its space; others are split first."""
        plain = [c for c in chunks if c.isalpha()]
        split = {c: self.split(" " + c) for c in chunks if not c.isalpha()}
        pieces = list(set().union(*split.values(), *heads.values()) - self.words.keys())
        encoded = [b" " + c.encode() for c in plain] + [p.encode("utf-8", "replace") for p in pieces]
        ids = merge_words(self.model, encoded)
        self.chunks.update(zip(plain, ids[: len(plain)], strict=True))
        self.words.update(zip(pieces, ids[len(plain) :], strict=True))
        self.chunks.update({c: self._joined(p) for c, p in split.items()})

    def _joined(self, pieces: list[str]) -> bytes:
        return b"".join([self.words[p] for p in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
        parts = [self._parts(t) for t in texts]
        chunked = [[_chunks(p) for p in ps[::2]] for ps in parts]
        new = set().union(*(c[1:] for cs in chunked for c in cs)) - self.chunks.keys()
        heads = {c[0]: self.split(c[0]) for cs in chunked for c in cs}
        self._learn(new, heads)
        out = []
        for ps, cs in zip(parts, chunked, strict=True):
            ids = [self._joined(heads[c[0]]) + b"".join(map(self.chunks.__getitem__, c[1:])) for c in cs]
            for i, token in enumerate(ps[1::2]):
                ids[i] += self.model.special[token].to_bytes(4, "little")
            out.append(b"".join(ids))
        return out

    def _parts(self, text: str) -> list[str]:
        """Ordinary texts and, between them, special tokens."""
        return self.special.split(text) if self.special else [text]

    def decode(self, ids: bytes) -> str:
        tokens = self.model.token_bytes
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


_WIDE_SPACE = regex.compile(r"\s\s")
_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


def _chunks(text: str) -> list[str]:
    """``text`` cut at lone spaces, where a new word always begins."""
    if _WIDE_SPACE.search(text) or text[:1] == " " or text[-1:] == " ":
        return _LONE_SPACE.split(text)
    return text.split(" ")


_encoders: dict[int, Encoder] = {}


def encoder(model: BpeModel) -> Encoder:
    """This process's encoder for ``model``; later tasks find its words."""
    key = hash((len(model.token_bytes), model.pair_keys.tobytes(), model.pair_ranks.tobytes()))
    if key not in _encoders:
        _encoders[key] = Encoder(model)
    return _encoders[key]


def slices(texts: list[str], size: int = 4_000_000) -> Iterator[slice]:
    """Consecutive slices of about ``size`` characters of text each."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= size:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_texts(docs: DataFrame, model: BpeModel) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded``, the
    text that those ids decode to, for each row of ``docs`` (columns doc_id
    and text; others are ignored). A null or empty text has no ids; repeated rows
    are encoded each; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for s in slices(texts):
                ids = own.encode(texts[s])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[s], "ids": ids, "decoded": map(own.decode, ids)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text per row, with
    the same rules as ``encode_texts``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for s in slices(texts):
                ids = own.encode(texts[s])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[s],
                    "n_tokens": [len(i) // 4 for i in ids],
                    "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                    "decoded_sha256": [hashlib.sha256(own.decode(i).encode()).hexdigest() for i in ids],
                })

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(run, schema)
