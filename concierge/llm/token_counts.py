"""Token counts from transducers compiled out of a tokenizer file.

Two machines count the tokens of word-ending BPE vocabularies without building
tokens. The first cuts text into words: it has seven states, so every chunk of
text becomes a map from the state before it to the state after it, all chunks at
once. A parallel prefix scan composes the maps and gives each chunk its true
start. The second counts the tokens of one word. Its transitions carry how many
tokens a further byte adds (or takes away, where it joins earlier tokens). Its
states are made when a text first needs them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from concierge.llm.bpe import byte_characters, slices

CHUNK = 256
KNOWN_WORDS, KNOWN_STATES = 500_000, 200_000
WORD_END = "</w>"
#: How the vocabulary's tokenizer finds words in lower-case text. The rest, blanks, has no tokens.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# What a character means to the first machine: a blank, number, sign, apostrophe
# or letter. Letters that occur in 's, 't, 'm, 'd, 're, 've and 'll are apart.
BLANK, NUMBER, SIGN, APOSTROPHE, LETTER, STMD, R, V, L, E = range(10)
LETTERS = (LETTER, STMD, R, V, L, E)
# Its states: between words; in a word of letters; in one of signs; after an
# apostrophe that begins a word; after 'r, 'v and 'l, which may go on as 're, 've, 'll.
OUTSIDE, IN_LETTERS, IN_SIGNS, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L = range(7)
HERE, BEFORE = 1, 2  # a word starts at this character; one started at the one before


def word_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and word starts by state and kind of character."""
    after, starts = np.zeros((7, 10), np.uint8), np.zeros((7, 10), np.uint8)
    fresh = {BLANK: (OUTSIDE, 0), NUMBER: (OUTSIDE, HERE), SIGN: (IN_SIGNS, HERE), APOSTROPHE: (QUOTE, HERE)}
    fresh |= dict.fromkeys(LETTERS, (IN_LETTERS, HERE))
    signs = fresh | {SIGN: (IN_SIGNS, 0), APOSTROPHE: (IN_SIGNS, 0)}
    letters = fresh | dict.fromkeys(LETTERS, (IN_LETTERS, 0))
    late = {kind: (state, start | BEFORE) for kind, (state, start) in letters.items()}
    moves = {
        OUTSIDE: fresh,
        IN_LETTERS: letters,
        IN_SIGNS: signs,
        QUOTE: signs | {STMD: (OUTSIDE, 0), R: (QUOTE_R, 0), V: (QUOTE_V, 0), L: (QUOTE_L, 0)},
        QUOTE_R: late | {E: (OUTSIDE, 0)},
        QUOTE_V: late | {E: (OUTSIDE, 0)},
        QUOTE_L: late | {L: (OUTSIDE, 0)},
    }
    for state, row in moves.items():
        for kind, (target, start) in row.items():
            after[state, kind], starts[state, kind] = target, start
    return after, starts


def character_kinds() -> np.ndarray:
    """The kind of every code point, as the tokenizer's own patterns see it."""
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    every, mark = "".join(map(chr, points)), ""
    kinds = np.full(0x110000, SIGN, np.uint8)
    for pattern, kind in ((r"\s", BLANK), (r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        marked = normalizers.Replace(Regex(pattern), mark).normalize_str(every)
        found = np.frombuffer(marked.encode("utf-32-le"), "<u4") == ord(mark)
        found[ord(mark) - 0x800] = False
        kinds[np.array(points)[found]] = kind
    for letters, kind in (("'", APOSTROPHE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in letters]] = kind
    return kinds


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Where words start in a text, given the kind of each of its characters.
    The last one must be a blank."""
    after, starts = word_machine()
    states = len(after)
    chunks = -(-len(kinds) // CHUNK)
    columns = np.full(chunks * CHUNK, BLANK, np.uint8)
    columns[: len(kinds)] = kinds
    columns = np.ascontiguousarray(columns.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(states, dtype=np.uint8), (chunks, 1))
    for column in columns:
        maps = after[maps, column[:, None]]
    step = 1
    while step < chunks:  # maps[i] comes to span twice as many chunks up to i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.append(np.uint8(OUTSIDE), maps[:-1, OUTSIDE])
    found = np.empty((CHUNK, chunks), np.uint8)
    for i, column in enumerate(columns):
        found[i] = starts[state, column]
        state = after[state, column]
    found = found.T.ravel()[: len(kinds)]
    here = (found & HERE) > 0
    here[:-1] |= (found[1:] & BEFORE) > 0
    return np.flatnonzero(here)


@dataclass(frozen=True)
class Merges:
    """A BPE vocabulary over bytes whose last byte of a word is marked."""

    parts: dict[int, tuple[int, int]]  # the two tokens that a token is merged from
    ranks: dict[tuple[int, int], int]  # when two tokens merge
    born: dict[int, int]  # rank of the merge that makes a token
    children: dict[int, int]  # prefix tree of the vocabulary: node << 8 | byte -> node
    inner: dict[int, int]  # tree node -> token that does not end a word
    last: dict[int, int]  # tree node -> token that does
    special: tuple[str, ...]

    @classmethod
    def read(cls, path: str) -> Merges:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        check_format(spec)
        vocab: dict[str, int] = spec["model"]["vocab"]
        to_byte = byte_characters()
        children: dict[int, int] = {}
        inner, last = {}, {}
        for token, i in vocab.items():
            node = 0
            for c in token.removesuffix(WORD_END):
                node = children.setdefault(node << 8 | to_byte[c], len(children) + 1)
            (last if token.endswith(WORD_END) else inner)[node] = i
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        return cls(
            {c: (a, b) for a, b, c in pairs}, {(a, b): r for r, (a, b, _) in enumerate(pairs)},
            {c: r for r, (_, _, c) in enumerate(pairs)}, children, inner, last,
            tuple(t["content"] for t in spec["added_tokens"]),
        )

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are left as they are. Takes the merges
        inside both back, latest first, and looks for a moment when the symbols
        at the border would have merged instead."""
        left_until = right_until = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            left_born, right_born = self.born.get(left, -1), self.born.get(right, -1)
            if left_born == right_born == -1:
                return True
            if left_born > right_born:
                left, left_until = self.parts[left][1], left_born
            else:
                right, right_until = self.parts[right][0], right_born


def check_format(spec: dict[str, Any]) -> None:
    """Refuses tokenizer files of another kind than the machines are made for."""
    model, cut = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
    steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
    if (
        model["end_of_word_suffix"] != WORD_END or len(model["vocab"]) != 512 + len(model["merges"])
        or steps != ["NFC", "Replace", "Lowercase"] or cut[0]["pattern"] != {"Regex": WORDS}
    ):
        raise ValueError("not a lower-case BPE vocabulary with word ends")


class WordCounter:
    """Counts the tokens of single words.

    Tokens that could end at the next byte began somewhere in the last few. A
    state holds, for each such place, the token before it, the place in the
    vocabulary's prefix tree since then, and by how many tokens the text up to
    there is behind. Of the tokens that end at a byte, exactly one stays apart
    from the token before it, and that one is the encoding's."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[bytes, int] = {}
        self.forget()

    def forget(self) -> None:
        self.states: list[tuple[tuple[int, int, int], ...]] = [((-1, 0, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _added(self, state: int, byte: int, tokens: dict[int, int]) -> tuple[int, int, list[tuple[int, int, int]]]:
        """The token that ends at ``byte``, how many tokens it adds, and the
        places that stay open."""
        found = -1, 0
        still_open = []
        for before, node, behind in self.states[state]:
            node = self.merges.children.get(node << 8 | byte, -1)
            if node < 0:
                continue
            still_open.append((before, node, behind))
            token = tokens.get(node, -1)
            if token >= 0 and found[0] < 0 and (before < 0 or self._apart(before, token)):
                found = token, 1 - behind
        return *found, still_open

    def _apart(self, left: int, right: int) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > KNOWN_WORDS:
                self.apart.clear()
            known = self.apart[left, right] = self.merges.stay_apart(left, right)
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Compiles one transition: next state and tokens added."""
        token, added, still_open = self._added(state, byte, self.merges.inner)
        target = (*((before, node, behind + added) for before, node, behind in still_open), (token, 0, 0))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
        self.moves[state << 8 | byte] = number, added
        return number, added

    def count(self, word: bytes) -> int:
        if len(self.states) > KNOWN_STATES:
            self.forget()
        state = total = 0
        for byte in word[:-1]:
            move = self.moves.get(state << 8 | byte) or self._move(state, byte)
            state, total = move[0], total + move[1]
            if len(self.states) > 2 * KNOWN_STATES:  # within one very long word
                current = self.states[state]
                self.forget()
                state = self.numbers.setdefault(current, 1)
                self.states.append(current)
        return total + self._added(state, word[-1], self.merges.last)[1]


class TextCounter:
    def __init__(self, merges: Merges, kinds: np.ndarray):
        self.words = WordCounter(merges)
        self.kinds = kinds
        self.known: dict[str, int] = {}
        self.special = re.compile("|".join(map(re.escape, merges.special)) or "(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. Special tokens count as one each."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        parts = [self.special.split(t) for t in texts]
        counts = np.array([len(p) - 1 for p in parts], np.int64)
        lowered = [" ".join(map(normalised, p)) for p in parts]
        ends = np.cumsum([len(t) + 1 for t in lowered])
        whole = " ".join(lowered) + " "
        kinds = self.kinds[np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), "<u4")]
        starts = word_starts(kinds)
        if not len(starts):
            return counts
        blanks = np.flatnonzero(kinds == BLANK)
        stops = np.minimum(np.append(starts[1:], len(whole)), blanks[np.searchsorted(blanks, starts)])
        words = [whole[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
        for word in set(words) - self.known.keys():
            self.known[word] = self.words.count(word.encode("utf-8", "replace"))
        tokens = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return counts + np.diff(np.append(0, np.append(0, np.cumsum(tokens))[np.searchsorted(starts, ends)]))


def normalised(text: str) -> str:
    """Composed and lower-case, each character on its own (no final sigma)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


_counters: dict[tuple[str, float], TextCounter] = {}  # by tokenizer file; later tasks find its states


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of each row of ``docs``, for the tokenizer file at ``path``
    (lower-case BPE with word ends), which the driver reads.

    A null or empty text has no bytes and no tokens; repeated rows are counted
    each; texts of any length are read whole, in time proportional to their length;
    other columns are ignored; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast((Merges.read(path), character_kinds()))
    version = path, os.path.getmtime(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if version not in _counters:
            _counters.clear()
            _counters[version] = TextCounter(*shared.value)
        counter = _counters[version]
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for s in slices(texts):
                n = counter.count(texts[s])
                yield batch[["doc_id", "n_bytes"]].iloc[s].assign(n_tokens=n, over_limit=n > limit)

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", size, "text").mapInPandas(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
