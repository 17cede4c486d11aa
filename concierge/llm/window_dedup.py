"""Removal of word sequences that occur more than once in the corpus.

Every word in a window of 35 consecutive words that also starts anywhere else
is removed, first occurrence included. Windows grow level by level: only those
that repeat at one length are extended to twice that length, until none is left
or the full length is reached. The first level looks at one short window for
each stretch of text and settles most of the corpus; see ``repeats``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from concierge.llm.arrays import Texts, mix, word_hashes, word_spans
from concierge.llm.repeats import Windows, covered, repeated_runs, with_runs

LENGTH = 35


def _symbols(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_spans(t)
    return word_hashes(t.data, starts, ends), np.searchsorted(starts, t.offsets)


def _one(text: bytes) -> Texts:
    return Texts(pa.array([0]), np.frombuffer(text, np.uint8), np.array([0, len(text)]))


def _body(text: bytes) -> np.ndarray:
    return _symbols(_one(text))[0]


def _repeat(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which] > 1


def repeated_starts(words: np.ndarray, offsets: np.ndarray, length: int, first_level: int = 4) -> np.ndarray:
    """Marks each word in the segments of ``words`` that begins a window of
    ``length`` words, within its segment, that begins elsewhere too."""
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    level, keys, alive = 1, words.copy(), np.flatnonzero(room >= length)
    while level < length and len(alive):
        step = min(level, length - level)
        longer = mix(keys[:-step] * np.uint64(3) ^ mix(keys[step:] + np.uint64(level))) if len(keys) > step else keys[:0]
        keys = np.append(longer, np.zeros(step, np.uint64))
        level += step
        if level >= min(first_level, length):
            alive = alive[_repeat(keys[alive])]
    marked = np.zeros(len(words), bool)
    marked[alive] = True
    return marked


def remove_repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining words, joined by one space),
    ``n_words`` and ``n_removed`` for every row of ``docs`` (doc_id and text;
    other columns are ignored).

    A null text has no words. Rows without a doc_id are kept whole and make
    nothing else a repeat. Exactly repeated rows are one document."""
    windows = Windows(length, (length + 1) // 2, False, _symbols)
    runs = repeated_runs(docs, windows, _body, lambda words, offsets: repeated_starts(words, offsets, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, counts = [], []
            for text, found in zip(b.column("text").to_pylist(), b.column("runs").to_pylist(), strict=True):
                words = (text or b"").split()
                gone = covered(found, length, len(words)) if found else np.zeros(len(words), bool)
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if found else words))
                counts.append((len(words), int(gone.sum())))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True))],
                names=["doc_id", "kept", "n_words", "n_removed"],
            )

    return with_runs(docs, runs).mapInArrow(cut, "doc_id long, kept binary, n_words long, n_removed long")
