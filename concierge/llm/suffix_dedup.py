"""Removal of byte strings that occur earlier in the corpus.

Every string of 100 bytes that also starts earlier (in a document with a
smaller id, or earlier in the same one) is removed. Texts are routed so that
equal strings meet in one task; there, a suffix array built by induced sorting
and the prefixes common to its neighbours show which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from concierge.llm.arrays import Texts, mix
from concierge.llm.repeats import Windows, covered, repeated_runs, with_runs
from concierge.llm.suffixes import common_prefixes, suffix_array

LENGTH = 100
ANCHOR = 40
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))
#: Never part of UTF-8.
_SEPARATOR = 255


def _symbols(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    return _BYTE_HASHES[t.data], t.offsets


def _body(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Marks each position in the segments of ``data`` whose next ``length``
    bytes, within its segment, also start at an earlier position."""
    segment = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = np.arange(len(data)) + segment  # leaves room for a separator after each segment
    spaced = np.full(len(data) + len(offsets) - 1, _SEPARATOR, np.uint8)
    spaced[place] = data
    fits = np.zeros(len(spaced), bool)
    fits[place] = np.arange(len(data)) + length <= offsets[segment + 1]
    array = suffix_array(np.append(spaced.astype(np.int64) + 1, 0))
    shared = common_prefixes(spaced, array, length) >= length
    array = array[1:]
    shared &= fits
    same = shared[array] & np.append(False, fits[array[:-1]])
    group = np.cumsum(~same) - 1
    earliest = np.minimum.reduceat(array, np.flatnonzero(~same))[group]
    marked = np.zeros(len(spaced), bool)
    marked[array] = earliest < array
    return marked[place]


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``n_spans`` (maximal removed stretches) for every row of ``docs``
    (doc_id and text; other columns are ignored).

    A null text is empty. Rows without a doc_id are kept whole and make nothing
    else a repeat. Exactly repeated rows are one document."""
    windows = Windows(length, min(ANCHOR, length), True, _symbols)
    runs = repeated_runs(docs, windows, _body, lambda data, offsets: repeated_starts(data, offsets, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, counts = [], []
            for text, found in zip(b.column("text").to_pylist(), b.column("runs").to_pylist(), strict=True):
                data = np.frombuffer(text or b"", np.uint8)
                gone = covered(found, length, len(data)) if found else np.zeros(len(data), bool)
                kept.append(data[~gone].tobytes() if found else text or b"")
                counts.append((len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return with_runs(docs, runs).mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
