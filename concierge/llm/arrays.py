"""Texts as flat byte arrays inside Arrow tasks.

Word boundaries and hashes of thousands of documents are computed in a few
array operations, without a Python object per word. Words are runs of bytes
other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8_000_000
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Texts:
    ids: pa.Array
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]; null is empty

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cuts batches of (id, text as binary) into runs of whole texts of about
    ``size`` bytes."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).cast(pa.large_binary())
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right"))
            end = min(max(end - 1, start + 1), len(texts))
            yield Texts(
                ids.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            )
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * _M1
    x = (x ^ (x >> np.uint64(29))) * _M2
    return x ^ (x >> np.uint64(32))


def word_spans(t: Texts, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; a word never crosses two texts.
    ``inside`` marks the bytes of words, if they follow another rule."""
    if inside is None:
        inside = ~((t.data == 32) | ((t.data >= 9) & (t.data <= 13)))
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.zeros(len(inside) + 1, bool)
    first[t.offsets] = True
    after = np.append(~inside, True)  # after[i]: byte i is no part of a word
    starts = np.flatnonzero(inside & (first[:-1] | np.append(True, after[:-2])))
    ends = np.flatnonzero(inside & (first[1:] | after[1:])) + 1
    return starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    left, at, which = lengths, starts, slice(None)
    while len(left):
        keep = np.uint64(8) * np.maximum(8 - left, 0).astype(np.uint64)
        eight = (eights[at] << keep) >> keep
        hashes[which] = mix(hashes[which] ^ eight)
        more = np.flatnonzero(left > 8)
        which = more if isinstance(which, slice) else which[more]
        left, at = left[more] - 8, at[more] + 8
    return hashes


_BASE = 0xC2B2AE3D27D4EB4F


class SpanHashes:
    """64-bit hashes of any span of a symbol sequence (symbols being 64-bit
    hashes themselves), each in constant time."""

    def __init__(self, symbols: np.ndarray):
        forward, self.back = (
            np.multiply.accumulate(np.append(np.uint64(1), np.full(len(symbols), base, np.uint64)))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
        self.sums = np.append(np.uint64(0), np.cumsum(symbols * forward[:-1]))

    def windows(self, length: int) -> np.ndarray:
        """Of every window of ``length`` symbols, by start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.back[:count])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] ^ (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by start."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values
