"""Packing of tokenised documents into training sequences.

Documents are cut into whole windows and one shorter rest. Only the histogram
of rest lengths, one count per length, reaches the driver. There, combinations
of two and three lengths that fill a window exactly get repeat counts by
non-negative least squares. What the rounded counts leave over is laid end to
end and cut at the window boundaries. The plan maps "the k-th rest of length n"
to a place, so that executors place every rest on their own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concierge.llm.bpe import SPLIT, BpeModel, encoder
from concierge.llm.tables import bucket_count, written

WINDOW = 1024
END_OF_DOCUMENT = 0
RESTS_PER_SORT = 200_000
LONG_BLANK = 100_000
_BLANKS = re.compile(r"\s{%d}" % LONG_BLANK)

_encodings: dict[int, tiktoken.Encoding] = {}


def _encoding(model: BpeModel) -> tiktoken.Encoding:
    key = hash(model.token_bytes)
    if key not in _encodings:
        special = set(model.special.values())
        ranks = {t: i for i, t in enumerate(model.token_bytes) if i not in special}
        _encodings[key] = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=model.special)
    return _encodings[key]


def _encode(model: BpeModel, text: str) -> np.ndarray:
    """The ids of a text. The fast encoder gives up on very long runs of white
    space; texts with such runs take the one that merges in passes."""
    if len(text) > LONG_BLANK and _BLANKS.search(text):
        return np.frombuffer(encoder(model).encode([text])[0], "<u4")
    return _encoding(model).encode_to_numpy(text, allowed_special="all")


def cut_documents(docs: DataFrame, model: BpeModel, window: int = WINDOW) -> DataFrame:
    """One row per piece: full windows, and a shorter last piece that keeps its
    ids. A null or empty text is the end-of-document id alone; texts are encoded
    whole, however long they or their white space are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(_encode(shared.value, text or ""), END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window].tobytes()
                    n = len(piece) // 4
                    rows.append((doc_id, start, n, zlib.crc32(piece), len(ids), piece if n < window else None))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def combinations(window: int, spread: int = 12) -> np.ndarray:
    """Length pairs and triples that sum to ``window``, one row each, with 0
    for a missing third. Every length occurs; a triple's two smaller lengths
    differ in ``spread`` ways."""
    a = np.arange(1, window // 2 + 1)
    pairs = np.stack([window - a, a, np.zeros_like(a)], axis=1)
    largest = np.arange((window + 2) // 3, window - 1)
    rest = window - largest
    triples = []
    for k in range(spread):
        small = np.maximum(1, (rest * (k + 1)) // (2 * spread))
        triples.append(np.stack([largest, rest - small, small], axis=1))
    return np.unique(np.sort(np.concatenate([pairs, *triples]), axis=1), axis=0)


def repeat_counts(parts: np.ndarray, histogram: np.ndarray, rounds: int = 600) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination so that
    the lengths used come closest to ``histogram`` (multiplicative updates).
    Index 0 stands for "no part" and counts nothing."""

    def lengths_used(x: np.ndarray) -> np.ndarray:
        used = np.bincount(parts.ravel(), weights=np.repeat(x, parts.shape[1]), minlength=len(histogram))
        used[0] = 0
        return used

    wanted = histogram.astype(float)
    wanted[0] = 0
    target = wanted[parts].sum(axis=1)
    x = target / max(target.sum(), 1.0) * wanted.sum() / 2
    for _ in range(rounds):
        x *= target / np.maximum(lengths_used(x)[parts].sum(axis=1), 1e-12)
    return x


@dataclass(frozen=True)
class Plan:
    """Where the k-th rest of each length goes."""

    window: int
    keys: np.ndarray  # length << 40 | first rank of a run of places, sorted
    sequence: np.ndarray  # sequence of the run's first rest; -1: on the line of left-overs
    offset: np.ndarray  # offset in its sequence, or the run's start on the line
    filled: int  # sequences filled by combinations
    line: int  # length of the line of left-overs

    @property
    def sequences(self) -> int:
        return self.filled + self.line // self.window + bin(self.line % self.window).count("1")


def plan_rests(histogram: np.ndarray, window: int = WINDOW) -> Plan:
    """``histogram[n]``: how many rests have length n (n < window)."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    rank = np.zeros_like(left)
    runs, filled = [], 0
    parts = combinations(window)
    parts = parts[((left[parts] > 0) | (parts == 0)).all(axis=1)]
    x = repeat_counts(parts, left) if len(parts) else np.zeros(0)
    for wanted in (np.rint(x), np.full(len(x), left.sum())):  # as solved, then whatever still fits
        for i in np.argsort(-x, kind="stable"):
            lengths, times = np.unique(parts[i][parts[i] > 0], return_counts=True)
            n = int(min(wanted[i], (left[lengths] // times).min()))
            if n <= 0:
                continue
            offset = 0
            for length in parts[i][parts[i] > 0]:
                runs.append((length << 40 | rank[length], filled, offset))
                rank[length] += n
                left[length] -= n
                offset += length
            filled += n
    line = 0
    for length in np.flatnonzero(left):
        runs.append((length << 40 | rank[length], -1, line))
        line += int(length * left[length])
    keys, sequence, offset = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T
    return Plan(window, keys, sequence, offset, filled, line)


def places(plan: Plan, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
    """Cuts of one rest as (start in the rest, length, sequence, offset). The
    last, incomplete stretch of the line is cut at powers of two, so that none
    of it needs padding."""
    key = length << 40 | rank
    run = int(np.searchsorted(plan.keys, key, side="right")) - 1
    nth = key - int(plan.keys[run])
    if plan.sequence[run] >= 0:
        yield 0, length, int(plan.sequence[run]) + nth, int(plan.offset[run])
        return
    at, end = int(plan.offset[run]) + nth * length, int(plan.offset[run]) + (nth + 1) * length
    done = 0
    while at < end:
        number, offset = divmod(at, plan.window)
        size = plan.window
        if number == plan.line // plan.window:  # the incomplete stretch
            tail = plan.line % plan.window
            for bit in (1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1):
                size = bit
                if offset < bit:
                    break
                offset -= bit
                number += 1
        n = min(size - offset, end - at)
        yield done, n, plan.filled + number, offset
        at, done = at + n, done + n


def pack_documents(docs: DataFrame, model: BpeModel, window: int = WINDOW) -> DataFrame:
    """Every id of every document in exactly one piece, each piece in one
    sequence of at most ``window`` ids; full windows are sequences of their own.
    ``docs`` needs the columns doc_id and text; others are ignored. An empty
    table gives no rows; repeated rows are packed as often as they occur."""
    pieces = written(cut_documents(docs, model, window), "pieces")
    rests = pieces.filter(F.col("length") < window)
    counts = rests.groupBy("length").count().collect()
    histogram = np.zeros(window, dtype=np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    plan = plan_rests(histogram, window)

    # Rank the rests of a length in sorts of bounded size.
    groups = bucket_count(int(histogram.max()), RESTS_PER_SORT)
    rests = rests.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        rests.groupBy("length", "part").count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id")
    ranked = rests.withColumn("nth", F.row_number().over(within) - 1).join(firsts, ["length", "part"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, start, length, tokens, ids, rank in batch.itertuples(index=False):
                for cut, n, sequence, offset in places(plan, length, rank):
                    crc = zlib.crc32(ids[4 * cut : 4 * (cut + n)])
                    rows.append((doc_id, start + cut, n, crc, tokens, sequence, offset))
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    placed = ranked.select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("first") + F.col("nth")).alias("rank")
    ).mapInPandas(place, ", ".join(f"`{c}` long" for c in columns))
    full = pieces.filter(F.col("length") == window).select(
        *columns[:5],
        (F.monotonically_increasing_id() + plan.sequences).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return full.unionByName(placed)
