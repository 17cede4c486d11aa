"""Finding every repeated window of text in a large corpus.

A window can only repeat where its *anchor* repeats: the part of it, of a fixed
length, with the smallest hash. Neighbouring windows mostly share their anchor
(at one place, so that no two of them are equal) and travel together, as one run, to the task that handles that anchor. There,
runs that occur once are done with, runs with equal content are settled at
once, and runs that share an anchor but differ are compared window by window.

Copies of a run are merged before they are sent, so a passage that fills a
third of the corpus costs each task one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concierge.llm.arrays import SpanHashes, Texts, mix, sliding_minimum, text_slices
from concierge.llm.tables import bucket_count, utf8_bytes, written

#: Bytes of text whose runs, and bytes of runs, that one task compares.
TEXT_PER_TASK = 24_000_000
SLICE_BYTES = 2_000_000
COMPARED_BYTES = 2_000_000
#: An anchor with more different runs than this is split by window.
CROWDED = 50_000

RUN_SCHEMA = "key long, content long, doc_id long, start long, n long, state long"
NAMES = ["key", "content", "doc_id", "start", "n", "state"]
SEGMENTS = pa.schema([(c, pa.int64()) for c in ("key", "doc_id", "start", "n")] + [("body", pa.binary())])
_HALF, _LOWER = np.uint64(32), np.uint64((1 << 32) - 1)
#: States of a run: settled, its windows do repeat; once, seen once so far;
#: again, known to occur elsewhere too; compare, its windows are to be compared;
#: crowded, likewise, but each window on its own.
SETTLED, ONCE, AGAIN, COMPARE, COMPARE_CROWDED = range(5)


@dataclass(frozen=True)
class Windows:
    """What to look for. ``symbols`` gives a hash per symbol (byte or word) of
    a slice of texts, and the first symbol of each text and the end."""

    length: int
    anchor: int
    keep_first: bool  # whether the earliest occurrence counts as a repeat too (False) or not (True)
    symbols: Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def _runs(t: Texts, w: Windows) -> np.ndarray:
    """Columns key, content, doc_id, start, n of all runs in a slice."""
    symbols, offsets = w.symbols(t)
    count = len(symbols) - w.length + 1
    if count <= 0:
        return np.zeros((5, 0), np.int64)
    hashes = SpanHashes(symbols)
    anchors = hashes.windows(w.anchor)
    # The leftmost of the smallest: hashes carry their place in the lower half.
    ranked = anchors >> _HALF << _HALF | np.arange(len(anchors), dtype=np.uint64)
    place = (sliding_minimum(ranked, w.length - w.anchor + 1) & _LOWER).astype(np.int64)
    # A window must end in the text that it starts in.
    crossing = np.zeros(count + 1, np.int32)
    sizes = np.diff(offsets)
    np.add.at(crossing, np.clip(np.maximum(offsets[:-1], offsets[1:] - w.length + 1), 0, count)[sizes > 0], 1)
    np.add.at(crossing, np.clip(offsets[1:], 0, count)[sizes > 0], -1)
    whole = np.cumsum(crossing[:-1]) == 0
    starts = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])))
    ends = np.append(starts[1:], count)
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    text = np.searchsorted(offsets, starts, side="right") - 1
    content = hashes.spans(starts, ends + w.length - 1)
    ids = t.ids.to_numpy(zero_copy_only=False).astype(np.int64)
    return np.stack([anchors[place[starts]].view(np.int64), content.view(np.int64), ids[text], starts - offsets[text], ends - starts])


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where rows sorted by ``columns`` differ from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return changed


def _batches(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, rows.shape[1], 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, at : at + 100_000]], names=NAMES)


def _merge(rows: np.ndarray, w: Windows) -> np.ndarray:
    """One row per content, and a settled row for each repeat that it stands
    for. Rows read twice (the same place) count once."""
    settled, rows = rows[:, rows[5] == SETTLED], rows[:, rows[5] != SETTLED]
    rows = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
    rows = rows[:, _firsts(*rows[:4])]
    first = _firsts(*rows[:2])
    group = np.cumsum(first) - 1
    kept = rows[:, first]
    if w.keep_first:
        repeats = ~first
    else:
        again = (np.bincount(group) > 1) | (np.bincount(group, weights=rows[5] == AGAIN) > 0) if len(group) else first
        kept[5, again] = AGAIN
        repeats = again[group]
    done = rows[:, repeats].copy()
    done[5] = SETTLED
    done[0] = mix((done[2] * 1_000_003 + done[3]).view(np.uint64)).view(np.int64)  # spreads them evenly
    return np.concatenate([settled, done, kept], axis=1)


def _send_runs(w: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in text_slices(batches, SLICE_BYTES):
            rows = _runs(t, w)
            yield from _batches(_merge(np.vstack([rows, np.full(rows.shape[1], ONCE)]), w))

    return run


def _resolve(w: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Settles equal runs, drops what occurs once, asks for the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy() for c in b.columns]) for b in batches]
        if not parts:
            return
        rows = _merge(np.concatenate(parts, axis=1), w)
        settled, open_runs = rows[:, rows[5] == SETTLED], rows[:, rows[5] != SETTLED]
        group = np.cumsum(_firsts(open_runs[0])) - 1
        contents = np.bincount(group)[group] if len(group) else group
        open_runs[5] = np.where(contents > CROWDED, COMPARE_CROWDED, COMPARE)
        yield from _batches(np.concatenate([settled, open_runs[:, contents > 1]], axis=1))

    return run


def texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def with_runs(docs: DataFrame, runs: DataFrame, how: str = "left") -> DataFrame:
    """Documents with the runs found in them, as an array or null."""
    own = [c for c in runs.columns if c != "doc_id"]
    return texts(docs).join(runs.groupBy("doc_id").agg(F.collect_list(F.struct(*own)).alias("runs")), "doc_id", how)


def repeated_runs(
    docs: DataFrame,
    w: Windows,
    body: Callable[[bytes], np.ndarray],
    compare: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Every window that repeats, as runs: ``doc_id``, ``start`` (symbol) and
    ``n`` (windows). Rows without a doc_id take no part.

    ``body`` gives the symbols of a text to compare. ``compare`` gets the
    symbols of several runs, in corpus order and one after the other, with the
    first symbol of each and the end, and marks each start of a repeat."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows: list[tuple] = []
            alone: dict[bytes, list[tuple[int, int]]] = {}  # single windows and their places
            for doc_id, text, runs in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                symbols = body(text)
                for r in runs:
                    start, n = r["start"], r["n"]
                    if r["state"] == COMPARE:
                        rows.append((r["key"], doc_id, start, n, symbols[start : start + n + w.length - 1].tobytes()))
                    else:
                        for at in range(start, start + n):
                            alone.setdefault(symbols[at : at + w.length].tobytes(), []).append((doc_id, at))
            for window, found in alone.items():
                key = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little", signed=True)
                found = sorted(set(found))
                rows.append((key, *found[0], 1, window))
                # Repeats within the batch are settled: no body to compare.
                settled = found[1:] if w.keep_first or len(found) == 1 else found
                rows.extend((hash((d, at)), d, at, 1, None) for d, at in settled)  # fits 64 bits, whatever the id
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["key", "doc_id", "start", "n", "body"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, SEGMENTS)
        known = table.filter(pa.compute.is_null(table["body"]))
        yield from known.select(["doc_id", "start", "n"]).to_batches()
        table = table.filter(pa.compute.is_valid(table["body"])).sort_by([(c, "ascending") for c in ("key", "doc_id", "start")])
        keys, ids, starts = (table[c].to_numpy() for c in ("key", "doc_id", "start"))
        sizes = np.cumsum(pa.compute.binary_length(table["body"]).to_numpy())
        at = 0
        while at < len(keys):  # whole keys, of a bounded size together
            end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + COMPARED_BYTES)) + 1
            end = int(np.searchsorted(keys, keys[min(end, len(keys)) - 1], side="right"))
            order = at + np.lexsort((starts[at:end], ids[at:end]))
            order = order[_firsts(ids[order], starts[order])]
            bodies = table["body"].take(pa.array(order)).to_pylist()
            symbols = np.frombuffer(b"".join(bodies), body(b"").dtype)
            offsets = np.cumsum([0, *map(len, bodies)]) // symbols.itemsize
            marked = np.flatnonzero(compare(symbols, offsets))
            segment = np.searchsorted(offsets, marked, side="right") - 1
            first = np.flatnonzero(_firsts(segment, marked - np.arange(len(marked))))
            segment, start = segment[first], marked[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[order][segment]), pa.array(starts[order][segment] + start - offsets[segment]),
                 pa.array(np.diff(np.append(first, len(marked))))], names=["doc_id", "start", "n"],
            )
            at = end

    own = texts(docs).filter(F.col("doc_id").isNotNull())
    size = docs.agg(F.sum(utf8_bytes("text"))).first()[0] or 0
    tasks = bucket_count(size, TEXT_PER_TASK)
    sent = own.mapInArrow(_send_runs(w), RUN_SCHEMA).repartition(tasks, "key")
    found = written(sent.mapInArrow(_resolve(w), RUN_SCHEMA), "repeated-runs")
    asked = with_runs(own, found.filter(F.col("state") != SETTLED).drop("content"), "inner")
    compared = (
        asked.mapInArrow(segments, "key long, doc_id long, start long, n long, body binary")
        .repartition(tasks, "key").mapInArrow(run, "doc_id long, start long, n long")
    )
    return found.filter(F.col("state") == SETTLED).select("doc_id", "start", "n").unionByName(compared)


def covered(runs: list[dict] | None, window: int, size: int) -> np.ndarray:
    """Which of a text's ``size`` symbols lie in a repeated window."""
    edges = np.zeros(size + 1, np.int64)
    for r in runs or ():
        edges[min(r["start"], size)] += 1
        edges[min(r["start"] + r["n"] + window - 1, size)] -= 1
    return np.cumsum(edges[:-1]) > 0
