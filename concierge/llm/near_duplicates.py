"""Near-duplicate documents by HyperMinHash.

Each document's 5-word shingles are reduced to 128 registers of 16 bits: a
count of leading zeros and ten mantissa bits of the smallest hash per bucket.
Bands of registers bring similar documents together; sets too small to fill the
registers meet by their first shingles in hash order instead, which misses no
pair. Inside a group, register agreement, corrected for chance collisions,
decides which pairs are checked on their full sets. Verified links are joined
into components by alternating stars.

Equal sets are one candidate, however many documents share them, and a group
that occurs in several bands is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concierge.llm.arrays import SpanHashes, Texts, mix, text_slices, word_hashes, word_spans
from concierge.llm.tables import written

SHINGLE = 5
PERCENT = 85
#: Lower similarities would need more bands than the registers give.
LEAST_PERCENT = 70
REGISTERS = 128
#: Bands at PERCENT; lower similarities get more, so that as few pairs are missed.
BANDS, ROWS = 16, 3
#: Sets of up to this size meet by their first shingles.
SMALL = 100
#: Members of a group that one task compares; larger groups are split in blocks.
BLOCK = 2_000
_HASH_BITS = 50
_REST_BITS = _HASH_BITS - 7
_LOWER_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE[65:91] += 32


def shingle_sets(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (50 bits) of all texts, sorted within each, and
    where each text's begin and end."""
    data = _LOWER_CASE[t.data]
    starts, ends = word_spans(t)
    first_word = np.searchsorted(starts, t.offsets)
    hashes = SpanHashes(word_hashes(data, starts, ends))
    words = np.diff(first_word)
    n = np.where(words >= SHINGLE, words - SHINGLE + 1, np.minimum(words, 1))
    text = np.repeat(np.arange(len(t)), n)
    begin = np.repeat(first_word[:-1] - (np.cumsum(n) - n), n) + np.arange(len(text))
    spans = hashes.spans(begin, np.minimum(begin + SHINGLE, first_word[1:][text]))
    packed = np.unique(text.astype(np.uint64) << np.uint64(_HASH_BITS) | spans >> np.uint64(64 - _HASH_BITS))
    edges = np.searchsorted(packed, np.arange(len(t) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return packed & np.uint64((1 << _HASH_BITS) - 1), edges


def registers(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of registers per set; 0 marks an empty bucket."""
    out = np.zeros((len(edges) - 1, REGISTERS), np.uint16)
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    place = owner * REGISTERS + (hashes >> np.uint64(_REST_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else place
    least = (hashes[first] & np.uint64((1 << _REST_BITS) - 1)).astype(float)
    fraction, exponent = np.frexp(least)
    zeros = _REST_BITS - exponent
    out.ravel()[place[first]] = zeros * 1024 + (fraction * 2048).astype(np.int64) % 1024 + 1
    return out


def _filled(table: np.ndarray) -> np.ndarray:
    """Empty buckets take the value of the next filled one, around the end."""
    twice = np.concatenate([table, table], axis=1)[:, ::-1]
    at = np.maximum.accumulate(np.where(twice > 0, np.arange(twice.shape[1]), 0), axis=1)
    return np.take_along_axis(twice, at, axis=1)[:, ::-1][:, :REGISTERS]


def band_count(percent: int) -> int:
    """Bands that miss a pair of this similarity as rarely as ``BANDS`` do at
    ``PERCENT``."""
    apart = lambda p: math.log(1 - (p / 100) ** ROWS)
    return BANDS if percent >= PERCENT else math.ceil(BANDS * apart(PERCENT) / apart(percent))


def meeting_keys(hashes: np.ndarray, edges: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which sets of at least this similarity meet, and the set of
    each key."""
    sizes = np.diff(edges)
    large = np.flatnonzero(sizes * 100 >= SMALL * percent)
    table = _filled(registers(hashes, edges)[large]).astype(np.uint64)
    bands = []
    for band in range(band_count(percent)):
        key = np.full(len(large), band + 1, np.uint64)
        for row in range(ROWS):
            key = mix(key ^ table[:, (band + row * (REGISTERS // ROWS)) % REGISTERS])
        bands.append(key)
    # Two sets this similar share one of their first few hashes.
    few = np.where(sizes * percent <= SMALL * 100, sizes - -(-sizes * percent // 100) + 1, 0) * (sizes > 0)
    owner = np.repeat(np.arange(len(sizes)), few)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(few) - few, few)
    return np.concatenate([*bands, mix(hashes[edges[owner] + nth])]), np.concatenate([np.tile(large, len(bands)), owner])


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates from registers. Two unequal minima still give equal
    registers about once in a thousand times; that share is taken off."""
    used = (others > 0) | (one > 0)
    agree = ((others == one) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
    chance = 1 / 1024
    return np.maximum(agree - chance, 0) / (1 - chance)


def links(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Verified links that connect all members connected by any link."""
    sizes = np.array([len(s) for s in sets])
    edges = np.append(0, np.cumsum(sizes))
    hashes = np.concatenate(sets)
    table = registers(hashes, edges)
    distinct, member = np.unique(hashes, return_inverse=True)
    group = np.arange(len(ids))
    found = []
    used = np.maximum((table > 0).sum(axis=1), 1)
    floor = percent / 100 - 5 * np.sqrt(0.25 / used)  # five standard errors
    present = np.zeros(len(distinct), bool)
    for x in range(1, len(ids)):
        others = np.flatnonzero(
            (group[:x] != group[x]) & (100 * np.minimum(sizes[:x], sizes[x]) >= percent * np.maximum(sizes[:x], sizes[x]))
        )
        others = others[estimated_similarity(table[x], table[others]) >= floor[x]]
        if not len(others):
            continue
        own = member[edges[x] : edges[x + 1]]
        present[own] = True
        counts = sizes[others]
        begin = np.cumsum(counts) - counts
        shared = np.add.reduceat(present[member[np.repeat(edges[others] - begin, counts) + np.arange(counts.sum())]].astype(np.int64), begin)
        present[own] = False
        for y in others[100 * shared >= percent * (counts + sizes[x] - shared)]:
            if group[y] != group[x]:
                found.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return found


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that it is connected to, for all
    ids in ``edges`` (a, b) but the roots themselves."""
    state, edges = None, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = written(edges, "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
        # Larger neighbours move to a node's least neighbour, then smaller ones do.
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(least.toDF("a", "b")).filter("a <> b").distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that
    it is linked to, directly or not) and ``kept`` (whether that is itself).

    Documents are linked if their shingle sets' intersection is at least
    ``percent`` (70 or more) of the union. A text of one to four words is one
    shingle; a null, empty or blank one has none and no links. Rows without a
    doc_id stay alone, with a null component, and are kept. Repeated rows are
    one document."""
    if percent < LEAST_PERCENT:
        raise ValueError(f"groups are formed for {LEAST_PERCENT} percent or more")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in text_slices(batches):
            hashes, edges = shingle_sets(t)
            sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(salt)))) for salt in (1, 2)]
            a, b = ((s[edges[1:]] - s[edges[:-1]]).view(np.int64) for s in sums)
            keys, owner = meeting_keys(hashes, edges, percent)
            order = np.argsort(owner, kind="stable")
            offsets = np.searchsorted(owner[order], np.arange(len(t) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [t.ids, pa.array(np.diff(edges)), pa.array(a), pa.array(b), lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    summary = written(
        texts.mapInArrow(summarise, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "shingle-sets"
    )
    known = summary.filter("n_shingles > 0 and doc_id is not null")
    # One document stands for all with the same set; its keys are theirs.
    same = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.min_by("keys", "doc_id").alias("keys"))
    same = written(same, "distinct-sets")
    members = same.select("first_id", F.explode(F.array_distinct("keys")).alias("key"))
    groups = (
        members.groupBy("key")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("first_id").cast("decimal(20,0)")).alias("who"), F.min("first_id").alias("least"))
        .filter("size > 1").groupBy("size", "who", "least").agg(F.min("key").alias("key"))
    )
    meetings = (
        members.join(groups.select("key", "size"), "key").groupBy(F.col("first_id").alias("doc_id"))
        .agg(F.collect_list(F.struct("key", "size")).alias("groups"))
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.column("groups").to_pylist()
            at = 0
            for t in text_slices(iter([batch.select(["doc_id", "text"])])):
                hashes, edges = shingle_sets(t)
                rows = []
                for i, doc_id in enumerate(t.ids.to_pylist()):
                    body = hashes[edges[i] : edges[i + 1]].tobytes()
                    for g in groups[at + i]:
                        blocks = -(-g["size"] // BLOCK)
                        own = hash((doc_id, g["key"])) % blocks
                        rows.extend((g["key"], min(own, b) * blocks + max(own, b), doc_id, body) for b in range(blocks))
                at += len(t)
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=["key", "block", "doc_id", "body"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id")
        sets = [np.frombuffer(b, np.uint64) for b in group["body"]]
        return pd.DataFrame(links(group["doc_id"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")

    found = (
        texts.join(meetings, "doc_id").select("doc_id", "text", "groups")
        .mapInArrow(send, "key long, block long, doc_id long, body binary")
        .groupBy("key", "block").applyInPandas(compare, "a long, b long")
    )
    roots = connected(found)
    component = same.join(roots, F.col("first_id") == F.col("id"), "left").select(
        "set_a", "set_b", F.coalesce("root", "first_id").alias("component")
    )
    return (
        summary.select("doc_id", "n_shingles", *(F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col(c)).alias(c) for c in ("set_a", "set_b")))
        .join(component, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
