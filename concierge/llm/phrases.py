"""Phrases whose words occur together more often than apart.

Texts become counts per word sequence (identified by a 64-bit key), summed over
some megabytes of text at a time. Each key then belongs to one hash partition.
There, a Misra-Gries summary with more counters than total count divided by the
threshold finds every sequence that can reach the threshold; a second pass over
the partition's counts adds those up exactly. The words of the few that are left
are read back from one document that holds each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concierge.llm.arrays import Texts, mix, text_slices, word_hashes, word_spans
from concierge.llm.tables import bucket_count, utf8_bytes, written

LONGEST = 3  # words in a phrase; the two lowest bits of a key hold the number
#: Bytes of text whose counts one task adds up, and that are counted at a time.
TEXT_PER_TASK = 6_000_000
SLICE_BYTES = 4_000_000
PARTS = 251
COUNTS = "key long, count long, doc_id long"
PACKED_COUNTS = "part int, keys binary, counts binary, doc_ids binary"

_SPACE, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP, _SIZE_BITS = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(3)


class Phrases:
    """The word sequences of a slice of texts. ``keys[n]`` has a key for each
    word, of the ``n`` words from there on; ``whole[n]`` tells where those lie in
    one piece of one text. ``seeds`` holds a number per text for its language."""

    def __init__(self, t: Texts, seeds: np.ndarray):
        self.data = _LOWER[t.data]
        kinds = _KINDS[t.data]
        self.starts, self.ends = word_spans(t, kinds == 0)
        self.text = (np.searchsorted(t.offsets, self.starts, side="right") - 1).astype(np.int32)
        piece = np.cumsum(kinds == _BREAK, dtype=np.int32)[self.starts]
        joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        hashes = word_hashes(self.data, self.starts, self.ends)
        self.keys = {1: _sized(mix(seeds[self.text] ^ hashes), 1)}
        self.whole = {1: np.ones(len(hashes), bool)}
        for n in range(2, LONGEST + 1):
            self.keys[n] = _sized(mix(self.keys[n - 1][:-1] * _STEP + hashes[n - 1 :]), n)
            self.whole[n] = self.whole[n - 1][:-1] & joined[n - 2 :]

    def words(self, at: int, n: int) -> str:
        spans = zip(self.starts[at : at + n], self.ends[at : at + n], strict=True)
        return b" ".join(self.data[a:b].tobytes() for a, b in spans).decode("utf-8", "replace")


def _sized(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & ~_SIZE_BITS | np.uint64(n)


def _phrases(t: Texts) -> tuple[np.ndarray, np.ndarray, Phrases]:
    """Document ids, language seeds and word sequences of a slice."""
    ids, seeds = (c.to_numpy(zero_copy_only=False) for c in t.ids.flatten()[:2])
    seeds = seeds.view(np.uint64)
    return ids, seeds, Phrases(t, seeds)


def _send_counts(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each word sequence occurs in a slice, with one document that
    holds it. The sequence of no words counts the words of a language. All that
    goes to one of the ``parts`` is packed into one row: a row of its own would
    take more room than a count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in text_slices(batches, SLICE_BYTES):
            ids, seeds, p = _phrases(t)
            if not len(p.starts):
                continue
            keys = np.concatenate([p.keys[n][: len(p.whole[n])][p.whole[n]] for n in p.keys])
            text = np.concatenate([p.text[: len(p.whole[n])][p.whole[n]] for n in p.keys])
            languages, owner = np.unique(seeds, return_inverse=True)
            words = np.bincount(owner, np.bincount(p.text, minlength=len(t)))
            del p  # as large as the counts
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            languages, words = languages[words > 0], words[words > 0]
            keys = np.append(keys, _sized(languages, 0))
            counts = np.append(counts.astype(np.uint32), words.astype(np.uint32))
            text = np.append(text[first], np.zeros(len(languages), text.dtype))
            part = (keys >> np.uint64(2)) % np.uint64(parts)
            # Counts of one document together compress better.
            order = np.argsort(part.astype(np.int64) * len(t) + text)
            held, starts = np.unique(part[order], return_index=True)
            spans = list(pairwise([*starts.tolist(), len(order)]))
            packed = [keys[order].view(np.int64), counts[order], ids[text[order]].astype(np.int64)]
            columns = [pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for c in packed]
            table = pa.Table.from_arrays([pa.array(held.astype(np.int32)), *columns], ["part", "keys", "counts", "doc_ids"])
            yield from table.to_batches(max_chunksize=parts // 8 + 1)

    return run


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, counts and document ids of each packed row."""
    for row in zip(*batch.columns[1:], strict=True):
        yield tuple(np.frombuffer(c.as_buffer(), kind) for c, kind in zip(row, (np.int64, np.uint32, np.int64), strict=True))


def summarise(parts: list[tuple[np.ndarray, np.ndarray]], capacity: int) -> np.ndarray:
    """The keys left in a Misra-Gries summary of ``capacity`` counters over
    (keys, counts). Whatever makes up more than one part in ``capacity`` of the
    total count is among them."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for i, part in enumerate(parts):
        waiting.append(part)
        if sum(len(k) for k, _ in waiting) < capacity and i < len(parts) - 1:
            continue
        keys, owner = np.unique(np.concatenate([keys, *(k for k, _ in waiting)]), return_inverse=True)
        merged = np.zeros(len(keys), np.int64)
        np.add.at(merged, owner, np.concatenate([counts, *(c for _, c in waiting)]))
        if len(keys) > capacity:
            merged -= np.partition(merged, -capacity - 1)[-capacity - 1]
        keys, counts, waiting = keys[merged > 0], merged[merged > 0], []
    return keys


def _frequent(threshold: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [row for b in batches for row in _unpacked(b)]
        total = sum(int(counts.sum()) for _, counts, _ in parts)
        keys = summarise([p[:2] for p in parts], total // threshold + 1)
        if not len(keys):
            return
        exact = np.zeros(len(keys), np.int64)
        holder = np.full(len(keys), np.iinfo(np.int64).max)
        for found, counts, ids in parts:
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            known = keys[at] == found
            np.add.at(exact, at[known], counts[known])
            np.minimum.at(holder, at[known], ids[known])
        often = exact >= threshold
        columns = [pa.array(c[often]) for c in (keys, exact, holder)]
        yield from pa.Table.from_arrays(columns, ["key", "count", "doc_id"]).to_batches(max_chunksize=100_000)

    return run


CUTS = "lang string, phrase string, key long, a long, total_key long, k long, left_key long, right_key long"


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each wanted phrase of a document, its words and each way to cut it."""
    names = [c.split()[0] for c in CUTS.split(", ")]
    for t in text_slices(batches, SLICE_BYTES):
        _, seeds, p = _phrases(t)
        _, _, langs, wanted = t.ids.flatten()
        rows = []
        ends = np.searchsorted(p.text, np.arange(len(t)), side="right").tolist()
        for i, (lang, asked) in enumerate(zip(langs.to_pylist(), wanted.to_pylist(), strict=True)):
            counts = {r["key"]: r["count"] for r in asked}
            start = ends[i - 1] if i else 0
            for n in range(2, LONGEST + 1):
                own = slice(start, min(ends[i], len(p.whole[n])))
                keys = p.keys[n][own].view(np.int64)
                at = np.flatnonzero(p.whole[n][own] & np.isin(keys, list(counts)))
                _, first = np.unique(keys[at], return_index=True)
                for j in (at[first] + start).tolist():
                    key = int(p.keys[n][j].astype(np.int64))
                    total = int(_sized(seeds[i : i + 1], 0).view(np.int64)[0])
                    for k in range(1, n):
                        parts = (int(x.astype(np.int64)) for x in (p.keys[k][j], p.keys[n - k][j + k]))
                        rows.append((lang, p.words(j, n), key, counts[key], total, k, *parts))
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows])


def _score(a: Column, left: Column, right: Column) -> Column:
    """A million times a² / (left right), rounded down, in exact arithmetic."""
    wide = [c.cast("decimal(19,0)") for c in (a, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])


def collocations(docs: DataFrame, threshold: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words in each language.

    ``docs`` needs doc_id, text and lang; others are ignored. Words are lower-cased
    (A to Z) and split at blanks; phrases never cross punctuation, line ends or
    texts. A phrase that occurs ``a`` times, at least ``threshold``, is cut in two
    where that explains it best: ``l`` and ``r`` count the parts, and the score
    compares a² with l r. A phrase is left out if a longer one that holds it
    makes up ``covered_percent`` of its occurrences.

    A null text is empty, a null language ``und``; repeated rows count each time;
    texts without phrases and empty tables give no rows. Equal scores and counts
    are ordered by phrase. Two sequences share a key with a chance of 1 in 10^18."""
    lang = F.coalesce("lang", F.lit("und"))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id")
    own = docs.select(doc_id, F.xxhash64(lang).alias("seed"), lang.alias("lang"), F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(utf8_bytes("text"))).first()[0] or 0
    parts = bucket_count(size, TEXT_PER_TASK)
    counts = written(
        own.select(F.struct("doc_id", "seed"), "text").mapInArrow(_send_counts(parts), PACKED_COUNTS)
        .repartitionById(parts, "part").mapInArrow(_frequent(threshold), COUNTS),
        "phrase-counts",
    )
    wanted = (
        counts.filter(F.col("key").bitwiseAND(3) >= 2)
        .groupBy("doc_id").agg(F.collect_list(F.struct("key", "count")).alias("wanted"))
    )
    holders = own.join(wanted.select("doc_id"), "doc_id", "left_semi").join(wanted, "doc_id").select(F.struct("doc_id", "seed", "lang", "wanted"), "text")
    # Documents that share an id may both hold a phrase.
    cuts = written(holders.mapInArrow(_read_back, CUTS), "phrase-cuts").dropDuplicates(["key", "k"])

    def counted(key: str, name: str) -> DataFrame:
        return counts.select(F.col("key").alias(key), F.col("count").alias(name))

    scored = cuts.join(counted("left_key", "l"), "left_key").join(counted("right_key", "r"), "right_key")
    scored = scored.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    best = F.min_by(F.struct("lang", "phrase", "total_key", "a", "l", "r", "score"), F.struct("score", "k"))
    best = scored.groupBy("key").agg(best.alias("best")).select("key", "best.*")
    longer = (
        cuts.filter(F.col("key").bitwiseAND(3) == LONGEST)
        .select(F.when(F.col("k") == 1, F.col("right_key")).otherwise(F.col("left_key")).alias("key"), "a")
        .groupBy("key").agg(F.max("a").alias("longer"))
    )
    kept = best.join(longer, "key", "left").filter(F.expr(f"longer is null or 100 * longer < {covered_percent} * a"))
    # First within parts of a language, so that no task sorts all its phrases.
    ranked = kept.withColumn("part", F.pmod("key", F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(counted("total_key", "n"), "total_key").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
