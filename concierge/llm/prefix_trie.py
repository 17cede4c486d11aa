"""What conversations share: the tree of their common openings.

Every conversation is a path of turn hashes. Paths are dealt over tasks in
order, so that all conversations through a node lie side by side. Each task peels
its paths from the deepest turn up: at every depth, conversations that end there
join the nodes that are left from below, the last turn is stripped, and equal
openings become one node with the sums of what was merged. Only the openings of a
task's first and last path can go on in the next task; what is known of those is
sent to a further round, with far fewer rows each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concierge.llm.arrays import SpanHashes
from concierge.llm.tables import bucket_count, written

TURNS_PER_TASK = 500_000
#: Conversation ids in one block are joined to text before blocks are hashed in turn.
IDS_PER_BLOCK = 10_000

#: What is known of a node at some depth of a path. ``end`` identifies the path
#: of the conversations that end there.
_COUNTS = ["convs", "conv_id", "children", "leaves", "saved"]
_MARK = "struct<depth: long, " + ", ".join(f"{c}: long" for c in _COUNTS) + ", end: string>"
BRANCH = f"path array<long>, words array<long>, marks array<{_MARK}>"
NODES = [
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
    "key", "parent_key",  # of openings that several tasks share
]
_FOUND = ", ".join(f"{c} long" for c in NODES) + f", end string, branch struct<{BRANCH.replace(' array', ': array')}>"

_ARROW_MARK = pa.struct([("depth", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("end", pa.string())])
_ARROW_BRANCH = pa.struct([("path", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())), ("marks", pa.list_(_ARROW_MARK))])
_ARROW_FOUND = pa.schema([*((c, pa.int64()) for c in NODES), ("end", pa.string()), ("branch", _ARROW_BRANCH)])


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (a hash per turn, of role
    and text), ``words`` (in each turn) and ``end``, which is the same for equal
    conversations. ``turns`` needs conv_id, turn, role and text; turns without a
    number come first, and a null role or text is empty. ``conv_ids`` may name
    conversations that have no turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("hash"), words.alias("words"))
    entries = turns.select("conv_id", turn.alias("entry"))
    if conv_ids is not None:
        entries = entries.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    ordered = entries.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    paths = ordered.select("conv_id", F.col("entries.hash").alias("path"), F.col("entries.words").alias("words"))
    return paths.withColumn("end", F.md5(F.array_join(F.col("path").cast("array<string>"), ",").cast("binary")))


def _sums(node: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    total = np.zeros(count, np.int64)
    np.add.at(total, node, values)
    return total


def peel(branches: pa.Table, last_round: bool) -> tuple[dict[str, np.ndarray], list[dict[str, Any]]]:
    """The nodes of sorted branches, as columns, and what is known of openings
    that other tasks may share: branches for the next round."""
    column = {c: branches[c].combine_chunks() for c in branches.column_names}
    path, words = (column[c].flatten().to_numpy(zero_copy_only=False) for c in ("path", "words"))
    sizes = pa.compute.list_value_length(column["path"]).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    marks = column["marks"].flatten()
    mark = {c: marks.field(c).to_numpy(zero_copy_only=False) for c in ["depth", *_COUNTS]}
    ends = marks.field("end").to_pylist()
    mark["end"] = np.array([-1 if e is None else i for i, e in enumerate(ends)], np.int64)
    mark["row"] = np.repeat(np.arange(len(sizes)), pa.compute.list_value_length(column["marks"]).to_numpy())
    by_depth = np.argsort(mark["depth"], kind="stable")
    depths = mark["depth"][by_depth]
    hashes = SpanHashes(path.view(np.uint64))

    shared = [] if last_round else sorted({0, len(sizes) - 1})  # rows that other tasks may go on with
    known: dict[int, list[dict[str, Any]]] = {row: [] for row in shared}
    done: list[dict[str, np.ndarray]] = []
    below = {c: np.zeros(0, np.int64) for c in [*_COUNTS, "row"]}
    nodes: dict[str, np.ndarray] = {}
    for depth in range(int(depths[-1]), -1, -1):
        own = by_depth[slice(*np.searchsorted(depths, [depth, depth + 1]))]
        stripped = len(below["row"])
        rows = np.append(below["row"], mark["row"][own])
        keys, first, node = np.unique(
            hashes.spans(offsets[rows], offsets[rows] + depth), return_index=True, return_inverse=True
        )
        count = len(keys)
        merged = {c: _sums(node, np.append(below[c], mark[c][own]), count) for c in ("convs", "leaves", "saved")}
        merged["children"] = _sums(node, np.append(np.ones(stripped, np.int64), mark["children"][own]), count)
        merged["conv_id"] = np.full(count, np.iinfo(np.int64).max)
        np.minimum.at(merged["conv_id"], node, np.append(below["conv_id"], mark["conv_id"][own]))
        end = np.full(count, -1)
        np.maximum.at(end, node[stripped:], mark["end"][own])

        closed = np.ones(count, bool)
        for row in shared:
            if sizes[row] >= depth:
                at = np.flatnonzero(closed & (keys == hashes.spans(offsets[row : row + 1], offsets[row : row + 1] + depth)))
                closed[at] = False
                for i in at.tolist():
                    counts = {c: int(merged[c][i]) for c in _COUNTS}
                    known[row].append({"depth": depth, **counts, "end": ends[end[i]] if end[i] >= 0 else None})
        if nodes:  # those one turn deeper now know their parent
            parent = node[:stripped]
            nodes["parent_conv_id"] = np.where(closed[parent], merged["conv_id"][parent], -1)
            nodes["parent_key"] = keys[parent].view(np.int64)
            nodes["known"] = closed[parent]
            done.append(nodes)
        leaves = np.where(merged["children"] == 0, 1, merged["leaves"])
        row = rows[first]
        last_words = words[offsets[row] + depth - 1] if depth else 0
        saved = merged["saved"] + (merged["convs"] - 1) * last_words
        nodes = {
            "conv_id": merged["conv_id"], "depth": np.full(count, depth), "n_convs": merged["convs"],
            "n_children": merged["children"], "n_leaves": leaves, "saved_tokens": saved,
            "key": keys.view(np.int64), "end": end,
        }
        nodes = {c: v[closed] for c, v in nodes.items()}
        below = {"row": row[closed], "convs": nodes["n_convs"], "conv_id": nodes["conv_id"], "leaves": nodes["n_leaves"],
                 "saved": nodes["saved_tokens"]}
    top = len(nodes["conv_id"])
    done.append(nodes | {"parent_conv_id": np.full(top, -1), "parent_key": np.zeros(top, np.int64), "known": np.zeros(top, bool)})
    columns = {c: np.concatenate([d[c] for d in done]) for c in done[0]}
    columns["end"] = np.array([ends[i] if i >= 0 else None for i in columns["end"]], object)
    rest = [
        {"path": path[slice(*offsets[row : row + 2])], "words": words[slice(*offsets[row : row + 2])], "marks": known[row]}
        for row in shared
    ]
    return columns, rest


def _peel_task(last_round: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        columns, rest = peel(pa.Table.from_batches(parts), last_round)
        shared = ~columns["known"] & (columns["depth"] > 0)
        columns["parent_conv_id"] = pa.array(columns["parent_conv_id"], mask=~columns["known"])
        columns["parent_key"] = pa.array(columns["parent_key"], mask=~shared)
        found = pa.table([pa.array(columns[f.name], f.type) for f in list(_ARROW_FOUND)[:-1]], names=_ARROW_FOUND.names[:-1])
        found = found.append_column("branch", pa.nulls(len(found), _ARROW_BRANCH))
        yield from found.to_batches(max_chunksize=50_000)
        if rest:
            yield pa.RecordBatch.from_pylist([{"branch": b} for b in rest], schema=_ARROW_FOUND)

    return run


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The tree of common openings of conversations (from ``conversation_paths``).

    One row per opening, down to whole conversations: ``conv_id``, the smallest
    that begins so; ``depth`` in turns, 0 for the root; ``parent_conv_id``, the
    conv_id of the opening one turn shorter; ``n_convs``, conversations that begin
    so; ``n_children``; ``n_leaves``, openings below (or itself) that nothing goes on
    from; ``saved_tokens``, the words that need no second reading if each turn below
    is read once for all; ``end``, as in ``paths``, where conversations end.

    Equal conversations are merged first, whatever their number. One without turns
    ends at the root. An empty table gives no rows, not even a root. A
    conversation's hashes must fit one task."""
    mark = F.struct(
        F.size("path").cast("long").alias("depth"), "convs", "conv_id",
        *(F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")), "end",
    )
    branches = written(
        paths.groupBy("end").agg(
            F.first("path").alias("path"), F.first("words").alias("words"),
            F.count("*").alias("convs"), F.min("conv_id").alias("conv_id"),
        ).select("path", "words", F.array(mark).alias("marks")),
        "conversation-branches",
    )
    rounds: list[DataFrame] = []
    most = None
    while True:
        turns = branches.agg(F.sum(F.size("path") + F.size("marks"))).first()[0] or 0
        tasks = min(bucket_count(turns, TURNS_PER_TASK), most or turns + 1)
        most = max(1, tasks // 4)  # so that even very long conversations come to an end
        dealt = branches.repartitionByRange(tasks, "path") if tasks > 1 else branches.repartition(1)
        found = written(dealt.sortWithinPartitions("path").mapInArrow(_peel_task(tasks == 1), _FOUND), "openings")
        rounds.append(found.filter("branch is null"))
        if tasks == 1:
            break
        branches = found.filter("branch is not null").select("branch.*")
    nodes, *later = rounds
    for more in later:
        nodes = nodes.unionByName(more)
    output = [c for c in NODES if c not in ("key", "parent_key")] + ["end"]
    if not later:
        return nodes.select(output)
    shared = later[0]
    for more in later[1:]:
        shared = shared.unionByName(more)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    with_parent = nodes.filter("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    return nodes.filter("parent_key is null").select(output).unionByName(with_parent.select(output))


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's blocks, which arrive in order, one after the other."""
    current, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.string()), pa.array([d for _, d in done], pa.string())],
                                          names=["end", "ends_sha256"])

    for batch in batches:
        done = []
        for end, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if end != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = end, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield row()
    if current is not None:
        done = [(current, digest.hexdigest())]
        yield row()


def ended_digests(paths: DataFrame) -> DataFrame:
    """For each ``end``, the SHA-256 of its conversations' ids, ascending and
    joined by commas. Ids are joined in blocks first, so that a task that hashes
    very many equal conversations holds a few blocks at a time."""
    block = F.floor(F.col("conv_id") / IDS_PER_BLOCK)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = paths.groupBy("end", block.alias("block")).agg(ids.alias("ids"))
    dealt = blocks.repartition("end").sortWithinPartitions("end", "block")
    return dealt.select("end", "ids").mapInArrow(_hash_blocks, "end string, ends_sha256 string")
