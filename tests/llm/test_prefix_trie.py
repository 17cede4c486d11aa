import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from concierge.llm import prefix_trie as module
from concierge.llm.prefix_trie import conversation_paths, ended_digests, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def plain_trie(conversations):
    """Nodes by opening, from every conversation's every opening."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    nodes = set()
    for opening, convs in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        parents = {p[:-1] for p in members if p}
        nodes.add((
            min(convs), len(opening), min(members[opening[:-1]]) if opening else None, len(convs),
            sum(len(o) == len(opening) + 1 for o in below), sum(o not in parents for o in below),
            sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o),
            hashlib.sha256(",".join(map(str, sorted(ends[opening]))).encode()).hexdigest(),
        ))
    return nodes


def found_trie(spark, conversations):
    """Turns as rows, out of order and with further columns of clashing names."""
    rows = [(c, i, r or None, t or None, 1, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    paths = conversation_paths(turns.orderBy(F.rand(3)), ids)
    nodes = prefix_trie(paths).join(ended_digests(paths), "end", "left")
    nodes = nodes.withColumn("ends", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(COLUMNS)
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("turns_per_task", [500_000, 60, 12])
def test_equals_every_opening_counted(spark, monkeypatch, turns_per_task):
    """Also where a common opening spreads over many tasks and rounds."""
    monkeypatch.setattr(module, "TURNS_PER_TASK", turns_per_task)
    monkeypatch.setattr(module, "IDS_PER_BLOCK", 7)
    draw = np.random.default_rng(2)
    texts = ["hi there", "", "yes", "no  thanks\n a b"]  # made-up turns
    conversations = {
        int(c): tuple(("user", texts[draw.choice(4, p=[0.7, 0.1, 0.1, 0.1])]) for _ in range(draw.integers(0, 7)))
        for c in draw.permutation(150) - 5
    }
    conversations |= {1000 + i: (("user", "same"), ("", "copy")) for i in range(60)}
    conversations[2000] = (("user", "hi there"),) * 40
    assert found_trie(spark, conversations) == plain_trie(conversations)


def test_turns_without_a_number_come_first(spark):
    rows = [(1, 0, "b"), (1, None, "a"), (2, 5, "a"), (2, 6, "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", F.lit(None).cast("string"))
    assert conversation_paths(turns).select("end").distinct().count() == 1


def test_no_conversations(spark):
    assert found_trie(spark, {}) == set()
    assert found_trie(spark, {4: ()}) == plain_trie({4: ()})
