"""The conversation trie against a dictionary of all beginnings; all turns are made up."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from riffle.llm.conversation_trie import SpillingQueue, conversation_trie, pass_totals_up


def nodes_of(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(r, t) for *_, r, t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for conv, turns in own.items():
        n = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = tuple(own.get(conv - conv % 100, [])[:n] + turns[n:])
    members = defaultdict(list)
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(rebuilt[c]) == len(node)).encode()).hexdigest()
    return {
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node], digest(node))
        for node, convs in members.items()
    }


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(4), []
    for conv in list(range(100, 330, 2)) + [5, 7, 1000]:
        style = rng.choice([2, 3, 50])
        rows += [(conv, turn, rng.choice(["user", None]), f"made-up text {rng.randrange(style)}" * (turn % 3)) for turn in range(rng.choice([1, 3, 8]))]
    rows += [(777, turn, "user", f"one of very many turns {turn}") for turn in range(900)]
    rows += [(778, turn, "user", f"one of very many turns {turn}") for turn in range(700)]
    return rows + [(200, None, "user", None), (5, 0, "user", "again"), (5, 0, "user", "again"), (None, 1, "user", "nobody's")]


@pytest.mark.parametrize("members", [100_000, 4])
def test_equals_all_beginnings(spark, rows, members):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string").repartition(7)
    found = [tuple(r) for r in conversation_trie(frame, members).collect()]
    assert len(found) == len(set(found)) and set(found) == nodes_of(rows)


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_totals_survive_a_spilling_queue(spark):
    rng, parents = random.Random(2), {0: (0, None)}
    for chain in range(1, 3000):
        parent = rng.randrange(max(0, chain - 400), chain)
        parents[chain] = (parents[parent][0] + 1, parent)
    total = {c: 1 for c in parents}
    for chain in sorted(parents, reverse=True)[:-1]:
        total[parents[chain][1]] += total[chain]
    rows = [(0, c, top, p, None if p is None else parents[p][0], 1, 2) for c, (top, p) in parents.items()]
    chains = spark.createDataFrame(rows, "shard long, conv long, top long, parent long, parent_top long, leaves long, saved long")
    assert {r.conv: (r.leaves, r.saved) for r in pass_totals_up(chains, limit=40).collect()} == {c: (n, 2 * n) for c, n in total.items()}


def test_queue_keeps_order_over_files(tmp_path):
    queue, rng = SpillingQueue(f"file://{tmp_path}/queue", 10), random.Random(1)
    entries = [(rng.randrange(9), rng.randrange(3), rng.randrange(100), 0) for _ in range(500)]
    for entry in entries:
        queue.push(entry)
    found = [e for a in range(9) for b in range(3) for e in queue.pop((a, b))]
    assert sorted(found) == sorted(entries)
    assert list((tmp_path / "queue").iterdir()) == []
