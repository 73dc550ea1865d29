"""The prefix tree of conversations against a plain version."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from clickwise.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        turns = tuple(own.get(c - c % 5, [])[:h] + turns[h:])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, found in members.items()}


@pytest.mark.parametrize("seed,longest,band", [(1, 12, 2), (2, 40, 3), (3, 6, 16)])
def test_trie_matches_plain_version(spark, seed, longest, band):
    # Made-up turns: few different texts, so that many conversations share their beginning.
    rng, rows = random.Random(seed), []
    for conv in range(0, 60):
        if conv % 7 != 5:
            rows += [(conv, i * 2, rng.choice(["user", None]), rng.choice(["a", "é b", ""]), "x") for i in range(rng.randint(1, longest))]
    rows += [(3, None, "user", None, None), (None, 1, "user", "a", None), (4, 2, "user", "a", None), (4, 2, "user", "a", None)]
    turns = conversation_trie.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    found = conversation_trie.prefix_trie(*conversation_trie.with_shared_openings(turns), band=band).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == plain_trie(rows)


def test_no_conversations_give_no_nodes(spark):
    turns = conversation_trie.ordered_turns(spark.createDataFrame([], SCHEMA))
    assert conversation_trie.prefix_trie(*conversation_trie.with_shared_openings(turns)).count() == 0
