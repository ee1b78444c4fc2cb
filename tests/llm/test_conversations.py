"""Repair and prefix trie of conversations against brute force; all turns are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from sectorlake.llm import conversation_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, part string, node int"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep small partitions apart, so that conversations lie in several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def frame(spark, conversations):
    """Turns with two columns whose names the operators also use."""
    rows = [(i, turn, role, text, "x", 1) for i, turns in conversations for turn, role, text in turns]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def cheapest(turns):
    """Cost and edits by trying all; after each turn the best way to each state stays."""
    seen, best = set(), {"": (0, "")}
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text or "")
        drop = not visible or (role, text) in seen
        cut = 3 * (not drop and visible[-1] not in ".!?")
        seen.add((role, text))
        ways = defaultdict(list)
        for (state, (cost, edits)), made_up in product(best.items(), range(3)):
            for _ in range(made_up):
                state, cost, edits = NEXT[state], cost + 3, edits + "I"
            ways[state].append((cost + 4, edits + "D"))
            if not drop:
                ways[NEXT[state]].append((cost + 3 + cut, edits + "R"))
                initial = (role or "")[:1]
                if initial == NEXT[state] or (initial, state) == ("s", ""):
                    ways[initial].append((cost + cut, edits + "K"))
        best = {state: min(found) for state, found in ways.items()}
    missing = {"": "", "s": "II", "u": "I", "a": ""}
    return min((cost + 3 * len(missing[x]), edits + missing[x]) for x, (cost, edits) in best.items())


def invented(seed, lengths):
    rng = random.Random(seed)
    texts = ["Yes.", "No.", "why", " \n", "", None, *(f"Point {i}{'.' * (i % 3 > 0)}" for i in range(400))]
    roles = ["user", "assistant", "assistant", "user", "system", "tool", None]
    return [(i, [(rng.choice([None, *range(3 * n)]), rng.choice(roles[:rng.choice([4, 7])]), rng.choice(texts)) for _ in range(n)])
            for i, n in enumerate(lengths)]


@pytest.mark.parametrize("lengths", [[0, 1, 2, 3, 4, 5, 6, 7, 8, 9] * 12, [700, 3, 5, 900, 2], [2]])
def test_repairs_are_the_cheapest(spark, lengths):
    conversations = invented(len(lengths), lengths)
    found = defaultdict(list)
    for row in conversation_repair.repaired(spark, frame(spark, conversations)).collect():
        found[row.conv_id].append(row)
    assert len(found) == sum(x > 0 for x in lengths)
    if max(lengths) > 600:
        assert max(map(len, found.values())) > 1
    for i, turns in conversations:
        if not turns:
            continue
        turns.sort(key=lambda x: (x[0] is not None, x[0] or 0))
        parts = sorted(found[i], key=lambda r: r.part)
        assert len(parts) == 1 or not any(r.whole for r in parts)
        edited = [x for r in parts for x in r.turns]
        assert (sum(r.cost for r in parts), "".join(x.edit for x in edited)) == cheapest(turns)
        left = [x for x in edited if x.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(x.role[0] for x in left))
        numbers = [x[0] for x in turns if x[0] is not None]
        assert sum(r.gaps for r in parts) == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [(x[1] or "")[:1] for x in turns]
        assert sum(r.illegal for r in parts) == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        faults = Counter(x.fault for x in edited)
        assert all(sum(r[x] for r in parts) == faults[x] for x in ("blank", "duplicate", "truncated"))
        originals = [x[2] for x, edit in zip(turns, [x.edit for x in edited if x.edit != "I"], strict=True) if edit != "D"]
        assert [x.text for x in left if x.edit != "I"] == originals


def test_costs_meet_at_every_middle():
    rng = random.Random(5)
    tables = [rng.choice([*conversation_repair.TURNS.values(), conversation_repair.DROPPED]) for _ in range(60)]
    tables.append(conversation_repair.END)
    states = conversation_repair.route(tables, 0, 0)
    cost = sum(x[a][b][0] for x, a, b in zip(tables, states[:-1], states[1:], strict=True))
    assert cost == conversation_repair.costs_from(tables, 0)[0][0] == conversation_repair.costs_to(tables, 0)[0]


def expected_trie(conversations, others=()):
    members, ends = defaultdict(list), {}
    for i, turns in [*conversations, *((x, []) for x in others)]:
        turns = sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0))
        path = tuple((role or "", text or "") for _, role, text in turns)
        ends[i] = path
        for depth in range(len(path) + 1):
            members[path[:depth]].append(i)
    children, leaves, saved = (Counter() for _ in range(3))
    for path in members:
        children[path[:-1]] += len(path) > 0
    for path, own in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += not children[path]
    nodes = [(min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path], saved[path])
             for path, own in members.items()]
    return sorted(nodes, key=str), {i: (min(members[x]), len(x)) for i, x in ends.items()}


def found_trie(spark, turns, others=None):
    nodes, ends = prefix_trie.prefix_trie(spark, turns, others)
    rows = nodes.collect()
    names = {bytes(r.node): (r.conv_id, r.depth) for r in rows}
    assert len(names) == len(rows)
    return sorted([tuple(r)[1:] for r in rows], key=str), {r.conv_id: names[bytes(r.node)] for r in ends.collect()}


def test_trie_equals_brute_force(spark):
    rng = random.Random(3)
    shared = [(i, "user", f"õ {i}") for i in range(300)]
    conversations = [(i, shared[:rng.choice([0, 1, 2, 3, 250, 300])] + [(400 + x, None, rng.choice([None, "", "a", "b"])) for x in range(rng.randrange(4))])
                     for i in range(60)]
    conversations += [(i, [(0, "system", "Hello"), (0, "user", "x")]) for i in range(100, 140)]
    conversations += [(200, [(None, "user", "first"), (0, "user", "x"), (0, "user", "x")]), (201, [(5, "", "")])]
    expected = expected_trie([x for x in conversations if x[1]])
    assert found_trie(spark, frame(spark, conversations)) == expected
    others = [900, 901]
    named = spark.createDataFrame([(x,) for x in [None, *others, 900, 201]], "conv_id long")
    conversations = [x for x in conversations if x[1]] + [(None, [(1, "user", "of no conversation")])]
    assert found_trie(spark, frame(spark, conversations), named) == expected_trie(conversations[:-1], others)


def test_no_conversations_give_no_nodes(spark):
    assert found_trie(spark, frame(spark, [])) == ([], {})
    assert conversation_repair.repaired(spark, frame(spark, [])).collect() == []
