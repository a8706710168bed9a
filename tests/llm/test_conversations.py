"""Conversation repair and shared beginnings, on small made-up turns, against brute force."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from flightlens.llm import prefix_trie, turn_repair

#: The extra columns bear names that the operators use inside.
SCHEMA = "conv_id long, turn long, role string, text string, Key string, turns int, path int, real int"


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "k", 1, 2, 3) for r in rows], SCHEMA)


def _cheapest(turns):
    """Least (cost, audit, repaired lines) by uniform-cost search over lists of (role, text, fault)."""
    heap, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, out = heapq.heappop(heap)
        before = out[-1][0][:1] if out else ""
        if (at, before) in seen:
            continue
        seen.add((at, before))
        if at == len(turns) and before in ("", "a"):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        following = "assistant" if before == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (following, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", at + 1, (*out, (following, text))))
                if role[:1] == following[0] or role[:1] == "s" and not out:
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, (*out, (role, text))))


def _report(rows):
    """The expected row of one conversation, from (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    turns, seen = [], set()
    for _, role, text in rows:
        role, text = role or " ", text or " "
        text = " " if text is None else text
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, text = _cheapest(turns)
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("stretch", [3, 64])
def test_repairs_equal_the_cheapest_edits_of_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    rng, rows = random.Random(stretch), []
    for conv in [None, *range(150)]:
        for _ in range(rng.randint(1, 11)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, rng.choice([None, *range(12)]), role, rng.choice(["a.", "b?", "c", " \n", None, "d! ", "é.", "f.", "g."])))
    every = spark.createDataFrame([(c,) for c in [0, 999, 999]], "conv_id long")
    want = defaultdict(list)
    for conv, *turn in rows:
        want[conv].append(turn)
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_conversations(_frame(spark, rows), every).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {conv: _report(turns) for conv, turns in want.items()}


def test_a_long_conversation_is_repaired_in_stretches(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"turn {i}.") for i in range(5000)]
    rows[2500] = (1, 2500, "user", "x" * 1_500_000)
    (row,) = turn_repair.repair_conversations(_frame(spark, rows)).collect()
    assert row["cost"] == row["truncated"] == 1 and row["audit"] == "K" * 5000
    assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows).encode()).hexdigest()


def _nodes(conversations):
    """Every node by brute force, from {conversation: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below, out = {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].add(node)
        saves = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        under = [below[c] for c in children[node]]
        below[node] = sum(leaves for leaves, _ in under) or 1, saves + sum(s for _, s in under)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,task", [(1, 20), (2, 500_000), (3, 5)])
def test_shared_beginnings_equal_brute_force(spark, monkeypatch, seed, task):
    monkeypatch.setattr(prefix_trie, "TURNS_A_TASK", task)
    monkeypatch.setattr(prefix_trie, "_IDS_A_BLOCK", 16)
    rng, conversations = random.Random(seed), {}
    for conv in range(-20, 250):
        if rng.random() < 0.3:  # one conversation under many ids, one beginning before many more
            conversations[conv] = [("user", "hello"), ("assistant", "hé")]
        else:
            begin = [("user", "hello"), ("assistant", "hé"), ("user", "")] if rng.random() < 0.5 else []
            conversations[conv] = begin + [(rng.choice(["user", "assistant"]), rng.choice("abcd")) for _ in range(rng.randint(0, 6))]
    rows = [(c, None if i == 0 else i, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    every = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefix_trie.prefix_nodes(_frame(spark, [*rows, (None, 1, "user", "left out")]), every)
    assert sorted(map(tuple, got.collect()), key=str) == _nodes(conversations)


def test_no_conversations_give_no_rows(spark):
    empty = _frame(spark, [])
    assert turn_repair.repair_conversations(empty).count() == 0
    assert prefix_trie.prefix_nodes(empty).count() == 0


def test_a_conversation_of_many_turns_and_one_without_any(spark):
    turns = [("user", str(i % 700)) for i in range(5000)]
    rows = [(c, i, r, t) for c in (4, 9) for i, (r, t) in enumerate(turns)]
    every = spark.createDataFrame([(4,), (5,), (9,)], "conv_id long")
    got = {r["depth"]: r for r in prefix_trie.prefix_nodes(_frame(spark, rows), every).collect()}
    saves = sum(len(t) for _, t in turns)
    assert len(got) == 5001 and got[0]["n_convs"] == 3 and got[0]["n_children"] == got[0]["n_leaves"] == 1
    assert got[0]["saved_tokens"] == got[1]["saved_tokens"] == saves and got[5000]["n_convs"] == 2
    assert got[0]["ends_sha256"] == hashlib.sha256(b"5").hexdigest()
