"""Conversation repair and the prefix trie against direct searches over small rows.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from finlens.llm import prefix_trie
from finlens.llm.conversation_repair import repair_conversations
from finlens.llm.radix_tree import Node, insert

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"
WHITE = " \t\n\x0b\x0c\r"


def made_up_turns(rng: random.Random, conversations: int, longest: int) -> list[tuple]:
    rows = []
    for conv in range(conversations):
        turn = 0
        for _ in range(rng.randrange(longest + 1)):
            turn += rng.choice([1, 1, 1, 2])
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            rows.append((conv, rng.choice([turn] * 9 + [None]) if turn == 1 else turn, role, rng.choice(["One.", "Two?", "Three", " \t", "", None, "Four!\n", "Five. "]), "x"))
    return rows


def by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    grouped = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        grouped[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: sorted(turns, key=lambda t: t[0]) for conv, turns in grouped.items()}


def expected_repair(turns: list[tuple]) -> tuple:
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(WHITE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    following = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    names = {"u": "user", "a": "assistant"}
    best = {(len(turns), last): (0, "", ()) for last in ("", "a")}
    for i in range(len(turns), -1, -1):
        for _ in range(3):  # an insert leads to another state at the same place
            for last, allowed in following.items():
                (new,) = [r for r in allowed if r != "s"]
                found = [best[i, last]] if (i, last) in best else []

                def add(cost, letter, then, line=()):
                    if then in best:
                        after = best[then]
                        found.append((cost + after[0], letter + after[1], line + after[2]))

                add(3, "I", (i, new), (names[new] + ":",))
                if i < len(turns):
                    _, role, text = turns[i]
                    add(4, "D", (i + 1, last))
                    if faults[i] not in ("blank", "duplicate"):
                        extra = 3 * (faults[i] == "truncated")
                        if role[:1] in allowed:
                            add(extra, "K", (i + 1, role[:1]), (role + ":" + text,))
                        add(3 + extra, "R", (i + 1, new), (names[new] + ":" + text,))
                if found:
                    best[i, last] = min(found)
    cost, audit, lines = best[0, ""]
    numbers = [t for t, _, _ in turns if t >= 0]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    roles = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), list(lines)


def test_repairs_are_the_cheapest_and_first_by_letters(spark):
    rows = made_up_turns(random.Random(3), 400, 9) + made_up_turns(random.Random(4), 1, 0)
    long = [(1000, i, ["user", "tool", "assistant"][i % 3], f"Text {i}" + "." * (i % 4), "x") for i in range(700)]
    copies = [(1001, 5, "user", "Again.", "x")] * 3
    rows += long + copies
    reports, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    lines = defaultdict(list)
    for row in sorted(repaired.collect(), key=lambda r: (r["conv_id"], r["position"])):
        lines[row["conv_id"]].append(f"{row['role']}:{row['text']}")
    found = {row["conv_id"]: tuple(row)[1:] for row in reports.collect()}
    expected = {conv: expected_repair(turns) for conv, turns in by_conversation(rows).items()}
    assert found == {conv: report for conv, (report, _) in expected.items()}
    assert {conv: lines.get(conv, []) for conv in expected} == {conv: repaired for conv, (_, repaired) in expected.items()}


def test_no_turns_give_no_repairs(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == repaired.count() == 0


def expected_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            len(childless), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("keys_per_partition", [5, 50_000])
def test_trie_equals_direct_search(spark, monkeypatch, keys_per_partition):
    monkeypatch.setattr(prefix_trie, "KEYS_PER_PARTITION", keys_per_partition)
    rng = random.Random(keys_per_partition)
    turns = [("user", "Hi"), ("user", "Hé"), ("assistant", "Hi"), (None, None), ("system", "")]
    conversations = {conv: [rng.choice(turns) for _ in range(rng.randrange(5))] for conv in range(0, 2400, 8)}
    conversations |= {conv: [turns[0], turns[2]] for conv in range(5001, 6500)}
    rows = [(conv, None if i == 0 else i, role, text, "x") for conv, said in conversations.items() for i, (role, text) in enumerate(said)]
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id bigint")
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    expected = expected_trie({conv: [(r or "", t or "") for r, t in said] for conv, said in conversations.items()})
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_no_conversations_give_no_trie(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_radix_tree_grows_through_all_layouts():
    rng = random.Random(1)
    keys = {bytes([rng.randrange(256) for _ in range(rng.randrange(4))]) for _ in range(5000)}
    root = Node()
    for key in keys:
        insert(root, key, key)

    def walk(node, path):
        path += node.shared
        if node.value is not None:
            yield path, node.value
        for byte, child in node.items():
            yield from walk(child, path + bytes([byte]))

    assert [path for path, _ in walk(root, b"")] == sorted(keys)
    assert all(path == value for path, value in walk(root, b""))
    assert root.used > 48
