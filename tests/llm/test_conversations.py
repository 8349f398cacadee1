"""Structure repair and prefix trie on small made-up conversations, against brute force."""

import hashlib
import itertools
import random
import re

import pytest

from tally.llm import prefix_trie as trie
from tally.llm import turn_repair as repair
from tally.llm.ordered_hash import hash_in_order

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def made_up_turns(rng, conversations):
    """Short turns with all kinds of faults, null values, repeated rows and null conversation ids."""
    rows = []
    for c in range(conversations):
        conv_id = None if c == 3 else c
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            rows.append((conv_id, rng.choice([turn, turn, turn + 1, None]), role, rng.choice(["Yes.", "No", " \n", None, "Well?\n", "é!"]), "x"))
        if c % 4 == 0:
            rows.append(rows[-1])
    return rows


def in_order(rows):
    found = {}
    for conv_id, turn, role, text, _ in rows:
        found.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(v) for c, v in found.items()}


def cheapest_by_trial(turns):
    """(cost, audit, repaired turns) over every way to edit ``turns``, with up to two insertions in each gap."""
    marked, seen = [], set()
    for role, text in turns:
        shown = text.rstrip(" \n")
        marked.append((role, text, not shown or (role, text) in seen, bool(shown) and shown[-1] not in ".!?"))
        seen.add((role, text))
    gaps = [p for n in range(3) for p in itertools.product(("user", "assistant"), repeat=n)]
    best = None

    def extend(i, cost, audit, made):
        nonlocal best
        roles = "".join(r[:1] or "-" for r, _ in made)
        if not re.fullmatch("s?(ua)*u?", roles) or (best and cost > best[0]):
            return
        for gap in gaps:
            paid, letters, turns_made = cost + 3 * len(gap), audit + "I" * len(gap), made + [(r, "") for r in gap]
            if i == len(marked):
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns_made)):
                    best = min(best, (paid, letters, turns_made)) if best else (paid, letters, turns_made)
                continue
            role, text, must_go, cut = marked[i]
            extend(i + 1, paid + 4, letters + "D", turns_made)
            if not must_go:
                extend(i + 1, paid + 3 * cut, letters + "K", turns_made + [(role, text)])
                for new in ("user", "assistant"):
                    extend(i + 1, paid + 3 + 3 * cut, letters + "R", turns_made + [(new, text)])

    extend(0, 0, "", [])
    return best


@pytest.mark.parametrize("block_bits", [1, 8])
def test_repairs_same_as_brute_force(spark, monkeypatch, block_bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", block_bits)
    rows = made_up_turns(random.Random(block_bits), 40)
    ordered = repair.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    plans = repair.plan_repairs(ordered)
    made = {}
    for r in repair.repaired_turns(ordered, plans).orderBy("place", "step").collect():
        made.setdefault(r.conv_id, []).append((r.role, r.text))
    wanted = in_order(rows)
    found = plans.collect()
    assert len(found) == len(wanted)
    for r in found:
        turns = [t[2:] for t in wanted[r.conv_id]]
        cost, audit, repaired = cheapest_by_trial(turns)
        assert (r.cost, r.audit, made.get(r.conv_id, [])) == (cost, audit, repaired)
        numbers = [t[1] for t in wanted[r.conv_id] if t[0]]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r.illegal == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_long_conversations_are_repaired(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "") for i in range(3001)]
    plan = repair.plan_repairs(repair.ordered_turns(spark.createDataFrame(rows, SCHEMA))).first()
    assert (plan.cost, plan.audit) == (3, "K" * 3001 + "I")


@pytest.mark.parametrize("conversations_in_shard", [3, 4096])
def test_trie_same_as_brute_force(spark, monkeypatch, conversations_in_shard):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", conversations_in_shard)
    rng = random.Random(conversations_in_shard)
    rows = [(c, t, rng.choice("ab"), rng.choice(["one two", "", None]), "") for c in range(50) for t in range(rng.randrange(4))]
    ids = spark.createDataFrame([(c,) for c in [*range(50), None, 7]], "conv_id long")
    paths = {c: () for c in range(50)} | {c: tuple(t[2:] for t in v) for c, v in in_order(rows).items()}
    nodes = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append(c)
    words = {p: len(p[-1][1].split()) if p else 0 for p in nodes}
    wanted = []
    for p, members in nodes.items():
        below = [q for q in nodes if q[: len(p)] == p]
        leaves = [q for q in below if not any(len(x) == len(q) + 1 and x[:-1] == q for x in below)]
        ends = ",".join(str(c) for c in members if paths[c] == p)
        wanted.append((
            members[0], len(p), nodes[p[:-1]][0] if p else None, len(members), sum(len(q) == len(p) + 1 for q in below), len(leaves),
            sum((len(nodes[q]) - 1) * words[q] for q in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    found = trie.prefix_trie(spark.createDataFrame([*rows, (None, 0, "a", "no conversation", "")], SCHEMA), ids).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == sorted(wanted, key=lambda r: r[:2])


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    ordered = repair.ordered_turns(none)
    plans = repair.plan_repairs(ordered)
    assert plans.count() == repair.repaired_turns(ordered, plans).count() == trie.prefix_trie(none).count() == 0


def test_hash_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (None, 1, None), (None, 2, "é"), (2, 1, "")], "k long, at long, v string")
    wanted = {1: "a-b", None: "-é", 2: ""}
    assert {r.k: r.sha256 for r in hash_in_order(rows, ["k"], ["at"], "v", "-").collect()} == {
        k: hashlib.sha256(v.encode()).hexdigest() for k, v in wanted.items()
    }
