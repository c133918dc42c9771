"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from innsight.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        stripped = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not stripped else "duplicate" if (role, text) in seen
                   else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _cheapest(turns, faults):
    """(cost, audit, repaired turns) by trying every edit text, inserts included."""
    best, following = None, lambda written: "assistant" if written and (written[-1][0] or "")[:1] == "u" else "user"
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("KRD", repeat=len(turns)):
            cost, audit, written = 0, "", []
            for k, n in enumerate(inserts):
                for _ in range(n):
                    written.append((following(written), ""))
                audit, cost = audit + "I" * n, cost + 3 * n
                if k == len(turns):
                    break
                edit, (_, role, text), fault = edits[k], turns[k], faults[k]
                audit += edit
                if edit == "D":
                    cost += 4
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += 3 * (edit == "R") + 3 * (fault == "truncated")
                written.append((role if edit == "K" else following(written), text))
            else:
                k = len(turns)
            initials = "".join((role or " ")[:1] for role, _ in written)
            if k == len(turns) and len(audit) == len(turns) + sum(inserts) and re.fullmatch(r"(s?(ua)+)?", initials):
                best = min(best or (cost, audit, written), (cost, audit, written), key=lambda b: b[:2])
    return best


def _conversations(n, most):
    rng = random.Random(7)
    for conv in range(n):
        rows = []
        for k in range(rng.randint(1, most)):
            turn = rng.choice([k, k, k, k + 1, None])
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "user", None, "tool"])
            text = rng.choice([f"Made up {k}.", f"Made up {k}!", f"cut {k}", "", " \t", None, "Again.", f"é{k}?\n"])
            rows.append((turn, role, text))
        key = lambda r: tuple((x is not None, x if x is not None else 0) for x in r)
        yield conv, sorted(rows, key=key)


def test_repairs_equal_a_search_over_all_edits(spark):
    made = dict(_conversations(120, 4))
    rows = [(conv, *turn, "made up") for conv, turns in made.items() for turn in turns]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    edits = {}
    for r in sorted(repair.repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.position):
        edits.setdefault(r.conv_id, []).append(r)
    assert set(got) == set(made) == set(edits)
    for conv, turns in made.items():
        faults = _faults(turns)
        cost, audit, written = _cheapest(turns, faults)
        numbers = {t for t, _, _ in turns if t is not None}
        initials = [(role or "")[:1] for _, role, _ in turns]
        r = got[conv]
        assert (r.cost, r.audit) == (cost, audit), (turns, faults)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in written).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert [(e.role, e.text) for e in edits[conv] if e.edit != "D"] == written
        assert "".join(e.edit for e in edits[conv]) == audit


def test_memory_stays_bounded_in_a_long_conversation():
    search, rng, most = repair.Repair(), random.Random(3), 0
    for k in range(20_000):
        search.add(rng.choice(["user", "assistant"]), f"Made up {k}.", rng.choice([None] * 8 + ["truncated", "blank"]))
        todo, nodes = [search.root], 0
        while todo:
            nodes += 1
            todo += todo.pop().children
        most = max(most, nodes)
    assert most < 500


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(empty).count() == 0 == repair.repaired_turns(empty).count()
