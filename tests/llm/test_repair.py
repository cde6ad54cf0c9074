"""Repairs of made-up conversations against a search through all edits."""

import random
import re
from itertools import pairwise

import pytest

from tidemark.llm import repair

TURNS = "conv_id long, turn long, role string, text string, page string, edits int"


def all_repairs(initials, faults):
    """The cheapest (cost, edits), by trying every edit with up to two inserts
    before each turn and after the last."""
    def options(i, roles):
        if len(roles) > len(initials) + 4:
            return
        if i == len(initials):
            if re.fullmatch("(s?(ua)+)?", roles):
                yield 0, ""
        else:
            extra = 3 if faults[i] == "t" else 0
            edits = [("D", "", 4)]
            if faults[i] not in "bd":
                edits += [("K", initials[i], extra)] + [("R", role, 3 + extra) for role in "ua"]
            for letter, role, cost in edits:
                if not role or re.fullmatch("s?(ua)*u?", roles + role):
                    yield from ((cost + c, letter + rest) for c, rest in options(i + 1, roles + role))
        if not (roles.endswith("ii")):
            for role in "ua":
                if re.fullmatch("s?(ua)*u?", roles + role):
                    yield from ((3 + c, "I" + rest) for c, rest in options(i, roles + role))

    return min(options(0, ""))


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(4)
    cases = [("", "")] + [("".join(rng.choice("suuaa-") for _ in range(n)), "".join(rng.choice("----tbd") for _ in range(n)))
                          for n in (1, 2, 3, 4, 5) for _ in range(60)]
    for initials, faults in cases:
        assert repair.cheapest_edits(initials, faults) == all_repairs(initials, faults), (initials, faults)


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 5])
def test_series_compare_like_strings(monkeypatch, modulus):
    """Also where many hashes collide."""
    monkeypatch.setattr(repair.EditTree, "MODULUS", modulus)
    rng, tree, spelt = random.Random(6), repair.EditTree(), [""]
    for _ in range(400):
        node, letter = rng.randrange(max(0, len(spelt) - 20), len(spelt)), rng.choice("DIKR")
        tree.extended(node, letter)
        spelt.append(spelt[node] + letter)
    assert [tree.spelt(i) for i in range(401)] == spelt
    for _ in range(4000):
        a, b = rng.randrange(401), rng.randrange(401)
        assert tree.before(a, b) == (spelt[a] < spelt[b])


@pytest.fixture(scope="module")
def turns():
    """Sound and faulty conversations, a long one, nulls, repeated rows."""
    rows = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(6)]
    rows += [(2, None, "user", "No number."), (2, 4, "assistant", "Cut off"), (2, 7, "assistant", "Cut off"), (2, 7, "", "\t\x0b ")]
    rows += [(3, 0, None, None), (None, 0, "user", "Nobody's."), (4, 1, "tool", "x.\x1f"), (4, 2, "tool", "x!")]
    rng = random.Random(2)
    rows += [(5, i, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No", f"Well {i}!", f"Long {i}? " * 30]))
             for i in range(0, 3000, 2)]
    return [(*row, "x", 1) for row in rows + rows[:2]]


@pytest.mark.parametrize("page_turns", [1024, 7])
def test_repaired_turns(spark, turns, monkeypatch, page_turns):
    monkeypatch.setattr(repair, "PAGE_TURNS", page_turns)
    audits, repaired = repair.repair(spark, spark.createDataFrame(turns, TURNS))
    found = {row.conv_id: row for row in audits.collect()}
    assert found.keys() == {1, 2, 3, 4, 5}
    assert tuple(found[1]) == (1, 0, 0, 2, 0, 2, 8, "KDKDKKKK")
    assert tuple(found[2]) == (2, 2, 1, 1, 1, 2, 11, "KKDD")
    assert tuple(found[3]) == (3, 0, 1, 0, 0, 0, 4, "D")
    assert tuple(found[4]) == (4, 0, 0, 0, 1, 1, 8, "DD")
    texts: dict = {}
    for row in sorted(repaired.collect(), key=lambda x: (x.conv_id, x.page, x.place)):
        texts.setdefault(row.conv_id, []).append(row)
    assert texts.keys() == {1, 2, 5}
    given = {turn: (role, text) for conv_id, turn, role, text, *_ in turns if conv_id == 5}
    numbers = [row.turn for row in texts[5] if row.turn is not None]
    assert numbers == sorted(set(numbers)) and found[5].gaps == 1499
    for row in texts[5]:
        assert row.text == (given[row.turn][1] if row.edit != "I" else "")
        assert row.edit != "K" or row.role == given[row.turn][0]
    assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in texts[5]))
    assert found[5].illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(given.values()))


def test_no_conversations(spark):
    audits, repaired = repair.repair(spark, spark.createDataFrame([], TURNS))
    assert audits.count() == repaired.count() == 0
