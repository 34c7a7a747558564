"""Conversation repair against a search through all repairs by cost."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from talentscope.llm import conversations as C

GOOD = re.compile("(s?(ua)+)?")


def by_search(roles, faults):
    """``(cost, edits, role initials)``, taking partial repairs from the cheapest on."""
    waiting = [(0, "", "", 0)]
    seen = set()
    while waiting:
        cost, edits, said, at = heapq.heappop(waiting)
        if at == len(roles) and GOOD.fullmatch(said):
            return cost, edits, said
        if (said[-2:], len(said) > 1, at) in seen:
            continue
        seen.add((said[-2:], len(said) > 1, at))
        steps = [(3, "I", role, at) for role in "ua"]
        if at < len(roles):
            steps.append((4, "D", "", at + 1))
            if faults[at] in (None, "truncated"):
                extra = 3 if faults[at] else 0
                steps += [(extra, "K", roles[at], at + 1), *((3 + extra, "R", role, at + 1) for role in "ua")]
        for price, edit, role, to in steps:
            if any(GOOD.fullmatch(said + role + rest) for rest in ("", "a", "ua")):
                heapq.heappush(waiting, (cost + price, edits + edit, said + role, to))


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(1)
    for _ in range(500):
        roles = [draw.choice("suauaua-") for _ in range(draw.randint(0, 9))]
        faults = [draw.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in roles]
        edits = C.cheapest_edits([C.INITIALS.get(r, C.NONE) for r in roles], faults)
        _, wanted, said = by_search(roles, faults)
        assert "".join(kind for kind, _ in edits) == wanted
        assert "".join(C.ROLES[role][0] for kind, role in edits if kind != "D") == said


def test_long_conversations_take_steady_time():
    edits = C.cheapest_edits([C.USER] * 20_000, [None] * 20_000)
    assert {kind for kind, _ in edits} == {"K", "R"} and len(edits) == 20_000


# Made up for the test: chat turns with every fault.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "assistant", " \n"),
         (1, 4, "assistant", "Good day."), (2, None, None, None), (3, 5, "assistant", "It ends"), (3, None, "user", "Why.\t"),
         (4, 1, "user", "One."), (4, 9, "user", "Two.")]


def test_faults_edits_and_report(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("step", F.lit("x"))
    repaired = C.repair(turns.repartition(3))
    rows = {r.conv_id: r for r in C.repair_report(repaired).collect()}
    sha = {key: hashlib.sha256(text.encode()).hexdigest() for key, text in
           {1: "system:Be kind.\nuser:Hello?\nassistant:Good day.", 2: "", 3: "user:Why.\t\nassistant:It ends", 4: "user:One.\nassistant:Two."}.items()}
    assert tuple(rows[1]) == (1, 1, 1, 0, 2, 8, "KKDDK", sha[1])
    assert tuple(rows[2]) == (2, 1, 0, 0, 0, 4, "D", sha[2])
    assert tuple(rows[3]) == (3, 0, 0, 1, 0, 3, "KK", sha[3])
    assert tuple(rows[4]) == (4, 0, 0, 0, 1, 3, "KR", sha[4])
    assert {r.conv_id: r.gaps for r in C.missing_turns(turns).collect()} == {1: 1, 2: 0, 3: 0, 4: 7}


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.repair_report(C.repair(none)).count() == 0
