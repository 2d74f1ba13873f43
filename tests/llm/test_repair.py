"""Conversation repair against every possible edit, on short made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re
import time

from clipledger.llm import repair


def _cheapest(codes):
    """The least (cost, edits) that give legal roles, listing all edits from the cheapest on."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        ways = [(3, "I", at, r) for r in "ua"]
        if at < len(codes):
            role, fault = codes[at][0], codes[at][1:]
            ways.append((4, "D", at + 1, ""))
            if fault != "x":
                more = 3 * (fault == "t")
                ways += [(more, "K", at + 1, role), *[(3 + more, "R", at + 1, r) for r in "ua"]]
        for more, edit, after, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + more, edits + edit, after, roles + role))


def test_edits_are_the_cheapest_and_first():
    kinds = ["s", "u", "a", " ", "ut", "at", "ax"]
    for n in range(4):
        for codes in itertools.product(kinds, repeat=n):
            assert repair.cheapest_edits(codes) == _cheapest(codes), codes
    draw = random.Random(4)
    for _ in range(60):
        codes = tuple(draw.choices(kinds, k=5))
        assert repair.cheapest_edits(codes) == _cheapest(codes), codes


def test_long_conversations_take_time_in_proportion():
    def seconds(n):
        draw, began = random.Random(n), time.perf_counter()
        repair.cheapest_edits(tuple(draw.choices(["s", "u", "a", "ut", "ax"], k=n)))
        return time.perf_counter() - began
    assert seconds(40_000) < 12 * max(seconds(10_000), 0.05)


def test_conversations_are_audited_and_repaired(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"),
            (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 6, "user", " "), (2, None, "system", "Be kind"), (2, 7, "user", "no end"),
            (3, None, None, None), (4, 5, "tool", "é!"), (None, 0, "assistant", "So.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    found = {r[0]: tuple(r)[1:] for r in repair.audit_conversations(turns).collect()}

    def digest(*texts):
        return hashlib.sha256("\n".join(texts).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Yes?")),
        2: (2, 1, 1, 2, 3, 17, "KKDDR", digest("system:Be kind", "user:Hi.", "assistant:no end")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (0, 0, 0, 0, 0, 4, "D", digest("")),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:So."))}
    repaired = repair.repair_conversations(turns).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(r)[1:] for r in repaired] == [(0, "system", "Be kind"), (1, "user", "Hi."), (2, "assistant", "no end")]
    assert repair.audit_conversations(turns.limit(0)).count() == 0
