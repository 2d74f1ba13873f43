"""Repair of logged conversations: the cheapest edits that restore a well-formed turn order.

A well-formed conversation is empty, or an optional system turn and then pairs
of a user and an assistant turn.  The ways to edit a conversation are the paths
through a lattice of (turns done, last role), whose arcs are edits with integer
costs.  An auction finds the shortest ones: a path grows along arcs that the
prices of their ends make tight, and shrinks where none is, raising a price.
The final prices show every cheapest edit at each point, and the alphabetically
first ones are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: What may follow each last role ("" at the start), and after which the conversation may end.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
LEGAL = ("su", "ua", "au")

SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
TURNS = "conv_id long, place long, role string, text string"

Node = tuple[int, str]


def _arcs(codes: tuple[str, ...], node: Node) -> list[tuple[str, int, Node]]:
    """Edits possible at a node, by name: its initial, cost and the node it leads to.

    The code of a turn is its role's initial, then ``x`` if it must go or ``t`` if it is truncated.
    """
    at, last = node
    found = [("I", INSERT, (at, NEXT[last]))]
    if at < len(codes):
        initial, fault = codes[at][0], codes[at][1:]
        found.append(("D", DELETE, (at + 1, last)))
        if fault != "x":
            more = TRUNCATED if fault == "t" else 0
            if initial == NEXT[last] or initial == "s" and last == "":
                found.append(("K", more, (at + 1, initial)))
            if initial != NEXT[last]:
                found.append(("R", REROLE + more, (at + 1, NEXT[last])))
    return sorted(found)


def _settle(codes: tuple[str, ...], origin: Node, prices: dict[Node, int], settled: set[Node]) -> None:
    """Auction from one node to any whose price is final; then those of the path are final too."""
    path = [origin]
    while path[-1] not in settled:
        node = path[-1]
        best, target = min((cost + prices[end], end) for _, cost, end in _arcs(codes, node))
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(target)
    settled.update(path)


@lru_cache(maxsize=4096)
def cheapest_edits(codes: tuple[str, ...]) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits, the first by ASCII among equals.

    Later turns are settled first, and prices start from the lowest one behind
    them.  So every auction ends after a few steps, and long conversations take
    time in proportion to their length.
    """
    settled, prices = {(len(codes), last) for last in ENDS}, {}
    for at in range(len(codes), -1, -1):
        lowest = min(prices[at + 1, last] for last in NEXT) if at < len(codes) else 0
        prices.update({(at, last): lowest for last in NEXT})
        for last in NEXT:
            _settle(codes, (at, last), prices, settled)
    node, edits = (0, ""), []
    while node[0] < len(codes) or node[1] not in ENDS:
        edit, node = next((edit, end) for edit, cost, end in _arcs(codes, node) if prices[node] == cost + prices[end])
        edits.append(edit)
    return prices[0, ""], "".join(edits)


def _faults(rows: list[tuple]) -> tuple[dict[str, int], tuple[str, ...]]:
    """Counts of what is wrong with the turns, and the code of each."""
    seen, codes = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, initial, blank, truncated, digest in rows:
        fault = "blank" if blank else "duplicate" if digest in seen else "truncated" if truncated else ""
        seen.add(digest)
        if fault:
            counts[fault] += 1
        codes.append(initial + {"": "", "truncated": "t"}.get(fault, "x"))
    turns = {turn for turn, *_ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0] + b[0] not in LEGAL for a, b in zip(codes, codes[1:], strict=False))
    return {"gaps": gaps, **counts, "illegal": illegal}, tuple(codes)


def _repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    last = ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            role = role if edit == "K" else ROLES[NEXT[last]]
            last = role[0]
            yield role, text


def _per_conversation(turns: DataFrame, write: Callable, schema: str) -> DataFrame:
    """The rows that ``write`` gives for each conversation's id, faults, cost, edits and repaired turns.

    Every turn is sent twice: first without its text, which is enough to find
    the edits, then with it.  So a task never holds the texts of a conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0B\f\r")), F.lit(1))
    short = rows.select(
        "conv_id", F.lit(0).alias("pass"), "turn", "role", F.lit(None).cast("string").alias("text"),
        F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), (last == "").alias("blank"),
        (~last.isin(".", "!", "?")).alias("truncated"), F.unhex(F.md5(F.to_json(F.struct("role", "text")))).alias("digest"),
        F.xxhash64("text").alias("order"))
    none = {"initial": "string", "blank": "boolean", "truncated": "boolean", "digest": "binary"}
    whole = rows.select("conv_id", F.lit(1).alias("pass"), "turn", "role", "text",
                        *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()], F.xxhash64("text").alias("order"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        found = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for conv_id, of_one in groupby(found, itemgetter(0)):
            passes = groupby(of_one, itemgetter(1))
            faults, codes = _faults([(turn, *rest) for _, _, turn, _, _, *rest in next(passes)[1]])
            cost, edits = cheapest_edits(codes)
            texts = ((role, text) for _, _, _, role, text, *_ in next(passes)[1])
            yield from write(conv_id, faults, cost, edits, _repaired(edits, texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = written(batches)
        while rows := tuple(islice(found, 500)):
            yield _batch(schema, rows)
    both = short.unionByName(whole).repartition("conv_id").sortWithinPartitions(
        "conv_id", "pass", "turn", "role", "order").drop("order")
    return both.mapInArrow(run, schema)


def _batch(schema: str, rows: tuple[tuple, ...]) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64() if kind == "long" else pa.string()) for (_, kind), column in zip(
            fields, zip(*rows, strict=True), strict=True)], [name for name, _ in fields])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, the cheapest edits that repair it, and a digest of the result.

    Turns come in the order of their numbers, NULL first, then role and text.
    Each turn's first fault counts: ``blank``, ``duplicate`` (role and text came
    earlier) or ``truncated`` (no final ``.``, ``!`` or ``?``).  ``gaps`` counts missing
    turn numbers and ``illegal`` adjacent roles that may not follow each other.
    Blank and duplicate turns are always deleted.  A NULL role or text counts as
    one space.  Rows without a conversation id form one conversation; other
    columns are ignored.
    """
    def write(conv_id, faults, cost, edits, repaired) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for i, (role, text) in enumerate(repaired):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield conv_id, *faults.values(), cost, edits, digest.hexdigest()
    return _per_conversation(turns, write, SUMMARY)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns themselves, numbered from 0 in ``place``, with empty texts where turns were missing."""
    def write(conv_id, faults, cost, edits, repaired) -> Iterator[tuple]:
        for place, (role, text) in enumerate(repaired):
            yield conv_id, place, role, text
    return _per_conversation(turns, write, TURNS)
