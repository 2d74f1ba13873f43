"""Phrase collocations and their automata against plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from clipledger.llm import collocations
from clipledger.llm.automata import CountAutomaton

LEAST = 6


def _brute_force(rows, listed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, of_lang in counts.items():
        frequent = {p: a for p, a in of_lang.items() if len(p) > 1 and a >= LEAST}
        rank = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (of_lang[p[:k]] * of_lang[p[k:]]), k, of_lang[p[:k]], of_lang[p[k:]])
                                        for k in range(1, len(p)))
            rank.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(rank)[:listed], 1)]
    return sorted(found)


@pytest.mark.parametrize("gathered", [collocations.GATHERED, 5])
def test_phrases_match_plain_counts(spark, monkeypatch, gathered):
    monkeypatch.setattr(collocations, "GATHERED", gathered)
    monkeypatch.setattr(collocations, "TEXT_BYTES", 2000)
    monkeypatch.setattr(collocations, "JOINED", 3)
    draw, words = random.Random(2), ["the", "The", "cat", "sat", "é", "É", "on", "a", "mat x", "x\x1cy", "en", "de"]
    rows = [(draw.choice(["en", "de", None, "und"]), "".join(
        draw.choice([w + draw.choice([" ", " ", "\t", ". ", "\n", ","]) for w in words] + ["new york city hall "])
        for _ in range(draw.randint(1, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " .,"), ("xx", "once only")]
    docs = spark.createDataFrame([(lang, text, "r", 1) for lang, text in rows], "lang string, text string, phrase string, rank int").repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(docs, LEAST, 25).collect())
    assert got == _brute_force(rows, 25) and any(r[2] == "new york city hall" for r in got)


def test_no_phrases_in_no_documents(no_docs):
    assert collocations.collocations(no_docs).count() == 0


def test_automata_join_and_answer_like_dictionaries():
    draw = random.Random(1)
    one, two = ({tuple(draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(1, 5))): draw.randint(1, 3)
                 for _ in range(200)} for _ in range(2))
    first, second = (CountAutomaton.build(sorted(entries.items())) for entries in (one, two))
    assert list(first.items()) == sorted(one.items()) and len(first.states) < len(one)
    assert dict(CountAutomaton.union([first, second], 3).items()) == {
        p: n for p in one | two if (n := one.get(p, 0) + two.get(p, 0)) >= 3}
    assert dict(first.compose(second).items()) == {p: one[p] for p in one if p in two}
    assert list(CountAutomaton.unpacked(first.packed()).items()) == sorted(one.items())
