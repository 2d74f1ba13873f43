"""Near duplicates in crowds: every link is found where very many near copies meet."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clipledger.llm import linking, minhash, similarity, sketches


def _brute_force(texts, width):
    """Smallest number reachable from each text by links, comparing all pairs."""
    sets = [{tuple(t.split()[i:i + width]) for i in range(len(t.split()) - width + 1)} for t in texts]
    lowest = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and lowest[a] != lowest[b]:
                old, new = max(lowest[a], lowest[b]), min(lowest[a], lowest[b])
                lowest = [new if x == old else x for x in lowest]
    return lowest


@pytest.mark.parametrize(("operator", "edits"), [(similarity, 7), (minhash, 17)])
def test_random_edits_of_one_text_are_linked_as_by_brute_force(spark, monkeypatch, operator, edits):
    monkeypatch.setattr(linking, "CROWD", 4)
    monkeypatch.setattr(linking, "LIKEST", 1)
    monkeypatch.setattr(linking, "BLOCK_SETS", 40)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(200), draw.randint(2, edits)):
            words[at] = f"x{i}_{at}"
        texts.append(" ".join(words))
    expected = _brute_force(texts, operator.WIDTH)
    assert 5 < len(set(expected)) < 120
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in operator.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_shared_shingles_are_counted_for_every_pair():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 6000, n).astype(np.int64)) for n in (1, 50, 4000, 4000, 700)]
    assert linking.shared_shingles(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_estimates_follow_the_similarity(spark):
    draw, rows = np.random.default_rng(5), []
    for size in (5, 40, 3000):
        for _ in range(60):
            values = draw.integers(0, 2**64, size + size // 4, dtype=np.uint64)
            one, two = np.unique(values[:size]), np.unique(values[size // 4:])
            rows.append((len(np.intersect1d(one, two)) / len(values), *[
                sketches.pack(sketches.minima(s)).view(np.int64).tolist() for s in (one, two)]))
    found = (spark.createDataFrame(rows, "wanted double, one array<long>, two array<long>")
             .selectExpr("wanted", f"{sketches.estimate('one', 'two')} AS found").collect())
    errors = np.array([r.found - r.wanted for r in found])
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.06
