"""Word contexts of the language model."""

import random
import zlib
from collections import Counter

import numpy as np

from clipledger.llm import language_model
from clipledger.llm.text import word_hashes
from clipledger.llm.word_context import ContextFilter, context_hashes, filter_pieces


def test_held_out_texts_score_higher_than_their_words_in_another_order(spark):
    # Made-up sentences with a fixed order of words.
    chance = random.Random(5)
    subjects, verbs, things = (["the " + w for w in "baker pilot singer farmer".split()],
                               "buys paints drops finds".split(), ["a red " + w for w in "lamp boat drum chair".split()])
    texts = {i: " ".join(" ".join(map(chance.choice, (subjects, verbs, things))) for _ in range(12)) for i in range(300)}
    held_out = [i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0]
    shuffled = {i + 10_000 * k: " ".join(chance.sample(texts[i].split(), 72)) for i in held_out for k in range(1, 40)
                if zlib.crc32(str(i + 10_000 * k).encode()) % 10 == 0}
    rows = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame([*texts.items(), *shuffled.items()], "doc_id long, text string")).collect()}
    assert len(shuffled) > 20
    assert all(rows[i].held_out and rows[i].score < rows[i % 10_000].score - 10 for i in shuffled)
    assert all(rows[i].score > rows[i].base_score for i in held_out)


def test_context_counts_match_counted_pairs_and_triples(spark, docs):
    end, buckets, counts = b" end", 7, Counter()
    texts = [[*(r.text or "").encode().lower().split(), end] for r in docs.select("text").collect()]
    for words in texts:
        around = [end, *words]
        counts.update(zip(around, around[1:]))
        counts.update(zip(around, around[1:], around[2:]))
    pieces = filter_pieces(docs, buckets, end).toArrow()
    whole = ContextFilter(pieces, buckets, 0, 1)
    wrong = total = 0
    for words in texts:
        around = [end, *words]
        pairs, triples = context_hashes(word_hashes(words), np.array([0]))
        for hashes, wanted in ((pairs, zip(around, around[1:])), (triples[1:], zip(around, around[1:], around[2:]))):
            found = np.zeros(len(hashes))
            whole.add_counts(hashes, found)
            exact = np.array([counts[gram] if counts[gram] > 1 else 0 for gram in wanted])
            wrong += np.sum(np.abs(found - exact) > 0.35 * exact)
            total += len(exact)
    assert wrong < 0.01 * total
