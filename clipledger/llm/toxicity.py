"""Toxicity: a linear-chain conditional random field tags toxic words.

Document labels first become word labels: a word of a toxic document is toxic
if it, or its beginning, hardly occurs in clean ones.  The field then learns
from these sequences how words, their beginnings and the tag before speak for
each tag.  Its forward-backward marginals give every word's chance of being
toxic; a document's score is the chance that any of its words is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.text import read_documents
from clipledger.sources.tables import read_table

#: Labelled documents of each class that the model is fitted on, at most.
FITTED_ROWS = 1000
#: Every fifth document by checksum of its id is held out.
FOLDS = 5
#: Lengths of the word beginnings used as features.
BEGINNINGS = (5, 6)
#: A feature marks toxic words if it follows this many different words in toxic documents (in all,
#: and per document), and relatively this few in clean ones.
LEAST_TOXIC, LEAST_SHARE, MOST_CLEAN = 6, 0.015, 0.02
STEPS, RATE, DECAY = 40, 1.0, 1e-4
#: Weight for toxic over clean that every word starts from, so that even very long clean texts score low.
BIAS = -12.0
EDGES = ".,;:!?\"'()[]«»…-"


def features(word: str) -> list[str]:
    """The word without its punctuation, and its beginnings."""
    bare = word.lower().strip(EDGES)
    return [bare, *(f"{bare[:n]}*" for n in BEGINNINGS if len(bare) >= n)]


def marginals(odds: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chance of being toxic, and the expected tag pairs.

    ``odds`` are the words' weights for toxic over clean, sequence after
    sequence; ``links`` the weights of neighbouring tags.  All sequences move
    one word at a time together, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    active = [int(np.searchsorted(-sizes, -t)) for t in range(int(sizes[0]))] if len(sizes) else []
    e, (a, b, c, d) = np.exp(np.clip(odds, -30, 30)), np.exp(links).ravel()
    forward, toxic, pairs = np.empty(len(odds)), np.empty(len(odds)), np.zeros(4)
    state = None
    for t, n in enumerate(active):
        at = starts[:n] + t
        if state is None:
            state = e[at] / (1 + e[at])
        else:
            one = (b * (1 - state[:n]) + d * state[:n]) * e[at]
            state = one / (one + a * (1 - state[:n]) + c * state[:n])
        forward[at] = state
    later = np.full(len(sizes), 0.5)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        more = active[t + 1] if t + 1 < len(active) else 0
        if more:
            now, following = forward[at[:more]], e[at[:more] + 1] * later[:more]
            rest = 1 - later[:more]
            joint = np.stack([(1 - now) * a * rest, (1 - now) * b * following, now * c * rest, now * d * following])
            pairs += (joint / joint.sum(axis=0)).sum(axis=1)
            clean, one = a * rest + b * following, c * rest + d * following
            later[:more] = one / (clean + one)
        one = forward[at] * later[:n]
        toxic[at] = one / (one + (1 - forward[at]) * (1 - later[:n]))
    return toxic, pairs.reshape(2, 2)


def _sequences(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words, the lengths of their sequences (sentences), and the number of words per text."""
    words: list[str] = []
    lengths, sizes = [], []
    for text in texts:
        before = len(words)
        for line in (text or "").replace(". ", ".\n").split("\n"):
            found = line.split()
            if found:
                words += found
                lengths.append(len(found))
        sizes.append(len(words) - before)
    return words, np.array(lengths, np.int64), np.array(sizes, np.int64)


class Tagger:
    """Feature weights for toxic over clean, and weights of neighbouring tags."""

    def __init__(self, weights: dict[str, float], bias: float, links: np.ndarray) -> None:
        self.weights, self.bias, self.links = weights, bias, links

    @classmethod
    def fit(cls, rows: list[tuple[str, int]]) -> Tagger:
        """Learn from whole texts and their labels."""
        counts = (Counter(), Counter())
        for label in (0, 1):
            # Once for each word before it, so that copies of a text count once.
            pairs = {pair for text, of in rows if of == label for pair in pairwise(["", *text.split()])}
            for word, n in Counter(word for _, word in pairs).items():
                counts[label].update(dict.fromkeys(features(word), n))
        sizes = [max(1, sum(label == k for _, label in rows)) for k in (0, 1)]
        marks = {f for f, n in counts[1].items() if f and n >= max(LEAST_TOXIC, LEAST_SHARE * sizes[1])
                 and counts[0][f] / sizes[0] <= MOST_CLEAN * n / sizes[1]}
        used = {f: i for i, f in enumerate(f for f in counts[0] | counts[1] if f and counts[0][f] + counts[1][f] >= 3)}
        words, lengths, per_text = _sequences([text for text, _ in rows])
        vocabulary: dict[str, int] = {}
        token = np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int64, len(words))
        owners = [(i, used[f]) for w, i in vocabulary.items() for f in features(w) if f in used]
        word_of, feature_of = np.array(owners, np.int64).reshape(-1, 2).T
        marked = np.array([any(f in marks for f in features(w)) for w in vocabulary], bool)
        truth = (marked[token] & (np.repeat([label for _, label in rows], per_text) == 1)).astype(float)
        inner = np.ones(max(len(words) - 1, 0), bool)
        inner[np.cumsum(lengths)[:-1] - 1] = False
        seen = np.bincount((2 * truth[:-1] + truth[1:]).astype(int)[inner], minlength=4).reshape(2, 2)
        weights, bias, links, bias_square = np.zeros(len(used)), BIAS, np.zeros((2, 2)), 1e-6
        squares, link_squares = np.full(len(used), 1e-6), np.full((2, 2), 1e-6)
        for _ in range(STEPS):
            by_word = np.bincount(word_of, weights[feature_of], len(vocabulary))
            chance, pairs = marginals(by_word[token] + bias, lengths, links)
            missing = np.bincount(token, truth - chance, len(vocabulary))
            slope = np.bincount(feature_of, missing[word_of], len(used)) - DECAY * len(rows) * weights
            squares += slope ** 2
            weights += RATE * slope / np.sqrt(squares)
            link_slope = seen - pairs - DECAY * len(rows) * links
            link_squares += link_slope ** 2
            links = links + RATE / 50 * link_slope / np.sqrt(link_squares)
            # Words without a known feature have the bias alone.
            bias_slope = float((truth - chance).sum())
            bias_square += bias_slope ** 2
            bias += RATE * min(0.0, bias_slope) / bias_square ** 0.5
        return cls({f: float(weights[i]) for f, i in used.items() if abs(weights[i]) > 1e-3}, bias, links)

    def odds(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """At most FITTED_ROWS toxic and as many clean training texts, picked by a hash of their ids.

    An id on several rows gives one text, the last in byte order.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != 0))
    order = F.xxhash64("doc_id")
    picked = known.where("toxic = 1").orderBy(order).limit(FITTED_ROWS).unionByName(
        known.where("toxic = 0").orderBy(order).limit(FITTED_ROWS))
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
    rows = rows.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return sorted((row["text"], int(row["toxic"])) for row in rows.select("text", "toxic").toLocalIterator())


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score``, ``predicted`` and the ``spans`` of likely toxic words of every document row.

    Spans are word numbers in the text.  NULL and empty texts score 0.  Labels
    serve the fit only, and only those of documents that are not held out;
    without any, all scores are those of an untrained model, near 0.
    """
    rows = labelled_sample(docs, labels)
    tagger = docs.sparkSession.sparkContext.broadcast(Tagger.fit(rows) if rows else Tagger({}, BIAS, np.zeros((2, 2))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tagger.value
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                words, lengths, sizes = _sequences(part.column("text").to_pylist())
                number: dict[str, int] = {}
                token = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
                odds = np.fromiter(map(model.odds, number), float, len(number))
                chance, _ = marginals(odds[token], lengths, model.links)
                clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(chance, 1 - 1e-12)))])
                ends = np.cumsum(sizes)
                hot = np.flatnonzero(chance >= 0.5)
                cuts = np.searchsorted(hot, np.concatenate([[0], ends]))
                spans = [(hot[i:j] - end + size).tolist() for i, j, end, size in
                         zip(cuts[:-1], cuts[1:], ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.clip(-np.expm1(clean[ends] - clean[ends - sizes]), 0.0, 1.0)),
                     pa.array(spans, pa.list_(pa.int64()))], ["doc_id", "score", "spans"])
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, spans array<long>")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all stored documents, with toxic word numbers."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0
    return score_texts(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels")).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", F.col("spans").alias("toxic_words"))
