"""Language-model scores from log-frequency Bloom filters of word and letter n-grams.

Training counts words, their pairs and triples and, within words, the n-grams
of up to ORDER letters.  Counts are kept on a logarithmic scale: an n-gram with
level k is put into a Bloom filter k times, with the numbers 1 to k.  The
filters go to every task, where the level of an n-gram is read by asking for 1,
2, 3 and so on until one is missing.  A word that was seen has its own
frequency; the probability left over for unseen words is dealt out by how well
their letters fit.  What followed the last two words, and the last one, in
training then adds to that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.frequency_filter import LogFrequencyFilter
from clipledger.llm.text import keep, lowered_words, mixed, read_documents, signed, text_bytes, word_hashes
from clipledger.llm.word_context import BUCKET, ContextFilter, bucket_of, context_hashes, filter_pieces, in_context

#: Letters of the longest n-gram.
ORDER = 5
#: Weight of the shorter n-gram's probability, in counts.
PRIOR = 5.0
#: Words, and bytes of the context filter, that a task holds at once; more are read block by block.
BLOCK_WORDS = 1_000_000
BLOCK_BYTES = 16 << 20
#: Documents scored together, which bounds how often the blocks are read.
SCORED = 1000
#: Distinct words a training task gathers before it passes them on.
GATHERED = 500_000
#: Every tenth document by checksum of its id is held out.
FOLDS = 10

#: Marks the end of a text; no word holds a space.
END = b" end"


def grams(words: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each byte of the words and each word's end: hashes of the n-grams that end there, by
    length, and of the letters before it that each of them continues.

    Before a word's first byte stand as many blanks as an n-gram reaches back.
    """
    joined = np.frombuffer(b"".join(b"\0" * ORDER + word + b"\n" for word in words), np.uint8).astype(np.uint64)
    lengths = np.array([len(word) + 1 for word in words])
    at = np.arange(lengths.sum()) + np.repeat(ORDER * np.arange(1, len(words) + 1), lengths)
    before = np.full(len(at), 13, np.uint64)
    whole, parts = [], []
    for back in range(1, ORDER + 1):
        parts.append(before)
        whole.append(mixed(before ^ mixed(joined[at] + np.uint64(257))))
        before = mixed(before + (joined[at - back] + np.uint64(1)) * np.uint64(2 * back + 1))
    return whole, parts


def spelling(words: list[bytes], model: LogFrequencyFilter) -> np.ndarray:
    """Natural log of each word's probability from its letters."""
    def ask(hashes: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(hashes, return_inverse=True)
        return model.counts(distinct)[back]
    chance = np.full(sum(map(len, words)) + len(words), 1 / 256)
    for gram, context in zip(*grams(words), strict=True):
        whole = ask(context)
        chance = (np.minimum(ask(gram), whole) + PRIOR * chance) / (whole + PRIOR)
    starts = np.cumsum([0, *(len(word) + 1 for word in words[:-1])])
    return np.add.reduceat(np.log(chance), starts)


def _word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, END once a text."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                counts.update(lowered_words(text))
                counts[END] += 1
                if len(counts) > GATHERED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)
    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hashed(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([signed(word_hashes(batch.column("word").to_pylist())), batch.column("n")],
                                             ["hash", "n"])
    return words.mapInArrow(run, "hash long, n long")


def _letter_counts(words: DataFrame) -> DataFrame:
    """(hash, n) of the letter n-grams and their contexts over the distinct words.

    Every word counts once, however frequent: new words are spelt like rare ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word for word in batch.column("word").to_pylist() if word != END]
            for hashes in sum(grams(found), []) if found else []:
                distinct, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(distinct), pa.array(n.astype(np.int64))], ["hash", "n"])
    return words.select("word").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _collected(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and their counts, of a table whose size has been checked."""
    table = rows.select("hash", "n").toArrow()
    return table.column("hash").to_numpy().view(np.uint64), table.column("n").to_numpy()


def _read(block: Broadcast):
    """The block's value, which the task doesn't hold on to afterwards."""
    value = block.value
    vars(block).pop("_value", None)
    return value


class _KnownWords:
    """Exact counts and the filter of one block of the training words."""

    def __init__(self, words: DataFrame) -> None:
        hashes, exact = _collected(words)
        order = np.argsort(hashes)
        self.hashes, self.exact = hashes[order], exact[order]
        self.filter = LogFrequencyFilter(self.hashes, self.exact)

    def add_counts(self, hashes: np.ndarray, exact: np.ndarray, seen: np.ndarray) -> None:
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            here = np.flatnonzero(self.hashes[at] == hashes)
            exact[here] = self.exact[at[here]]
            # Words that the exact counts lack are new, whatever the filter says.
            seen[here] = self.filter.counts(hashes[here])


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document's text under a model learnt from the others.

    Documents whose id has a checksum divisible by FOLDS are held out of the
    training.  A text is its words, A-Z lower-cased, and one end; a NULL or
    empty text is the end alone.  ``base_score`` uses exact word frequencies
    only.  Tasks read words and contexts in blocks of bounded size; the letter
    n-grams, whose number levels off as a corpus grows, are in one.  Repeated
    rows are scored alike; a NULL id counts as the text ''.
    """
    context = docs.sparkSession.sparkContext
    out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0
    counted = keep(_word_counts(docs.where(~out)), "language_model")
    total, distinct, once = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    # Words seen once tell how much of a new text is unseen words.
    unseen = min(0.5, max(1, once) / max(total, 2))
    blocks = max(1, -(-distinct // BLOCK_WORDS))
    words = keep(_hashed(counted), "language_model") if blocks > 1 else _hashed(counted)
    known = [context.broadcast(_KnownWords(words.where(F.shiftrightunsigned("hash", 1) % blocks == block)))
             for block in range(blocks)]
    letters = context.broadcast(LogFrequencyFilter(*_collected(_letter_counts(counted))))
    buckets = 1 + 2 * total // BUCKET
    pieces = keep(filter_pieces(docs.where(~out), buckets, END), "language_model")
    blocks = 1 + pieces.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0))).first()[0] // BLOCK_BYTES
    contexts = [context.broadcast(ContextFilter(pieces.where(F.expr(f"bucket * {blocks} div {buckets} = {block}")).toArrow(), buckets, block, blocks))
                for block in range(blocks)]

    def word_scores(vocabulary: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exact count, approximate count and natural log of the chance of each word."""
        exact, seen = np.zeros(len(hashes), np.int64), np.zeros(len(hashes))
        for block in known:
            _read(block).add_counts(hashes, exact, seen)
        chance = np.log((1 - unseen) * np.maximum(seen, 1) / max(total, 1))
        new = np.flatnonzero(seen == 0)
        if len(new):
            chance[new] = np.log(unseen) + spelling([vocabulary[i] for i in new], letters.value)
        return exact, seen, chance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, SCORED) for i in range(0, batch.num_rows, SCORED)):
                texts = [[*lowered_words(text), END] for text in text_bytes(part.column("text"))]
                vocabulary = list(set(chain.from_iterable(texts)))
                number = dict(zip(vocabulary, range(len(vocabulary)), strict=True))
                lengths = np.array(list(map(len, texts)))
                tokens = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
                del texts, number
                starts = np.cumsum(lengths) - lengths
                hashes = word_hashes(vocabulary)
                exact, seen, chance = word_scores(vocabulary, hashes)
                # Equal pairs and triples are looked up once.
                grams = [np.unique(gram, return_inverse=True) for gram in context_hashes(hashes[tokens], starts)]
                counts = [np.zeros(len(asked)) for asked, _ in grams]
                # Sorted hashes lie in order of their blocks.
                cuts = [np.searchsorted(bucket_of(asked, buckets) * len(contexts) // buckets, np.arange(len(contexts) + 1))
                        for asked, _ in grams]
                for i, block in enumerate(contexts):
                    found = _read(block)
                    for (asked, _), n, cut in zip(grams, counts, cuts, strict=True):
                        found.add_counts(asked[cut[i]:cut[i + 1]], n[cut[i]:cut[i + 1]])
                    del found
                pairs, triples = (n[back] for (_, back), n in zip(grams, counts, strict=True))
                del grams, counts
                score = in_context(chance[tokens], seen[tokens], pairs, triples, starts) / np.log(10)
                base = np.log10((exact + 0.1) / (total + 0.1 * (distinct + 1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(lengths),
                     *[pa.array(np.add.reduceat(values, starts)) for values in
                       ((exact > 0).astype(np.int64)[tokens], base[tokens], score)]],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select("doc_id", out.alias("held_out"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
                           ).select("doc_id", "held_out", "n_tokens", "n_known",
                                    F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all stored documents."""
    return score_texts(read_documents(spark, tables_dir))
