"""Word pairs and triples for the language model: counted in tasks, kept in a log-frequency Bloom filter.

Tasks count the hashes of their texts' pairs and triples and deal them into
buckets by hash.  Each bucket is then summed up by one task, which returns only
its finished piece of the filter, so that neither a task nor the driver ever
holds all n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clipledger.llm.frequency_filter import LogFrequencyFilter, scaled
from clipledger.llm.text import lowered_words, mixed, text_bytes, word_hashes

#: Pairs and triples seen less often stay out of the filter; their words are scored without context.
LEAST = 2
#: N-grams a bucket holds before equal ones are counted together, and those a task gathers at a time.
BUCKET, GATHERED = 1_000_000, 3_000_000
#: Chance given to what followed the last word, and the last two words, in training.
PAIR_SHARE, TRIPLE_SHARE = 0.1, 0.3


def context_hashes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pair and the triple that end at each word, from the words' hashes.

    Every text ends with its end mark, which also stands before its first
    word.  A first word has no triple of its own; it repeats its pair.
    """
    pairs = mixed(np.roll(words, 1) * np.uint64(3) + mixed(words))
    triples = mixed(np.roll(pairs, 1) * np.uint64(5) + mixed(words))
    triples[starts] = pairs[starts]
    return pairs, triples


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of equal length, so sorted hashes lie in order of their buckets."""
    return scaled(hashes, buckets).astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on, which compresses well where high bytes are 0."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _dealt(gathered: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket: the steps between its sorted hashes, and their counts."""
    # The lowest 8 bits are left out: 56 tell the n-grams of a bucket apart.
    hashes, n = np.unique(np.concatenate(gathered) & ~np.uint64(255), return_counts=True)
    bucket = bucket_of(hashes, buckets)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]]),
         pa.array([_planes(np.diff(hashes[i:j] >> np.uint64(8), prepend=np.uint64(0))) for i, j in parts], pa.binary()),
         pa.array([_planes(n[i:j].astype(np.uint32)) for i, j in parts], pa.binary())], ["bucket", "steps", "n"])


def filter_pieces(docs: DataFrame, buckets: int, end: bytes) -> DataFrame:
    """(bucket, top, bits): the filter's piece for every bucket that has n-grams seen LEAST times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                pairs, triples = context_hashes(word_hashes([*lowered_words(text), end]), np.array([0]))
                gathered += [pairs, triples[1:]]
                held += 2 * len(pairs)
                if held > GATHERED:
                    yield _dealt(gathered, buckets)
                    gathered, held = [], 0
        if gathered:
            yield _dealt(gathered, buckets)

    def piece(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.cumsum(_values(steps, np.uint64), dtype=np.uint64)
                                 for steps in table.column("steps").to_pylist()]) << np.uint64(8)
        n = np.concatenate([_values(part, np.uint32) for part in table.column("n").to_pylist()]).astype(np.int64)
        order = np.argsort(hashes)
        hashes, n = hashes[order], n[order]
        first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        hashes, n = hashes[first], np.add.reduceat(n, first)
        made = LogFrequencyFilter(hashes[n >= LEAST], n[n >= LEAST] / LEAST)
        return pa.table({"bucket": table.column("bucket")[:1], "top": pa.array([made.top], pa.int32()),
                         "bits": pa.array([made.bits.tobytes()], pa.binary())})

    return (docs.select("text").mapInArrow(count, "bucket long, steps binary, n binary")
            .groupBy("bucket").applyInArrow(piece, "bucket long, top int, bits binary"))


class ContextFilter(LogFrequencyFilter):
    """The pieces of one of ``blocks`` ranges of buckets, read as one filter."""

    def __init__(self, pieces: pa.Table, buckets: int, block: int, blocks: int) -> None:
        self.buckets, self.block, self.blocks = buckets, block, blocks
        self.top = max(pieces.column("top").to_pylist(), default=0)
        parts = [np.frombuffer(part, np.uint64) for part in pieces.column("bits").to_pylist()]
        # Buckets without a piece share one empty word at the front.
        self.bits = np.concatenate([np.zeros(1, np.uint64), *parts])
        self.starts, self.sizes = np.zeros(buckets, np.uint64), np.ones(buckets, np.uint64)
        bucket, lengths = pieces.column("bucket").to_numpy(), np.array([len(part) for part in parts], np.uint64)
        self.sizes[bucket] = lengths
        self.starts[bucket] = np.uint64(1) + np.cumsum(lengths, dtype=np.uint64) - lengths

    def add_counts(self, hashes: np.ndarray, known: np.ndarray) -> None:
        """Put the counts of this block's n-grams into ``known``."""
        hashes = hashes & ~np.uint64(255)
        bucket = bucket_of(hashes, self.buckets)
        mine = np.flatnonzero(bucket * self.blocks // self.buckets == self.block)
        bucket = bucket[mine]
        known[mine] = LEAST * self.counts(hashes[mine], self.starts[bucket], self.sizes[bucket])


def in_context(chance: np.ndarray, words: np.ndarray, pairs: np.ndarray, triples: np.ndarray,
               starts: np.ndarray) -> np.ndarray:
    """Log chance of each word after the two before it, from its own and the counts that end at each word.

    A context gives a fixed share of the chance to what followed it in
    training, and leaves the rest to the shorter context.
    """
    after_pair = np.roll(pairs, 1)
    after_pair[starts] = 0
    for n, before, share in ((pairs, np.roll(words, 1), PAIR_SHARE), (triples, after_pair, TRIPLE_SHARE)):
        there = np.flatnonzero(before)
        with np.errstate(divide="ignore"):
            followed = np.log(share * np.minimum(n[there] / before[there], 1.0))
        chance[there] = np.logaddexp(followed, np.log(1 - share) + chance[there])
    return chance
